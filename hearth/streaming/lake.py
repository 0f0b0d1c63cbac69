"""Keep silver and gold current while raw files land.

Raw files land in a folder as Parquet files of raw rows (one file per landed sale
file or certificate batch, so each arrives whole). The file stream source takes them
oldest first and records in its checkpoint which files it has read; the Parquet file
sink commits each micro-batch in its own log, so after a stop the stream resumes
where it was and no file is read twice or skipped.

Gold follows silver: each micro-batch of silver rows names the department-quarter
cells it touches, those cells are recomputed from all silver rows stored so far and
only their gold partitions are replaced. A late row therefore updates its old cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.config import DEFAULT_DEPARTMENTS, DEFAULT_YEARS
from hearth.plans import gold as gold_plan
from hearth.plans import silver
from hearth.schemas import (
    CERTIFICATE_DOCS,
    GOLD,
    GOLD_PARTITIONS,
    SALE_RECORDS,
    SILVER_CERTIFICATES,
    SILVER_CERTIFICATES_PARTITIONS,
    SILVER_SALES,
    SILVER_SALES_PARTITIONS,
)
from hearth.sources.sinks import read_partitioned


def _raw_stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    """Files landed in a folder; a micro-batch takes all that wait, or ``files_per_batch``.

    Every micro-batch costs seconds however little it holds, and cleaning needs no memory that
    grows with it, so a backlog is best read at once.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run_to_end(df: DataFrame, path: str, checkpoint: str, partitions: Sequence[str]) -> None:
    """Append the stream to a partitioned Parquet table until the landed files are read."""
    query = (df.writeStream.format("parquet").outputMode("append")
             .partitionBy(*partitions)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(path))
    query.awaitTermination()


def stream_clean_sales(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                       years: Sequence[int] = DEFAULT_YEARS, departments: Sequence[str] = DEFAULT_DEPARTMENTS,
                       files_per_batch: int | None = None) -> DataFrame:
    """Clean the sale files landed so far into silver sales and return silver as stored.

    Every file of a chosen year folder is read; lines are cleaned by the rules of
    the batch job and none is dropped for lateness.
    """
    raw = _raw_stream(spark, landing, SALE_RECORDS, files_per_batch)
    cleaned = silver.clean_sale_lines(silver.in_year_folders(raw, years), departments)
    _run_to_end(cleaned, silver_path, checkpoint, SILVER_SALES_PARTITIONS)
    return read_partitioned(spark, silver_path, SILVER_SALES)


def stream_clean_certificates(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                              departments: Sequence[str] = DEFAULT_DEPARTMENTS,
                              files_per_batch: int | None = None) -> DataFrame:
    """Clean the certificate batches landed so far into silver certificates, kept as stored."""
    raw = _raw_stream(spark, landing, CERTIFICATE_DOCS, files_per_batch)
    cleaned = silver.clean_certificates(raw, departments)
    _run_to_end(cleaned, silver_path, checkpoint, SILVER_CERTIFICATES_PARTITIONS)
    return read_partitioned(spark, silver_path, SILVER_CERTIFICATES)


def refresh_cells(touched: DataFrame, sales_path: str, certificates_path: str, gold_path: str) -> None:
    """Recompute the gold cells named in ``touched`` (departement, trimestre) and replace them.

    The touched cells, at most one for each department and quarter, become a literal filter on
    the silver tables' partition columns, so only their folders are read; the gold write replaces
    only those cells' partitions.
    """
    spark = touched.sparkSession
    quarters: dict[str, list[str]] = {}
    for cell in touched.select("departement", "trimestre").distinct().collect():
        quarters.setdefault(cell["departement"], []).append(cell["trimestre"])
    if not quarters:
        return

    def cut(path: str, schema: T.StructType, department: str) -> DataFrame:
        cells = [(F.col(department) == d) & F.col("trimestre").isin(q) for d, q in quarters.items()]
        return read_partitioned(spark, path, schema).where(reduce(Column.__or__, cells))

    sales = cut(sales_path, SILVER_SALES, "code_departement")
    certificates = cut(certificates_path, SILVER_CERTIFICATES, "tv016_departement_code")
    gold = gold_plan.gold_indicators(sales, certificates)
    (gold.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*GOLD_PARTITIONS).parquet(gold_path))


def stream_gold_indicators(spark: SparkSession, sales_path: str, certificates_path: str, gold_path: str,
                           checkpoint: str) -> DataFrame:
    """Follow both silver tables and keep gold current; returns gold as stored.

    Each silver table is followed by its own query; a micro-batch of either one
    refreshes the cells it touches. A cell that lost its last sale keeps its old
    row, which cannot happen with appended silver.
    """
    def follow(path: str, schema, dept: str, name: str) -> None:
        stream = spark.readStream.schema(schema).parquet(path)

        def update(batch: DataFrame, batch_id: int) -> None:
            touched = batch.select(F.col(dept).alias("departement"), "trimestre")
            refresh_cells(touched, sales_path, certificates_path, gold_path)

        query = (stream.writeStream.foreachBatch(update)
                 .option("checkpointLocation", f"{checkpoint}/{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    follow(sales_path, SILVER_SALES, "code_departement", "sales")
    follow(certificates_path, SILVER_CERTIFICATES, "tv016_departement_code", "certificates")
    stored = spark.read.schema(GOLD).parquet(gold_path)
    return stored.select(*GOLD.fieldNames())
