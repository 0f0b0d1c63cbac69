"""Writers of the lake's tables.

Every writer replaces what it wrote before, so a rerun never duplicates rows.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.session import output_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to a new folder of the shared folder and read back.

    Unlike an uncached ``checkpoint()``, which runs the plan once to count and again
    to write, the write runs it once. The lineage is cut: a lost executor later
    re-reads the stored files instead of recomputing from the raw tables. The folder is
    removed when this process ends.
    """
    spark = df.sparkSession
    path = output_dir(spark, "stored", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`stored` made; a session that has ended leaves it."""
    with contextlib.suppress(Exception):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], keep_others: bool = True) -> None:
    """Write Snappy Parquet partitioned by ``partition_cols``.

    Only the written partitions are replaced, or without ``keep_others`` the whole table.

    The rebalance hint lets adaptive execution split a hot partition over several
    tasks and merge small ones, so a skewed department-quarter neither lands in one
    task nor leaves one small file per input task.
    """
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
     .option("compression", "snappy")
     .partitionBy(*partition_cols)
     .parquet(path))


def write_whole(df: DataFrame, path: str) -> None:
    """Write a small table as one Parquet file, replacing the previous copy."""
    df.repartition(1).write.mode("overwrite").option("compression", "snappy").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its fixed schema; partition values stay text.

    Passing the schema keeps codes such as ``01`` from being inferred as integers.
    """
    return spark.read.schema(schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header line; a null is an empty field."""
    (df.repartition(1).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "\"\"")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` with the given types."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "").csv(path)
