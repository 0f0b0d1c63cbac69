"""Landing of raw files: routing sale files that wait under ``incoming/``, and cutting
selected certificates into batch files.

Senders drop sale exports under ``incoming/`` with names of their own. A file is
taken when its extension is one of the accepted ones, written exactly; its year is
the first accepted year found in its lower-cased name, else the year of its upload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.config import CERTIFICATE_BATCH_SIZE, ROUTING_EXTENSIONS, ROUTING_YEARS
from hearth.functions.paths import lake_key
from hearth.functions.text import clean_code
from hearth.operators.relational import number_rows, require_columns
from hearth.plans.lake_sql import clean_code_sql
from hearth.sources.bronze import EXTRACT_CERTIFICATES_SQL
from hearth.sources.sinks import stored


def route_sales_files(lake_files: DataFrame, years: Sequence[int] = ROUTING_YEARS,
                      extensions: Sequence[str] = ROUTING_EXTENSIONS) -> DataFrame:
    """One row per taken file of ``incoming/``: its name, year and landing folder.

    Only direct children of ``incoming/`` are considered. The upload year is
    that of the time in UTC, whatever the session's time zone.
    """
    require_columns(lake_files, ("path", "last_modified"), "lake listing")
    parts = F.split(lake_key("path"), "/", -1)
    name = F.element_at(parts, -1)
    waiting = lake_files.where((F.get(parts, 0) == "incoming") & (F.size(parts) == 2)).select(
        "path", name.alias("file_name"), "last_modified")
    taken = waiting.where(F.exists(F.array(*[F.lit(e) for e in extensions]),
                                   lambda e: F.col("file_name").endswith(e)))
    lower = F.lower("file_name")
    year = F.coalesce(*[F.when(F.instr(lower, str(y)) > 0, F.lit(y)) for y in years],
                      F.year(F.to_utc_timestamp("last_modified", F.current_timezone())))
    return taken.select("path", "file_name", year.cast("int").alias("annee")).withColumn(
        "landing_prefix", F.concat(F.lit("dvf/"), F.col("annee").cast("string"), F.lit("/")))


def land_certificate_batches(records: DataFrame, path: str, fetched: str, batch_size: int = CERTIFICATE_BATCH_SIZE,
                             max_batches: int | None = None) -> DataFrame:
    """Land each department's records as numbered JSON array files of at most ``batch_size``.

    Takes rows of :func:`hearth.sources.bronze.extract_certificates`. Batch 3 of department 59
    goes to ``departement=59/fichier=dpe_batch_0003_<fetched>.json/`` below ``path``; a run
    replaces what the last one landed there. ``max_batches`` limits a department's batches;
    records beyond are not landed. Returns records and batches per department, as landed.

    Records are numbered across tasks, so a large department is written by many of them.
    """
    columns = records.columns
    numbered = number_rows(records.withColumn("departement", clean_code("tv016_departement_code")), ["departement"], "_k")
    batched = numbered.withColumn("lot", F.ceil(F.col("_k") / batch_size))
    if max_batches is not None:
        batched = batched.where(F.col("lot") <= max_batches)
    record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    batches = stored(batched.groupBy("departement", "lot").agg(F.count("*").alias("n"), F.collect_list(record).alias("records")))
    name = F.format_string(f"dpe_batch_%04d_{fetched}.json", "lot")
    array = F.concat(F.lit("["), F.array_join("records", ",\n"), F.lit("]"))
    (batches.select("departement", name.alias("fichier"), array.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("departement", "fichier").text(path))
    return batches.groupBy("departement").agg(F.sum("n").alias("nb_records"), F.count("*").alias("nb_batches"))


# DuckDB statement of the totals per department with the default selection and batch size.
LAND_CERTIFICATE_BATCHES_SQL = f"""
SELECT {clean_code_sql("tv016_departement_code")} AS departement, count(*) AS nb_records,
       CAST(ceil(count(*) / {CERTIFICATE_BATCH_SIZE}) AS BIGINT) AS nb_batches
FROM ({EXTRACT_CERTIFICATES_SQL}) GROUP BY 1"""
# DuckDB statement of the routing report with the default years and extensions.
ROUTE_SALES_FILES_SQL = f"""
WITH listed AS (
  SELECT path, last_modified,
         regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/]*/(.*)$', 1) AS _key FROM lake_files
), waiting AS (
  SELECT path, last_modified, substr(_key, 10) AS file_name FROM listed
  WHERE regexp_full_match(_key, 'incoming/[^/]*')
), taken AS (
  SELECT * FROM waiting WHERE {" OR ".join(f"suffix(file_name, '{e}')" for e in ROUTING_EXTENSIONS)}
)
SELECT path, file_name, annee, 'dvf/' || annee || '/' AS landing_prefix FROM (
  SELECT path, file_name, CAST(CASE {" ".join(f"WHEN contains(lower(file_name), '{y}') THEN {y}" for y in ROUTING_YEARS)}
         ELSE year(timezone('UTC', last_modified)) END AS INTEGER) AS annee FROM taken)"""
