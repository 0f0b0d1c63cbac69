"""Certificates over repeated fetches: the latest record of each, and the history of its class.

Both are kept tables. A newly landed file is merged into the parts that hold its certificates,
whether it is newer than the files before it or was fetched earlier and lands late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.dates import parse_iso_date_prefix
from hearth.functions.text import clean_code
from hearth.operators.merge import merge_new_files, read_kept
from hearth.plans.lake_sql import clean_code_sql
from hearth.schemas import CERTIFICATE_HISTORY, LATEST_CERTIFICATES
from hearth.sources.bronze import parse_payloads


def numbered_records(docs: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Records with a certificate number, their cleaned fields and when their file landed."""
    landed = lake_files.select(F.col("path").alias("file_path"), F.col("last_modified").alias("vu"))
    fields = parse_payloads(docs, ("file_path", "position")).where("numero_dpe IS NOT NULL")
    return fields.join(landed, "file_path", "left").select(
        "numero_dpe", "file_path", "position", "vu",
        parse_iso_date_prefix("date_etablissement_dpe").alias("date_etablissement_dpe"),
        *[clean_code(c).alias(c) for c in ("code_insee_commune_actualise", "classe_consommation_energie", "tv016_departement_code")])


def keep_latest(records: DataFrame) -> DataFrame:
    """Of each certificate's records the one landed last, then of the greatest path and position.

    The pick is merged before the shuffle, so a number that stands in many files costs no sort.
    """
    order = F.struct("vu", "file_path", "position")
    rest = [c for c in records.columns if c != "numero_dpe"]
    best = records.groupBy("numero_dpe").agg(F.max_by(F.struct(*rest), order).alias("r"))
    return best.select("numero_dpe", "r.*")


def merge_latest(docs: DataFrame, lake_files: DataFrame, path: str) -> DataFrame:
    """Merge newly landed files into the certificate table at ``path`` and return the table."""
    merge_new_files(numbered_records(docs, lake_files), path, "numero_dpe", keep_latest)
    return read_kept(docs.sparkSession, path, LATEST_CERTIFICATES).drop("vu", "part")


def class_versions(sightings: DataFrame) -> DataFrame:
    """Versions of each certificate's class: a new one begins whenever the class changes.

    Takes rows of (numero_dpe, classe, vues), where ``vues`` lists when and in which record the
    class was seen, and returns such rows with the span of each version. Keeping every sighting
    lets a file that lands late split a version exactly where it should.
    """
    seen = sightings.select("numero_dpe", "part", "classe", F.inline("vues"))
    last = seen.groupBy("numero_dpe", "part", "vu").agg(
        F.max_by(F.struct("classe", "file_path", "position"), F.struct("file_path", "position")).alias("r"))
    # A certificate has one row for each time it was fetched, so its window is small.
    in_time = Window.partitionBy("numero_dpe").orderBy("vu")
    opens = F.when((F.row_number().over(in_time) == 1) | ~F.lag("r.classe").over(in_time).eqNullSafe(F.col("r.classe")), 1).otherwise(0)
    numbered = last.withColumn("opens", opens).withColumn("version", F.sum("opens").over(in_time).cast("int"))
    versions = numbered.groupBy("numero_dpe", "part", "version").agg(
        F.first("r.classe").alias("classe"), F.min("vu").alias("valide_du"),
        F.sort_array(F.collect_list(F.struct("vu", "r.file_path", "r.position"))).alias("vues"))
    following = Window.partitionBy("numero_dpe").orderBy("version")
    return versions.withColumn("valide_au", F.lead("valide_du").over(following))


def merge_history(docs: DataFrame, lake_files: DataFrame, path: str) -> DataFrame:
    """Merge newly landed files into the class history at ``path`` and return the history."""
    records = numbered_records(docs, lake_files)
    sightings = records.select(
        "file_path", "numero_dpe", F.lit(None).cast("int").alias("version"), F.col("classe_consommation_energie").alias("classe"),
        F.lit(None).cast("timestamp").alias("valide_du"), F.lit(None).cast("timestamp").alias("valide_au"),
        F.array(F.struct("vu", "file_path", "position")).alias("vues"))
    # The file of a sighting stands in ``vues``; the column only tells which files are new.
    merge_new_files(sightings, path, "numero_dpe", lambda both: class_versions(both).withColumn("file_path", F.lit(None).cast("string")))
    return read_kept(docs.sparkSession, path, CERTIFICATE_HISTORY).select("numero_dpe", "version", "classe", "valide_du", "valide_au")


# DuckDB statements of what the jobs return.
_RECORDS = f"""
WITH records AS (
  SELECT json_extract_string(payload, '$.numero_dpe') AS numero_dpe, file_path, position,
         last_modified AT TIME ZONE 'UTC' AS vu,
         {clean_code_sql("json_extract_string(payload, '$.classe_consommation_energie')")} AS classe, payload
  FROM certificate_docs LEFT JOIN lake_files ON path = file_path
  WHERE json_extract_string(payload, '$.numero_dpe') IS NOT NULL
)"""
LATEST_CERTIFICATES_SQL = _RECORDS + f"""
SELECT numero_dpe, file_path, position,
       CASE WHEN regexp_full_match(payload->>'date_etablissement_dpe', '(\\d{{4}}-\\d{{2}}-\\d{{2}})([T ].*)?')
            THEN CAST(try_strptime(substr(payload->>'date_etablissement_dpe', 1, 10), '%Y-%m-%d') AS DATE) END AS date_etablissement_dpe,
       {clean_code_sql("(payload->>'code_insee_commune_actualise')")} AS code_insee_commune_actualise,
       classe AS classe_consommation_energie,
       {clean_code_sql("(payload->>'tv016_departement_code')")} AS tv016_departement_code
FROM records QUALIFY row_number() OVER (PARTITION BY numero_dpe ORDER BY vu DESC NULLS LAST, file_path DESC, position DESC) = 1"""
CERTIFICATE_HISTORY_SQL = _RECORDS + """
, sightings AS (
  SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY numero_dpe, vu ORDER BY file_path DESC, position DESC) = 1
), changes AS (
  SELECT * FROM sightings WINDOW t AS (PARTITION BY numero_dpe ORDER BY vu NULLS FIRST)
  QUALIFY row_number() OVER t = 1 OR classe IS DISTINCT FROM lag(classe) OVER t
)
SELECT numero_dpe, CAST(row_number() OVER t AS INTEGER) AS version, classe, vu AS valide_du, lead(vu) OVER t AS valide_au
FROM changes WINDOW t AS (PARTITION BY numero_dpe ORDER BY vu NULLS FIRST)"""
