"""Raw landing files: pipe-delimited sale text and certificate JSON arrays.

The readers give the same row shapes as the landing tables, so every cleaning job
runs unchanged on files or on tables.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.config import CERTIFICATE_FIELDS
from hearth.functions.dates import parse_iso_date_start
from hearth.functions.paths import lake_key, path_segment
from hearth.functions.text import clean_code
from hearth.operators.relational import pinned_select
from hearth.schemas import CERTIFICATE_DOCS, CERTIFICATE_PAYLOAD, CERTIFICATE_PAYLOAD_FIELDS, SALE_RECORD_COLUMNS, SALE_RECORDS


def header_to_column(header: str) -> str:
    """Column name of a raw header: lower case, runs of other characters become ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def sales_text_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Each pipe-delimited sale file with its header line and its number of lines below it.

    Blank lines do not count. The first line of each file is found by its hash and then looked
    up: an aggregate that holds text would sort all lines by file, and spill them.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths)).where("value <> ''").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), "value", F.xxhash64("value").alias("hash"))
    blocks = lines.withColumn("place", F.monotonically_increasing_id()).groupBy("file_path", "block").agg(F.min_by("hash", "place").alias("hash"), F.count("*").alias("n"))
    files = blocks.groupBy("file_path").agg(F.min_by("hash", "block").alias("hash"), (F.sum("n") - 1).alias("nb_lignes"))
    found = lines.join(F.broadcast(files), ["file_path", "hash"])
    return found.groupBy("file_path", "nb_lignes").agg(F.min("value").alias("header")).select("file_path", "header", "nb_lignes")


def read_sales_text(spark: SparkSession, paths: Sequence[str] | str, files: Sequence[Row] | None = None) -> DataFrame:
    """Read pipe-delimited sale files with a header line, every field as text.

    Columns are bound by header name, never by position, and named as in the
    ``sale_records`` table; absent columns are null and unknown ones are dropped.
    ``NA`` stays text here, the cleaning decides what is missing. Files with the same
    header are read together; ``files`` takes the collected rows of
    :func:`sales_text_files` if they are at hand.
    """
    layouts: dict[str, list[str]] = {}
    for file in sales_text_files(spark, paths).collect() if files is None else files:
        layouts.setdefault(file["header"], []).append(unquote(file["file_path"]))
    return reduce(DataFrame.unionAll, [_bound_columns(spark, header, same) for header, same in layouts.items()],
                  spark.createDataFrame([], SALE_RECORDS))


def _bound_columns(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    """The columns of ``sale_records`` from files that share one header line."""
    names = header.split("|")
    # A name that comes twice counts where it stands first.
    fields = [name if name not in names[:i] else f"{name} {i}" for i, name in enumerate(names)]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    raw = spark.read.schema(schema).option("sep", "|").option("escape", '"').option("header", True).csv(files)
    bound = {header_to_column(name): raw[i] for i, name in reversed(list(enumerate(fields)))}
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      *[bound.get(c, F.lit(None).cast("string")).alias(c) for c in SALE_RECORD_COLUMNS])


def read_certificate_json(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read landed certificate batch files (one JSON array each) as raw records.

    Gives ``file_path``, the 0-based ``position`` of the record in its array and the
    record's JSON text as ``payload``. A batch holds at most one batch size of
    records, so one file fits in one task.
    """
    if not paths:
        return spark.createDataFrame([], CERTIFICATE_DOCS)
    files = spark.read.option("wholetext", True).text(paths if isinstance(paths, str) else list(paths))
    records = F.from_json(F.col("value"), T.ArrayType(T.StringType()))
    return (files
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.posexplode(records).alias("position", "payload"))
            .select("file_path", F.col("position").cast("int"), "payload"))


def payload_fields(payload: Column | str, fields: Sequence[str] = CERTIFICATE_PAYLOAD_FIELDS) -> Column:
    """Parse a payload with a fixed all-text schema.

    A JSON string comes without its quotes and a number as its text; an absent
    field and JSON null both give null.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.from_json(col, schema)


def parse_payloads(docs: DataFrame, keep: Sequence[str] = (),
                   fields: Sequence[str] = CERTIFICATE_PAYLOAD_FIELDS) -> DataFrame:
    """The columns ``keep`` and the payload's fields as text columns, parsed once per record."""
    parsed = pinned_select(docs, keep, {"_p": payload_fields("payload", fields)})
    return parsed.select(*keep, *[F.col(f"_p.{f}").alias(f) for f in fields])


def certificate_fields(docs: DataFrame) -> DataFrame:
    """One flat row of raw text fields per landed certificate record.

    ``dept_folder`` is the department the batch was fetched for, taken from the
    path segment after ``dpe/``.
    """
    parsed = parse_payloads(docs.withColumn("dept_folder", dpe_folder("file_path")),
                            ("file_path", "position", "dept_folder"))
    return parsed.select("file_path", "position", "dept_folder", *CERTIFICATE_PAYLOAD.fieldNames())


def extract_certificates(docs: DataFrame, departments: Sequence[str], start: str, end: str) -> DataFrame:
    """Select the seven requested fields for some departments and an issue-date range.

    This is the selection a landing fetch asks the certificate service for: the
    department is compared after removing white space and a trailing ``.0``, and the
    issue date must start with a real ``yyyy-mm-dd`` date within ``[start, end]``.
    Fields stay raw text.
    """
    fields = parse_payloads(docs, fields=CERTIFICATE_FIELDS)
    dept = clean_code("tv016_departement_code")
    issued = parse_iso_date_start("date_etablissement_dpe")
    return (fields
            .where(dept.isin(*departments)
                   & issued.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .select(*CERTIFICATE_FIELDS))


def certificate_files(docs: DataFrame, fields: Sequence[str] = CERTIFICATE_FIELDS) -> DataFrame:
    """Each certificate file with its number of records and, sorted, the requested fields that
    none of them carries. A key counts as carried even with a null value."""
    keys = F.json_object_keys("payload")
    absent = F.array(*[F.when(~F.max(F.coalesce(F.array_contains(keys, f), F.lit(False))), f) for f in sorted(fields)])
    return docs.groupBy("file_path").agg(F.count("*").alias("nb_lignes"), F.array_compact(absent).alias("champs_absents"))


def dpe_folder(path: Column | str) -> Column:
    """Department folder of a certificate batch path (``dpe/<dept>/...``)."""
    key = lake_key(path)
    return F.when((path_segment(key, 0) == "dpe") & (F.size(F.split(key, "/")) >= 3), path_segment(key, 1))


def _field_sql(field: str) -> str:
    return f"json_extract_string(payload, '$.{field}') AS {field}"


# DuckDB statements of the raw certificate readers with their default parameters.
CERTIFICATE_FIELDS_SQL = (
    "SELECT file_path, position, CASE WHEN split_part(_k, '/', 1) = 'dpe' AND len(string_split(_k, '/')) >= 3 "
    "THEN split_part(_k, '/', 2) END AS dept_folder, "
    + ", ".join(_field_sql(f) for f in CERTIFICATE_PAYLOAD_FIELDS)
    + " FROM (SELECT *, regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/]*/(.*)$', 1) AS _k "
      "FROM certificate_docs)")
EXTRACT_CERTIFICATES_SQL = (
    "SELECT " + ", ".join(CERTIFICATE_FIELDS) + " FROM (SELECT "
    + ", ".join(_field_sql(f) for f in CERTIFICATE_FIELDS) + " FROM certificate_docs) "
    "WHERE nullif(regexp_replace(regexp_replace(tv016_departement_code, '^\\s+|\\s+$', '', 'g'), "
    "'^(\\d*)\\.0$', '\\1'), '') IN ('34', '59', '92') "
    "AND regexp_full_match(date_etablissement_dpe, '(\\d{4}-\\d{2}-\\d{2})([T ].*)?') "
    "AND CAST(try_strptime(substr(date_etablissement_dpe, 1, 10), '%Y-%m-%d') AS DATE) "
    "BETWEEN DATE '2020-01-01' AND DATE '2021-06-30'")
