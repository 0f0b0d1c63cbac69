"""Data-quality reports of every layer: landing listing, raw records, silver and gold.

Each report is one or two aggregations over the layer it profiles. Per-column and
per-field counts are conditional counts of a single aggregation, turned into rows
afterwards, so a table is read once whatever the number of columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.config import CERTIFICATE_FIELDS, DEFAULT_DEPARTMENTS, DEFAULT_YEARS
from hearth.functions.numeric import round_half_even
from hearth.functions.paths import lake_bucket, lake_key
from hearth.functions.text import strip_space
from hearth.operators.aggregate import unpivot_columns
from hearth.operators.joins import scalar
from hearth.operators.relational import require_columns
from hearth.plans.lake_sql import KEY_SQL, SILVER_CERTIFICATES_CTE, SILVER_SALES_CTE, r, with_gold
from hearth.schemas import SALE_RECORD_COLUMNS
from hearth.sources.bronze import parse_payloads

GOLD_REQUIRED_COLUMNS: tuple[str, ...] = ("departement", "annee", "trimestre", "nb_ventes", "prix_m2_median",
                                          "prix_m2_mean", "dpe_total")
GOLD_MEASURES: tuple[str, ...] = ("nb_ventes", "prix_m2_median", "prix_m2_mean", "dpe_total")
GOLD_COUNTED: tuple[str, ...] = ("nb_ventes", "dpe_total")
SILVER_RANGE_COLUMNS: tuple[str, ...] = ("valeur_fonciere", "surface_reelle_bati", "prix_m2")
POOR_CLASSES: tuple[str, ...] = ("F", "G")
MISSING_TEXT: tuple[str, ...] = ("", "NA")


# Any table -------------------------------------------------------------------------------

#: Most values listed of a column, and most values that a task keeps track of to find them.
LISTED_VALUES, TRACKED_VALUES = 20, 4096
#: Longest part of a value that is shown.
SHOWN_CHARACTERS = 200
VALUE_COUNTS = "array<struct<valeur:string,nb:bigint>>"


def describe_table(df: DataFrame, name: str, listed: Sequence[str] = (), samples: int = 3) -> DataFrame:
    """One row per column of a table: type, whether folders partition it, nulls, values and samples.

    ``listed`` names the columns whose most frequent values are counted: exactly, up to about
    3000 different ones, else nearly. ``exemples`` shows the same few rows in every column. All
    of it comes from one aggregation whose memory does not depend on the table's size, and a
    look at the first rows.
    """
    first = df.select("_metadata.file_path").first()
    folders = re.findall(r"/([^/=]+)=[^/]*(?=/)", first[0]) if first else []
    fields = df.schema.fields
    shown = {f.name: F.left(F.col(f"`{f.name}`").cast("string"), F.lit(SHOWN_CHARACTERS)) for f in fields}
    one = df.select(*[c.alias(f"_{i}") for i, c in enumerate(shown.values())]).agg(
        F.count("*").alias("n"),
        *[F.count(f"_{i}").alias(f"filled_{i}") for i in range(len(fields))],
        *[F.approx_count_distinct(f"_{i}").alias(f"distinct_{i}") for i in range(len(fields))],
        *[F.expr(f"approx_top_k(_{i}, {LISTED_VALUES}, {TRACKED_VALUES})").alias(f"top_{i}") for i, f in enumerate(fields) if f.name in listed])
    head = df.limit(samples).agg(F.collect_list(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(shown.values())])).alias("rows"))
    columns = F.array(*[F.struct(
        F.lit(name).alias("tableau"), F.lit(i + 1).alias("rang"), F.lit(f.name).alias("colonne"), F.lit(f.dataType.simpleString()).alias("type"),
        F.lit(f.name in folders).alias("partition"), F.col("n").alias("nb_lignes"), (F.col("n") - F.col(f"filled_{i}")).alias("nb_nuls"),
        F.col(f"distinct_{i}").alias("nb_valeurs_env"),
        (F.col(f"top_{i}").cast(VALUE_COUNTS) if f.name in listed else F.lit(None).cast(VALUE_COUNTS)).alias("valeurs"),
        F.col("head")[f"_{i}"].alias("exemples")) for i, f in enumerate(fields)])
    return one.withColumn("head", scalar(head, "rows")).select(F.inline(columns))


# Gold ------------------------------------------------------------------------------------

def gold_schema_check(gold: DataFrame) -> DataFrame:
    """Required gold columns present or missing, and which gold columns are class columns.

    Only the schema is read; it is a list of column names.
    """
    names = list(GOLD_REQUIRED_COLUMNS) + [c for c in gold.columns
                                           if c.startswith("classe_") and c not in GOLD_REQUIRED_COLUMNS]
    rows = [(n, n in GOLD_REQUIRED_COLUMNS, n in gold.columns, n.startswith("classe_")) for n in names]
    return gold.sparkSession.createDataFrame(
        rows, "colonne string, requise boolean, presente boolean, colonne_classe boolean")


def gold_coverage(gold: DataFrame) -> DataFrame:
    """Per department: gold rows and quarters against every quarter seen in gold."""
    require_columns(gold, ("departement", "annee", "trimestre"), "gold")
    expected = scalar(gold.agg(F.count_distinct("trimestre").alias("n")), "n")
    years = scalar(gold.agg(F.count_distinct("annee").alias("n")), "n")
    per_dept = gold.groupBy("departement").agg(F.count("*").alias("nb_lignes"),
                                               F.count_distinct("trimestre").alias("nb_trimestres"))
    return per_dept.select(
        "departement", "nb_lignes", "nb_trimestres",
        expected.cast("long").alias("nb_trimestres_attendus"),
        (expected - F.col("nb_trimestres")).cast("long").alias("nb_trimestres_manquants"),
        years.cast("long").alias("nb_annees_total"))


def missing_quarters(gold: DataFrame) -> DataFrame:
    """Quarters present somewhere in gold but absent for a department that has gold rows.

    Each department's quarter set is subtracted from the set of all quarters (a
    scalar array as long as the number of distinct quarters), so no department is
    paired with every quarter by a cross join.
    """
    require_columns(gold, ("departement", "trimestre"), "gold")
    every = scalar(gold.agg(F.collect_set("trimestre").alias("q")), "q")
    per_dept = gold.groupBy("departement").agg(F.collect_set("trimestre").alias("_have"))
    return per_dept.select("departement", F.explode(F.array_except(every, F.col("_have"))).alias("trimestre"))


def gold_metric_summary(gold: DataFrame, measures: Sequence[str] = GOLD_MEASURES,
                        counted: Sequence[str] = GOLD_COUNTED) -> DataFrame:
    """Minimum, maximum, rounded mean and (for counts) total of the main gold measures."""
    require_columns(gold, measures, "gold")
    aggs = []
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.min(v).alias(f"{m}__min"), F.max(v).alias(f"{m}__max"),
                 round_half_even(F.avg(v), 0).alias(f"{m}__avg"),
                 (F.sum(v) if m in counted else F.lit(None).cast("double")).alias(f"{m}__sum")]
    stats = gold.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("mesure"), F.col(f"{m}__min").alias("minimum"),
                              F.col(f"{m}__max").alias("maximum"), F.col(f"{m}__avg").alias("moyenne"),
                              F.col(f"{m}__sum").alias("total")) for m in measures])
    return stats.select(F.inline(rows))


# Landing listing -------------------------------------------------------------------------

def _keyed(lake_files: DataFrame) -> DataFrame:
    require_columns(lake_files, ("path", "size_bytes"), "lake listing")
    key = lake_key("path")
    parts = F.split(key, "/", -1)
    return lake_files.select(
        "*", key.alias("_key"),
        F.get(parts, 0).alias("_folder"),
        F.when(F.size(parts) >= 3, F.get(parts, 1)).alias("_subfolder"),
        F.element_at(parts, -1).alias("_name"))


def expected_prefixes(years: Sequence[int] = DEFAULT_YEARS,
                      departments: Sequence[str] = DEFAULT_DEPARTMENTS) -> list[str]:
    """The landing folders a complete lake has."""
    return ["dvf/", *[f"dvf/{y}/" for y in years], "dpe/", *[f"dpe/{d}/" for d in departments]]


def layout_check(lake_files: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                 departments: Sequence[str] = DEFAULT_DEPARTMENTS) -> DataFrame:
    """Each expected landing folder with its object count and whether it is present.

    Every object lists the expected prefixes its key starts with (a handful, set
    by the parameters), so the count is one aggregation; the expected list is then
    left-joined so an absent folder reports 0.
    """
    prefixes = expected_prefixes(years, departments)
    keyed = _keyed(lake_files)
    matched = keyed.select(F.explode(F.filter(F.array(*[F.lit(p) for p in prefixes]),
                                              lambda p: F.col("_key").startswith(p))).alias("prefixe"))
    counts = matched.groupBy("prefixe").agg(F.count("*").alias("nb_fichiers"))
    wanted = lake_files.sparkSession.createDataFrame([(p,) for p in prefixes], "prefixe string")
    joined = wanted.join(F.broadcast(counts), "prefixe", "left")
    n = F.coalesce(F.col("nb_fichiers"), F.lit(0)).cast("long")
    return joined.select("prefixe", n.alias("nb_fichiers"), (n > 0).alias("present"))


def file_manifest(lake_files: DataFrame) -> DataFrame:
    """Every object of the lake with its bucket, folder, subfolder, name, size and time."""
    keyed = _keyed(lake_files)
    return keyed.select("path", lake_bucket("path").alias("bucket"), F.col("_folder").alias("folder"),
                        F.col("_subfolder").alias("subfolder"), F.col("_name").alias("file_name"),
                        F.col("size_bytes").cast("long").alias("size_bytes"), "last_modified")


def lake_inventory(lake_files: DataFrame) -> DataFrame:
    """Files and bytes per subfolder, per folder and in total, as one rollup."""
    keyed = _keyed(lake_files)
    rolled = keyed.rollup("_folder", "_subfolder").agg(
        F.count("*").alias("nb_fichiers"), F.sum("size_bytes").cast("long").alias("taille_octets"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "sous_dossier").when(F.col("_gid") == 1, "dossier")
             .otherwise("total"))
    return rolled.select(level.alias("niveau"), F.col("_folder").alias("folder"),
                         F.col("_subfolder").alias("subfolder"), "nb_fichiers", "taille_octets",
                         round_half_even(F.col("taille_octets") / 1048576, 2).alias("taille_mo"))


def bronze_file_counts(lake_files: DataFrame) -> DataFrame:
    """Objects of the landing bucket: sale files, certificate files and all."""
    keyed = _keyed(lake_files)
    counts = keyed.agg(F.count_if(F.col("_key").startswith("dvf/")).alias("dvf"),
                       F.count_if(F.col("_key").startswith("dpe/")).alias("dpe"),
                       F.count("*").alias("total"))
    return unpivot_columns(counts, [], {"dvf": "dvf", "dpe": "dpe", "total": "total"}, "jeu", "nb_fichiers")


# Raw records -----------------------------------------------------------------------------

def bronze_missing_profile(docs: DataFrame, fields: Sequence[str] = CERTIFICATE_FIELDS) -> DataFrame:
    """Per certificate file and requested field: records where the field is missing.

    Missing means absent, JSON null, or the exact text ``''`` or ``NA``; a number
    is read as its JSON text and so is never missing.
    """
    parsed = parse_payloads(docs, ("file_path",), fields)
    missing = {f: F.count_if(F.col(f).isNull() | F.col(f).isin(*MISSING_TEXT)).alias(f) for f in fields}
    per_file = parsed.groupBy("file_path").agg(F.count("*").alias("nb_lignes"), *missing.values())
    long = unpivot_columns(per_file, ["file_path", "nb_lignes"], {f: f for f in fields}, "champ", "nb_manquants")
    return long.select("file_path", "champ", "nb_lignes", "nb_manquants",
                       round_half_even(F.col("nb_manquants") / F.col("nb_lignes") * 100, 1).alias("pct_manquants"))


def bronze_line_profile(records: DataFrame, fields: Sequence[str] = SALE_RECORD_COLUMNS) -> DataFrame:
    """Lines of each sale file by their number of blank fields (null or only white space)."""
    require_columns(records, ("file_path", *fields), "sale records")
    blank = sum((F.when(F.col(f).isNull() | (strip_space(f) == ""), 1).otherwise(0) for f in fields[1:]),
                F.when(F.col(fields[0]).isNull() | (strip_space(fields[0]) == ""), 1).otherwise(0))
    counted = records.groupBy("file_path", blank.cast("int").alias("nb_champs_vides")).agg(
        F.count("*").alias("nb_lignes"))
    return counted.select("file_path", "nb_champs_vides", F.lit(len(fields)).alias("nb_champs"), "nb_lignes")


# Silver ----------------------------------------------------------------------------------

def null_profile(df: DataFrame, table_name: str, digits: int) -> DataFrame:
    """Null count and percentage of every column of one table; no rows for an empty table."""
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    long = unpivot_columns(counts, ["_rows"], {c: f"_n{i}" for i, c in enumerate(df.columns)},
                           "colonne", "nb_nuls")
    return long.where(F.col("_rows") > 0).select(
        F.lit(table_name).alias("table_name"), "colonne", F.col("_rows").alias("nb_lignes"),
        F.lit(len(df.columns)).alias("nb_colonnes"), "nb_nuls",
        round_half_even(F.col("nb_nuls") / F.col("_rows") * 100, digits).alias("pct_nuls"))


def silver_null_profile(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Null profile of silver sales (1-digit percentages) and certificates (2 digits)."""
    return null_profile(sales, "ventes", 1).unionByName(null_profile(certificates, "certificats", 2))


def silver_numeric_ranges(sales: DataFrame, columns: Sequence[str] = SILVER_RANGE_COLUMNS) -> DataFrame:
    """Smallest and largest value of the numeric sale columns; no rows when silver is empty."""
    require_columns(sales, columns, "silver sales")
    stats = sales.agg(F.count("*").alias("_rows"),
                      *[a for c in columns for a in (F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"))])
    rows = F.array(*[F.struct(F.lit(c).alias("mesure"), F.col(f"{c}__min").cast("double").alias("minimum"),
                              F.col(f"{c}__max").cast("double").alias("maximum")) for c in columns])
    return stats.where(F.col("_rows") > 0).select(F.inline(rows))


def _class_counts(certificates: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return certificates.groupBy(*keys, F.col("classe_consommation_energie").alias("classe")).agg(
        F.count("*").alias("nb_certificats"))


def class_distribution(certificates: DataFrame) -> DataFrame:
    """Count and share of every cleaned class value, invalid ones included.

    The share's denominator counts every row, null classes included.
    """
    require_columns(certificates, ("classe_consommation_energie",), "silver certificates")
    total = scalar(certificates.agg(F.count("*").alias("n")), "n")
    counts = _class_counts(certificates, []).where(F.col("classe").isNotNull())
    return counts.select("classe", "nb_certificats",
                         round_half_even(F.col("nb_certificats") / total * 100, 2).alias("pct"))


def class_distribution_by_department(certificates: DataFrame) -> DataFrame:
    """Count and share of every cleaned class value per department."""
    require_columns(certificates, ("tv016_departement_code", "classe_consommation_energie"), "silver certificates")
    counts = _class_counts(certificates, [F.col("tv016_departement_code").alias("departement")])
    # The window runs over the per-class counts, a few rows per department.
    total = F.sum("nb_certificats").over(Window.partitionBy("departement"))
    shared = counts.withColumn("pct", round_half_even(F.col("nb_certificats") / total * 100, 2))
    return shared.where(F.col("classe").isNotNull()).select("departement", "classe", "nb_certificats", "pct")


def poor_rating_share(certificates: DataFrame, poor: Sequence[str] = POOR_CLASSES) -> DataFrame:
    """Count and share of F and G certificates per department, plus an overall row."""
    require_columns(certificates, ("tv016_departement_code", "classe_consommation_energie"), "silver certificates")
    rolled = certificates.rollup(F.col("tv016_departement_code").alias("departement")).agg(
        F.count("*").alias("nb_total"),
        F.count_if(F.col("classe_consommation_energie").isin(*poor)).alias("nb_passoires"))
    return rolled.select("departement", "nb_total", "nb_passoires",
                         round_half_even(F.col("nb_passoires") / F.col("nb_total") * 100, 2).alias("pct_passoires"))


# DuckDB statements of the reports with their default parameters. -----------------------

_SILVER = "WITH " + SILVER_SALES_CTE + "," + SILVER_CERTIFICATES_CTE + "\n"
_LISTED = f"""WITH listed AS (
  SELECT *, {KEY_SQL.replace('file_path', 'path')} AS _key FROM lake_files
), parts AS (
  SELECT *, string_split(_key, '/') AS _p FROM listed
)
"""
_CLASS_COLS = "ABCDEFG"

GOLD_SCHEMA_CHECK_SQL = with_gold(
    "SELECT column_name AS colonne, column_name IN ('" + "', '".join(GOLD_REQUIRED_COLUMNS) + "') AS requise, "
    "true AS presente, starts_with(column_name, 'classe_') AS colonne_classe "
    "FROM (DESCRIBE SELECT * FROM gold) WHERE column_name IN ('" + "', '".join(GOLD_REQUIRED_COLUMNS) + "') "
    "OR starts_with(column_name, 'classe_')")
GOLD_COVERAGE_SQL = with_gold("""
SELECT departement, count(*) AS nb_lignes, count(DISTINCT trimestre) AS nb_trimestres,
       (SELECT count(DISTINCT trimestre) FROM gold) AS nb_trimestres_attendus,
       (SELECT count(DISTINCT trimestre) FROM gold) - count(DISTINCT trimestre) AS nb_trimestres_manquants,
       (SELECT count(DISTINCT annee) FROM gold) AS nb_annees_total
FROM gold GROUP BY departement""")
MISSING_QUARTERS_SQL = with_gold("""
SELECT d.departement, q.trimestre FROM (SELECT DISTINCT departement FROM gold) d,
       (SELECT DISTINCT trimestre FROM gold) q
EXCEPT SELECT departement, trimestre FROM gold""")
GOLD_METRIC_SUMMARY_SQL = with_gold("\nUNION ALL\n".join(
    f"SELECT '{m}' AS mesure, min({m})::DOUBLE AS minimum, max({m})::DOUBLE AS maximum, "
    f"{r(f'avg({m})', 0)} AS moyenne, " + (f"sum({m})::DOUBLE" if m in GOLD_COUNTED else "NULL::DOUBLE")
    + " AS total FROM gold" for m in GOLD_MEASURES))
LAYOUT_CHECK_SQL = (_LISTED + ", wanted AS (SELECT unnest(['" + "', '".join(expected_prefixes()) + "']) AS prefixe)\n"
                    "SELECT w.prefixe, count(l._key) AS nb_fichiers, count(l._key) > 0 AS present "
                    "FROM wanted w LEFT JOIN listed l ON starts_with(l._key, w.prefixe) GROUP BY w.prefixe")
FILE_MANIFEST_SQL = _LISTED + """
SELECT path, regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/]*)', 1) AS bucket, _p[1] AS folder,
       CASE WHEN len(_p) >= 3 THEN _p[2] END AS subfolder, _p[len(_p)] AS file_name, size_bytes,
       timezone('UTC', last_modified) AS last_modified
FROM parts"""
LAKE_INVENTORY_SQL = _LISTED + f"""
SELECT CASE grouping(_p[1], CASE WHEN len(_p) >= 3 THEN _p[2] END) WHEN 0 THEN 'sous_dossier'
            WHEN 1 THEN 'dossier' ELSE 'total' END AS niveau,
       _p[1] AS folder, CASE WHEN len(_p) >= 3 THEN _p[2] END AS subfolder,
       count(*) AS nb_fichiers, sum(size_bytes)::BIGINT AS taille_octets,
       {r('sum(size_bytes) / 1048576', 2)} AS taille_mo
FROM parts GROUP BY ROLLUP (_p[1], CASE WHEN len(_p) >= 3 THEN _p[2] END)"""
BRONZE_FILE_COUNTS_SQL = _LISTED + """
SELECT 'dvf' AS jeu, count(*) FILTER (WHERE starts_with(_key, 'dvf/')) AS nb_fichiers FROM listed
UNION ALL SELECT 'dpe', count(*) FILTER (WHERE starts_with(_key, 'dpe/')) FROM listed
UNION ALL SELECT 'total', count(*) FROM listed"""
BRONZE_MISSING_PROFILE_SQL = "WITH fields AS (SELECT file_path, " + ", ".join(
    f"json_extract_string(payload, '$.{f}') AS {f}" for f in CERTIFICATE_FIELDS) + " FROM certificate_docs)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT file_path, '{f}' AS champ, count(*) AS nb_lignes, "
        f"count(*) FILTER (WHERE {f} IS NULL OR {f} IN ('', 'NA')) AS nb_manquants, "
        f"{r(f'count(*) FILTER (WHERE {f} IS NULL OR {f} IN (\'\', \'NA\')) / count(*) * 100', 1)} AS pct_manquants "
        f"FROM fields GROUP BY file_path" for f in CERTIFICATE_FIELDS)
BRONZE_LINE_PROFILE_SQL = (
    "SELECT file_path, (" + " + ".join(
        f"CASE WHEN {c} IS NULL OR regexp_full_match({c}, '\\s*') THEN 1 ELSE 0 END" for c in SALE_RECORD_COLUMNS)
    + f")::INTEGER AS nb_champs_vides, {len(SALE_RECORD_COLUMNS)} AS nb_champs, count(*) AS nb_lignes "
    "FROM sale_records GROUP BY 1, 2")


def _null_profile_sql(table: str, label: str, columns: Sequence[str], digits: int) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{label}' AS table_name, '{c}' AS colonne, count(*) AS nb_lignes, {len(columns)} AS nb_colonnes, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nb_nuls, "
        f"{r(f'count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100', digits)} AS pct_nuls "
        f"FROM {table} HAVING count(*) > 0" for c in columns)


_SALES_COLS = ("code_departement", "annee", "trimestre", "date_mutation", "valeur_fonciere", "surface_reelle_bati",
               "prix_m2", "code_commune", "type_local")
_CERT_COLS = ("tv016_departement_code", "annee", "trimestre", "date_etablissement_dpe",
              "code_insee_commune_actualise", "classe_consommation_energie", "classe_estimation_ges",
              "tr002_type_batiment_description")
SILVER_NULL_PROFILE_SQL = _SILVER + _null_profile_sql("silver_sales", "ventes", _SALES_COLS, 1) + \
    "\nUNION ALL\n" + _null_profile_sql("silver_certificates", "certificats", _CERT_COLS, 2)
SILVER_NUMERIC_RANGES_SQL = _SILVER + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS mesure, min({c})::DOUBLE AS minimum, max({c})::DOUBLE AS maximum FROM silver_sales "
    f"HAVING count(*) > 0" for c in SILVER_RANGE_COLUMNS)
CLASS_DISTRIBUTION_SQL = _SILVER + f"""
SELECT classe_consommation_energie AS classe, count(*) AS nb_certificats,
       {r('count(*) / (SELECT count(*) FROM silver_certificates) * 100', 2)} AS pct
FROM silver_certificates WHERE classe_consommation_energie IS NOT NULL GROUP BY 1"""
CLASS_DISTRIBUTION_BY_DEPARTMENT_SQL = _SILVER + f"""
, counted AS (
  SELECT tv016_departement_code AS departement, classe_consommation_energie AS classe, count(*) AS n
  FROM silver_certificates GROUP BY 1, 2
)
SELECT departement, classe, n AS nb_certificats,
       {r('n / sum(n) OVER (PARTITION BY departement) * 100', 2)} AS pct
FROM counted QUALIFY classe IS NOT NULL"""
POOR_RATING_SHARE_SQL = _SILVER + f"""
SELECT tv016_departement_code AS departement, count(*) AS nb_total,
       count(*) FILTER (WHERE classe_consommation_energie IN ('F', 'G')) AS nb_passoires,
       {r("count(*) FILTER (WHERE classe_consommation_energie IN ('F', 'G')) / count(*) * 100", 2)} AS pct_passoires
FROM silver_certificates GROUP BY ROLLUP (tv016_departement_code)"""
