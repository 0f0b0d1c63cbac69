"""Sale files of a year read together: a later export repeats lines of an earlier one.

Two lines are equal when all their columns but the file's path are equal as written; null
equals only null. Equal lines within one file are separate lots of a sale and stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.config import DEFAULT_DEPARTMENTS, DEFAULT_YEARS
from hearth.functions.numeric import round_half_even
from hearth.operators.aggregate import exact_medians
from hearth.operators.relational import repeat_rows
from hearth.plans import gold, silver
from hearth.plans.lake_sql import GOLD_CTE, SILVER_SALES_CTE, r
from hearth.schemas import GOLD, SALE_RECORD_COLUMNS

#: End of the path of a file that repeats an earlier export.
REEXPORT_SUFFIX = "_maj.txt"
#: Tasks, about, that count the copies of one line before they are added up.
SPREAD = 16


def _count_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with their number ``_n``.

    Rows are first dealt to parts of limited size: a task that counted the rows of a whole piece
    of the table would hold nearly all of them in memory, as few are equal. The copies of a row
    go to several parts, so one that fills a third of a file costs no more than any other.
    """
    dealt = df.withColumn("_part", F.monotonically_increasing_id() % SPREAD).hint("rebalance", *df.columns, "_part")
    return dealt.groupBy(*df.columns).agg(F.count("*").alias("_n"))


def merge_sale_exports(records: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                       departments: Sequence[str] = DEFAULT_DEPARTMENTS) -> DataFrame:
    """Silver sales of all exports, each line as often as in the file that holds it most often.

    So a re-export adds its new lines, repeated ones do not count twice, and a copy of a file
    changes nothing. The line rules are those of :func:`hearth.plans.silver.clean_sales`.
    """
    line = [c for c in records.columns if c != "file_path"]
    counted = _count_rows(silver.in_year_folders(records.where(F.col("code_departement").isin(*departments)), years))
    merged = counted.groupBy(silver.sale_year_folder("file_path").alias("_year"), *line).agg(F.max("_n").alias("_n"))
    return repeat_rows(silver.clean_sale_lines(merged, departments, keep=["_n"]), "_n")


def _line_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a line's fields, each after its length; a null differs from every text."""
    fields = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def sales_reject_counts_all_files(records: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                                  departments: Sequence[str] = DEFAULT_DEPARTMENTS) -> DataFrame:
    """Lines per file and reason, ``kept`` included, and those that an earlier file already holds."""
    chosen = silver.in_year_folders(records, years)
    line = _line_digest([c for c in records.columns if c != "file_path"])
    marked = chosen.withColumns({"_year": silver.sale_year_folder("file_path"), "_line": line})
    counted = _count_rows(silver.with_reject_reason(marked, departments, keep=["file_path", "_year", "_line"]))
    first = F.min("file_path").over(Window.partitionBy("_year", "_line"))
    return counted.withColumn("_first", first).groupBy("file_path", F.coalesce("reason", F.lit("kept")).alias("reason")).agg(
        F.sum("_n").alias("nb_lignes"),
        F.sum(F.when(F.col("_first") < F.col("file_path"), F.col("_n")).otherwise(0)).alias("nb_repetees"))


def gold_all_files(records: DataFrame, certificates: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                   departments: Sequence[str] = DEFAULT_DEPARTMENTS) -> DataFrame:
    """Gold over every sale file, and beside it each cell's sales without the re-exports."""
    sales = silver.clean_sale_lines(silver.in_year_folders(records, years), departments, keep=["file_path"])
    first = ~F.col("file_path").endswith(REEXPORT_SUFFIX)
    once = F.when(first, F.col("prix_m2"))
    keys = ["departement", "trimestre"]
    cells = exact_medians(
        sales.withColumnRenamed("code_departement", "departement"), keys,
        {"prix_m2_median": "prix_m2", "prix_m2_median_sans_maj": once},
        [F.count("*").alias("nb_ventes"), F.avg("prix_m2").alias("prix_m2_mean"),
         F.count_if(first).alias("nb_ventes_sans_maj"), F.avg(once).alias("prix_m2_mean_sans_maj")])
    rounded = cells.withColumns({c: round_half_even(c, 0) for c in cells.columns if c.startswith("prix_m2")})
    table = gold.with_ratings(rounded, certificates)
    return table.select(*GOLD.fieldNames(), "nb_ventes_sans_maj", "prix_m2_median_sans_maj", "prix_m2_mean_sans_maj")


# DuckDB statements of what the jobs return with their default parameters.
_FIRST_FILES = "SELECT y.* FROM sale_years y JOIN sale_firsts f ON y.file_path = f._fp"
_ALL_FILES = "SELECT * FROM sale_years WHERE _yf IN ('2020', '2021')"
MERGE_SALE_EXPORTS_SQL = "WITH " + SILVER_SALES_CTE.replace(_FIRST_FILES, """
  SELECT * EXCLUDE (i), '' AS file_path FROM (
    SELECT *, unnest(range(n)) AS i FROM (
      SELECT * EXCLUDE (n, file_path), max(n) AS n FROM (
        SELECT * EXCLUDE (_k), count(*) AS n FROM sale_years WHERE _yf IN ('2020', '2021') GROUP BY ALL)
      GROUP BY ALL))""") + "\nSELECT * FROM silver_sales"
SALES_REJECT_COUNTS_ALL_FILES_SQL = "WITH " + SILVER_SALES_CTE.replace(_FIRST_FILES, f"""
  SELECT *, file_path > min(file_path) OVER (PARTITION BY _yf, {", ".join(SALE_RECORD_COLUMNS)}) AS again
  FROM sale_years WHERE _yf IN ('2020', '2021')""").replace("SELECT file_path, code", "SELECT file_path, again, code") + """
SELECT file_path, coalesce(reason, 'kept') AS reason, count(*) AS nb_lignes, count(*) FILTER (again) AS nb_repetees
FROM sale_reasoned GROUP BY 1, 2"""
GOLD_ALL_FILES_SQL = "WITH " + GOLD_CTE.replace(_FIRST_FILES, _ALL_FILES).replace(
    "code_commune, type_local\n  FROM sale_reasoned", "code_commune, type_local, file_path\n  FROM sale_reasoned") + f""", once AS (
  SELECT code_departement AS departement, trimestre, count(*) AS n, {r('median(prix_m2)', 0)} AS m, {r('avg(prix_m2)', 0)} AS a
  FROM silver_sales WHERE file_path NOT LIKE '%\\_maj.txt' ESCAPE '\\' GROUP BY 1, 2)
SELECT gold.*, coalesce(n, 0) AS nb_ventes_sans_maj, m AS prix_m2_median_sans_maj, a AS prix_m2_mean_sans_maj
FROM gold LEFT JOIN once USING (departement, trimestre)"""
