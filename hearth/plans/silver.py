"""Silver stage: raw sale lines and certificate records cleaned into typed rows.

Both cleanings are one scan, one projection and one filter; no shuffle is needed
until the partitioned write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.config import DEFAULT_DEPARTMENTS, DEFAULT_YEARS
from hearth.functions.dates import parse_day_first_date, parse_iso_date_prefix, quarter_label
from hearth.functions.numeric import parse_decimal_comma, price_per_m2
from hearth.functions.paths import in_folders, lake_key, path_segment
from hearth.functions.text import clean_code, is_missing_token
from hearth.operators.relational import pinned_select, require_columns
from hearth.plans.lake_sql import SILVER_CERTIFICATES_CTE, SILVER_SALES_CTE
from hearth.schemas import SILVER_CERTIFICATES, SILVER_SALES
from hearth.sources.bronze import parse_payloads

# Reasons a raw sale line is dropped, in the order they are tried.
SALE_REJECT_REASONS: tuple[str, ...] = (
    "missing", "not_a_number", "surface_not_positive", "bad_date", "out_of_scope",
)

_SALE_INPUT_COLUMNS = ("file_path", "date_mutation", "valeur_fonciere", "code_departement",
                       "code_commune", "type_local", "surface_reelle_bati")


def sale_year_folder(path: Column | str) -> Column:
    """The year folder of a landed sale file (``dvf/<year>/<name>``), or null."""
    key = lake_key(path)
    return F.when((path_segment(key, 0) == "dvf") & (F.size(F.split(key, "/")) >= 3), path_segment(key, 1))


def chosen_sale_files(records: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                      all_files: bool = False) -> list[str]:
    """Paths of the sale files to read: the first file in path order of each year
    folder, or with ``all_files`` every file of the chosen years.

    Only the path column is scanned and it is aggregated to the distinct files
    before any path is parsed; the result is a list of files, bounded by the number
    of landed files, so it is brought to the Spark driver.
    """
    year_names = [str(y) for y in years]
    distinct = records.select("file_path").distinct()
    files = (pinned_select(distinct, ["file_path"], {"_year": sale_year_folder("file_path")})
             .where(F.col("_year").isin(*year_names)))
    if not all_files:
        files = files.groupBy("_year").agg(F.min("file_path").alias("file_path"))
    return sorted(r["file_path"] for r in files.select("file_path").collect())


def select_sale_files(records: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                      all_files: bool = False) -> DataFrame:
    """Lines of the sale files of the chosen years (see :func:`chosen_sale_files`).

    The files are kept by an ``IN`` filter on the path, which the Parquet reader
    uses to skip the row groups of every other file.
    """
    return records.where(F.col("file_path").isin(*chosen_sale_files(records, years, all_files)))


def sale_parts(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fields that the line rules read, with each number and date parsed once."""
    raw = records.select(
        *keep, "code_departement", "code_commune", "type_local", "date_mutation",
        F.col("valeur_fonciere").alias("_value_raw"), F.col("surface_reelle_bati").alias("_surface_raw"))
    return pinned_select(raw, [c for c in raw.columns if c != "date_mutation"], {
        "_value": parse_decimal_comma("_value_raw"),
        "_surface": parse_decimal_comma("_surface_raw"),
        "_date": parse_day_first_date("date_mutation")})


def sale_reason(departments: Sequence[str]) -> Column:
    missing = is_missing_token("_value_raw") | is_missing_token("_surface_raw")
    return (F.when(missing, "missing")
            .when(F.col("_value").isNull() | F.col("_surface").isNull(), "not_a_number")
            .when(F.col("_surface") <= 0, "surface_not_positive")
            .when(F.col("_date").isNull(), "bad_date")
            .when(~F.coalesce(F.col("code_departement").isin(*departments), F.lit(False)), "out_of_scope"))


def clean_sales(records: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                departments: Sequence[str] = DEFAULT_DEPARTMENTS, all_files: bool = False) -> DataFrame:
    """Silver sales: typed sale lines with their price per square metre.

    A line is kept when its value and built surface are present and numeric, the
    surface is above 0, the sale date is a real day/month/year date and the
    department, as written, is in scope. Identical lines are all kept (several lots
    of one sale), there is no date-range filter and zero values stay.
    """
    require_columns(records, _SALE_INPUT_COLUMNS, "sale lines")
    return clean_sale_lines(select_sale_files(records, years, all_files), departments)


def in_year_folders(records: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Lines of files under the chosen ``dvf/<year>/`` folders, decided line by line.

    This form needs no look at other files, so it also serves a stream of files.
    """
    return records.where(in_folders("file_path", "dvf", [str(y) for y in years]))


def clean_sale_lines(records: DataFrame, departments: Sequence[str] = DEFAULT_DEPARTMENTS,
                     keep: Sequence[str] = ()) -> DataFrame:
    """The line rules of :func:`clean_sales` applied to already chosen lines.

    The columns ``keep`` of the lines follow those of silver sales.
    """
    parts = sale_parts(records.where(F.col("code_departement").isin(*departments)), keep)
    kept = parts.where(sale_reason(departments).isNull())
    return kept.select(
        F.col("code_departement"),
        F.year("_date").cast("int").alias("annee"),
        quarter_label("_date").alias("trimestre"),
        F.col("_date").alias("date_mutation"),
        F.col("_value").alias("valeur_fonciere"),
        F.col("_surface").alias("surface_reelle_bati"),
        price_per_m2("_value", "_surface").alias("prix_m2"),
        F.col("code_commune"),
        F.col("type_local"),
        *keep,
    )


def with_reject_reason(records: DataFrame, departments: Sequence[str] = DEFAULT_DEPARTMENTS,
                       keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """The columns ``keep`` of each line and the first rule it fails, null if it is kept."""
    return sale_parts(records, keep).select(*keep, sale_reason(departments).alias("reason"))


def sales_reject_counts(records: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                        departments: Sequence[str] = DEFAULT_DEPARTMENTS, all_files: bool = False) -> DataFrame:
    """Dropped sale lines per file and first failed rule.

    Kept lines plus every count equal the lines read, so the cleaning loses nothing
    silently.
    """
    lines = select_sale_files(records, years, all_files)
    return (with_reject_reason(lines, departments)
            .where(F.col("reason").isNotNull())
            .groupBy("file_path", "reason").agg(F.count("*").alias("nb_lignes")))


def clean_certificates(docs: DataFrame, departments: Sequence[str] = DEFAULT_DEPARTMENTS,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Silver certificates: records of the chosen department folders, typed and cleaned.

    Codes and classes are normalised with :func:`clean_code`; the cleaned department
    must be in scope and the issue date must begin with a real ``yyyy-mm-dd`` date.
    Invalid classes and re-fetched duplicates stay; case is kept. The columns ``keep`` of
    the records follow those of silver certificates.
    """
    require_columns(docs, ("file_path", "payload"), "certificate records")
    fields = parse_payloads(docs.where(in_folders("file_path", "dpe", departments)), keep)
    issued = parse_iso_date_prefix("date_etablissement_dpe")
    cleaned = fields.select(
        *keep,
        clean_code("tv016_departement_code").alias("tv016_departement_code"),
        issued.alias("date_etablissement_dpe"),
        clean_code("code_insee_commune_actualise").alias("code_insee_commune_actualise"),
        clean_code("classe_consommation_energie").alias("classe_consommation_energie"),
        clean_code("classe_estimation_ges").alias("classe_estimation_ges"),
        clean_code("tr002_type_batiment_description").alias("tr002_type_batiment_description"),
    )
    kept = cleaned.where(F.col("tv016_departement_code").isin(*departments)
                         & F.col("date_etablissement_dpe").isNotNull())
    return kept.select(
        "tv016_departement_code",
        F.year("date_etablissement_dpe").cast("int").alias("annee"),
        quarter_label("date_etablissement_dpe").alias("trimestre"),
        "date_etablissement_dpe", "code_insee_commune_actualise", "classe_consommation_energie",
        "classe_estimation_ges", "tr002_type_batiment_description", *keep,
    )


SILVER_SALES_COLUMNS = tuple(SILVER_SALES.fieldNames())
SILVER_CERTIFICATES_COLUMNS = tuple(SILVER_CERTIFICATES.fieldNames())


# DuckDB statements of what the silver jobs return with their defaults.
CLEAN_SALES_SQL = "WITH " + SILVER_SALES_CTE + "\nSELECT * FROM silver_sales"
SALES_REJECT_COUNTS_SQL = ("WITH " + SILVER_SALES_CTE + "\nSELECT file_path, reason, count(*) AS nb_lignes "
                           "FROM sale_reasoned WHERE reason IS NOT NULL GROUP BY 1, 2")
CLEAN_CERTIFICATES_SQL = "WITH " + SILVER_CERTIFICATES_CTE + "\nSELECT * FROM silver_certificates"
