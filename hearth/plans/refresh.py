"""Stage entry points that write the lake: silver, gold, the analyses and the export.

Every writer replaces what it wrote before (dynamic partition overwrite for the
partitioned tables, whole-folder overwrite for the small ones), so running a stage
twice on unchanged input leaves the same rows. Counts reported by a stage are read
back from what it wrote, so the report and the stored data cannot disagree.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans import anticipation, discount, premium, segments, spatial, temporal
from hearth.plans import gold as gold_plan
from hearth.plans.lake_sql import with_gold, with_silver
from hearth.schemas import (
    GOLD,
    SILVER_CERTIFICATES,
    SILVER_CERTIFICATES_PARTITIONS,
    SILVER_SALES,
    SILVER_SALES_PARTITIONS,
)
from hearth.sources.sinks import read_csv, read_partitioned, stored, write_csv, write_partitioned, write_whole

# Relative error of the approximate quantiles: a returned value's rank lies within
# this fraction of the cell size of the requested rank.
QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class LakePaths:
    """Folders a full refresh writes, all below one base folder."""

    base: str

    @property
    def silver_sales(self) -> str:
        return f"{self.base}/silver/dvf"

    @property
    def silver_certificates(self) -> str:
        return f"{self.base}/silver/dpe"

    @property
    def gold_whole(self) -> str:
        return f"{self.base}/gold/whole"

    @property
    def gold_partitioned(self) -> str:
        return f"{self.base}/gold/partitioned"

    @property
    def analyses(self) -> str:
        return f"{self.base}/analyses"

    @property
    def export(self) -> str:
        return f"{self.base}/export/gold_csv"


# Silver ----------------------------------------------------------------------------------

def write_silver(df: DataFrame, path: str, partitions: tuple[str, ...]) -> tuple[int, int]:
    """Replace one whole silver table, then count its rows and partitions.

    When no row survives nothing is written: the last table stays and the counts are 0 and 0.
    """
    if df.isEmpty():
        return 0, 0
    spark = df.sparkSession
    write_partitioned(df, path, partitions, keep_others=False)
    written = read_partitioned(spark, path, df.schema)
    counts = written.agg(F.count("*").alias("n"), F.count_distinct(*partitions).alias("p")).first()
    return int(counts["n"]), int(counts["p"])


def silver_refresh(sales: DataFrame, certificates: DataFrame, paths: LakePaths) -> DataFrame:
    """Write silver sales and silver certificates; one report row per dataset."""
    spark = sales.sparkSession
    rows = [("dvf", *write_silver(sales, paths.silver_sales, SILVER_SALES_PARTITIONS)),
            ("dpe", *write_silver(certificates, paths.silver_certificates, SILVER_CERTIFICATES_PARTITIONS))]
    return spark.createDataFrame(rows, "jeu string, nb_lignes bigint, nb_partitions bigint")


def read_silver(spark: SparkSession, paths: LakePaths) -> tuple[DataFrame, DataFrame]:
    """Silver sales and certificates read with their fixed schemas (codes stay text)."""
    return (read_partitioned(spark, paths.silver_sales, SILVER_SALES),
            read_partitioned(spark, paths.silver_certificates, SILVER_CERTIFICATES))


# The nine analyses -------------------------------------------------------------------------

class AnalysisError(RuntimeError):
    """An analysis that cannot produce its result from its input."""


def _discount_tables(sales: DataFrame, certificates: DataFrame, gold: DataFrame) -> dict[str, DataFrame]:
    pairs = stored(discount.commune_class_pairs(sales, certificates))
    return {"energy_discount": discount.discount_from_pairs(pairs), "commune_class_pairs": pairs}


def _premium_tables(sales: DataFrame, certificates: DataFrame, gold: DataFrame) -> dict[str, DataFrame]:
    if premium.comparable_cells(gold).isEmpty():
        raise AnalysisError("no cell has classe_A, classe_B and classe_D all above 0")
    return {"premium_by_period": premium.premium_by_period(gold),
            "premium_by_department": premium.premium_by_department(gold),
            "premium_summary": premium.premium_summary(gold)}


def _tables(*functions: Callable[[DataFrame], DataFrame]) -> Callable[..., dict[str, DataFrame]]:
    def build(sales: DataFrame, certificates: DataFrame, gold: DataFrame) -> dict[str, DataFrame]:
        return {f.__name__: f(gold) for f in functions}
    return build


ANALYSES: dict[str, Callable[..., dict[str, DataFrame]]] = {
    "decote_verte": _discount_tables,
    "prime_verte": _premium_tables,
    "evolution_temporelle": _tables(temporal.price_by_quarter, temporal.price_growth,
                                    temporal.class_totals_by_quarter, temporal.growth_summary),
    "heterogeneite_spatiale": _tables(spatial.spatial_price_stats, spatial.class_totals_by_department,
                                      spatial.sales_concentration, spatial.price_certificate_correlation,
                                      spatial.spatial_extremes),
    "effet_surface": _tables(segments.size_segments, segments.size_department_detail, segments.size_class_totals,
                             segments.size_energy_ratios, segments.size_members),
    "type_bien": _tables(segments.type_segments, segments.type_department_detail, segments.type_class_totals,
                         segments.type_energy_ratios, segments.type_volatility, segments.type_members),
    "densite_urbaine": _tables(segments.density_segments, segments.density_department_detail,
                               segments.density_class_totals, segments.density_energy_ratios,
                               segments.density_correlation, segments.density_concentration,
                               segments.density_members),
    "seuils_prix": _tables(segments.tier_segments, segments.tier_department_detail, segments.tier_class_totals,
                           segments.tier_energy_ratios, segments.tier_volatility, segments.tier_correlation,
                           segments.tier_members),
    "anticipation_reglementaire": _tables(anticipation.period_energy_effect, anticipation.department_trends,
                                          anticipation.anticipation_signals, anticipation.market_stability,
                                          anticipation.anticipation_summary),
}


#: Errors of an analysis itself; others, such as a lost cluster or a full disk, stop the run.
ANALYSIS_FAILURES = (AnalysisException, ValueError, KeyError)


def run_analyses(sales: DataFrame, certificates: DataFrame, gold: DataFrame, out_dir: str,
                 parallel_jobs: int = 8) -> DataFrame:
    """Run the nine analyses over one gold table and the silver data; one status row each.

    Every output table is written under ``out_dir/<analysis>/<table>``. The writes
    are independent jobs, submitted from a few threads so that the cluster runs
    them side by side. A failing analysis is reported with its message and does
    not stop the others; the statuses are also written, to ``out_dir/statuses``. The energy discount fails when no sale is paired with a
    D, F or G certificate.
    """
    spark = gold.sparkSession
    failures: dict[str, str] = {}
    broken: list[Exception] = []
    writes = []
    for name, build in ANALYSES.items():
        try:
            for table, df in build(sales, certificates, gold).items():
                writes.append((name, df, f"{out_dir}/{name}/{table}"))
        except ANALYSIS_FAILURES as error:
            failures[name] = f"{type(error).__name__}: {error}"

    def write(job: tuple[str, DataFrame, str]) -> tuple[str, str | None]:
        name, df, path = job
        try:
            write_whole(df, path)
            return name, None
        except ANALYSIS_FAILURES as error:
            return name, f"{type(error).__name__}: {error}"
        except Exception as error:
            broken.append(error)
            return name, None

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        for name, message in pool.map(write, writes):
            if message is not None:
                failures.setdefault(name, message)
    if broken:
        raise broken[0]
    if "decote_verte" not in failures and spark.read.parquet(f"{out_dir}/decote_verte/energy_discount").isEmpty():
        failures["decote_verte"] = "AnalysisError: no sale is paired with a certificate of class D, F or G"
    report = [(name, "erreur", failures[name]) if name in failures else (name, "succès", None) for name in ANALYSES]
    statuses = spark.createDataFrame(report, "analyse string, statut string, message string")
    write_whole(statuses, f"{out_dir}/statuses")
    return statuses


# Gold and the whole lake -------------------------------------------------------------------

def gold_refresh(spark: SparkSession, paths: LakePaths) -> tuple[DataFrame, DataFrame]:
    """Build gold from the written silver folders, write both copies and run the analyses.

    Returns a copy of gold as written, which outlives later runs, and the analysis report.
    """
    sales, certificates = read_silver(spark, paths)
    gold = gold_plan.gold_indicators(sales, certificates)
    gold_plan.write_gold(gold, paths.gold_whole, paths.gold_partitioned)
    rows = stored(spark.read.schema(GOLD).parquet(paths.gold_whole))
    report = run_analyses(sales, certificates, rows, paths.analyses)
    return rows, report


def export_gold_csv(gold: DataFrame, path: str) -> DataFrame:
    """Write gold as one CSV file with a header and return a copy of the rows read back from it."""
    ordered = gold_plan.order_gold_columns(gold)
    write_csv(ordered, path)
    return stored(read_csv(gold.sparkSession, path, GOLD).select(*ordered.columns))


def lake_refresh(sales: DataFrame, certificates: DataFrame, paths: LakePaths) -> DataFrame:
    """Silver, gold, the nine analyses and the CSV export in one run; rows written per stage."""
    spark = sales.sparkSession
    silver_report = {r["jeu"]: r["nb_lignes"] for r in silver_refresh(sales, certificates, paths).collect()}
    gold, report = gold_refresh(spark, paths)
    report.collect()
    export_gold_csv(gold, paths.export).count()
    rows = [("silver_sales", silver_report["dvf"]), ("silver_certificates", silver_report["dpe"]),
            ("gold", gold.count())]
    return spark.createDataFrame(rows, "stage string, nb_rows bigint")


# Other reads of silver ---------------------------------------------------------------------

def approx_cell_price_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of price per m² per department-quarter cell.

    Each cell keeps a fixed-size sketch that merges across tasks, so a hot cell
    costs no more memory than a small one. The values are actual prices of the
    cell; the exact median of gold is computed elsewhere.
    """
    q = F.percentile_approx("prix_m2", [0.25, 0.5, 0.75], accuracy)
    cells = sales.groupBy(F.col("code_departement").alias("departement"), "trimestre").agg(
        F.count("*").alias("nb_ventes"), q.alias("_q"))
    return cells.select("departement", "trimestre", "nb_ventes",
                        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def discover_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Department partitions of a written silver certificate folder, with an overall row.

    The folder is listed by reading it with its fixed schema, so the department
    partition value stays text; files are counted from each row's file path. The report
    is a copy that outlives later writes to the folder.
    """
    rows = read_partitioned(spark, path, SILVER_CERTIFICATES).select(
        F.col("tv016_departement_code").alias("departement"), "classe_consommation_energie",
        F.col("_metadata.file_path").alias("_file"))
    rolled = rows.rollup("departement").agg(
        F.count_distinct("_file").alias("nb_fichiers"), F.count("*").alias("nb_lignes"),
        F.sort_array(F.collect_set("classe_consommation_energie")).alias("classes"),
        F.grouping_id().alias("_gid"))
    return stored(rolled.select(F.when(F.col("_gid") == 0, F.col("departement")).alias("departement"),
                                "nb_fichiers", "nb_lignes", "classes"))


# DuckDB statements of the reports whose rows follow from the raw tables alone.
SILVER_REFRESH_SQL = with_silver("""
SELECT 'dvf' AS jeu, count(*) AS nb_lignes,
       count(DISTINCT (code_departement, annee, trimestre)) AS nb_partitions FROM silver_sales
UNION ALL
SELECT 'dpe', count(*), count(DISTINCT (tv016_departement_code, annee, trimestre)) FROM silver_certificates""")
GOLD_REFRESH_SQL = with_gold("SELECT * FROM gold")
EXPORT_GOLD_CSV_SQL = with_gold("SELECT * FROM gold")
LAKE_REFRESH_SQL = with_gold("""
SELECT 'silver_sales' AS stage, (SELECT count(*) FROM silver_sales) AS nb_rows
UNION ALL SELECT 'silver_certificates', (SELECT count(*) FROM silver_certificates)
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)""")
