"""Named jobs over a lake folder.

Every function here takes a session and the folder holding the landing tables and
returns a DataFrame; it wires the readers to the jobs with their default parameters.
Jobs that write (refreshes, exports, landing) write below the session's shared
folder (``spark.checkpoint.dir``) at a stable place, so a rerun replaces its output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hearth.config import DEFAULT_CERTIFICATE_END, DEFAULT_CERTIFICATE_START, DEFAULT_DEPARTMENTS
from hearth.plans import (
    anticipation,
    certificates,
    discount,
    exports,
    hedonic,
    landing,
    local,
    premium,
    prices,
    quality,
    recovery,
    refresh,
    segments,
    serving,
    silver,
    spatial,
    temporal,
)
from hearth.plans import gold as gold_plan
from hearth.schemas import SILVER_SALES_PARTITIONS
from hearth.session import output_dir
from hearth.sources import bronze
from hearth.sources.sinks import stored
from hearth.sources.tables import Landing


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


def run_folder(spark: SparkSession, root: str, job: str) -> str:
    """Stable output folder of ``job`` run on the lake folder ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return output_dir(spark, job, tag)


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_sales(_landing(spark, root).sale_records())


def silver_certificates(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_certificates(_landing(spark, root).certificate_docs())


def gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold over the silver tables of the default parameters, computed once.

    Gold is small (one row per department and quarter) and every analysis reads it
    several times, so it is checkpointed to the shared folder: the raw tables are
    cleaned and aggregated once, and the analyses run on the stored rows. 
    """
    return stored(gold_plan.gold_indicators(silver_sales(spark, root), silver_certificates(spark, root)))


# Silver stage ---------------------------------------------------------------------------

def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales of the default years, first file per year, default departments."""
    return silver_sales(spark, root)


def sales_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines dropped by the cleaning, per file and first failed rule."""
    return silver.sales_reject_counts(_landing(spark, root).sale_records())


def clean_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Silver certificates of the default departments."""
    return silver_certificates(spark, root)


def latest_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Certificates merged across re-fetched batches, the latest landed record winning.

    The table is kept: a run merges only files that landed since the last one.
    """
    land = _landing(spark, root)
    return certificates.merge_latest(land.certificate_docs(), land.lake_files(), run_folder(spark, root, "latest_certificates"))


def certificate_history(spark: SparkSession, root: str) -> DataFrame:
    """Energy classes of each certificate over time, kept like :func:`latest_certificates`."""
    land = _landing(spark, root)
    return certificates.merge_history(land.certificate_docs(), land.lake_files(), run_folder(spark, root, "certificate_history"))


# Gold stage -----------------------------------------------------------------------------

def gold_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The gold table of department-quarter indicators."""
    return gold(spark, root)


# Energy discount ------------------------------------------------------------------------

def energy_discount(spark: SparkSession, root: str) -> DataFrame:
    """Mean price of sales paired by commune with D, F and G certificates, and the discounts."""
    return discount.energy_discount(silver_sales(spark, root), silver_certificates(spark, root))


def energy_discount_full_code(spark: SparkSession, root: str) -> DataFrame:
    """The energy discount with sale communes rebuilt as full five-character codes."""
    return discount.energy_discount_full_code(silver_sales(spark, root), silver_certificates(spark, root))


def commune_class_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Size of the sale-certificate pairing per commune and class."""
    return discount.commune_class_pairs(silver_sales(spark, root), silver_certificates(spark, root))


# Green premium --------------------------------------------------------------------------

def premium_by_period(spark: SparkSession, root: str) -> DataFrame:
    return premium.premium_by_period(gold(spark, root))


def premium_by_department(spark: SparkSession, root: str) -> DataFrame:
    return premium.premium_by_department(gold(spark, root))


def premium_summary(spark: SparkSession, root: str) -> DataFrame:
    return premium.premium_summary(gold(spark, root))


# Price over time ------------------------------------------------------------------------

def price_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return temporal.price_by_quarter(gold(spark, root))


def price_growth(spark: SparkSession, root: str) -> DataFrame:
    return temporal.price_growth(gold(spark, root))


def class_totals_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return temporal.class_totals_by_quarter(gold(spark, root))


def growth_summary(spark: SparkSession, root: str) -> DataFrame:
    return temporal.growth_summary(gold(spark, root))


# Differences between departments --------------------------------------------------------

def spatial_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return spatial.spatial_price_stats(gold(spark, root))


def class_totals_by_department(spark: SparkSession, root: str) -> DataFrame:
    return spatial.class_totals_by_department(gold(spark, root))


def sales_concentration(spark: SparkSession, root: str) -> DataFrame:
    return spatial.sales_concentration(gold(spark, root))


def price_certificate_correlation(spark: SparkSession, root: str) -> DataFrame:
    return spatial.price_certificate_correlation(gold(spark, root))


def spatial_extremes(spark: SparkSession, root: str) -> DataFrame:
    return spatial.spatial_extremes(gold(spark, root))


# Price-proxy segmentations --------------------------------------------------------------

def size_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.size_segments(gold(spark, root))


def size_department_detail(spark: SparkSession, root: str) -> DataFrame:
    return segments.size_department_detail(gold(spark, root))


def size_class_totals(spark: SparkSession, root: str) -> DataFrame:
    return segments.size_class_totals(gold(spark, root))


def size_energy_ratios(spark: SparkSession, root: str) -> DataFrame:
    return segments.size_energy_ratios(gold(spark, root))


def size_members(spark: SparkSession, root: str) -> DataFrame:
    return segments.size_members(gold(spark, root))


def type_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.type_segments(gold(spark, root))


def type_department_detail(spark: SparkSession, root: str) -> DataFrame:
    return segments.type_department_detail(gold(spark, root))


def type_class_totals(spark: SparkSession, root: str) -> DataFrame:
    return segments.type_class_totals(gold(spark, root))


def type_energy_ratios(spark: SparkSession, root: str) -> DataFrame:
    return segments.type_energy_ratios(gold(spark, root))


def type_volatility(spark: SparkSession, root: str) -> DataFrame:
    return segments.type_volatility(gold(spark, root))


def type_members(spark: SparkSession, root: str) -> DataFrame:
    return segments.type_members(gold(spark, root))


def density_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.density_segments(gold(spark, root))


def density_department_detail(spark: SparkSession, root: str) -> DataFrame:
    return segments.density_department_detail(gold(spark, root))


def density_class_totals(spark: SparkSession, root: str) -> DataFrame:
    return segments.density_class_totals(gold(spark, root))


def density_energy_ratios(spark: SparkSession, root: str) -> DataFrame:
    return segments.density_energy_ratios(gold(spark, root))


def density_correlation(spark: SparkSession, root: str) -> DataFrame:
    return segments.density_correlation(gold(spark, root))


def density_concentration(spark: SparkSession, root: str) -> DataFrame:
    return segments.density_concentration(gold(spark, root))


def density_members(spark: SparkSession, root: str) -> DataFrame:
    return segments.density_members(gold(spark, root))


def tier_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.tier_segments(gold(spark, root))


def tier_department_detail(spark: SparkSession, root: str) -> DataFrame:
    return segments.tier_department_detail(gold(spark, root))


def tier_class_totals(spark: SparkSession, root: str) -> DataFrame:
    return segments.tier_class_totals(gold(spark, root))


def tier_energy_ratios(spark: SparkSession, root: str) -> DataFrame:
    return segments.tier_energy_ratios(gold(spark, root))


def tier_volatility(spark: SparkSession, root: str) -> DataFrame:
    return segments.tier_volatility(gold(spark, root))


def tier_correlation(spark: SparkSession, root: str) -> DataFrame:
    return segments.tier_correlation(gold(spark, root))


def tier_members(spark: SparkSession, root: str) -> DataFrame:
    return segments.tier_members(gold(spark, root))


# Regulatory anticipation ----------------------------------------------------------------

def period_energy_effect(spark: SparkSession, root: str) -> DataFrame:
    return anticipation.period_energy_effect(gold(spark, root))


def department_trends(spark: SparkSession, root: str) -> DataFrame:
    return anticipation.department_trends(gold(spark, root))


def department_trends_label_aligned(spark: SparkSession, root: str) -> DataFrame:
    return anticipation.department_trends_label_aligned(gold(spark, root))


def anticipation_signals(spark: SparkSession, root: str) -> DataFrame:
    return anticipation.anticipation_signals(gold(spark, root))


def market_stability(spark: SparkSession, root: str) -> DataFrame:
    return anticipation.market_stability(gold(spark, root))


def anticipation_summary(spark: SparkSession, root: str) -> DataFrame:
    return anticipation.anticipation_summary(gold(spark, root))


# Dashboard ------------------------------------------------------------------------------

def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return serving.headline_metrics(gold(spark, root))


def price_series(spark: SparkSession, root: str) -> DataFrame:
    return serving.price_series(gold(spark, root))


def mean_class_shares(spark: SparkSession, root: str) -> DataFrame:
    return serving.mean_class_shares(gold(spark, root))


def price_by_department(spark: SparkSession, root: str) -> DataFrame:
    return serving.price_by_department(gold(spark, root))


def sales_by_department(spark: SparkSession, root: str) -> DataFrame:
    return serving.sales_by_department(gold(spark, root))


def gold_detail(spark: SparkSession, root: str) -> DataFrame:
    return serving.gold_detail(gold(spark, root))


def scope_check(spark: SparkSession, root: str) -> DataFrame:
    """Departments of gold against the departments flagged as the default scope."""
    expected = _landing(spark, root).scope_departments().withColumnRenamed("dept_code", "departement")
    return serving.scope_check(gold(spark, root), expected)


# Data quality ---------------------------------------------------------------------------

def gold_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Required and class columns of gold, read from its plan; gold is not computed."""
    return quality.gold_schema_check(gold_plan.gold_indicators(silver_sales(spark, root), silver_certificates(spark, root)))


def gold_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.gold_coverage(gold(spark, root))


def missing_quarters(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_quarters(gold(spark, root))


def gold_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.gold_metric_summary(gold(spark, root))


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    """Columns, values and sample rows of the three landing tables."""
    land = _landing(spark, root)
    return (quality.describe_table(land.sale_records(), "sale_records", ["code_departement", "nature_mutation", "type_local"])
            .union(quality.describe_table(land.certificate_docs(), "certificate_docs", ["file_path"]))
            .union(quality.describe_table(land.lake_files(), "lake_files", ["content_type"])))


def layout_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.layout_check(_landing(spark, root).lake_files())


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_manifest(_landing(spark, root).lake_files())


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.lake_inventory(_landing(spark, root).lake_files())


def bronze_file_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.bronze_file_counts(_landing(spark, root).lake_files())


def bronze_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.bronze_missing_profile(_landing(spark, root).certificate_docs())


def bronze_line_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.bronze_line_profile(_landing(spark, root).sale_records())


def silver_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.silver_null_profile(silver_sales(spark, root), silver_certificates(spark, root))


def silver_numeric_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.silver_numeric_ranges(silver_sales(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.class_distribution(silver_certificates(spark, root))


def class_distribution_by_department(spark: SparkSession, root: str) -> DataFrame:
    return quality.class_distribution_by_department(silver_certificates(spark, root))


def poor_rating_share(spark: SparkSession, root: str) -> DataFrame:
    return quality.poor_rating_share(silver_certificates(spark, root))


# Raw certificate records ----------------------------------------------------------------

def certificate_fields(spark: SparkSession, root: str) -> DataFrame:
    """Landed certificate records as one flat table of raw text fields."""
    return bronze.certificate_fields(_landing(spark, root).certificate_docs())


def extract_certificates(spark: SparkSession, root: str) -> DataFrame:
    """The certificate fields a landing fetch requests for the default departments and dates."""
    return bronze.extract_certificates(_landing(spark, root).certificate_docs(), DEFAULT_DEPARTMENTS,
                                       DEFAULT_CERTIFICATE_START, DEFAULT_CERTIFICATE_END)


# Commune scale and repeated exports --------------------------------------------------------

def whole_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales with all their lots, priced by the surface of all of them."""
    return prices.whole_sales(_landing(spark, root).sale_records())


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Home prices per department and quarter, whatever communes and types happen to sell."""
    return prices.price_index(silver_sales(spark, root))


def recover_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines dropped only for the way they are written; the rest goes to a quarantine table."""
    return recovery.recover_sales(_landing(spark, root).sale_records(), run_folder(spark, root, "sales_quarantine"))


def suspect_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales priced out of all proportion to comparable ones."""
    return local.suspect_sales(silver_sales(spark, root))


def commune_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Median prices by property type and energy ratings per commune."""
    return local.commune_indicators(silver_sales(spark, root), silver_certificates(spark, root))


def local_energy_effect(spark: SparkSession, root: str) -> DataFrame:
    """Price change with the share of poor ratings, across each department's communes."""
    return local.local_energy_effect(silver_sales(spark, root), silver_certificates(spark, root))


def merge_sale_exports(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales merged from all exports of the default years, written partitioned."""
    merged = stored(exports.merge_sale_exports(_landing(spark, root).sale_records()))
    refresh.write_silver(merged, lake_paths(spark, root, "merge_sale_exports").silver_sales, SILVER_SALES_PARTITIONS)
    return merged


def sales_reject_counts_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Kept and rejected lines of every sale file, and how many repeat an earlier file's."""
    return exports.sales_reject_counts_all_files(_landing(spark, root).sale_records())


def gold_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Gold over every sale file, beside each cell without the re-exports."""
    return exports.gold_all_files(_landing(spark, root).sale_records(), silver_certificates(spark, root))


def land_certificate_batches(spark: SparkSession, root: str) -> DataFrame:
    """The certificates a landing fetch selects, landed as batch files named by the end of the window."""
    return landing.land_certificate_batches(extract_certificates(spark, root), run_folder(spark, root, "land_certificate_batches"),
                                            DEFAULT_CERTIFICATE_END.replace("-", "") + "T000000")


# Stages that write the lake -------------------------------------------------------------

def lake_paths(spark: SparkSession, root: str, job: str) -> refresh.LakePaths:
    """Where ``job`` writes for the lake folder ``root``; no two jobs share a folder."""
    return refresh.LakePaths(run_folder(spark, root, job))


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write both silver tables partitioned and report rows and partitions per dataset."""
    return refresh.silver_refresh(silver_sales(spark, root), silver_certificates(spark, root),
                                  lake_paths(spark, root, "silver_refresh"))


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, then build gold from the written silver, write it and run the analyses."""
    paths = lake_paths(spark, root, "gold_refresh")
    refresh.silver_refresh(silver_sales(spark, root), silver_certificates(spark, root), paths)
    gold_rows, _ = refresh.gold_refresh(spark, paths)
    return gold_rows


def run_analyses(spark: SparkSession, root: str) -> DataFrame:
    """The nine analyses over one stored gold table and the silver data, with their statuses."""
    return refresh.run_analyses(silver_sales(spark, root), silver_certificates(spark, root), gold(spark, root),
                                lake_paths(spark, root, "run_analyses").analyses)


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole lake end to end, with the rows written per stage."""
    return refresh.lake_refresh(silver_sales(spark, root), silver_certificates(spark, root),
                                lake_paths(spark, root, "lake_refresh"))


def export_gold_csv(spark: SparkSession, root: str) -> DataFrame:
    """Gold written as one CSV file with a header, and read back."""
    return refresh.export_gold_csv(gold(spark, root), lake_paths(spark, root, "export_gold_csv").export)


def approx_cell_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return refresh.approx_cell_price_quantiles(silver_sales(spark, root))


def discover_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Write silver certificates, then list their department partitions."""
    paths = lake_paths(spark, root, "discover_partitions")
    refresh.write_silver(silver_certificates(spark, root), paths.silver_certificates,
                         refresh.SILVER_CERTIFICATES_PARTITIONS)
    return refresh.discover_partitions(spark, paths.silver_certificates)


# Landing and models ---------------------------------------------------------------------

def route_sales_files(spark: SparkSession, root: str) -> DataFrame:
    """Sale files waiting under incoming/ with the yearly folder each one goes to."""
    return landing.route_sales_files(_landing(spark, root).lake_files())


def hedonic_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Energy-class effects on price per m², department held fixed, over the commune pairing."""
    return hedonic.hedonic_price_model(silver_sales(spark, root), silver_certificates(spark, root))
