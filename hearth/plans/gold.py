"""Gold stage: one row of market indicators per department and quarter.

Sales and certificates are each aggregated to the department-quarter cell first,
so the join that assembles gold joins two small tables. A cell without
certificates keeps null certificate columns; a cell without sales does not exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.config import ENERGY_CLASSES
from hearth.functions.dates import year_from_quarter
from hearth.functions.numeric import round_half_even
from hearth.operators.aggregate import exact_medians
from hearth.operators.relational import require_columns
from hearth.plans.lake_sql import with_gold
from hearth.schemas import GOLD, GOLD_PARTITIONS
from hearth.sources.sinks import write_partitioned, write_whole

SILVER_SALES_REQUIRED = ("code_departement", "trimestre", "prix_m2")
SILVER_CERTIFICATES_REQUIRED = ("tv016_departement_code", "trimestre", "classe_consommation_energie")


def sales_by_quarter(sales: DataFrame) -> DataFrame:
    """Per cell: sale count and the exact median and mean price per m², rounded to whole numbers."""
    require_columns(sales, SILVER_SALES_REQUIRED, "silver sales")
    cells = sales.select(F.col("code_departement").alias("departement"), "trimestre", "prix_m2")
    keys = ["departement", "trimestre"]
    agg = exact_medians(cells, keys, {"_median": "prix_m2"},
                        [F.count("*").alias("nb_ventes"), F.avg("prix_m2").alias("_mean")])
    return agg.select(*keys, "nb_ventes",
                      round_half_even("_median", 0).alias("prix_m2_median"),
                      round_half_even("_mean", 0).alias("prix_m2_mean"))


def class_shares(certificates: DataFrame, classes: Sequence[str] = ENERGY_CLASSES) -> DataFrame:
    """Per cell: count of each valid class, their total and each class's share in percent.

    Only classes written exactly as one of ``classes`` count. The counts are seven
    conditional counts of one aggregation, so an absent class is 0, never missing.
    """
    require_columns(certificates, SILVER_CERTIFICATES_REQUIRED, "silver certificates")
    cls = F.col("classe_consommation_energie")
    valid = certificates.where(cls.isin(*classes)).select(
        F.col("tv016_departement_code").alias("departement"), "trimestre", cls.alias("_c"))
    counts = valid.groupBy("departement", "trimestre").agg(
        *[F.count_if(F.col("_c") == c).alias(f"classe_{c}") for c in classes])
    total = sum((F.col(f"classe_{c}") for c in classes[1:]), F.col(f"classe_{classes[0]}"))
    with_total = counts.withColumn("dpe_total", total)
    shares = [round_half_even(F.col(f"classe_{c}") / F.col("dpe_total") * 100, 1).alias(f"classe_{c}_pct")
              for c in classes]
    return with_total.select("departement", "trimestre", "dpe_total",
                             *[f"classe_{c}" for c in classes], *shares)


def with_ratings(cells: DataFrame, certificates: DataFrame) -> DataFrame:
    """Cells with their year and certificates; columns of gold get gold's types."""
    joined = cells.join(class_shares(certificates), ["departement", "trimestre"], "left")
    joined = joined.withColumn("annee", year_from_quarter("trimestre"))
    return joined.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in GOLD.fields})


def gold_indicators(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """The gold table: sales indicators of every cell with a sale, left-joined to its certificates."""
    return with_ratings(sales_by_quarter(sales), certificates).select(*GOLD.fieldNames())


def order_gold_columns(gold: DataFrame) -> DataFrame:
    """Gold's column order: the seven main columns, then sorted counts, shares and others."""
    main = ["departement", "annee", "trimestre", "nb_ventes", "prix_m2_median", "prix_m2_mean", "dpe_total"]
    rest = [c for c in gold.columns if c not in main]
    counts = sorted(c for c in rest if c.startswith("classe_") and not c.endswith("_pct"))
    shares = sorted(c for c in rest if c.startswith("classe_") and c.endswith("_pct"))
    others = sorted(c for c in rest if c not in counts and c not in shares)
    return gold.select(*[c for c in main if c in gold.columns], *counts, *shares, *others)


def write_gold(gold: DataFrame, whole_path: str, partitioned_path: str) -> None:
    """Write one whole copy and one copy partitioned by department and quarter.

    The two copies live in sibling folders so that a scan of one never sees the
    other; both are replaced on a rerun.
    """
    write_whole(gold, whole_path)
    written = gold.sparkSession.read.schema(gold.schema).parquet(whole_path)
    write_partitioned(written, partitioned_path, GOLD_PARTITIONS, keep_others=False)


# DuckDB statement of the gold table with the default parameters.
GOLD_INDICATORS_SQL = with_gold("SELECT * FROM gold")
