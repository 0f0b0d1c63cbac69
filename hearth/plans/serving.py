"""Tables behind the dashboard widgets, each a small query over gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.config import ENERGY_CLASSES
from hearth.functions.numeric import round_half_even, sum0
from hearth.operators.aggregate import unpivot_columns
from hearth.operators.relational import membership_check, require_columns
from hearth.plans.lake_sql import r, with_gold

DETAIL_COLUMNS = ("departement", "trimestre", "annee", "nb_ventes", "prix_m2_median", "prix_m2_mean", "dpe_total")


def headline_metrics(gold: DataFrame) -> DataFrame:
    """Total sales, mean median price (whole number), total certificates and departments."""
    require_columns(gold, ("departement", "nb_ventes", "prix_m2_median", "dpe_total"), "gold")
    return gold.agg(
        F.coalesce(F.sum("nb_ventes"), F.lit(0)).cast("long").alias("total_ventes"),
        round_half_even(F.avg("prix_m2_median"), 0).alias("prix_m2_moyen"),
        sum0("dpe_total").cast("long").alias("total_dpe"),
        F.countDistinct("departement").alias("nb_departements"),
    )


def price_series(gold: DataFrame) -> DataFrame:
    """Median price by quarter for each department; missing quarters stay absent."""
    return gold.select("departement", "trimestre", "prix_m2_median")


def mean_class_shares(gold: DataFrame) -> DataFrame:
    """Unweighted mean share of each class over the cells that have certificates."""
    means = gold.agg(*[F.avg(f"classe_{c}_pct").alias(c) for c in ENERGY_CLASSES])
    return unpivot_columns(means, [], {c: c for c in ENERGY_CLASSES}, "classe", "pct_moyen")


def price_by_department(gold: DataFrame) -> DataFrame:
    """Unweighted mean of the median price per department."""
    return gold.groupBy("departement").agg(F.avg("prix_m2_median").alias("prix_m2_moyen"))


def sales_by_department(gold: DataFrame) -> DataFrame:
    """Total sales per department."""
    return gold.groupBy("departement").agg(F.sum("nb_ventes").cast("long").alias("nb_ventes"))


def gold_detail(gold: DataFrame) -> DataFrame:
    """The seven main gold columns."""
    return gold.select(*DETAIL_COLUMNS)


def scope_check(gold: DataFrame, expected: DataFrame) -> DataFrame:
    """Departments loaded in gold against the expected scope (a ``departement`` column)."""
    loaded = gold.select("departement")
    return membership_check(expected.select("departement"), loaded, "departement")


# DuckDB statements of the dashboard tables.
HEADLINE_METRICS_SQL = with_gold(f"""
SELECT coalesce(sum(nb_ventes), 0)::BIGINT AS total_ventes, {r('avg(prix_m2_median)', 0)} AS prix_m2_moyen,
       coalesce(sum(dpe_total), 0)::BIGINT AS total_dpe, count(DISTINCT departement) AS nb_departements FROM gold""")
PRICE_SERIES_SQL = with_gold("SELECT departement, trimestre, prix_m2_median FROM gold")
MEAN_CLASS_SHARES_SQL = with_gold(" UNION ALL ".join(
    f"SELECT '{c}' AS classe, avg(classe_{c}_pct) AS pct_moyen FROM gold" for c in ENERGY_CLASSES))
PRICE_BY_DEPARTMENT_SQL = with_gold("SELECT departement, avg(prix_m2_median) AS prix_m2_moyen FROM gold GROUP BY 1")
SALES_BY_DEPARTMENT_SQL = with_gold("SELECT departement, sum(nb_ventes)::BIGINT AS nb_ventes FROM gold GROUP BY 1")
GOLD_DETAIL_SQL = with_gold(f"SELECT {', '.join(DETAIL_COLUMNS)} FROM gold")
SCOPE_CHECK_SQL = with_gold("""
, e AS (SELECT dept_code AS departement FROM departments WHERE default_scope),
l AS (SELECT DISTINCT departement FROM gold)
SELECT coalesce(e.departement, l.departement) AS departement, e.departement IS NOT NULL AS attendu,
       l.departement IS NOT NULL AS charge, e.departement IS NOT NULL AND l.departement IS NOT NULL AS conforme
FROM e FULL JOIN l ON e.departement = l.departement""")
