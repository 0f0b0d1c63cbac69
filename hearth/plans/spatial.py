"""Differences between departments: price spread, class totals, sales shares, extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.config import ENERGY_CLASSES
from hearth.functions.numeric import corr0, round_half_even, sum0
from hearth.operators.aggregate import arg_extreme, class_totals
from hearth.operators.relational import require_columns
from hearth.plans.lake_sql import r, with_gold

SPATIAL_REQUIRED = ("departement", "trimestre", "nb_ventes", "prix_m2_median", "dpe_total")


def spatial_price_stats(gold: DataFrame) -> DataFrame:
    """Per department: mean, std, min and max of the median price, totals, and the variation coefficient.

    The coefficient is computed from the rounded mean and std.
    """
    require_columns(gold, SPATIAL_REQUIRED, "gold")
    p = F.col("prix_m2_median")
    stats = gold.groupBy("departement").agg(
        round_half_even(F.avg(p), 2).alias("prix_moyen"),
        round_half_even(F.stddev_samp(p), 2).alias("prix_std"),
        round_half_even(F.min(p), 2).alias("prix_min"),
        round_half_even(F.max(p), 2).alias("prix_max"),
        sum0("dpe_total").cast("long").alias("dpe_total_somme"),
        F.sum("nb_ventes").cast("long").alias("nb_ventes_somme"),
    )
    cv = F.when(F.col("prix_moyen") != 0, round_half_even(F.col("prix_std") / F.col("prix_moyen") * 100, 2))
    return stats.withColumn("cv", cv)


def class_totals_by_department(gold: DataFrame) -> DataFrame:
    """Certificates of each class A to G per department, over all its quarters."""
    require_columns(gold, ("departement",), "gold")
    return class_totals(gold, ["departement"], ENERGY_CLASSES).select(
        "departement", "classe", F.col("total").cast("long"))


def sales_concentration(gold: DataFrame) -> DataFrame:
    """Each department's percentage of all sales in gold."""
    require_columns(gold, ("departement", "nb_ventes"), "gold")
    total = gold.agg(F.sum("nb_ventes").alias("t")).scalar()
    per = gold.groupBy("departement").agg(F.sum("nb_ventes").cast("long").alias("nb_ventes_somme"))
    return per.withColumn("part_ventes_pct", round_half_even(F.col("nb_ventes_somme") / total * 100, 2))


def price_certificate_correlation(gold: DataFrame) -> DataFrame:
    """Per department with several cells: correlation of median price with certificate volume."""
    require_columns(gold, SPATIAL_REQUIRED, "gold")
    return (gold.groupBy("departement")
            .agg(F.count("*").alias("nb_cellules"),
                 corr0("prix_m2_median", "dpe_total").alias("correlation_prix_dpe"))
            .where(F.col("nb_cellules") > 1))


def spatial_extremes(gold: DataFrame) -> DataFrame:
    """Dearest, cheapest and most volatile department; ties go to the smallest code."""
    stats = spatial_price_stats(gold)
    out = stats.agg(
        arg_extreme("departement", "prix_moyen", highest=True).alias("departement_plus_cher"),
        arg_extreme("departement", "prix_moyen", highest=False).alias("departement_moins_cher"),
        arg_extreme("departement", "cv", highest=True).alias("departement_plus_volatile"),
        F.count("*").alias("nb_departements"),
    )
    return out.where(F.col("nb_departements") > 0)


_STATS = f"""stats AS (
  SELECT departement, {r('avg(prix_m2_median)', 2)} AS prix_moyen, {r('stddev_samp(prix_m2_median)', 2)} AS prix_std,
         {r('min(prix_m2_median)', 2)} AS prix_min, {r('max(prix_m2_median)', 2)} AS prix_max,
         coalesce(sum(dpe_total), 0)::BIGINT AS dpe_total_somme, sum(nb_ventes)::BIGINT AS nb_ventes_somme
  FROM gold GROUP BY 1),
stats_cv AS (SELECT *, CASE WHEN prix_moyen <> 0 THEN {r('prix_std / prix_moyen * 100', 2)} END AS cv FROM stats)"""

# DuckDB statements of the spatial tables. The correlation is 0 when undefined.
SPATIAL_PRICE_STATS_SQL = with_gold(f", {_STATS}\nSELECT * FROM stats_cv")
CLASS_TOTALS_BY_DEPARTMENT_SQL = with_gold(
    "SELECT departement, classe, coalesce(sum(n), 0)::BIGINT AS total FROM ("
    + " UNION ALL ".join(f"SELECT departement, '{c}' AS classe, classe_{c} AS n FROM gold" for c in ENERGY_CLASSES)
    + ") GROUP BY 1, 2")
SALES_CONCENTRATION_SQL = with_gold(f"""
SELECT departement, sum(nb_ventes)::BIGINT AS nb_ventes_somme,
       {r('sum(nb_ventes) / (SELECT sum(nb_ventes) FROM gold) * 100', 2)} AS part_ventes_pct
FROM gold GROUP BY 1""")


def corr_sql(x: str, y: str) -> str:
    """SQL correlation rounded to 3 digits, 0 when undefined."""
    return f"coalesce({r(f'CASE WHEN isnan(corr({x}, {y})) THEN NULL ELSE corr({x}, {y}) END', 3)}, 0.0)"


PRICE_CERTIFICATE_CORRELATION_SQL = with_gold(f"""
SELECT departement, count(*) AS nb_cellules, {corr_sql('prix_m2_median', 'dpe_total')} AS correlation_prix_dpe
FROM gold GROUP BY 1 HAVING count(*) > 1""")
SPATIAL_EXTREMES_SQL = with_gold(f", {_STATS}\n" + """
SELECT (SELECT departement FROM stats_cv ORDER BY prix_moyen DESC, departement LIMIT 1) AS departement_plus_cher,
       (SELECT departement FROM stats_cv ORDER BY prix_moyen ASC, departement LIMIT 1) AS departement_moins_cher,
       (SELECT departement FROM stats_cv WHERE cv IS NOT NULL ORDER BY cv DESC, departement LIMIT 1)
         AS departement_plus_volatile,
       count(*) AS nb_departements
FROM stats_cv HAVING count(*) > 0""")
