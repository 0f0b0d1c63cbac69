"""Price over time: quarterly summaries, growth between quarters and class totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.config import ENERGY_CLASSES
from hearth.functions.numeric import round_half_even, sum0
from hearth.operators.aggregate import class_totals
from hearth.operators.relational import require_columns
from hearth.plans.lake_sql import r, with_gold

TEMPORAL_REQUIRED = ("departement", "annee", "trimestre", "prix_m2_median", "dpe_total")


def price_by_quarter(gold: DataFrame) -> DataFrame:
    """Per quarter: unweighted mean and sample std of the cells' median price, cells, certificates."""
    require_columns(gold, TEMPORAL_REQUIRED, "gold")
    p = F.col("prix_m2_median")
    return gold.groupBy("annee", "trimestre").agg(
        round_half_even(F.avg(p), 2).alias("prix_moyen"),
        round_half_even(F.stddev_samp(p), 2).alias("prix_std"),
        F.count("*").alias("nb_cellules"),
        sum0("dpe_total").cast("long").alias("dpe_total_somme"),
    )


def price_growth(gold: DataFrame) -> DataFrame:
    """Growth of each cell's median price against the department's previous existing quarter.

    The previous quarter is the latest earlier one present in gold, even across a
    gap; the growth is null on a department's first quarter and when that price is 0.
    """
    require_columns(gold, TEMPORAL_REQUIRED, "gold")
    p = F.col("prix_m2_median")
    prev = F.lag(p).over(Window.partitionBy("departement").orderBy("trimestre"))
    growth = F.when(prev != 0, round_half_even((p - prev) / prev * 100, 2))
    return gold.select("departement", "trimestre", p, growth.alias("croissance_prix"))


def class_totals_by_quarter(gold: DataFrame) -> DataFrame:
    """Certificates of each class A to G per quarter, across departments."""
    require_columns(gold, ("annee", "trimestre"), "gold")
    return class_totals(gold, ["annee", "trimestre"], ENERGY_CLASSES).select(
        "annee", "trimestre", "classe", F.col("total").cast("long"))


def growth_summary(gold: DataFrame) -> DataFrame:
    """Mean and sample std of the rounded growth rates, with the period covered.

    The growth rates have two decimals, so they are averaged as whole hundredths:
    the sum is exact and does not depend on the order of the rows.
    """
    growth = price_growth(gold)
    hundredths = F.rint(F.col("croissance_prix") * 100).cast("long")
    out = growth.agg(
        F.sum(hundredths).alias("_sum"), F.count(hundredths).alias("_n"),
        F.stddev_samp("croissance_prix").alias("_std"),
        F.count("*").alias("nb_periodes"),
        F.min("trimestre").alias("periode_debut"), F.max("trimestre").alias("periode_fin"),
    )
    mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n") / 100)
    return out.where(F.col("nb_periodes") > 0).select(
        round_half_even(mean, 2).alias("croissance_moyenne"),
        round_half_even("_std", 2).alias("volatilite_prix"),
        "nb_periodes", "periode_debut", "periode_fin")


_GROWTH = f"""growth AS (
  SELECT departement, trimestre, prix_m2_median,
         CASE WHEN prev <> 0 THEN {r('(prix_m2_median - prev) / prev * 100', 2)} END AS croissance_prix
  FROM (SELECT *, lag(prix_m2_median) OVER (PARTITION BY departement ORDER BY trimestre) AS prev FROM gold))"""

# DuckDB statements of the temporal tables.
PRICE_BY_QUARTER_SQL = with_gold(f"""
SELECT annee, trimestre, {r('avg(prix_m2_median)', 2)} AS prix_moyen, {r('stddev_samp(prix_m2_median)', 2)} AS prix_std,
       count(*) AS nb_cellules, coalesce(sum(dpe_total), 0)::BIGINT AS dpe_total_somme
FROM gold GROUP BY 1, 2""")
PRICE_GROWTH_SQL = with_gold(f", {_GROWTH}\nSELECT * FROM growth")
CLASS_TOTALS_BY_QUARTER_SQL = with_gold(
    "SELECT annee, trimestre, classe, coalesce(sum(n), 0)::BIGINT AS total FROM ("
    + " UNION ALL ".join(f"SELECT annee, trimestre, '{c}' AS classe, classe_{c} AS n FROM gold" for c in ENERGY_CLASSES)
    + ") GROUP BY 1, 2, 3")
GROWTH_SUMMARY_SQL = with_gold(f", {_GROWTH}\n" + f"""
SELECT {r('avg(croissance_prix)', 2)} AS croissance_moyenne, {r('stddev_samp(croissance_prix)', 2)} AS volatilite_prix,
       count(*) AS nb_periodes, min(trimestre) AS periode_debut, max(trimestre) AS periode_fin
FROM growth HAVING count(*) > 0""")
