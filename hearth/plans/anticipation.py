"""Regulatory anticipation: how the price-rating relation and class shares move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numeric import corr0, round_half_even, sum0
from hearth.operators.relational import require_columns
from hearth.plans.lake_sql import r, with_gold
from hearth.plans.spatial import corr_sql

ANTICIPATION_REQUIRED = ("departement", "annee", "trimestre", "nb_ventes", "prix_m2_median", "dpe_total",
                         "classe_A", "classe_B", "classe_F", "classe_G")


def period_energy_effect(gold: DataFrame) -> DataFrame:
    """Per quarter across departments: price-certificate correlation, efficient and poor shares, price."""
    require_columns(gold, ANTICIPATION_REQUIRED, "gold")
    out = gold.groupBy("annee", "trimestre").agg(
        corr0("prix_m2_median", "dpe_total").alias("correlation_prix_dpe"),
        sum0("dpe_total").alias("_t"),
        (sum0("classe_A") + sum0("classe_B")).alias("_eff"),
        (sum0("classe_F") + sum0("classe_G")).alias("_poor"),
        round_half_even(F.avg("prix_m2_median"), 2).alias("prix_m2_moyen"),
        F.countDistinct("departement").alias("nb_departements"),
    )
    t = F.col("_t")
    return out.select(
        period_label(F.col("trimestre")).alias("periode"), "annee", "trimestre", "correlation_prix_dpe",
        F.when(t != 0, round_half_even(F.col("_eff") / t * 100, 2)).otherwise(0.0).alias("ratio_performants"),
        F.when(t != 0, round_half_even(F.col("_poor") / t * 100, 2)).otherwise(0.0).alias("ratio_passoires"),
        "prix_m2_moyen", "nb_departements")


def department_trends(gold: DataFrame) -> DataFrame:
    """Per department with several cells: trend of price and of certificate volume over its quarters.

    A trend is the correlation of the measure with the cell's position (0, 1, ...)
    in the department's quarter order.
    """
    require_columns(gold, ANTICIPATION_REQUIRED, "gold")
    pos = F.row_number().over(Window.partitionBy("departement").orderBy("trimestre")) - 1
    positioned = gold.withColumn("_pos", pos)
    return (positioned.groupBy("departement").agg(
        F.count("*").alias("nb_periodes"),
        corr0("prix_m2_median", "_pos").alias("tendance_prix"),
        corr0("dpe_total", "_pos").alias("tendance_dpe"),
        round_half_even(F.avg("prix_m2_median"), 2).alias("prix_m2_moyen"),
        round_half_even(F.stddev_samp("prix_m2_median"), 2).alias("prix_m2_std"),
        F.sum("nb_ventes").cast("long").alias("total_ventes"),
    ).where(F.col("nb_periodes") > 1))


def department_trends_label_aligned(gold: DataFrame) -> DataFrame:
    """Department trends correlated against global row numbers, as label-aligned pandas does.

    Gold rows are numbered 0, 1, ... in (department, quarter) order (``g``); a
    department with ``n`` cells keeps its rows with ``g < n`` and correlates them with
    ``g``. Only the first department is usually non-zero. The global number is the
    count of rows in earlier departments plus the position in the department, so the
    only global window runs over one row per department.
    """
    require_columns(gold, ANTICIPATION_REQUIRED, "gold")
    pos = F.row_number().over(Window.partitionBy("departement").orderBy("trimestre")) - 1
    sizes = gold.groupBy("departement").agg(F.count("*").alias("_n"))
    # One row per department reaches this window.
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("departement").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = (gold.withColumn("_pos", pos).join(offsets, "departement")
                .withColumn("_g", F.col("_offset") + F.col("_pos")))
    kept = numbered.where((F.col("_n") > 1) & (F.col("_g") < F.col("_n")))
    trends = kept.groupBy("departement").agg(
        corr0("prix_m2_median", "_g").alias("tendance_prix"),
        corr0("dpe_total", "_g").alias("tendance_dpe"))
    multi = sizes.where(F.col("_n") > 1).select("departement", F.col("_n").alias("nb_periodes"))
    return (multi.join(trends, "departement", "left")
            .select("departement", "nb_periodes",
                    F.coalesce("tendance_prix", F.lit(0.0)).alias("tendance_prix"),
                    F.coalesce("tendance_dpe", F.lit(0.0)).alias("tendance_dpe")))


def anticipation_signals(gold: DataFrame) -> DataFrame:
    """Last quarter minus first quarter of the period effects; needs two quarters."""
    eff = period_energy_effect(gold)
    row = F.struct("periode", "correlation_prix_dpe", "ratio_performants", "ratio_passoires", "prix_m2_moyen")
    ends = eff.agg(F.min_by(row, "trimestre").alias("d"), F.max_by(row, "trimestre").alias("f"),
                   F.count("*").alias("_n"))
    return ends.where(F.col("_n") >= 2).select(
        F.col("d.periode").alias("periode_debut"), F.col("f.periode").alias("periode_fin"),
        round_half_even(F.col("f.correlation_prix_dpe") - F.col("d.correlation_prix_dpe"), 3).alias("evolution_correlation"),
        round_half_even(F.col("f.ratio_performants") - F.col("d.ratio_performants"), 2).alias("evolution_ratio_performants"),
        round_half_even(F.col("f.ratio_passoires") - F.col("d.ratio_passoires"), 2).alias("evolution_ratio_passoires"),
        round_half_even(F.col("f.prix_m2_moyen") - F.col("d.prix_m2_moyen"), 2).alias("evolution_prix"))


def market_stability(gold: DataFrame) -> DataFrame:
    """Stability score ``100 - min(std / mean * 100, 100)`` from the rounded department trends."""
    trends = department_trends(gold)
    ratio = F.col("prix_m2_std") / F.col("prix_m2_moyen") * 100
    score = F.when((F.col("prix_m2_moyen") != 0) & F.col("prix_m2_std").isNotNull(),
                   round_half_even(F.lit(100.0) - F.least(ratio, F.lit(100.0)), 2))
    return trends.select("departement", score.alias("stabilite_marche"), "tendance_prix", "tendance_dpe",
                         "nb_periodes")


def anticipation_summary(gold: DataFrame) -> DataFrame:
    """Quarters and multi-quarter departments analysed, with the first and last period labels."""
    quarters = gold.agg(F.countDistinct("trimestre").alias("nb_periodes"),
                        F.min("trimestre").alias("_first"), F.max("trimestre").alias("_last"))
    multi = department_trends(gold).agg(F.count("*").alias("nb_departements"))
    first, last = F.col("_first"), F.col("_last")
    return quarters.select(
        "nb_periodes", multi.select("nb_departements").scalar().alias("nb_departements"),
        F.when(first.isNotNull(), period_label(first)).otherwise("N/A").alias("periode_debut"),
        F.when(last.isNotNull(), period_label(last)).otherwise("N/A").alias("periode_fin"))


def period_label(quarter):
    """Period label of a quarter: its year, ``_`` and the quarter (``2020_2020Q1``)."""
    return F.concat_ws("_", F.substring(quarter, 1, 4), quarter)


_EFFECT = f"""effect AS (
  SELECT annee || '_' || trimestre AS periode, annee, trimestre,
         {corr_sql('prix_m2_median', 'dpe_total')} AS correlation_prix_dpe,
         CASE WHEN coalesce(sum(dpe_total), 0) <> 0 THEN
           {r('(coalesce(sum(classe_A), 0) + coalesce(sum(classe_B), 0)) / sum(dpe_total) * 100', 2)} ELSE 0.0 END
           AS ratio_performants,
         CASE WHEN coalesce(sum(dpe_total), 0) <> 0 THEN
           {r('(coalesce(sum(classe_F), 0) + coalesce(sum(classe_G), 0)) / sum(dpe_total) * 100', 2)} ELSE 0.0 END
           AS ratio_passoires,
         {r('avg(prix_m2_median)', 2)} AS prix_m2_moyen, count(DISTINCT departement) AS nb_departements
  FROM gold GROUP BY annee, trimestre)"""
_TRENDS = f"""pos AS (
  SELECT *, row_number() OVER (PARTITION BY departement ORDER BY trimestre) - 1 AS p FROM gold),
trends AS (
  SELECT departement, count(*) AS nb_periodes, {corr_sql('prix_m2_median', 'p')} AS tendance_prix,
         {corr_sql('dpe_total', 'p')} AS tendance_dpe, {r('avg(prix_m2_median)', 2)} AS prix_m2_moyen,
         {r('stddev_samp(prix_m2_median)', 2)} AS prix_m2_std, sum(nb_ventes)::BIGINT AS total_ventes
  FROM pos GROUP BY 1 HAVING count(*) > 1)"""

# DuckDB statements of the anticipation tables.
PERIOD_ENERGY_EFFECT_SQL = with_gold(f", {_EFFECT}\nSELECT * FROM effect")
DEPARTMENT_TRENDS_SQL = with_gold(f", {_TRENDS}\nSELECT * FROM trends")
DEPARTMENT_TRENDS_LABEL_ALIGNED_SQL = with_gold(f""",
g AS (SELECT *, row_number() OVER (ORDER BY departement, trimestre) - 1 AS g,
             count(*) OVER (PARTITION BY departement) AS n FROM gold),
kept AS (SELECT * FROM g WHERE n > 1 AND g < n),
t AS (SELECT departement, {corr_sql('prix_m2_median', 'g')} AS tendance_prix,
             {corr_sql('dpe_total', 'g')} AS tendance_dpe FROM kept GROUP BY 1)
SELECT d.departement, d.n AS nb_periodes, coalesce(t.tendance_prix, 0.0) AS tendance_prix,
       coalesce(t.tendance_dpe, 0.0) AS tendance_dpe
FROM (SELECT DISTINCT departement, n FROM g WHERE n > 1) d LEFT JOIN t USING (departement)""")
ANTICIPATION_SIGNALS_SQL = with_gold(f", {_EFFECT}\n" + f"""
SELECT d.periode AS periode_debut, f.periode AS periode_fin,
       {r('f.correlation_prix_dpe - d.correlation_prix_dpe', 3)} AS evolution_correlation,
       {r('f.ratio_performants - d.ratio_performants', 2)} AS evolution_ratio_performants,
       {r('f.ratio_passoires - d.ratio_passoires', 2)} AS evolution_ratio_passoires,
       {r('f.prix_m2_moyen - d.prix_m2_moyen', 2)} AS evolution_prix
FROM (SELECT * FROM effect ORDER BY trimestre LIMIT 1) d, (SELECT * FROM effect ORDER BY trimestre DESC LIMIT 1) f
WHERE (SELECT count(*) FROM effect) >= 2""")
MARKET_STABILITY_SQL = with_gold(f", {_TRENDS}\n" + f"""
SELECT departement,
       CASE WHEN prix_m2_moyen <> 0 AND prix_m2_std IS NOT NULL THEN
         {r('100.0 - least(prix_m2_std / prix_m2_moyen * 100, 100.0)', 2)} END AS stabilite_marche,
       tendance_prix, tendance_dpe, nb_periodes
FROM trends""")
ANTICIPATION_SUMMARY_SQL = with_gold(f", {_TRENDS}\n" + """
SELECT (SELECT count(DISTINCT trimestre) FROM gold) AS nb_periodes, (SELECT count(*) FROM trends) AS nb_departements,
       coalesce((SELECT substr(min(trimestre), 1, 4) || '_' || min(trimestre) FROM gold), 'N/A') AS periode_debut,
       coalesce((SELECT substr(max(trimestre), 1, 4) || '_' || max(trimestre) FROM gold), 'N/A') AS periode_fin""")
