"""Green premium scenario over the cells that have A, B and D certificates.

The premium is assumed, not estimated: the median price of a cell is raised by a
fixed factor per class (15% for A, 10% for B by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.config import GREEN_PREMIUM_FACTORS
from hearth.functions.numeric import round_half_even
from hearth.operators.relational import filter_all_positive, require_columns
from hearth.plans.lake_sql import r, with_gold

PREMIUM_REQUIRED = ("departement", "trimestre", "prix_m2_median", "classe_A", "classe_B", "classe_D")


def comparable_cells(gold: DataFrame) -> DataFrame:
    """Cells where the A, B and D counts are all above 0."""
    require_columns(gold, PREMIUM_REQUIRED, "gold")
    return filter_all_positive(gold, ["classe_A", "classe_B", "classe_D"])


def _cell_classes(gold: DataFrame, factors: dict[str, float]) -> DataFrame:
    cells = comparable_cells(gold)
    per_class = cells.select("departement", "trimestre", "prix_m2_median", F.inline(F.array(*[
        F.struct(F.lit(c).alias("classe"), F.lit(f).alias("_factor"), F.col(f"classe_{c}").alias("nb_logements"))
        for c, f in factors.items()])))
    return per_class.withColumn("prix_avec_prime", F.col("prix_m2_median") * F.col("_factor"))


def premium_by_period(gold: DataFrame, factors: dict[str, float] = GREEN_PREMIUM_FACTORS) -> DataFrame:
    """Reference price, price with the premium and premium percentage per cell and class."""
    rows = _cell_classes(gold, factors)
    p = F.col("prix_m2_median")
    pct = F.when(p != 0, round_half_even((F.col("prix_avec_prime") - p) / p * 100, 2))
    return rows.select("departement", "trimestre", "classe", p.alias("prix_reference"),
                       "prix_avec_prime", pct.alias("prime_pct"), F.col("nb_logements").cast("long"))


def premium_by_department(gold: DataFrame, factors: dict[str, float] = GREEN_PREMIUM_FACTORS) -> DataFrame:
    """Mean premium, homes and cells per department and class; cells with a zero price are skipped."""
    rows = _cell_classes(gold, factors).where(F.col("prix_m2_median") != 0)
    p = F.col("prix_m2_median")
    premium = (F.col("prix_avec_prime") - p) / p * 100
    return (rows.groupBy("departement", "classe")
            .agg(round_half_even(F.avg(premium), 2).alias("prime_moyenne"),
                 F.sum("nb_logements").cast("long").alias("nb_logements_total"),
                 F.count("*").alias("nb_periodes")))


def premium_summary(gold: DataFrame, factors: dict[str, float] = GREEN_PREMIUM_FACTORS) -> DataFrame:
    """One row over all comparable cells, or none when no cell qualifies."""
    cells = comparable_cells(gold)
    p = F.col("prix_m2_median")
    fa, fb = factors.get("A", 1.15), factors.get("B", 1.10)
    out = cells.agg(
        F.count("*").alias("nb_periodes"),
        F.sum("classe_A").cast("long").alias("total_logements_A"),
        F.sum("classe_B").cast("long").alias("total_logements_B"),
        F.sum("classe_D").cast("long").alias("total_logements_D"),
        round_half_even(F.avg(p), 2).alias("prix_m2_moyen_classe_D"),
        round_half_even(F.avg(p * fa), 2).alias("prix_m2_moyen_classe_A_avec_prime"),
        round_half_even(F.avg(p * fb), 2).alias("prix_m2_moyen_classe_B_avec_prime"),
    )
    return out.where(F.col("nb_periodes") > 0)


_CELLS = "SELECT * FROM gold WHERE classe_A > 0 AND classe_B > 0 AND classe_D > 0"
_LONG = f"""cells AS ({_CELLS}), long AS (
  SELECT departement, trimestre, 'A' AS classe, prix_m2_median AS p, prix_m2_median * 1.15 AS q, classe_A AS n FROM cells
  UNION ALL
  SELECT departement, trimestre, 'B', prix_m2_median, prix_m2_median * 1.10, classe_B FROM cells)"""

# DuckDB statements of the premium tables.
PREMIUM_BY_PERIOD_SQL = with_gold(f""", {_LONG}
SELECT departement, trimestre, classe, p AS prix_reference, q AS prix_avec_prime,
       CASE WHEN p <> 0 THEN {r('(q - p) / p * 100', 2)} END AS prime_pct, n AS nb_logements FROM long""")
PREMIUM_BY_DEPARTMENT_SQL = with_gold(f""", {_LONG}
SELECT departement, classe, {r('avg((q - p) / p * 100)', 2)} AS prime_moyenne,
       sum(n)::BIGINT AS nb_logements_total, count(*) AS nb_periodes
FROM long WHERE p <> 0 GROUP BY 1, 2""")
PREMIUM_SUMMARY_SQL = with_gold(f""", cells AS ({_CELLS})
SELECT count(*) AS nb_periodes, sum(classe_A)::BIGINT AS total_logements_A, sum(classe_B)::BIGINT AS total_logements_B,
       sum(classe_D)::BIGINT AS total_logements_D, {r('avg(prix_m2_median)', 2)} AS prix_m2_moyen_classe_D,
       {r('avg(prix_m2_median * 1.15)', 2)} AS prix_m2_moyen_classe_A_avec_prime,
       {r('avg(prix_m2_median * 1.10)', 2)} AS prix_m2_moyen_classe_B_avec_prime
FROM cells HAVING count(*) > 0""")
