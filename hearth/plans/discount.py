"""Energy discount: price per m² of sales paired by commune with D, F and G certificates.

Every sale is paired with every certificate of its commune, with no time condition,
so a sale counts once per matching certificate. The pairs are never built: each side
is reduced per commune (and class) first and the pair statistics are products of
the reductions (see :func:`hearth.operators.joins.commune_pairs`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import round_half_even
from hearth.operators.joins import commune_pairs
from hearth.plans.lake_sql import r, with_silver

DISCOUNT_CLASSES: tuple[str, ...] = ("D", "F", "G")
REFERENCE_CLASS = "D"


def commune_class_pairs(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Pairs and summed price per commune and class of the sale-certificate pairing."""
    return commune_pairs(sales, certificates, F.col("code_commune"),
                         F.col("code_insee_commune_actualise"), F.col("classe_consommation_energie"))


def full_commune_key(department: Column | str = "code_departement", commune: Column | str = "code_commune") -> Column:
    """A five-character commune code rebuilt from the department and a local number.

    A code of at most three characters is the local number: it is left-padded with
    ``0`` to 5 minus the department code's length and prefixed with the department.
    A longer code is taken as written.
    """
    d = F.col(department) if isinstance(department, str) else department
    c = F.col(commune) if isinstance(commune, str) else commune
    width = F.lit(5) - F.length(d)
    padded = F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
    return F.when(F.length(c) <= 3, F.concat(d, padded)).otherwise(c)


def discount_from_pairs(pairs: DataFrame, classes: Sequence[str] = DISCOUNT_CLASSES,
                        reference: str = REFERENCE_CLASS) -> DataFrame:
    """Mean price over the pairs of each class and its discount against the reference class.

    The discount ``(ref - x) / ref * 100`` uses the rounded means; it is null for the
    reference class and for every class when the reference has no pair.
    """
    # One aggregation gives every class's pairs and price sum, so the reference
    # mean is at hand without a second pass over the pairs.
    sums = pairs.agg(*[agg for c in classes for agg in (
        F.coalesce(F.sum(F.when(F.col("classe") == c, F.col("nb_paires"))), F.lit(0)).alias(f"_n_{c}"),
        F.sum(F.when(F.col("classe") == c, F.col("prix_m2_somme"))).alias(f"_s_{c}"))])
    mean = {c: round_half_even(F.col(f"_s_{c}") / F.col(f"_n_{c}"), 2) for c in classes}
    ref = F.when(F.col(f"_n_{reference}") > 0, mean[reference])
    rows = F.array(*[F.struct(
        F.lit(c).alias("classe"),
        F.col(f"_n_{c}").cast("long").alias("nb_paires"),
        mean[c].alias("prix_m2_moyen"),
        (F.when((ref != 0), round_half_even((ref - mean[c]) / ref * 100, 2)) if c != reference
         else F.lit(None).cast("double")).alias("decote_pct"),
    ) for c in classes])
    return sums.select(F.inline(rows)).where(F.col("nb_paires") > 0)


def energy_discount(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Discount of F and G against D on the commune codes as written."""
    return discount_from_pairs(commune_class_pairs(sales, certificates))


def energy_discount_full_code(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Discount of F and G against D, with sale communes rebuilt as full codes."""
    pairs = commune_pairs(sales, certificates, full_commune_key(),
                          F.col("code_insee_commune_actualise"), F.col("classe_consommation_energie"))
    return discount_from_pairs(pairs)


def _discount_sql(sale_key: str) -> str:
    return with_silver(f"""
, pairs AS (
  SELECT c.classe_consommation_energie AS classe, s.prix_m2
  FROM (SELECT *, {sale_key} AS _key FROM silver_sales) s
  JOIN silver_certificates c ON s._key IS NOT DISTINCT FROM c.code_insee_commune_actualise
  WHERE c.classe_consommation_energie IN ('D', 'F', 'G')
), per_class AS (
  SELECT classe, count(*) AS nb_paires, {r('avg(prix_m2)', 2)} AS prix_m2_moyen FROM pairs GROUP BY 1
)
SELECT classe, nb_paires, prix_m2_moyen,
       CASE WHEN classe <> 'D' THEN {r("(d.m - prix_m2_moyen) / nullif(d.m, 0) * 100", 2)} END AS decote_pct
FROM per_class LEFT JOIN (SELECT prix_m2_moyen AS m FROM per_class WHERE classe = 'D') d ON TRUE""")


# DuckDB statements that build the pairs one by one.
ENERGY_DISCOUNT_SQL = _discount_sql("code_commune")
ENERGY_DISCOUNT_FULL_CODE_SQL = _discount_sql(
    "CASE WHEN length(code_commune) <= 3 THEN code_departement || "
    "CASE WHEN length(code_commune) < 5 - length(code_departement) "
    "THEN lpad(code_commune, CAST(5 - length(code_departement) AS INTEGER), '0') ELSE code_commune END "
    "ELSE code_commune END")
COMMUNE_CLASS_PAIRS_SQL = with_silver("""
, s AS (SELECT code_commune, count(*) AS n, sum(prix_m2) AS p FROM silver_sales GROUP BY 1),
c AS (SELECT code_insee_commune_actualise AS k, classe_consommation_energie AS classe, count(*) AS w
      FROM silver_certificates WHERE classe_consommation_energie IS NOT NULL GROUP BY 1, 2)
SELECT s.code_commune, c.classe, s.n AS nb_ventes, c.w AS nb_certificats, s.n * c.w AS nb_paires,
       s.p * c.w AS prix_m2_somme
FROM s JOIN c ON s.code_commune IS NOT DISTINCT FROM c.k""")
