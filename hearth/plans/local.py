"""Prices at commune scale: by property type, beside energy ratings, and against comparable sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.config import ENERGY_CLASSES, POOR_CLASSES
from hearth.functions.numeric import round_half_even
from hearth.functions.text import MISSING_TOKENS, strip_space
from hearth.operators.aggregate import exact_medians
from hearth.plans.lake_sql import r, with_silver

#: Property types that are homes.
HOMES: tuple[str, ...] = ("maison", "appartement")
#: A sale is suspect when its price per m² is so many times its reference, or that part of it.
SUSPECT_FACTOR = 10.0


def property_type(column: Column | str = "type_local") -> Column:
    """A property type in lower case without surrounding white space; null counts as empty."""
    return F.coalesce(F.lower(strip_space(column)), F.lit(""))


def sale_commune() -> Column:
    """The full commune code of a sale, null where the sale names none.

    A code of one to three digits is local: it follows the department's code, with zeros
    between them to make five characters.
    """
    code = strip_space("code_commune")
    width = F.greatest(F.lit(5) - F.length("code_departement"), F.length(code))
    full = F.when(code.rlike("^[0-9]{1,3}$"), F.concat("code_departement", F.lpad(code, width, F.lit("0")))).otherwise(code)
    return F.when(~code.isin(*MISSING_TOKENS), full)


def suspect_sales(sales: DataFrame, factor: float = SUSPECT_FACTOR) -> DataFrame:
    """Silver sales far above or below the median price per m² of comparable sales.

    Comparable sales share department, year and property type. A price for a whole building
    that stands on a single flat is the usual cause.
    """
    typed = sales.withColumn("_type", property_type())
    keys = ["code_departement", "annee", "_type"]
    references = exact_medians(typed, keys, {"prix_m2_reference": "prix_m2"})
    compared = typed.join(references, keys)
    far = (F.col("prix_m2") > F.col("prix_m2_reference") * factor) | (F.col("prix_m2") < F.col("prix_m2_reference") / factor)
    return compared.where(far).select(*sales.columns, "prix_m2_reference")


def commune_ratings(certificates: DataFrame) -> DataFrame:
    """Per commune: certificates of a valid energy class, and how many of them are poor."""
    valid = certificates.where(F.col("classe_consommation_energie").isin(*ENERGY_CLASSES))
    return valid.groupBy(F.col("code_insee_commune_actualise").alias("commune")).agg(
        F.count("*").alias("dpe_total"), F.count_if(F.col("classe_consommation_energie").isin(*POOR_CLASSES)).alias("_poor"))


def commune_indicators(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Per commune with a sale: sales and median prices by property type, and energy ratings.

    All three medians come from the same two passes over the sales.
    """
    located = sales.select(sale_commune().alias("commune"), property_type().alias("_type"), "prix_m2").where("commune IS NOT NULL")
    of_type = {home: F.col("_type") == home for home in HOMES}
    medians = {"prix_m2_median": F.col("prix_m2")} | {
        f"prix_m2_median_{home}": F.when(is_home, F.col("prix_m2")) for home, is_home in of_type.items()}
    counts = [F.count("*").alias("nb_ventes"), *[F.count_if(is_home).alias(f"nb_{home}s") for home, is_home in of_type.items()]]
    rated = exact_medians(located, ["commune"], medians, counts).join(commune_ratings(certificates), "commune", "left")
    return rated.select("commune", "nb_ventes", *[f"nb_{home}s" for home in HOMES],
                        *[round_half_even(name, 0).alias(name) for name in medians],
                        "dpe_total", round_half_even(F.col("_poor") / F.col("dpe_total") * 100, 1).alias("pct_passoires"))


def local_energy_effect(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Per department and home type: how prices change with a commune's share of poor ratings.

    Each commune is a point, weighted by its sales: the mean logarithm of the price per m²
    against the share of classes F and G. The slope of the least-squares line comes from sums
    of deviations from the weighted means, so nearly equal values lose no digits.
    """
    homes = sales.where("prix_m2 > 0").select(
        F.col("code_departement").alias("departement"), property_type().alias("type_bien"),
        sale_commune().alias("commune"), F.log("prix_m2").alias("_log")).where(F.col("type_bien").isin(*HOMES))
    ratings = commune_ratings(certificates).select("commune", (F.col("_poor") / F.col("dpe_total")).alias("x"))
    points = (homes.groupBy("departement", "type_bien", "commune").agg(F.count("*").alias("w"), F.avg("_log").alias("y"))
              .join(ratings, "commune"))
    line = Window.partitionBy("departement", "type_bien")
    dx, dy = (F.col(c) - F.sum(F.col("w") * F.col(c)).over(line) / F.sum("w").over(line) for c in ("x", "y"))
    fitted = points.select("*", dx.alias("dx"), dy.alias("dy")).groupBy("departement", "type_bien").agg(
        F.count("*").alias("nb_communes"), F.sum("w").alias("nb_ventes"),
        F.when(F.min("x") < F.max("x"), F.try_divide(F.sum(F.expr("w * dx * dy")), F.sum(F.expr("w * dx * dx")))).alias("pente"))
    return fitted.withColumn("effet_pct", (F.exp(F.col("pente") / 10) - 1) * 100)


# DuckDB statements of what the jobs return with their default parameters.
_TYPE = "coalesce(lower(trim(type_local, E' \\t\\n\\r\\f\\v')), '')"
_COMMUNE = """CASE WHEN trim(code_commune) NOT IN ('', 'NA') THEN
    CASE WHEN regexp_full_match(trim(code_commune), '[0-9]{1,3}')
         THEN code_departement || repeat('0', greatest(5 - length(code_departement) - length(trim(code_commune)), 0)) || trim(code_commune)
         ELSE trim(code_commune) END END"""
SUSPECT_SALES_SQL = with_silver(f"""
SELECT * EXCLUDE (_t) FROM (
  SELECT *, median(prix_m2) OVER (PARTITION BY code_departement, annee, _t) AS prix_m2_reference
  FROM (SELECT *, {_TYPE} AS _t FROM silver_sales))
WHERE prix_m2 > prix_m2_reference * 10 OR prix_m2 < prix_m2_reference / 10""")
COMMUNE_INDICATORS_SQL = with_silver(f"""
SELECT s.*, n AS dpe_total, {r('100.0 * p / n', 1)} AS pct_passoires FROM (
  SELECT {_COMMUNE} AS commune, count(*) AS nb_ventes, count(*) FILTER ({_TYPE} = 'maison') AS nb_maisons,
         count(*) FILTER ({_TYPE} = 'appartement') AS nb_appartements, {r('median(prix_m2)', 0)} AS prix_m2_median,
         {r(f"median(prix_m2) FILTER ({_TYPE} = 'maison')", 0)} AS prix_m2_median_maison,
         {r(f"median(prix_m2) FILTER ({_TYPE} = 'appartement')", 0)} AS prix_m2_median_appartement
  FROM silver_sales WHERE {_COMMUNE} IS NOT NULL GROUP BY 1) s
LEFT JOIN (
  SELECT code_insee_commune_actualise AS c, count(*) AS n, count(*) FILTER (classe_consommation_energie IN ('F', 'G')) AS p
  FROM silver_certificates WHERE classe_consommation_energie IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') GROUP BY 1) ON c = commune""")
# The same line, fitted to single sales instead of weighted communes.
LOCAL_ENERGY_EFFECT_SQL = with_silver(f"""
, rated AS (
  SELECT code_insee_commune_actualise AS c, avg(CASE WHEN classe_consommation_energie IN ('F', 'G') THEN 1.0 ELSE 0.0 END) AS x
  FROM silver_certificates WHERE classe_consommation_energie IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') GROUP BY 1
), fitted AS (
  SELECT code_departement AS departement, {_TYPE} AS type_bien, count(DISTINCT c) AS nb_communes, count(*) AS nb_ventes,
         CASE WHEN min(x) < max(x) THEN regr_slope(ln(prix_m2), x) END AS pente
  FROM silver_sales JOIN rated ON c = {_COMMUNE}
  WHERE prix_m2 > 0 AND {_TYPE} IN ('maison', 'appartement') GROUP BY 1, 2
) SELECT *, (exp(pente / 10) - 1) * 100 AS effet_pct FROM fitted""")
