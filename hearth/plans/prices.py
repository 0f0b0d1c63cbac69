"""Comparable prices: whole sales instead of single lots, and an index free of what happens to sell."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.config import DEFAULT_DEPARTMENTS, DEFAULT_YEARS
from hearth.functions.text import MISSING_TOKENS
from hearth.operators.relational import require_columns
from hearth.plans.lake_sql import SILVER_SALES_CTE
from hearth.plans.local import HOMES, property_type, sale_commune
from hearth.plans.silver import clean_sale_lines, select_sale_files

#: What the lines of one sale have in common, beside its date and price.
SALE_PLACE: tuple[str, ...] = ("nature_mutation", "code_departement", "code_commune", "no_voie", "type_de_voie", "voie")
#: The quarter in which the price index is 100.
BASE_QUARTER = "2020Q1"


def whole_sales(records: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                departments: Sequence[str] = DEFAULT_DEPARTMENTS) -> DataFrame:
    """Sales with all their lots, from the lines that the cleaning keeps.

    A sale of several lots is landed as one line for each, all with the price of the whole.
    Lines of one date, price and address are one sale, whose price is divided by the surface
    of all lots. Null, empty and ``NA`` parts of an address are the same and become null.
    """
    own = [c for c in SALE_PLACE if c not in ("code_departement", "code_commune")]
    require_columns(records, own, "sale lines")
    lines = clean_sale_lines(select_sale_files(records, years), departments, own)
    place = {c: F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)) for c in SALE_PLACE}
    keys = ["date_mutation", "valeur_fonciere", *SALE_PLACE, "annee", "trimestre"]
    sales = lines.withColumns(place).groupBy(*keys).agg(
        F.count("*").alias("nb_lots"),
        *[F.count_if(property_type() == home).alias(f"nb_{home}s") for home in HOMES],
        F.sum("surface_reelle_bati").alias("surface_totale"))
    return sales.withColumn("prix_m2", F.col("valeur_fonciere") / F.col("surface_totale"))


def quarter_terms(base: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that solves one department's comparisons of quarters for each quarter's term.

    Only quarters that comparisons connect with the base have a term; the base's is 0.
    """

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        quarters = np.unique(pairs["a"])
        a, b = np.searchsorted(quarters, pairs["a"]), np.searchsorted(quarters, pairs["b"])
        weight, gap = np.zeros((2, len(quarters), len(quarters)))
        weight[a, b], gap[a, b] = pairs["weight"], pairs["gap"]
        known, before = quarters == base, 0
        while known.sum() > before:
            before = known.sum()
            known = known | (weight[known] > 0).any(axis=0)
        free = np.flatnonzero(known & (quarters != base))
        system = np.diag(weight.sum(axis=1)) - weight
        terms = np.linalg.solve(system[np.ix_(free, free)], gap.sum(axis=1)[free])
        return pd.DataFrame({"departement": pairs["departement"].iloc[0], "trimestre": quarters[free], "term": terms})

    return solve


def price_index(sales: DataFrame, base: str = BASE_QUARTER) -> DataFrame:
    """Home prices per department and quarter, 100 in the base quarter, whatever happens to sell.

    The logarithm of the price per m² is fitted by least squares as a term of the commune and
    property type plus a term of the quarter. The first kind of term drops out when quarters
    are compared within a commune and type, which leaves one small system per department. A
    commune has at most one entry per quarter there, however many sales it holds. The index is
    null where no chain of comparisons leads to the base quarter.
    """
    homes = sales.where("prix_m2 > 0").select(
        F.col("code_departement").alias("departement"), sale_commune().alias("commune"),
        property_type().alias("type_bien"), "trimestre", F.log("prix_m2").alias("_log"))
    homes = homes.where(F.col("commune").isNotNull() & F.col("type_bien").isin(*HOMES))
    cells = homes.groupBy("departement", "commune", "type_bien", "trimestre").agg(F.count("*").alias("n"), F.avg("_log").alias("y"))
    places = cells.groupBy("departement", "commune", "type_bien").agg(
        F.sum("n").alias("all"), F.collect_list(F.struct("trimestre", "n", "y")).alias("quarters"))
    pairs = places.where(F.size("quarters") > 1).select("departement", "all", "quarters", F.explode("quarters").alias("a"))
    pairs = pairs.select("departement", "all", "a", F.explode("quarters").alias("b")).where("a.trimestre <> b.trimestre")
    weight = F.col("a.n") * F.col("b.n") / F.col("all")
    compared = pairs.groupBy("departement", F.col("a.trimestre").alias("a"), F.col("b.trimestre").alias("b")).agg(
        F.sum(weight).alias("weight"), F.sum(weight * (F.col("a.y") - F.col("b.y"))).alias("gap"))
    terms = compared.groupBy("departement").applyInPandas(quarter_terms(base), "departement string, trimestre string, term double")
    counts = cells.groupBy("departement", "trimestre").agg(F.sum("n").alias("nb_ventes"))
    term = F.when(F.col("trimestre") == base, 0.0).otherwise(F.col("term"))
    return counts.join(terms, ["departement", "trimestre"], "left").select(
        "departement", "trimestre", "nb_ventes", (F.exp(term) * 100).alias("indice"))


# DuckDB statement of the whole sales with the default parameters.
_PLACE = ", ".join(f"CASE WHEN {c} NOT IN ('', 'NA') THEN {c} END AS {c}" for c in SALE_PLACE)
WHOLE_SALES_SQL = "WITH " + SILVER_SALES_CTE.replace(
    "SELECT file_path, code_departement,", "SELECT file_path, nature_mutation, no_voie, type_de_voie, voie, code_departement,") + f"""
SELECT *, valeur_fonciere / surface_totale AS prix_m2 FROM (
  SELECT _d AS date_mutation, _v AS valeur_fonciere, {_PLACE},
         CAST(year(_d) AS INTEGER) AS annee, year(_d) || 'Q' || quarter(_d) AS trimestre, count(*) AS nb_lots,
         count(*) FILTER (lower(trim(type_local, E' \\t\\n\\r\\f\\v')) = 'maison') AS nb_maisons,
         count(*) FILTER (lower(trim(type_local, E' \\t\\n\\r\\f\\v')) = 'appartement') AS nb_appartements,
         sum(_s) AS surface_totale
  FROM sale_reasoned WHERE reason IS NULL GROUP BY ALL)"""
