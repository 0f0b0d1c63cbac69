"""Joins of the lake, each written so that no side is larger than it must be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def commune_pairs(sales: DataFrame, certificates: DataFrame, sale_key: Column,
                  certificate_key: Column, class_col: Column) -> DataFrame:
    """Sizes of the many-to-many pairing of sales with certificates of the same commune.

    Pairing every sale with every certificate of its commune multiplies rows (a
    commune holding a tenth of both sides gives a hundredth of all pairs squared), so
    both sides are first reduced to one row per commune (sales: count and price sum)
    and per commune and class (certificates: count). Joining those reductions gives,
    per commune and class, the exact pair count ``n * w`` and the exact sum of prices
    over the pairs ``s * w``. Keys are compared null-safely: a null commune pairs with
    a null commune.
    """
    s = (sales.select(sale_key.alias("_key"), F.col("prix_m2"))
         .groupBy("_key").agg(F.count("*").alias("nb_ventes"), F.sum("prix_m2").alias("_s")))
    c = (certificates.select(certificate_key.alias("_ckey"), class_col.alias("classe"))
         .where(F.col("classe").isNotNull())
         .groupBy("_ckey", "classe").agg(F.count("*").alias("nb_certificats")))
    joined = s.join(c, s["_key"].eqNullSafe(c["_ckey"]), "inner")
    return joined.select(
        F.col("_key").alias("code_commune"), "classe", "nb_ventes", "nb_certificats",
        (F.col("nb_ventes") * F.col("nb_certificats")).alias("nb_paires"),
        (F.col("_s") * F.col("nb_certificats")).alias("prix_m2_somme"),
    )


def scalar(one_row: DataFrame, column: Column | str) -> Column:
    """A value of a one-row aggregate as a scalar subquery, usable in any expression.

    Global statistics (the mean over all cells, a grand total) are attached this
    way instead of by a cross join; Spark evaluates the subquery once.
    """
    return one_row.select(column).scalar()
