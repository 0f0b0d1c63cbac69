"""Hedonic price model: price per m² explained by energy class and department.

Sales and certificates meet only through their commune, so the model is fitted on
the commune pairing of the energy discount: every sale paired with every
certificate of its commune. The pairs are never built. Within one commune and
class all pairs share the same regressors, so a least-squares fit on the group
means weighted by the group's pair count gives exactly the coefficients of the fit
on the pairs themselves; the groups number communes times classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.config import ENERGY_CLASSES
from hearth.functions.numeric import round_half_even
from hearth.sources.sinks import stored

REFERENCE_CLASS = "D"


def pair_groups(sales: DataFrame, certificates: DataFrame, classes: Sequence[str] = ENERGY_CLASSES) -> DataFrame:
    """Per commune, department and valid class: pair count and mean price and summed squared price over the pairs.

    Sales are reduced per commune and department, certificates per commune and
    class (both with partial aggregation, so a hot commune stays cheap), and the
    two reductions are joined on the commune, nulls matching nulls.
    """
    sale_sums = (sales.groupBy("code_commune", "code_departement")
                 .agg(F.count("*").alias("_n"), F.sum("prix_m2").alias("_s"),
                      F.sum(F.col("prix_m2") * F.col("prix_m2")).alias("_q")))
    cert_counts = (certificates.where(F.col("classe_consommation_energie").isin(*classes))
                   .groupBy(F.col("code_insee_commune_actualise").alias("_c"),
                            F.col("classe_consommation_energie").alias("classe"))
                   .agg(F.count("*").alias("_w")))
    groups = sale_sums.join(cert_counts, sale_sums["code_commune"].eqNullSafe(cert_counts["_c"]))
    return groups.select(
        "code_commune", "code_departement", "classe",
        (F.col("_n") * F.col("_w")).cast("double").alias("nb_paires"),
        (F.col("_s") / F.col("_n")).alias("prix_m2_moyen"),
        (F.col("_q") * F.col("_w")).alias("somme_carres"))


def hedonic_price_model(sales: DataFrame, certificates: DataFrame, reference: str = REFERENCE_CLASS) -> DataFrame:
    """Class effects on price per m² against the reference class, holding the department fixed.

    One row per energy class present: the coefficient (euros per m² relative to
    ``reference``, 0 for the reference), the pairs behind it and the fit's R².
    """
    groups = stored(pair_groups(sales, certificates).where(F.col("code_departement").isNotNull()))
    indexed = groups.withColumn("_ref", (F.col("classe") == reference).cast("int"))
    class_idx = StringIndexer(inputCol="classe", outputCol="_ci", stringOrderType="alphabetAsc").fit(indexed)
    dept_idx = StringIndexer(inputCol="code_departement", outputCol="_di").fit(indexed)
    staged = dept_idx.transform(class_idx.transform(indexed))
    encoded = OneHotEncoder(inputCols=["_ci", "_di"], outputCols=["_cv", "_dv"], dropLast=True).fit(staged)
    labels = class_idx.labels
    features = VectorAssembler(inputCols=["_cv", "_dv"], outputCol="features").transform(encoded.transform(staged))
    model = LinearRegression(featuresCol="features", labelCol="prix_m2_moyen", weightCol="nb_paires",
                             regParam=0.0, solver="normal").fit(features)
    # The fit sees group means; its R² is that of the single pairs.
    n, y, fit = F.col("nb_paires"), F.col("prix_m2_moyen"), F.col("prediction")
    sums = model.transform(features).agg(
        F.sum(n).alias("n"), F.sum(n * y).alias("y"), F.sum("somme_carres").alias("yy"),
        F.sum(F.col("somme_carres") - 2 * n * y * fit + n * fit * fit).alias("left")).first()
    spread = sums["yy"] - sums["y"] ** 2 / sums["n"]
    r2 = 1 - sums["left"] / spread if spread > 0 else 0.0
    # Class i of the alphabetical labels (but the last, dropped) has coefficient i.
    raw = {c: (float(model.coefficients[i]) if i < len(labels) - 1 else 0.0) for i, c in enumerate(labels)}
    base = raw.get(reference, 0.0)
    spark = sales.sparkSession
    effects = spark.createDataFrame([(c, raw[c] - base) for c in labels], "classe string, effet double")
    counts = groups.groupBy("classe").agg(F.sum("nb_paires").cast("long").alias("nb_paires"))
    return (effects.join(counts, "classe")
            .select("classe", round_half_even("effet", 2).alias("effet_prix_m2"), "nb_paires",
                    F.lit(round(r2, 4)).alias("r2")))
