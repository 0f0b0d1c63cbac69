"""Segmentation of departments by their mean price against the whole market.

A department's mean ``m`` is the mean of its cells' median prices rounded to two
decimals; ``mu`` and ``sigma`` are the unrounded mean and sample standard
deviation over all cells. Ordered rules with strict comparisons label each
department; the first rule that holds wins. ``mu`` and ``sigma`` come in as scalar
subqueries, so no cross join or single-partition window is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import round_half_even, sum0, threshold_label

Threshold = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleSet:
    """Labels of a segmentation: ordered ``(op, threshold(mu, sigma), label)`` rules and a default."""

    column: str
    rules: tuple[tuple[str, Threshold, str], ...]
    default: str

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for _, _, label in self.rules) + (self.default,)


@dataclass(frozen=True)
class Market:
    """Global price statistics over all cells, as scalar columns."""

    mu: Column
    sigma: Column


def market(gold: DataFrame) -> Market:
    """``mu`` and ``sigma`` of the cells' median price, unrounded."""
    stats = gold.agg(F.avg("prix_m2_median").alias("mu"), F.stddev_samp("prix_m2_median").alias("sigma"))
    return Market(stats.select("mu").scalar(), stats.select("sigma").scalar())


def department_profile(gold: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Per department: rounded mean and std, min, max, cells, sales, certificates and class sums."""
    p = F.col("prix_m2_median")
    return gold.groupBy("departement").agg(
        round_half_even(F.avg(p), 2).alias("m"),
        F.stddev_samp(p).alias("_std"),
        F.min(p).alias("_min"),
        F.max(p).alias("_max"),
        F.count("*").alias("nb_periodes"),
        F.sum("nb_ventes").cast("long").alias("total_ventes"),
        sum0("dpe_total").cast("long").alias("total_dpe"),
        *[sum0(f"classe_{c}").cast("long").alias(f"_sum_{c}") for c in classes],
    )


def label_departments(gold: DataFrame, rules: RuleSet, classes: Sequence[str]) -> DataFrame:
    """Every department's profile with its segment label in ``rules.column``."""
    mk = market(gold)
    profile = department_profile(gold, classes)
    compiled = [(op, fn(mk.mu, mk.sigma), label) for op, fn, label in rules.rules]
    return profile.withColumn(rules.column, threshold_label("m", compiled, rules.default))


def labelled_cells(gold: DataFrame, labels: DataFrame, rules: RuleSet) -> DataFrame:
    """Gold cells with their department's label (one label row per department)."""
    return gold.join(labels.select("departement", rules.column), "departement", "inner")


def all_labels(gold: DataFrame, rules: RuleSet) -> DataFrame:
    """The segment labels, in rule order, as a small table."""
    return gold.sparkSession.createDataFrame([(i, lab) for i, lab in enumerate(rules.labels)],
                                             ["_order", rules.column])


def segment_class_totals(gold: DataFrame, labels: DataFrame, rules: RuleSet,
                         classes: Sequence[str]) -> DataFrame:
    """Class totals per segment and class; segments without departments give zeros."""
    sums = labels.groupBy(rules.column).agg(*[sum0(f"_sum_{c}").alias(f"_t_{c}") for c in classes])
    full = all_labels(gold, rules).join(sums, rules.column, "left")
    pairs = F.array(*[F.struct(F.lit(c).alias("classe"), F.coalesce(F.col(f"_t_{c}"), F.lit(0)).cast("long")
                               .alias("total")) for c in classes])
    return full.select(rules.column, F.inline(pairs))


def segment_energy_ratios(labels: DataFrame, rules: RuleSet, efficient: Sequence[str],
                          poor: Sequence[str], classes: Sequence[str]) -> DataFrame:
    """Per segment with certificates: total, efficient and poor shares, and efficient per poor.

    The last ratio is +Infinity when the segment has no poor home.
    """
    sums = labels.groupBy(rules.column).agg(*[sum0(f"_sum_{c}").alias(f"_t_{c}") for c in classes])
    total = sum((F.col(f"_t_{c}") for c in classes[1:]), F.col(f"_t_{classes[0]}"))
    eff = sum((F.col(f"_t_{c}") for c in efficient[1:]), F.col(f"_t_{efficient[0]}"))
    bad = sum((F.col(f"_t_{c}") for c in poor[1:]), F.col(f"_t_{poor[0]}"))
    ratio = F.when(bad != 0, round_half_even(eff / bad, 2)).otherwise(F.lit(float("inf")))
    return (sums.withColumn("total_logements", total.cast("long"))
            .where(F.col("total_logements") > 0)
            .select(rules.column, "total_logements",
                    round_half_even(eff / F.col("total_logements") * 100, 2).alias("ratio_performants"),
                    round_half_even(bad / F.col("total_logements") * 100, 2).alias("ratio_passoires"),
                    ratio.alias("ratio_performants_passoires")))


def segment_members(gold: DataFrame, labels: DataFrame, rules: RuleSet, with_sigma: bool = False) -> DataFrame:
    """Sorted department codes of every segment (empty list when none) and the market mean."""
    mk = market(gold)
    grouped = labels.groupBy(rules.column).agg(F.sort_array(F.collect_list("departement")).alias("_m"))
    full = all_labels(gold, rules).join(grouped, rules.column, "left")
    cols = [rules.column,
            F.coalesce(F.col("_m"), F.array().cast("array<string>")).alias("departements"),
            round_half_even(mk.mu, 2).alias("prix_m2_moyen_global")]
    if with_sigma:
        cols.append(round_half_even(mk.sigma, 2).alias("prix_m2_std_global"))
    return full.select(*cols)


def segment_cell_stats(gold: DataFrame, labels: DataFrame, rules: RuleSet) -> DataFrame:
    """Per segment with departments, over all its departments' cells: count, mean, std, corr, sales."""
    from hearth.functions.numeric import corr0
    cells = labelled_cells(gold, labels, rules)
    p = F.col("prix_m2_median")
    return cells.groupBy(rules.column).agg(
        F.countDistinct("departement").alias("nb_departements"),
        F.count("*").alias("_cells"),
        F.avg(p).alias("_mean"),
        F.stddev_samp(p).alias("_std"),
        corr0("prix_m2_median", "dpe_total").alias("correlation_prix_dpe"),
        F.sum("nb_ventes").cast("long").alias("total_ventes"),
    )
