"""Aggregations: exact medians at any group size, extremes and class totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numeric import sum0
from hearth.sources.sinks import stored


#: A quantile found by a sketch lies within this fraction of the rows from the exact one.
SKETCH_ERROR = 1e-4


def exact_medians(df: DataFrame, keys: Sequence[str], medians: Mapping[str, Column | str],
                  aggregates: Sequence[Column] = (), margin: float = 20 * SKETCH_ERROR) -> DataFrame:
    """One row per group with the given aggregates and the exact median of each value.

    An even count gives the mean of the two middle values, a group without values null.
    Null values do not count; null keys form a group like any other.

    No task ever holds a whole group. The first pass computes the aggregates and, from a
    mergeable sketch, two values close around each median. The second counts the rows below
    and above them, and only ranks the few values between. Should a middle row lie outside,
    which the sketch's error bound excludes, its groups are searched again in a wider range.
    """
    values = {name: (F.col(c) if isinstance(c, str) else c).cast("double") for name, c in medians.items()}
    quantiles = F.array(F.lit(max(0.5 - margin, 0.0)), F.lit(min(0.5 + margin, 1.0)))
    around = [F.percentile_approx(v, quantiles, int(1 / SKETCH_ERROR)).alias(f"_{i}") for i, v in enumerate(values.values())]
    groups = stored(df.groupBy(*keys).agg(*aggregates, *around))
    both = F.struct(*keys) if keys else F.lit(True)
    brackets = groups.select(both.alias("_group"), F.array(*[F.col(f"_{i}") for i in range(len(values))]).alias("_around"))

    rows = df.select(both.alias("_row"), F.posexplode(F.array(*values.values())).alias("_which", "_v")).where("_v IS NOT NULL")
    low, high = F.col("_around")[F.col("_which")][0], F.col("_around")[F.col("_which")][1]
    side = F.when(F.col("_v") < low, -1).when(F.col("_v") > high, 1).otherwise(0)
    counts = (rows.join(brackets, F.col("_row") == F.col("_group"))
              .select("_group", "_which", side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_v"))
              .groupBy("_group", "_which", "_side", "_v").agg(F.count("*").alias("_n")))
    one = Window.partitionBy("_group", "_which")
    upto = F.sum("_n").over(one.orderBy("_side", "_v"))
    ranked = counts.select("*", upto.alias("_upto"), F.sum("_n").over(one).alias("_all"))
    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    holds = [(F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank) for rank in (lower, upper)]
    found = ranked.where(holds[0] | holds[1]).groupBy("_group").agg(
        F.max(F.col("_side") != 0).alias("_missed"),
        *[((F.max(F.when(holds[0] & (F.col("_which") == i), F.col("_v")))
            + F.max(F.when(holds[1] & (F.col("_which") == i), F.col("_v")))) / 2).alias(name)
          for i, name in enumerate(values)])
    kept = [c for c in groups.columns if c not in {f"_{i}" for i in range(len(values))}]
    result = stored(groups.join(found, both == F.col("_group"), "left").select(*kept, *values, "_missed"))
    missed = result.where("_missed")
    if missed.isEmpty():
        return result.drop("_missed")
    again = missed.select(both.alias("_group"))
    wider = exact_medians(df.join(again, both == F.col("_group"), "left_semi"), keys, medians, aggregates,
                          max(10 * margin, SKETCH_ERROR))
    return result.where("NOT coalesce(_missed, false)").drop("_missed").unionByName(wider)


def arg_extreme(key: str, metric: str, highest: bool = True) -> Column:
    """Aggregate giving the key of the highest (or lowest) non-null metric.

    A tie goes to the smallest key.
    """
    m = F.col(metric)
    order = F.struct((-m if highest else m).alias("o"), F.col(key).alias("k"))
    return F.min_by(F.col(key), F.when(m.isNotNull(), order))


def unpivot_columns(df: DataFrame, keys: Sequence[str], columns: dict[str, str],
                    name_alias: str, value_alias: str) -> DataFrame:
    """Turn the given columns into rows: ``{label: column}`` becomes (label, value)."""
    pairs = F.array(*[F.struct(F.lit(label).alias("n"), F.col(col).alias("v")) for label, col in columns.items()])
    return (df.select(*keys, F.inline(pairs))
            .withColumnRenamed("n", name_alias).withColumnRenamed("v", value_alias))


def class_totals(df: DataFrame, keys: Sequence[str], classes: Sequence[str],
                 label: str = "classe", total: str = "total") -> DataFrame:
    """Sum of every class count column per group, nulls skipped (0 if all null), as long rows."""
    sums = df.groupBy(*keys).agg(*[sum0(f"classe_{c}").alias(f"_t_{c}") for c in classes])
    return unpivot_columns(sums, keys, {c: f"_t_{c}" for c in classes}, label, total)
