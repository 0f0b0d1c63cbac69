"""Schema checks, projections, filters and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.sinks import stored


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, names: Sequence[str], what: str = "input") -> None:
    """Refuse input that lacks any of ``names``; checked on the schema, before planning."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def pinned_select(df: DataFrame, keep: Sequence[str], computed: dict[str, Column]) -> DataFrame:
    """``keep`` and the ``computed`` columns, evaluated at this point of the plan.

    The computed columns come out of a one-row generator. A later filter on them
    therefore stays above it: without the generator Catalyst would push the filter
    below an aggregation or copy a costly expression (a JSON parse, a path parse)
    into every condition that reads it.
    """
    row = F.struct(*[c.alias(name) for name, c in computed.items()])
    return df.select(*keep, F.inline(F.array(row)))


def filter_all_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is above 0; a null fails."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return df.where(cond)


def repeat_rows(df: DataFrame, times: str, portion: int = 1000) -> DataFrame:
    """Each row as often as its column ``times`` says; that column goes.

    A row is first cut into portions, which are dealt to all tasks before they are
    repeated, so a row with a huge count keeps no task busy alone.
    """
    left = F.col(times) - F.col("_portion") * portion
    portions = df.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / portion))).alias("_portion"))
    dealt = portions.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    repeated = dealt.select("*", F.explode(F.sequence(F.lit(1), F.least(left, F.lit(portion)))).alias("_copy"))
    return repeated.drop(times, "_portion", "_copy")


def number_rows(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... without gaps, in any order.

    No task holds a whole group: each counts its own rows of a group, and the counts of the
    tasks before it say where its numbers begin.
    """
    placed = stored(df.sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_place")))
    group = F.struct(*keys)
    runs = placed.groupBy(group.alias("_group"), F.col("_task").alias("_run")).agg(F.count("*").alias("_n"), F.min("_place").alias("_start"))
    before = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_group", "_run", (F.col("_start") - F.coalesce(F.sum("_n").over(before), F.lit(0)) - 1).alias("_start"))
    numbered = placed.join(starts, (F.col("_task") == F.col("_run")) & (group == F.col("_group")))
    return numbered.select(*df.columns, (F.col("_place") - F.col("_start")).alias(alias))


def membership_check(expected: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Compare two sets of codes: one row per code in either, with both memberships.

    Gives ``key``, ``attendu`` (in expected), ``charge`` (in loaded) and
    ``conforme`` (in both).
    """
    e = expected.select(F.col(key)).distinct().withColumn("attendu", F.lit(True))
    l_ = loaded.select(F.col(key)).distinct().withColumn("charge", F.lit(True))
    both = e.join(l_, key, "full")
    return both.select(
        key,
        F.coalesce("attendu", F.lit(False)).alias("attendu"),
        F.coalesce("charge", F.lit(False)).alias("charge"),
        (F.coalesce("attendu", F.lit(False)) & F.coalesce("charge", F.lit(False))).alias("conforme"),
    )
