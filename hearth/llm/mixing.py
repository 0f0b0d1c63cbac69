"""Mixing of sources to target weights by weighted sampling, in DataFrame functions alone.

Each source gets a target number of words. A target above the source's size repeats whole
epochs of it first; what is left is filled by weighted sampling without replacement: each
document draws an exponential key scaled by its quality weight, and the smallest keys are
taken until their words reach the target. Keys fall into buckets whose totals are summed
first, so only the bucket in which a source's target is reached has to be sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.sinks import stored

#: Shares of sources in their order by name; they repeat.
SHARES = (1, 2, 3)
#: Times that a document may be taken.
MOST_EPOCHS = 3
#: Smallest quality weight; it also spreads the keys evenly over buckets.
LEAST_WEIGHT = 0.25
BUCKETS = 4096
#: Sources whose targets are broadcast at most; with more of them the join shuffles.
BROADCAST_SOURCES = 100_000


def word_count(text: str | Column) -> Column:
    """Number of runs without ASCII white space in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_draws(df: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """All columns with size, the words of the text, and draw, the document's key.

    The quality weight is 1 for texts whose words have a usual mean length and less for
    those with very short or long ones.
    """
    length = F.coalesce(F.length(text), F.lit(0)) / F.greatest("size", F.lit(1))
    weight = F.when(length.between(4, 12), 1.0).when(length.between(3, 16), 0.5).otherwise(LEAST_WEIGHT)
    uniform = (F.pmod(F.xxhash64(F.lit("mix"), F.col(key)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return df.withColumn("size", word_count(text)).withColumn("draw", -F.log(uniform) / weight)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from rows of source and source_size.

    Together the targets are all sources' words, shared by SHARES. None is above MOST_EPOCHS
    times its source's size; the excess goes to the others by their shares.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    share = F.element_at(F.array(*map(F.lit, SHARES)), ((F.row_number().over(by_name) - 1) % len(SHARES) + 1).cast("int"))
    rows = sizes.withColumns({"share": share, "most": F.col("source_size") * MOST_EPOCHS})
    rows = rows.withColumn("full_at", F.col("most") / F.col("share"))
    # With the sources before this one full, what would a share of the rest be?
    before = Window.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))
    shares = F.sum("share").over(whole) - F.coalesce(F.sum("share").over(before), F.lit(0))
    rows = rows.withColumn("level", left / shares)
    # Sources that are full at the same level count in the order in which they were added up.
    place = F.struct("full_at", F.col("source").isNull().alias("unnamed"), "source", "level")
    level = F.min(F.when(F.col("level") <= F.col("full_at"), place)).over(whole)["level"]
    target = F.least(F.col("most").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("share"))
    return rows.select("source", "source_size", target.alias("target"))


def plan_mix(rows: DataFrame) -> DataFrame:
    """For each source its size, target, whole epochs and the last key of the partial one.

    rows has source, size and draw (the key). A document is in the partial epoch if its
    bucket is below `edge`, or is `edge` and its draw is at most `last`.
    """
    rows = rows.withColumn("bucket", _bucket(F.col("draw")))
    buckets = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs)
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    edges = (
        buckets.withColumn("before", before).alias("b").join(targets.alias("t"), same("b", "t"))
        .where("before <= rest AND rest < before + size")
        .select("t.source", "bucket", "before", "rest")
    )
    near = rows.alias("r").join(F.broadcast(edges.alias("e")) if _few(targets) else edges.alias("e"), same("r", "e") & (F.col("r.bucket") == F.col("e.bucket")))
    near = near.select("r.source", "size", "draw", "before", "rest")
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    last = near.withColumn("reached", reached).where("reached <= rest").groupBy("source").agg(F.max("draw").alias("last"))
    out = targets.alias("t").join(edges.alias("e"), same("t", "e"), "left").join(last.alias("l"), same("t", "l"), "left")
    return stored(out.select("t.source", "source_size", "target", "epochs", F.coalesce("bucket", F.lit(0)).alias("edge"), "last"))


def _bucket(draw: Column) -> Column:
    return F.floor((1 - F.exp(-LEAST_WEIGHT * draw)) * BUCKETS)


def _few(sources: DataFrame) -> bool:
    """Whether the sources are few enough to broadcast a row for each of them."""
    return sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES


def take(rows: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """Rows that have size and draw with source_size, target and times, by a plan of plan_mix."""
    plan = plan.withColumnRenamed("source", "_source")
    plan = F.broadcast(plan) if _few(plan) else plan
    bucket = _bucket(F.col("draw"))
    partial = (bucket < F.col("edge")) | ((bucket == F.col("edge")) & (F.col("draw") <= F.col("last")))
    times = (F.col("epochs") + F.when(partial, 1).otherwise(0)).cast("long")
    columns = [F.col(c) for c in rows.columns]
    return rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).select(*columns, "source_size", "target", times.alias("times"))


def mix_plan(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each document: key, source, size, source_size, target, times.

    size is a text's number of words; null and empty texts have 0. Rows without a source
    form one source, the last by name. Reruns take the same documents; rows that repeat a
    key are taken alike. An empty table gives an empty result.
    """
    rows = stored(with_draws(df.select(key, source, text), key, source, text).drop(text).withColumnRenamed(source, "source"))
    return take(rows, plan_mix(rows), "source").drop("draw")


def mix(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: df's rows and columns, each row as often as mix_plan takes it."""
    narrow = df.select(F.col(key).alias("_key"), F.col(source).alias("_source"), F.col(text).alias("_text"))
    rows = stored(with_draws(narrow, "_key", "_source", "_text").select(F.col("_source").alias("source"), "size", "draw"))
    whole = F.struct(*(F.col(c) for c in df.columns)).alias("_row")
    marked = with_draws(df.select(whole, F.col(key).alias("_key"), F.col(source).alias("_by"), F.col(text).alias("_text")), "_key", "_by", "_text")
    taken = take(marked.drop("_text"), plan_mix(rows), "_by").where("times > 0")
    return taken.select("_row", F.explode(F.expr("sequence(1, times)"))).select("_row.*")
