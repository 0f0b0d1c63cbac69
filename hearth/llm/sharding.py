"""Shards of nearly equal bytes by sampled splitters, in DataFrame functions alone.

Texts that fill a good part of a shard, often in many copies, are few: each goes whole to the
shard with the most room. The others follow by ranges. They are ordered by a hash of their text
and one of their key, so copies of a text lie side by side. A sample in which a record's chance grows with its size gives boundaries that
part the order into many ranges of about equal bytes; a range that is too full is sampled
again and subdivided. Exact totals of the ranges then show in which range each shard ends,
and only those few ranges are sorted to find the ends exactly. From there on a record's
shard follows from a look at the few large texts and comparisons with the shards' first keys;
no shuffle is needed.
"""

from __future__ import annotations

import heapq
import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.sinks import stored

#: Ranges that the sample aims at for each shard, and sampled records for each range.
RANGES_PER_SHARD, SAMPLES_PER_RANGE = 8, 32
#: A text whose copies fill more than this share of a shard is placed before the others.
LARGE = 0.03

Key = tuple[int, int]
#: No record's key lies after this one.
LAST: Key = ((1 << 63) - 2, (1 << 63) - 2)


def record_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text (none if null) and 8 for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def order_keys(key: str, text: str) -> list[Column]:
    """Hashes of the text and of the key, the order in which shards follow each other."""
    return [F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_text"), F.xxhash64(F.col(key)).alias("_key")]


def place(bounds: list[Key]) -> Column:
    """How many of the sorted boundaries lie at or before a record, by binary comparisons."""

    def part(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        text, key = (f"({x + 1}L - 1L)" for x in bounds[middle])  # the least long has no literal
        before = f"_text < {text} OR (_text = {text} AND _key < {key})"
        return f"CASE WHEN {before} THEN {part(low, middle)} ELSE {part(middle + 1, high)} END"

    return F.expr(part(0, len(bounds)))


def _sampled(rows: DataFrame, ranges: int, total: int) -> list[Key]:
    """Boundaries that part the rows into about `ranges` ranges of equal size."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("_key", "_text", F.lit("sample")), F.lit(1 << 40)) / (1 << 40)
    # A record as large as several steps of the sample stands for as many of them.
    drawn = rows.where(chance < F.col("size") * (wanted / total)).select(
        "_text", "_key", F.greatest(F.lit(1), F.floor(F.col("size") * (wanted / total))).alias("n")
    )
    order = Window.orderBy("_text", "_key")
    step = F.floor((F.sum("n").over(order) - 1) / SAMPLES_PER_RANGE)
    cuts = drawn.select("_text", "_key", step.alias("step")).groupBy("step").agg(F.min(F.struct("_text", "_key")).alias("k"))
    found = sorted({(r.k["_text"], r.k["_key"]) for r in cuts.where("step > 0").collect()})
    # A text is parted only where it holds several boundaries.
    texts = [t for t, _ in found]
    return sorted({(t, k) if texts.count(t) > 1 else (t, -(1 << 63)) for t, k in found})


def cut_ranges(rows: DataFrame, ranges: int) -> tuple[list[Key], dict[int, int]]:
    """Boundaries that part the rows into about `ranges` ranges of equal size, and their sizes.

    rows has _text, _key (see order_keys) and size. Only figures of ranges come to the Spark driver.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return [], {}
    bounds = _sampled(rows, ranges, total)
    figures = lambda: {r.range: r.size for r in rows.groupBy(place(bounds).alias("range")).agg(F.sum("size").alias("size")).collect()}
    sizes = figures()
    if full := {i: size for i, size in sizes.items() if size > 3 * total / ranges}:
        inside = rows.where(place(bounds).isin(*full))
        held = sum(full.values())
        bounds = sorted({*bounds, *_sampled(inside, 4 * (held * ranges // total + 1), held)})
        sizes = figures()
    return bounds, sizes


def place_large(rows: DataFrame, shards: int) -> tuple[DataFrame, list[int]]:
    """Shards of the large texts (_text, large), and the room that they leave in each shard.

    The largest come first, each to the shard with the most room. One that fits nowhere whole
    stays out and is parted like a range. At most shards / LARGE texts are large.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    room = [(s, total * (s + 1) // shards - total * s // shards) for s in range(shards)]
    free = [(-size, s) for s, size in room]
    heapq.heapify(free)
    texts = rows.groupBy("_text").agg(F.sum("size").alias("size")).where(F.col("size") > LARGE * total / shards)
    placed = []
    for size, text in sorted(((r["size"], r["_text"]) for r in texts.collect()), reverse=True):
        left, shard = free[0]
        if size <= -left:
            heapq.heapreplace(free, (left + size, shard))
            placed.append((text, shard))
    listed = F.from_json(F.lit(json.dumps([{"_text": text, "large": shard} for text, shard in placed])), "array<struct<_text:long,large:int>>")
    return rows.sparkSession.range(1).select(F.inline(listed)), [-left for left, _ in sorted(free, key=lambda f: f[1])]


def first_keys(rows: DataFrame, room: list[int]) -> list[Key]:
    """First key of each shard but the first, when the rows fill the shards' room in their order.

    Copies of a text stay together unless it is large. Rows that agree in both hashes do too.
    """
    bounds, sizes = cut_ranges(rows, len(room) * RANGES_PER_SHARD)
    if not sizes:
        return []
    ends = list(accumulate(room))[:-1]
    starts = dict(enumerate(accumulate((sizes.get(i, 0) for i in range(len(bounds) + 1)), initial=0)))
    held_in = {s: max(i for i, x in starts.items() if x <= end and sizes.get(i)) for s, end in enumerate(ends, 1)}
    cut = sorted({*held_in.values()})
    begin = F.create_map(*(F.lit(x) for i in cut for x in (i, starts[i])))
    near = rows.select("_text", "_key", "size", place(bounds).alias("range")).where(F.col("range").isin(*cut))
    near = near.withColumn("end", begin[F.col("range")] + F.sum("size").over(Window.partitionBy("range").orderBy("_text", "_key")))
    copies = Window.partitionBy("range", "_text")
    group, last = F.sum("size").over(copies), F.max("end").over(copies)
    middle = F.when(group <= LARGE * sum(room) / len(room), last - group / 2).otherwise(F.col("end") - F.col("size") / 2)
    passed = F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("middle"))
    near = near.withColumn("middle", middle).withColumn("shard", F.size(passed))
    firsts = near.groupBy("range", "shard").agg(F.min(F.struct("_text", "_key")).alias("k")).collect()
    found = []
    for s, i in held_in.items():
        later = [tuple(r.k) for r in firsts if r.range == i and r.shard >= s]
        found.append(min(later, default=bounds[i] if i < len(bounds) else LAST))
    return found


def _with_shards(df: DataFrame, rows: DataFrame, shards: int) -> DataFrame:
    """df, which has _text and _key, with the shards that the sizes of rows lead to."""
    large, room = place_large(rows, shards)
    firsts = first_keys(rows.join(F.broadcast(large), "_text", "left_anti"), room) if shards > 1 else []
    return df.join(F.broadcast(large), "_text", "left").withColumn("shard", F.coalesce("large", place(firsts))).drop("large")


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows with their shard, 0 to shards - 1, of nearly equal bytes.

    A null text counts as an empty one. Copies of a text share a shard wherever one has room for
    all of them. Rows equal in key and text share a shard. A column of df named shard is
    replaced; an empty table gives an empty result.
    """
    narrow = stored(df.select(*order_keys(key, text), record_size(text).alias("size")))
    row = F.struct(*(F.col(c) for c in df.columns if c.lower() != "shard")).alias("row")
    return _with_shards(df.select(row, *order_keys(key, text)), narrow, shards).select("row.*", "shard")


def shard_layout(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size, text_crc32, shard and slot of each row; slots of a shard count from 0.

    Null and repeated texts or rows: see assign_shards.
    """
    checksum = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32")
    rows = stored(df.select(F.col(key), record_size(text).alias("size"), checksum, *order_keys(key, text)))
    bounds, _ = cut_ranges(rows, shards * RANGES_PER_SHARD)
    rows = _with_shards(rows, rows, shards).withColumn("_range", place(bounds))
    counted = sorted(map(tuple, rows.groupBy("shard", "_range").count().collect()))
    before, seen = {}, {}
    for shard, part, n in counted:
        before[shard * (len(bounds) + 1) + part] = seen.get(shard, 0)
        seen[shard] = seen.get(shard, 0) + n
    order = Window.partitionBy("shard", "_range").orderBy("_text", "_key")
    if before:
        earlier = F.create_map(*(F.lit(x) for item in before.items() for x in item))
        offset = earlier[F.col("shard") * (len(bounds) + 1) + F.col("_range")]
    else:
        offset = F.lit(0)
    slot = (offset + F.row_number().over(order) - 1).cast("long")
    return rows.select(key, "size", "text_crc32", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
