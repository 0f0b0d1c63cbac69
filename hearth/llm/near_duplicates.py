"""Groups of near-duplicate texts by order MinHash.

A text's units are its runs of five words, each with the number of its occurrence. A sketch
takes the few units with the smallest hashes and keeps them in their order in the text, so
two texts agree in a sketch when they share units in the same order, which follows their edit
similarity. Texts that agree in one of several sketches are candidates. They are verified by
aligning their units within a band about the diagonal that is as wide as similar texts need.
Similarity counts the words that the aligned units cover, so one changed word costs one word
and not the five units that hold it.

Copies are joined before that. In each bucket of a sketch every text is first compared with
the text that agrees with the most others and with one text before it, which joins most
groups at two comparisons for each text. Then all texts of a bucket that are still in
different groups are compared with each other, block by block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.arrays import pieces, segment_sums, utf8
from hearth.llm.components import components
from hearth.llm.words import BASE, LOWER, mixed, numbered, shingle_hashes, word_hashes, word_places
from hearth.sources.sinks import stored

WORDS, SIMILARITY = 5, 0.8
#: Sketches of a text, and units in each. Texts of 20 words that differ in one are missed once
#: in 20, texts that share four fifths of their units hardly ever.
SKETCHES, UNITS = 20, 3
#: Texts of a bucket that are put in order at once.
CHAIN = 1024
#: Texts, and units of texts, in a block whose texts are compared at once; both are about.
BLOCK_TEXTS, BLOCK_UNITS = 128, 1 << 18


def text_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text in their order, the units before each text, and a hash of all words."""
    data = LOWER[data]
    starts, ends, counts = word_places(data, bounds)
    words = word_hashes(data, starts, ends)
    units, before = shingle_hashes(words, counts, WORDS)
    place = (np.arange(len(words)) - np.repeat(counts[:-1], np.diff(counts))).astype(np.uint64)
    whole = segment_sums(mixed(words + place * np.uint64(BASE)), counts, np.uint64)
    return numbered(units, before), before, whole


def sketches(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of SKETCHES hashes for each text that has units."""
    full = np.flatnonzero(np.diff(bounds))
    starts, sizes = bounds[:-1][full], np.diff(bounds)[full]
    bits = np.uint64(max(len(units).bit_length(), 1))
    places = np.arange(len(units), dtype=np.uint64)
    out = np.empty((len(full), SKETCHES), np.uint64)
    if not len(full):
        return out
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in range(SKETCHES):
        order = (mixed(units + np.uint64((k + 1) * BASE & 0xFFFFFFFFFFFFFFFF)) >> bits << bits) | places
        chosen = np.empty((len(full), UNITS), np.int64)
        for u in range(UNITS):
            least = np.minimum.reduceat(order, starts)
            found = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            chosen[:, u] = np.where(u < sizes, found, -1)
            order[found[u < sizes]] = top
        chosen.sort(axis=1)
        sketch = np.full(len(full), k, np.uint64)
        for u in range(UNITS):
            sketch = mixed(sketch * np.uint64(BASE) + np.where(chosen[:, u] < 0, np.uint64(0), units[chosen[:, u]]))
        out[:, k] = sketch
    return out


def longest_rise(values: np.ndarray) -> np.ndarray:
    """Places of a longest strictly rising selection of the values."""
    if (values[1:] > values[:-1]).all():
        return np.arange(len(values))
    ends: list[int] = []  # least last value of a selection of each length, and its place
    last: list[int] = []
    before = np.empty(len(values), np.int64)
    for place, x in enumerate(values.tolist()):
        at = bisect_left(ends, x)
        before[place] = last[at - 1] if at else -1
        ends[at : at + 1], last[at : at + 1] = [x], [place]
    chosen = np.empty(len(ends), np.int64)
    place = last[-1]
    for k in range(len(ends) - 1, -1, -1):
        chosen[k], place = place, before[place]
    return chosen


def covered_words(places: np.ndarray) -> int:
    """Words in the runs that begin at the given places, which rise."""
    return int(np.minimum(np.diff(places), WORDS).sum()) + WORDS if len(places) else 0


def alignment_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Words that the best alignment of the units covers, as a part of all words of both texts.

    The alignment stays in the band that texts of at least SIMILARITY keep to; others get no
    more than their true value.
    """
    words = len(a) + len(b) + 2 * (WORDS - 1)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - SIMILARITY) / (1 + SIMILARITY) * words + 1
    i, j = i[near], j[near]
    order = np.argsort(i)
    order = order[longest_rise(j[order])]
    shared = min(covered_words(i[order]), covered_words(j[order]))
    return shared / (words - shared)


def shared_words(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of one text that lie in units of another, whatever their order, for each two texts.

    Counted in both texts; the smaller count stands, and no alignment covers more words.
    """
    n, sizes = len(bounds) - 1, np.diff(bounds)
    kinds, kind = np.unique(units, return_inverse=True)
    # A text has WORDS - 1 more words than units.
    words = np.concatenate([[0], np.cumsum(sizes + WORDS - 1)])
    place = np.arange(len(units)) + np.repeat(np.arange(n) * (WORDS - 1), sizes)
    held, begins, covered = np.zeros(len(kinds), bool), np.zeros(words[-1], bool), np.zeros((n, n), np.int64)
    for i in range(n):
        own = kind[bounds[i] : bounds[i + 1]]
        held[own] = True
        begins[place] = held[kind]
        held[own] = False
        inside = begins.copy()
        for k in range(1, WORDS):
            inside[k:] |= begins[:-k]
        covered[i] = np.add.reduceat(inside, words[:-1], dtype=np.int64)
    return np.minimum(covered, covered.T)


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """Links (a, b) that join the groups of two blocks' texts, or of one block's."""
    units, before, _ = text_units(*utf8(rows["text"].combine_chunks()))
    words, held = np.diff(before) + WORDS - 1, shared_words(units, before)
    _, group = np.unique(rows["component"].to_numpy(), return_inverse=True)
    block = rows["block"].to_numpy()
    close = held / (words[:, None] + words - held) >= SIMILARITY
    close &= group[:, None] != group
    if rows["low"][0] != rows["high"][0]:
        close &= block[:, None] != block
    links = []
    for i, j in np.argwhere(np.triu(close)).tolist():
        if group[i] != group[j] and alignment_similarity(units[before[i] : before[i + 1]], units[before[j] : before[j + 1]]) >= SIMILARITY:
            group[group == group[j]] = group[i]
            links.append((i, j))
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": rows["first"].take(pa.array(at[:, 0])), "b": rows["first"].take(pa.array(at[:, 1]))})


def _remaining_links(shared: DataFrame, joined: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts that share a bucket and are in different components so far.

    A bucket's largest component is not compared within itself. Its texts and the others are
    dealt over blocks, and each block of others meets every block of the bucket in one task.
    """
    members = shared.where("n > 2").join(joined.withColumnRenamed("member", "first"), "first", "left")
    members = members.select("bucket", "first", "units", F.coalesce("component", "first").alias("component"))
    load = F.sum(F.lit(1 / BLOCK_TEXTS) + F.col("units") / BLOCK_UNITS)
    parts = members.groupBy("bucket", "component").agg(load.alias("load"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("load", "component")).alias("main"), F.sum("load").alias("load"), F.count("*").alias("n"))
    others = F.ceil(F.col("load") - F.col("main.load") - 1e-9)
    mains = F.when(F.col("load") > 1, F.ceil("main.load")).otherwise(0)
    buckets = buckets.where("n > 1").select("bucket", F.col("main.component").alias("main"), others.alias("others"), mains.alias("mains"))
    spread, is_main = F.xxhash64("first", F.lit("block")), F.col("component") == F.col("main")
    own = F.when(~is_main, F.pmod(spread, "others")).when(F.col("mains") > 0, F.col("others") + F.pmod(spread, "mains")).otherwise(0)
    met = F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains")))
    dealt = members.join(buckets, "bucket").select("bucket", "first", "component", own.cast("long").alias("block"), F.explode(met).alias("other"))
    dealt = dealt.select("bucket", "first", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rows = dealt.join(texts.withColumnRenamed("key", "first"), "first")
    return rows.groupBy("bucket", "low", "high").applyInArrow(_compare_blocks, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key, group_id and kept for each row: groups of texts that are nearly the same.

    group_id is the smallest key of the group and kept marks its row. Letter case and white
    space do not tell texts apart. A text that is null or has no word is alone in its group.
    Keys are whole numbers; rows that repeat a key belong to one group.
    """
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches, "text"):
            units, before, whole = text_units(data, bounds)
            full = np.flatnonzero(np.diff(before))
            found = sketches(units, before).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * SKETCHES), pa.array(found.ravel()))
            own = rows.column(0).take(pa.array(full))
            sizes = pa.array(np.diff(before)[full])
            yield pa.RecordBatch.from_arrays([own, pa.array(whole[full].view(np.int64)), sizes, lists], ["key", "whole", "units", "sketches"])

    found = stored(texts.mapInArrow(sketch, "key long, whole long, units long, sketches array<long>"))
    first = found.groupBy("whole", "units").agg(F.min("key").alias("first"), F.min("sketches").alias("sketches"))
    buckets = first.where("first IS NOT NULL").select("first", "units", F.explode("sketches").alias("bucket"))
    held = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.join(held, "bucket"))
    agreeing = shared.join(shared.groupBy("first").agg(F.sum("n").alias("agreeing")), "first")
    parts = F.ceil(F.col("n") / CHAIN)
    centres = agreeing.groupBy("bucket", "n").agg(F.max(F.struct("agreeing", -F.col("first"), "first"))["first"].alias("centre"))
    centres = centres.select("bucket", "centre", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    dealt = shared.withColumn("part", F.pmod(F.xxhash64("first", F.lit("part")), parts))
    previous = F.lag("first").over(Window.partitionBy("bucket", "part").orderBy("first"))
    near = dealt.join(centres, ["bucket", "part"]).select("first", "centre", previous.alias("previous"))
    pairs = near.select(F.explode(F.array("centre", "previous")).alias("a"), F.col("first").alias("b")).where("a <> b").distinct()

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint64))
        for rows, data, bounds in pieces(batches, "other"):
            units, before, _ = text_units(data, bounds)
            a, column = rows.column(0).to_pylist(), rows.column(rows.schema.get_field_index("text"))
            similar = np.zeros(len(a), bool)
            for i, x in enumerate(a):
                if x != last[0]:
                    last = x, text_units(*utf8(column.slice(i, 1)))[0]
                similar[i] = alignment_similarity(last[1], units[before[i] : before[i + 1]]) >= SIMILARITY
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], ["a", "b"]).filter(pa.array(similar))

    once = texts.where("key IS NOT NULL")
    others = pairs.join(once.withColumnRenamed("key", "b"), "b").withColumnRenamed("text", "other")
    compared = others.join(once.withColumnRenamed("key", "a"), "a").select("a", "b", "text", "other")
    joined = stored(components(compared.mapInArrow(verify, "a long, b long")))
    links = joined.toDF("a", "b").union(_remaining_links(shared, joined, once))
    copies = found.join(first.select("whole", "units", "first"), ["whole", "units"]).select("key", "first")
    grouped = copies.join(components(links).withColumnRenamed("member", "first"), "first", "left")
    grouped = grouped.select("key", F.coalesce("component", "first").alias("group_id")).distinct()
    out = texts.select("key").join(grouped, "key", "left").withColumn("group_id", F.coalesce("group_id", "key"))
    return out.select(F.col("key").alias(key), "group_id", F.col("key").eqNullSafe(F.col("group_id")).alias("kept"))
