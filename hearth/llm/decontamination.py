"""Benchmark items found in documents, also with other numbers, names or units.

Texts become templates: a number, a name (a capital that begins no sentence) or a unit after
a number gives way to a placeholder of its type. Every run of five template words is hashed
and joined with the benchmark's runs. An item of fewer than nine words is one run, looked for
in documents' runs of its length. A fixed-size bit table of the benchmark's hashes keeps
nearly all other runs out of that join. An item counts as found when the document holds at
least four fifths of its runs, either with the item's own values or with others that replace
them one to one: no value of the item has two replacements, and no two share one. One place in
the document where this holds is enough, so several variants of an item do not hide each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.arrays import pieces
from hearth.llm.words import BASE, LOWER, mixed, word_hashes
from hearth.sources.sinks import stored

WORDS, SHARE = 5, 0.8
#: Words of the longest item that is one run.
SHORT = 8
#: Bits of the table that stands for the benchmark's runs, whatever their number.
BITS = 1 << 24
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec min h hr hrs ms "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches "
    "gram grams kilogram kilograms pound pounds liter liters litre litres "
    "percent dollar dollars euro euros cent cents degree degrees"
).split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))

_BYTES = np.arange(256)
DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
SOLID = DIGIT | CAPITAL | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
STOP = np.isin(_BYTES, list(b".!?:\n"))


def _unit_hashes() -> np.ndarray:
    text = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.cumsum([len(u) + 1 for u in UNITS]) - 1
    return word_hashes(text, np.append(0, ends[:-1] + 1), ends)


def templates(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template word and value (0 if it is no slot) of each word, and the words before each text."""
    solid, edge = SOLID[data], np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.append(False, solid), np.append(solid, False)
    starts, ends = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
    counts = np.searchsorted(starts, bounds)
    words = word_hashes(LOWER[data], starts, ends)
    if not len(words):
        return words, words, counts
    numerals = np.append(0, np.cumsum(DIGIT[data]))
    digits = numerals[ends] > numerals[starts]
    stops = np.append(0, np.cumsum(STOP[data]))
    first = np.append(True, stops[starts[1:]] > stops[ends[:-1]])
    first[counts[:-1][np.diff(counts) > 0]] = True
    after_number = np.append(False, digits[:-1]) & ~first
    kind = np.where(np.isin(words, _unit_hashes()) & after_number, UNIT, np.uint64(0))
    kind = np.where(CAPITAL[data[starts]] & ~first, NAME, kind)
    kind = np.where(digits, NUMBER, kind)
    return np.where(kind > 0, kind, words), np.where(kind > 0, words, np.uint64(0)), counts


def _run_hashes(first: np.ndarray, words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of `size` words at the given places; `first` holds their first words."""
    out = mixed(first[at])
    for k in range(1, size):
        out = mixed(out * np.uint64(BASE) + words[at + k])
    return out


def _readings(words: np.ndarray, values: np.ndarray, counts: np.ndarray, sizes: list[int] | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, places and hashes of runs: a document's of the given sizes, or without them an item's.

    A document's run is also read as if it began a sentence, as items do. A short run of
    slots alone says nothing as a template, so there its own words count.
    """
    n = np.diff(counts)
    left = np.repeat(counts[1:], n) - np.arange(len(words))
    length = np.repeat(n, n)
    plain = np.where(values > 0, values, words)
    opening = np.where((words == NAME) | (words == UNIT), values, words)
    fixed = np.append(0, np.cumsum(values == 0))
    for size in range(1, SHORT + 1) if sizes is None else sizes:
        fits = left >= size
        if sizes is None:
            fits &= (length == size) | ((length > SHORT) & (size == WORDS))
        at = np.flatnonzero(fits)
        empty = fixed[at + size] == fixed[at]
        if sizes is None:
            empty &= length[at] <= SHORT
            yield size, at[~empty], _run_hashes(words, words, at[~empty], size)
        else:
            yield size, at, _run_hashes(words, words, at, size)
            named = at[opening[at] != words[at]]
            yield size, named, _run_hashes(opening, words, named, size)
        yield size, at[empty], _run_hashes(plain, plain, at[empty], size)


def _runs(df: DataFrame, key: str, text: str, table: bytes | None = None, sizes: list[int] | None = None) -> DataFrame:
    """Runs of template words (hash, key, size, place in the text, slots).

    With a table and sizes they are a document's, and those in the table alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value and np.unpackbits(np.frombuffer(shared.value, np.uint8), bitorder="little").view(bool)
        for rows, data, bounds in pieces(batches, "text"):
            words, values, counts = templates(data, bounds)
            padded = np.append(values, np.zeros(SHORT, np.uint64))
            for size, at, hashes in _readings(words, values, counts, sizes):
                if known is not None:
                    held = known[hashes & np.uint64(BITS - 1)]
                    at, hashes = at[held], hashes[held]
                owner = np.searchsorted(counts, at, "right") - 1
                slots = padded[at[:, None] + np.arange(SHORT)]
                slots[:, size:] = 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * SHORT), pa.array(slots.ravel().view(np.int64)))
                arrays = [pa.array(hashes.view(np.int64)), rows.column(0).take(pa.array(owner)), pa.array(np.full(len(at), size)), pa.array(at - counts[owner]), lists]
                yield pa.RecordBatch.from_arrays(arrays, ["run", "key", "size", "place", "slots"])

    texts = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    return texts.mapInArrow(find, "run long, key long, size long, place long, slots array<long>")


def _bit_table(runs: DataFrame) -> bytes:
    """BITS bits, set at the lowest bits of each run's hash; Spark merges them by words of 32."""
    bit = F.expr(f"run & {BITS - 1}")
    words = runs.groupBy(F.shiftright(bit, 5).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(run & 31 AS int))")).alias("bits"))
    found = words.toArrow()
    table = np.zeros(BITS // 32, np.uint32)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return table.tobytes()


def _replaced_one_to_one(near: DataFrame, spot: list[str]) -> DataFrame:
    """Whether each spot's hits replace the item's values one to one.

    Where a run of the item may stand at several places, the one counts that is nearest to
    the spot's most frequent start.
    """
    starts = near.groupBy(*spot, "start").count()
    usual = starts.groupBy(*spot).agg(F.max(F.struct("count", "start"))["start"].alias("usual"))
    nearest = F.min(F.struct(F.abs(F.col("start") - F.col("usual")), "start", "pairs"))["pairs"]
    placed = near.join(usual, spot).groupBy(*spot, "item_place").agg(nearest.alias("pairs"))
    values = placed.select(*spot, F.explode("pairs").alias("p")).select(*spot, "p.*").where("item_slots <> 0").distinct()
    counts = [F.count_distinct("item_slots"), F.count_distinct("slots")]
    return values.groupBy(*spot).agg(((F.count("*") == counts[0]) & (F.count("*") == counts[1])).alias("one_to_one"))


def find_benchmark(
    df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each item found in a document: key, item, share and copied.

    share is the part of the item's runs that the document holds, copied the part that it holds
    with the item's own values. Null and empty texts hold nothing and are found nowhere.
    Documents or items that repeat a key count as one.
    """
    items = stored(_runs(benchmark, item, item_text).toDF("run", "item", "size", "item_place", "item_slots").distinct())
    lengths = [r["size"] for r in items.select("size").distinct().collect()]  # SHORT at most
    held = _runs(df, key, text, _bit_table(items), lengths).drop("size").distinct()
    sizes = items.groupBy("item").agg(F.count_distinct("run").alias("runs"), (F.max("item_place") + 1).alias("length"))
    start = (F.col("place") - F.col("item_place")).alias("start")
    same, pairs = (F.col("item_slots") == F.col("slots")).alias("same"), F.arrays_zip("item_slots", "slots").alias("pairs")
    hits = stored(held.join(items, "run").select("key", "item", "run", "item_place", start, same, pairs))
    shares = hits.groupBy("key", "item").agg(F.count_distinct("run").alias("held")).join(sizes, "item")
    shares = shares.where(F.col("held") / F.col("runs") >= SHARE).select("key", "item", "runs", "length")
    # The whole document, one exact start, and starts that differ by less than half the item.
    starts = [F.lit(0), F.col("start"), F.floor(F.col("start") / F.col("length")), F.floor(F.col("start") / F.col("length") + 0.5)]
    spots = F.explode(F.array(*(F.struct(F.lit(i).alias("kind"), x.cast("long").alias("at")) for i, x in enumerate(starts))))
    near = hits.join(shares, ["key", "item"]).select(*hits.columns, "runs", spots.alias("spot")).select("*", "spot.*")
    spot = ["key", "item", "kind", "at"]
    parts = near.groupBy(*spot, "runs", "run").agg(F.max("same").cast("int").alias("same")).groupBy(*spot, "runs")
    parts = parts.agg((F.count("*") / F.col("runs")).alias("share"), (F.sum("same") / F.col("runs")).alias("copied")).where(F.col("share") >= SHARE)
    found = parts.join(_replaced_one_to_one(near.join(parts.where(F.col("copied") < SHARE), spot, "left_semi"), spot), spot, "left")
    found = found.where((F.col("copied") >= SHARE) | F.coalesce("one_to_one", F.lit(True)))
    found = found.groupBy("key", "item").agg(F.max(F.struct("share", "copied")).alias("best")).select("key", "item", "best.*")
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "share", "copied")
