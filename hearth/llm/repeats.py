"""Removal of long passages that occur before, within and across documents.

A passage of `length` bytes is found again wherever it stands because both copies pick the
same anchor: the short string in it with the smallest hash. Only anchors that occur more
than once keep their surroundings. These are sorted into an enhanced suffix array, whose
common-prefix intervals form a tree: a scan with a stack closes an interval when the common
prefix gets shorter. Intervals whose members all follow the same byte are parts of a longer
repeat one byte to the left and are passed over; each other one is a maximal repeat, and all
its occurrences but the first are repeated text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.arrays import pieces
from hearth.llm.words import mixed
from hearth.sources.sinks import stored

#: Bytes of a passage that counts as repeated, and of the anchors in it.
LENGTH, ANCHOR = 100, 24
#: Bytes of text whose anchors are sought at once, so that the arrays stay in the cache.
BLOCK = 1 << 17
#: Bytes of passages that one suffix array holds, about.
ARRAY_BYTES = 1 << 19
#: Byte that UTF-8 text never holds.
END = 0xFF


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number in their order."""
    padded = np.concatenate([data, np.full(8, END, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def anchors(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of passages that share an anchor: its hash, text number, first start and count."""
    found, low = [], 0
    while low < len(bounds) - 1:
        high = max(int(np.searchsorted(bounds, bounds[low] + BLOCK, "right")) - 1, low + 1)
        anchor, owner, start, count = _block_anchors(data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], length)
        found.append((anchor, owner + low, start, count))
        low = high
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _block_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty
    words = _words(data)
    n = len(data) - ANCHOR + 1
    key = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(8, ANCHOR, 8):
        key = (key ^ (key >> np.uint64(29)) ^ words[k : n + k]) * np.uint64(0xBF58476D1CE4E5B9)
    key ^= key >> np.uint64(32)
    # The position takes the place of the hash's lower half, so ties go to the leftmost.
    bits = np.uint64(32)
    least = (key >> bits << bits) | np.arange(n, dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + length <= bounds[1:][owner])
    if not len(inside):
        return empty, empty, empty, empty
    first = np.ones(len(inside), bool)
    first[1:] = (at[inside[1:]] != at[inside[:-1]]) | (owner[inside[1:]] != owner[inside[:-1]])
    start = inside[first]
    count = np.diff(np.append(np.flatnonzero(first), len(inside)))
    return key[at[start]].view(np.int64), owner[start], start - bounds[owner[start]], count


def maximal_repeats(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[int, list[int]]]:
    """Length and positions of each maximal repeat, in the texts joined by one byte each.

    Positions that a longer repeat has in common are listed there, and here by their first
    alone, so all listings together are no longer than the texts.
    """
    data = np.frombuffer(bytes([END]).join([*texts, b""]), np.uint8)
    ends = np.flatnonzero(data == END)
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(data))
    # Ranks of strings of 8, 16, ... bytes; a string that leaves its text equals no other.
    ranks, size, key = [], 8, _words(data)
    while True:
        order = np.argsort(key)
        new = np.ones(len(data), bool)
        new[1:] = (key[order[1:]] != key[order[:-1]]) | (room[order[1:]] < size)
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(new)
        ranks.append(rank)
        if size > room.max(initial=0):
            break
        key = rank.astype(np.uint64) << np.uint64(32)
        key[:-size] |= rank[size:].astype(np.uint64)
        size *= 2
    order = order[room[order] >= length]
    if len(order) < 2:
        return
    common = np.zeros(len(order) - 1, np.int64)
    a, b = order[:-1], order[1:]
    for k in range(len(ranks) - 1, -1, -1):
        step = np.where(ranks[k][a] == ranks[k][b], 8 << k, 0)
        a, b, common = a + step, b + step, common + step
    for _ in range(7):
        step = (data[a] == data[b]) & (data[a] != END)
        a, b, common = a + step, b + step, common + step
    before = data[order - 1].astype(np.int64)
    before = np.where(before == END, 256 + order, before)  # no byte stands before a text
    runs = np.flatnonzero(np.append(True, common < length))
    varied = np.minimum.reduceat(before, runs) != np.maximum.reduceat(before, runs)
    ends = np.append(runs[1:], len(order))
    for low, high in zip(runs[varied].tolist(), ends[varied].tolist()):
        yield from _intervals(order[low:high].tolist(), common[low : high - 1].tolist())


def _intervals(order: list[int], common: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Common-prefix intervals of a stretch of a suffix array, inner ones before outer ones."""
    opened: list[tuple[int, list[int]]] = []
    last = order[0]  # first position of the interval or suffix just passed
    for prefix, position in zip([*common, 0], [*order[1:], -1]):
        while opened and opened[-1][0] > prefix:
            size, members = opened.pop()
            members.append(last)
            last = min(members)
            yield size, members
        if position >= 0:
            if not opened or opened[-1][0] < prefix:
                opened.append((prefix, []))
            opened[-1][1].append(last)
            last = position


def _spans(anchor: np.ndarray, keys: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text key, start and end of everything in these passages that is repeated earlier."""
    order = np.lexsort((starts, keys))
    anchor, keys, starts, texts = anchor[order], keys[order], starts[order], [texts[i] for i in order.tolist()]
    # Of equal passages only the first is searched; the others are repeats throughout.
    first: dict[bytes, int] = {}
    kept = np.array([first.setdefault(t, i) == i for i, t in enumerate(texts)], bool)
    copies = np.flatnonzero(~kept)
    found = [(keys[copies], starts[copies], starts[copies] + np.array([len(texts[i]) for i in copies], np.int64))]
    # An anchor left with one passage has nothing more to find.
    _, group, n = np.unique(anchor[kept], return_inverse=True, return_counts=True)
    kept = np.flatnonzero(kept)[n[group] > 1]
    texts, keys, starts = [texts[i] for i in kept.tolist()], keys[kept], starts[kept]
    where, sizes = [], []
    for size, members in maximal_repeats(texts):
        members.remove(min(members))
        where += members
        sizes += [size] * len(members)
    if where:
        at = np.cumsum([0, *(len(t) + 1 for t in texts)])
        where = np.array(where)
        owner = np.searchsorted(at, where, "right") - 1
        begin = starts[owner] + where - at[owner]
        found.append((keys[owner], begin, begin + sizes))
    return merged(*map(np.concatenate, zip(*found)))


def merged(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of each key in their order, those that overlap or touch joined."""
    if not len(keys):
        return keys, low, high
    order = np.lexsort((low, keys))
    keys, low, high = keys[order], low[order], high[order]
    text = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
    step = int(high.max()) + 1
    reach = np.maximum.accumulate(high + text * step) - text * step
    new = np.append(True, (keys[1:] != keys[:-1]) | (low[1:] > reach[:-1]))
    first = np.flatnonzero(new)
    return keys[first], low[first], reach[np.append(first[1:], len(keys)) - 1]


def _whole_copies(texts: DataFrame) -> DataFrame:
    """Columns key, low and high: all of each text that a smaller key has too."""
    marked = texts.where(F.octet_length("text") >= LENGTH).select("key", F.octet_length("text").alias("high"), F.sha2("text", 256).alias("digest"))
    first = marked.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # The short table of repeated digests is stored, so that Spark can split a frequent one's rows.
    copies = marked.join(stored(first), "digest").where("key > first")
    return stored(copies.select("key", F.lit(0).cast("long").alias("low"), F.col("high").cast("long").alias("high")))


def repeated_spans(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key, low and high: bytes of texts in passages that occur earlier.

    Earlier means under a smaller key or, under the same key, further left. Spans of one
    text may overlap. Keys are whole numbers without repeats; null and short texts have no
    spans.
    """
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Copies of a whole text are repeats throughout, and no passage occurs first in one.
    copies = _whole_copies(texts)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches, "text"):
            anchor, owner, _, _ = anchors(data, bounds)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), rows.column(0).take(pa.array(owner))], ["anchor", "key"])

    found = stored(texts.join(copies, "key", "left_anti").mapInArrow(find, "anchor long, key long"))
    often = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    places = found.join(often, "anchor", "left_semi").groupBy("key").agg(F.collect_list("anchor").alias("places"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches, "text"):
            places = rows.column(rows.schema.get_field_index("places"))
            n = places.value_lengths().fill_null(0).to_numpy()
            mark = lambda anchor, owner: anchor ^ (owner * 0x632BE59BD9B4E019)
            anchor, owner, start, count = anchors(data, bounds)
            again = np.isin(mark(anchor, owner), mark(places.flatten().to_numpy(), np.repeat(np.arange(len(n)), n)))
            anchor, owner, start, count = anchor[again], owner[again], start[again], count[again]
            low, whole = bounds[owner] + start, data.tobytes()
            passages = [whole[a:b] for a, b in zip(low.tolist(), (low + count + LENGTH - 1).tolist())]
            keys = rows.column(rows.schema.get_field_index("key")).to_numpy()[owner]
            # A passage that an earlier one here equals is a repeat throughout. It travels as a
            # bare span, spread by its key, so that a frequent passage loads no single task.
            first: dict[bytes, int] = {}
            order = np.lexsort((start, keys))
            again = np.zeros(len(keys), bool)
            again[order] = [first.setdefault(passages[i], i) != i for i in order.tolist()]
            passages = [None if known else passage for known, passage in zip(again.tolist(), passages)]
            anchor = np.where(again, mixed(keys.astype(np.uint64)).view(np.int64), anchor)
            arrays = [anchor, keys, start, start + count + LENGTH - 1]
            yield pa.RecordBatch.from_arrays([*map(pa.array, arrays), pa.array(passages, pa.binary())], names)

    names = ["anchor", "key", "low", "high", "passage"]
    # All texts pass, as in without_repeats, so that Spark shuffles them once for both joins.
    passages = texts.join(places, "key", "left").mapInArrow(cut, "anchor long, key long, low long, high long, passage binary")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            bare = rows.filter(rows["passage"].is_null())
            rows = rows.filter(rows["passage"].is_valid())
            arrays = _spans(rows["anchor"].to_numpy(), rows["key"].to_numpy(), rows["low"].to_numpy(), rows["passage"].to_pylist())
            columns = ["key", "low", "high"]
            return pa.RecordBatch.from_arrays([pa.array(np.append(bare[c].to_numpy(), x)) for c, x in zip(columns, arrays)], columns)

        for batch in batches:
            if size > ARRAY_BYTES:  # cut before the last anchor that has begun
                anchor = batch.column(0).to_numpy()
                new = np.flatnonzero(anchor != held[-1].column(0)[-1].as_py())
                if len(new):
                    held.append(batch.slice(0, new[0]))
                    yield flush()
                    held, size, batch = [], 0, batch.slice(new[0])
            held.append(batch)
            size += batch.nbytes
        if held:
            yield flush()

    by_anchor = passages.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(search, "key long, low long, high long").unionByName(copies)


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, n_bytes, n_removed, n_spans and the kept text of each row without its repeats.

    What is kept is binary, as a cut may part a character. See repeated_spans for what
    counts; null and empty texts keep nothing and have 0 bytes.
    """
    spans = repeated_spans(df, key, text).groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(spans, "key", "left")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in pieces(batches, "text"):
            spans = part.column(part.schema.get_field_index("spans"))
            counts = spans.value_lengths().fill_null(0).to_numpy()
            flat = spans.flatten()
            owner, low, high = merged(np.repeat(np.arange(len(counts)), counts), flat.field(0).to_numpy(), flat.field(1).to_numpy())
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, bounds[owner] + low, 1)
            np.add.at(change, bounds[owner] + high, -1)
            keep = np.cumsum(change[:-1]) == 0
            ends = np.append(0, np.cumsum(keep))[bounds]
            left = data[keep].tobytes()
            texts = pa.array([left[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())
            n = np.diff(bounds)
            figures = (n, n - np.diff(ends), np.bincount(owner, minlength=len(n)))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x.astype(np.int64)) for x in figures), texts], names)

    names = [key, "n_bytes", "n_removed", "n_spans", "kept"]
    kind = df.schema[key].dataType.simpleString()
    return rows.mapInArrow(remove, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
