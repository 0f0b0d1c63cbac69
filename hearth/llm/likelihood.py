"""Probabilities of whole texts under a byte model that mixes predictions logistically.

Each byte is coded bit by bit. Contexts of two, three, four and six bytes are hashed into
tables of fixed size that count, over the whole training corpus, how often the next bit was
0 or 1. The predictions are added up as log odds, with weights that a gate selects by how
well the longer contexts are known; the weights are those under which the whole training
corpus is likeliest. A last table refines the mixed probability by what followed such
predictions. All of it is frozen before texts are scored, so a byte's code length depends on
the bytes before it alone and is worked out once for each distinct string in a batch.

Beside it stands a baseline of single words with one added to each count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.arrays import pieces, segment_sums, shifted
from hearth.llm.words import BASE, LOWER, mixed, word_hashes, word_places
from hearth.sources.sinks import stored

ORDERS = (2, 3, 4, 6)
#: Slots of each order's table, and slots that travel together.
SLOTS, BLOCK = 1 << 20, 1 << 13
#: Byte that stands before and after a text; UTF-8 never holds it.
END = 0xFF
#: Strings that travel together.
CHUNK = 1 << 17
#: Rounds in which the weights are fitted.
ROUNDS = 3
#: Bits seen after which what followed a mixed prediction counts as much as the prediction.
PRIOR = 32
GATES, STEPS = 16, 33
#: Words with more than this part of all training tokens are looked up in the tasks.
FREQUENT = 1 / (1 << 20)
#: Stands for the end of a text among hashes of words.
END_WORD = 1


@dataclass
class Mixer:
    odds: np.ndarray  # log odds of a 1, by order and slot
    known: np.ndarray  # 0 to 3: how often the slot was seen
    weights: np.ndarray  # by gate and order, the last for a constant
    refined: np.ndarray  # by gate and step of the mixed log odds


def _strings(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte, and each text's end, with the six bytes before it, as one number."""
    n = np.diff(bounds)
    places = np.arange(len(data)) + np.repeat(np.arange(len(n)), n)
    text = np.full(len(data) + len(n), END, np.uint8)
    text[places] = LOWER[data]
    starts = bounds + np.arange(len(bounds))
    out, before = text.astype(np.uint64), text
    for k in range(1, max(ORDERS) + 1):
        before = shifted(before, starts[:-1], END)
        out |= before.astype(np.uint64) << np.uint64(8 * k)
    return out, starts


def _slots(strings: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each bit of the last byte, from the highest: the bit, and its slot in each order."""
    last = strings & np.uint64(0xFF)
    contexts = []
    for k in ORDERS:
        context = (strings >> np.uint64(8)) & np.uint64((1 << 8 * k) - 1)
        contexts.append(mixed(context * np.uint64(BASE) + np.uint64(k)))
    for b in range(7, -1, -1):
        node = (np.uint64(256) | last) >> np.uint64(b + 1)
        spread = node * np.uint64(0xD1B54A32D192ED03)
        slots = [((c ^ spread) * np.uint64(BASE) >> np.uint64(44)).astype(np.int64) for c in contexts]
        yield (last >> np.uint64(b)) & np.uint64(1), slots


def _numbers(strings: np.ndarray, n: np.ndarray, part: int) -> Iterator[pa.RecordBatch]:
    """Rows of at most CHUNK strings with their numbers of occurrences, as plain bytes."""
    for low in range(0, len(strings), CHUNK):
        some = [pa.array([x[low : low + CHUNK].tobytes()], pa.binary()) for x in (strings, n)]
        yield pa.RecordBatch.from_arrays([pa.array([part]), *some], ["part", "strings", "n"])


def _added_up(strings: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct string once, ascending, with the sum of its numbers."""
    found, often = np.concatenate(strings), np.concatenate(n)
    order = np.argsort(found)
    found, often = found[order], often[order]
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
    return found[first], np.add.reduceat(often, first) if len(first) else often


def distinct_strings(texts: DataFrame) -> DataFrame:
    """Every distinct string of all texts, in one row only, and how often it occurs."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in pieces(batches, "text"):
            found, n = np.unique(_strings(data, bounds)[0], return_counts=True)
            part = (mixed(found) >> np.uint64(56)).astype(np.uint8)
            order = np.argsort(part, kind="stable")
            found, n, ends = found[order], n[order], np.cumsum(np.bincount(part, minlength=256))
            for i in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                own = slice(ends[i - 1] if i else 0, ends[i])
                yield from _numbers(found[own], n[own], i)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, strings, n, waiting, held = -1, [], [], 0, 0
        for rows in batches:
            for part, some, often in zip(*(rows.column(i).to_pylist() for i in range(3))):
                if part != number or waiting > held + CHUNK:
                    if strings:
                        merged = _added_up(strings, n)
                        strings, n, waiting, held = [merged[0]], [merged[1]], 0, len(merged[0])
                    if part != number:
                        if strings:
                            yield from _numbers(strings[0], n[0], number)
                        number, strings, n, waiting, held = part, [], [], 0, 0
                strings.append(np.frombuffer(some, np.uint64))
                n.append(np.frombuffer(often, np.int64))
                waiting += len(strings[-1])
        if strings:
            yield from _numbers(*_added_up(strings, n), number)

    kinds = "part long, strings binary, n binary"
    return stored(texts.mapInArrow(cut, kinds).repartition("part").sortWithinPartitions("part").mapInArrow(merge, kinds))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in batches:
        for strings, n in zip(rows.column(1), rows.column(2)):
            yield np.frombuffer(strings.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.int64)


def _count_bits(strings: DataFrame) -> np.ndarray:
    """How often each slot was followed by 0 and by 1 in all texts: a table of fixed size."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(ORDERS), SLOTS * 2), np.int64)
        for found, n in _chunks(batches):
            for bit, slots in _slots(found):
                for k, slot in enumerate(slots):
                    np.add.at(table[k], slot * 2 + bit.astype(np.int64), n)
        blocks = table.reshape(-1, BLOCK * 2)
        full = np.flatnonzero(blocks.any(axis=1))
        for low in range(0, len(full), 64):
            part = full[low : low + 64]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([blocks[i].tobytes() for i in part], pa.binary())], ["block", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = -1, np.zeros(BLOCK * 2, np.int64)
        whole = lambda: pa.RecordBatch.from_arrays([pa.array([number]), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])
        for rows in batches:
            for block, counts in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                if block != number:
                    if number >= 0:
                        yield whole()
                    number, total = block, np.zeros(BLOCK * 2, np.int64)
                total += np.frombuffer(counts, np.int64)
        if number >= 0:
            yield whole()

    kinds = "block long, counts binary"
    sums = strings.mapInArrow(count, kinds).repartition("block").sortWithinPartitions("block").mapInArrow(add, kinds)
    table = np.zeros((len(ORDERS) * SLOTS // BLOCK, BLOCK * 2), np.int64)
    for batch in sums.toArrow().to_batches():
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            table[block] = np.frombuffer(counts.as_buffer(), np.int64)
    return table.reshape(len(ORDERS), SLOTS, 2)


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.1) / (zeros + 0.1)).astype(np.float32)


def _known(n: np.ndarray) -> np.ndarray:
    return (n >= 1).astype(np.uint8) + (n >= 4) + (n >= 32)


def _step(odds: np.ndarray) -> np.ndarray:
    return np.rint((odds.clip(-8, 8) + 8) * 2).astype(np.int64)


def _sums(strings: DataFrame, table: Broadcast, weights: np.ndarray, fit: bool) -> list[np.ndarray]:
    """What all training bits tell about the mixing, by gate: the slope and the curvature of
    their log probability in the weights, and for each step the bits seen and the ones in them.

    A string's own occurrence is taken from the counts, as if it were new. Slope and curvature
    are left out unless weights are to be fitted.
    """
    shapes = [weights.shape, (*weights.shape, weights.shape[1]), (GATES, STEPS), (GATES, STEPS)]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curve, seen, ones = sums = [np.zeros(shape) for shape in shapes]
        by_order = np.ascontiguousarray(weights.T, np.float32)
        for strings, often in _chunks(batches):
            for low in range(0, len(strings), 1 << 14):
                part, n = strings[low : low + (1 << 14)], often[low : low + (1 << 14)].astype(np.float32)
                for bit, slots in _slots(part):
                    bit = bit.astype(np.float32)
                    inputs = np.ones((len(ORDERS) + 1, len(part)), np.float32)
                    for k, slot in enumerate(slots):
                        counts = table.value[k].take(slot)
                        zeros, others = np.maximum(counts.real - (1 - bit), 0), np.maximum(counts.imag - bit, 0)
                        inputs[k] = _odds(zeros, others)
                        gate = _known(zeros + others) * np.uint8(4) + (gate if k else np.uint8(0)) // np.uint8(4)
                    odds = sum(w.take(gate) * x for w, x in zip(by_order, inputs))
                    one = 1 / (1 + np.exp(-odds.clip(-30, 30)))
                    cell = gate * np.int64(STEPS) + _step(odds)
                    seen += np.bincount(cell, n, GATES * STEPS).reshape(seen.shape)
                    ones += np.bincount(cell, n * bit, GATES * STEPS).reshape(seen.shape)
                    if not fit:
                        continue
                    order, ends = np.argsort(gate, kind="stable"), np.cumsum(np.bincount(gate, minlength=GATES))
                    inputs, error, spread = inputs.take(order, 1), (n * (bit - one)).take(order), (n * one * (1 - one)).take(order)
                    for g in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                        own = slice(ends[g - 1] if g else 0, ends[g])
                        slope[g] += (inputs[:, own] * error[own]).sum(1)
                        curve[g] += np.einsum("in,jn->ij", inputs[:, own] * spread[own], inputs[:, own])
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([x.ravel() for x in sums]).tobytes()], pa.binary())], ["sums"])

    rows = strings.mapInArrow(add, "sums binary").collect()
    whole = sum((np.frombuffer(row["sums"]) for row in rows), np.zeros(sum(map(math.prod, shapes))))
    parts = np.split(whole, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def train(texts: DataFrame, text: str = "text") -> Mixer:
    """Count the bits of all texts, then fit weights and refinement to all of them.

    Each round improves the weights by Newton's method from sums over all bits, so the result
    does not depend on how the texts are dealt over tasks. Null texts count as empty; without
    any text the model finds every bit even.
    """
    strings = distinct_strings(texts.select(F.coalesce(F.col(text), F.lit("")).alias("text")))
    table = _count_bits(strings)
    shared = texts.sparkSession.sparkContext.broadcast(table.astype(np.float32).view(np.complex64)[..., 0])
    weights = np.full((GATES, len(ORDERS) + 1), 1 / len(ORDERS))
    weights[:, -1] = 0
    even = np.tile(1 / (1 + np.exp(8 - np.arange(STEPS) / 2)), (GATES, 1))
    for left in range(ROUNDS, -1, -1):
        slope, curve, seen, ones = _sums(strings, shared, weights, left > 0)
        if left:
            change = np.linalg.solve(curve + np.eye(len(ORDERS) + 1), slope[..., None])[..., 0]
            weights += change.clip(-1, 1)
    shared.unpersist()
    refined = (ones + PRIOR * even) / (seen + PRIOR)
    return Mixer(_odds(table[..., 0], table[..., 1]), _known(table.sum(-1)), weights.astype(np.float32), refined.clip(1e-5, 1 - 1e-5).astype(np.float32))


def string_costs(model: Mixer, strings: np.ndarray) -> np.ndarray:
    """log10 probability of each string's last byte after those before it."""
    out = np.ones(len(strings))
    weights = np.ascontiguousarray(model.weights.T)
    for bit, slots in _slots(strings):
        gate = model.known[-1][slots[-1]].astype(np.int64) * 4 + model.known[-2][slots[-2]]
        odds = weights[-1][gate]
        for k, slot in enumerate(slots):
            odds += weights[k][gate] * model.odds[k][slot]
        one = 1 / (1 + np.exp(-odds.clip(-12, 12)))
        one = (one + model.refined.ravel()[gate * STEPS + _step(odds)]) / 2
        out *= np.where(bit == 1, one, 1 - one)
    return np.log10(out)


def _distinct(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings that hold every one there is, nearly each once, and where each one stands.

    Strings that share a slot of a hash table with another one are sorted instead.
    """
    slot = (mixed(strings) >> np.uint64(42)).astype(np.int32)
    table = np.zeros(1 << 22, np.int32)
    table[slot] = np.arange(len(strings), dtype=np.int32)
    place = table[slot]
    rest = np.flatnonzero(strings[place] != strings)
    held = np.zeros(len(strings), bool)
    held[place] = True
    number = np.cumsum(held, dtype=np.int32) - 1
    others, at = np.unique(strings[rest], return_inverse=True)
    place = number[place]
    place[rest] = np.count_nonzero(held) + at
    return np.concatenate([strings[held], others]), place


def text_scores(model: Mixer, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each text and its end."""
    strings, starts = _strings(data, bounds)
    found, place = _distinct(strings)
    return segment_sums(string_costs(model, found)[place], starts)


def _word_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, hash and count of each distinct word of each text, its end included."""
    starts, ends, counts = word_places(data, bounds)
    n = len(bounds) - 1
    owner = np.concatenate([np.repeat(np.arange(n), np.diff(counts)), np.arange(n)])
    words = np.concatenate([word_hashes(LOWER[data], starts, ends).view(np.int64), np.full(n, END_WORD)])
    order = np.lexsort((words, owner))
    owner, words = owner[order], words[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (words[1:] != words[:-1]))[: len(owner)])
    return owner[first], words[first], np.diff(np.append(first, len(owner)))


def score_texts(df: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row key, n_tokens, n_known, train_tokens, base_score and score.

    The scores are log10 probabilities of the whole text, its ASCII letters in lower case:
    score by the mixed model, base_score by counts of words in the training texts. Tokens are
    the text's words and its end; known ones occur in training. Null texts count as empty.
    Keys are whole numbers; base scores of rows that repeat a key are added up.
    """
    model = df.sparkSession.sparkContext.broadcast(train(training, text))
    rows = lambda d: d.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in pieces(batches, "text", 16 << 20):
            _, words, n = _word_counts(data, bounds)
            words, place = np.unique(words, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bincount(place, n).astype(np.int64))], ["word", "n"])

    counts = stored(rows(training).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("c")))
    total, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    often = counts.where(F.col("c") > total * FREQUENT).orderBy("word").toArrow()  # fewer than 1 / FREQUENT rows
    frequent = df.sparkSession.sparkContext.broadcast((often["word"].to_numpy(), often["c"].to_numpy()))

    def look_up(words: np.ndarray) -> np.ndarray:
        known, c = frequent.value
        at = np.searchsorted(known, words).clip(max=max(len(known) - 1, 0))
        return np.where(known[at] == words, c[at], 0) if len(known) else np.zeros(len(words), np.int64)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in pieces(batches, "text"):
            owner, words, n = _word_counts(data, bounds)
            c, size = look_up(words), len(bounds) - 1
            sums = [np.bincount(owner, x, size) for x in (n, n * (c > 0), n * np.log10(c + 1.0))]
            arrays = [*(pa.array(x.astype(np.int64)) for x in sums[:2]), pa.array(sums[2]), pa.array(text_scores(model.value, data, bounds))]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["key", "n_tokens", "known", "base", "score"])

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in pieces(batches, "text"):
            owner, words, n = _word_counts(data, bounds)
            left = np.flatnonzero(look_up(words) == 0)
            own = part.column(0).take(pa.array(owner[left]))
            yield pa.RecordBatch.from_arrays([own, pa.array(words[left]), pa.array(n[left].astype(np.int32))], ["key", "word", "n"])

    scored = rows(df).mapInArrow(score, "key long, n_tokens long, known long, base double, score double")
    seldom = counts.where(F.col("c") <= total * FREQUENT)
    others = rows(df).mapInArrow(rare, "key long, word long, n int").join(seldom, "word").groupBy("key")
    others = others.agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rest"))
    base = F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + kinds + 1))
    known = F.col("known") + F.coalesce("more", F.lit(0))
    out = scored.join(others, "key", "left")
    return out.select(F.col("key").alias(key), "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
