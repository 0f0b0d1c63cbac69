"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to three bytes with counts of the bytes
that followed them. A byte costs what its longest known context says; a byte new to that
context costs an escape and is coded by the next shorter one, down to a uniform code. The
statistics are frozen, so a text's exact code length under each language is a sum of looked
up costs, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from hearth.llm.arrays import pieces, segment_sums, shifted, with_text_columns

#: Labelled rows of each language that training reads, about; they are read whole.
TRAINING_ROWS = 2000
#: Costs that a model holds at most; contexts seen least often go first.
MOST_COSTS = 1 << 23
#: Byte that stands before a text.
EDGE = 0x0A
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Frozen code lengths, in bits, of each byte after each kept context, by language."""

    languages: list[str]
    symbols: np.ndarray  # symbol of each byte; bytes that training never saw share symbol 0
    contexts: np.ndarray  # longest kept context of each three symbols
    costs: np.ndarray  # by language, then context and symbol


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII and Latin-1 letters in lower case."""
    out = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint8)
    accents = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    out[accents] += 0x20
    return out


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = data.astype(np.uint32)
    before = data
    for k in (8, 16, 24):
        before = shifted(before, starts, EDGE)
        out |= before.astype(np.uint32) << np.uint32(k)
    return out


def train(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on about `rows` rows of each language, chosen by a hash of their key.

    Rows whose label is null, and null or empty texts, teach nothing. Without any labelled
    row the model knows no language and finds every text unknown.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).alias("lang"), F.xxhash64(key).alias("h")).where("lang IS NOT NULL AND text <> ''")
    sizes = labelled.groupBy("lang").agg((F.lit(rows) / F.count("*")).alias("share"))
    sample = labelled.join(sizes, "lang").where(F.pmod("h", F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in pieces(batches, "text"):
            names = part.column(part.schema.get_field_index("lang")).dictionary_encode()
            number = np.asarray(names.indices).astype(np.uint64)
            grams = _grams(folded(data), bounds) | (np.repeat(number, np.diff(bounds)) << np.uint64(32))
            found, n = np.unique(grams, return_counts=True)
            lang = names.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64)))
            gram = pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([lang, gram, pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counted = sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    return compile_model(table["lang"].to_pylist(), table["gram"].to_numpy(), table["n"].to_numpy())


def compile_model(lang: list[str], gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Cost tables from counts of four-byte strings in each language."""
    languages = sorted(set(lang))
    number = np.searchsorted(languages, lang) if languages else np.zeros(0, int)
    seen = np.unique(np.append(gram & 255, EDGE))
    symbols = np.zeros(256, np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    most = max(MOST_COSTS // (size * max(len(languages), 1)), size + 1)
    last = symbols[gram & 255]
    before = [symbols[(gram >> k) & 255] for k in (8, 16, 24)]

    # Contexts by order: each knows its key within the order and the node of its suffix.
    keys = [np.zeros(len(gram), np.int64)]
    for k, s in enumerate(before):
        keys.append(keys[-1] + s.astype(np.int64) * size**k)
    node_of = np.zeros(1, np.int32)  # node of every key of the order so far
    costs = np.empty((len(languages), 1, size), np.float32)
    total = 1
    for order in range(4):
        if order == 0:
            kept, parents = np.zeros(1, np.int64), None
        else:
            found, place = np.unique(keys[order], return_inverse=True)
            often = np.bincount(place, n, len(found))
            kept = np.sort(found[np.argsort(-often, kind="stable")[: most - total]])
            parents = node_of[kept % size ** (order - 1)]
        new = np.empty((len(languages), len(kept), size), np.float32)
        at = np.searchsorted(kept, keys[order]).clip(max=max(len(kept) - 1, 0))
        known = kept[at] == keys[order] if len(kept) else np.zeros(len(gram), bool)
        for i in range(len(languages)):
            own = known & (number == i)
            counts = np.bincount(at[own] * size + last[own], n[own], len(kept) * size).reshape(len(kept), size)
            whole, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            shorter = 8.0 if order == 0 else costs[i][parents]
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(whole > 0, np.log2((whole + kinds) / np.maximum(kinds, 1)), 0)
                new[i] = np.where(counts > 0, np.log2((whole + kinds) / counts), escape + shorter)
        if order == 0:
            costs = new
        else:
            node_of = np.tile(node_of, size)
            node_of[kept] = total + np.arange(len(kept))
            costs = np.concatenate([costs, new], axis=1)
            total += len(kept)
    return LanguageModel(languages, symbols, node_of, costs.reshape(len(languages), total * size))


def code_lengths(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits that each text takes under each language."""
    size = int(model.symbols.max(initial=0)) + 1
    starts = bounds[:-1][np.diff(bounds) > 0]
    symbols = model.symbols[folded(data)]
    edge, context, before = int(model.symbols[EDGE]), np.zeros(len(data), np.int32), symbols
    for k in range(3):
        before = shifted(before, starts, edge)
        context += before * np.int32(size**k)
    place = model.contexts[context] * np.int32(size) + symbols
    return np.stack([segment_sums(c[place], bounds) for c in model.costs], axis=1)


def have_letters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    lower = data | 0x20
    out = segment_sums((lower >= 0x61) & (lower <= 0x7A), bounds, np.int64) > 0
    for i in np.flatnonzero(~out & (np.diff(bounds) > 0)):
        out[i] = any(map(str.isalpha, data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "replace")))
    return out


def identify(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns with lang_pred, score and bits_per_byte of each whole text.

    score is the language's share of probability, given that the text is in one that the
    model knows; bits_per_byte is the text's code length under it. A text that is null,
    empty or has no letter gets lang_pred 'und', score 0 and null bits. Of languages with
    equal codes the first by name wins. A kept column named like a new one gives way to it.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(rows, data, bounds):
        own, n = shared.value, len(bounds) - 1
        if not own.languages:
            return pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), pa.nulls(n, pa.float64())
        bits = code_lengths(own, data, bounds)
        best = bits.argmin(1)
        least = bits[np.arange(n), best]
        share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        letters = have_letters(data, bounds)
        names = np.where(letters, np.array(own.languages, object)[best], UNKNOWN)
        rate = least / np.maximum(np.diff(bounds), 1)
        return pa.array(names, pa.string()), pa.array(np.where(letters, share, 0.0)), pa.array(rate, mask=~letters)

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())]
    return with_text_columns(df, text, df.columns if keep is None else keep, fields, compute)


def fold(key: str | Column, folds: int) -> Column:
    """Fold of a row, from a checksum of its key's decimal text; it never changes."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds
