"""I-Match fingerprints: hashes of the terms that a text shares with random parts of a lexicon.

The lexicon holds the terms within a band of inverse document frequency: neither those that
nearly every text has nor those that hardly any other has. A single hash of a text's lexicon
terms changes with any of them, so many random parts of the lexicon are used, each of them
so small that it holds few terms of the text; an edit then leaves most hashes as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from hearth.llm.arrays import pieces, with_text_columns
from hearth.llm.resampling import WORD_BYTES
from hearth.llm.words import BASE, mixed, word_hashes, word_places

#: Random parts of the lexicon for each size of part.
PARTS = 32
#: Sizes of parts in a fingerprint; the parts of each are half as large as those before.
SIZES = 2
#: Hex digits of one hash; a part without a term of the text has zeros.
DIGITS = 4
#: Bytes of text handled at once; each takes some fifty bytes of memory meanwhile.
PIECE_BYTES = 1 << 20

_TERM_BYTES = np.frombuffer(WORD_BYTES, np.uint8)
_SEEDS = mixed(np.arange(1, PARTS + 1, dtype=np.uint64) * np.uint64(BASE))


def distinct_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct terms in ascending order, and the number of its text."""
    data = _TERM_BYTES[data]
    starts, ends, counts = word_places(data, bounds)
    terms, owner = word_hashes(data, starts, ends), np.repeat(np.arange(len(bounds) - 1), np.diff(counts))
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    return terms[new], owner[new]


def lexicon(docs: DataFrame, lowest: float = math.log(5), highest: float = math.log(1000), text: str = "text") -> np.ndarray:
    """Hashes of the terms whose inverse document frequency, ln(texts / texts with the term),
    lies in the band, ascending.

    A term of the band is in at least one of exp(`highest`) texts. So the lexicon has at most
    exp(`highest`) times as many terms as a text has on average, however many texts there are,
    and fits in memory.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in pieces(batches, text, PIECE_BYTES):
            terms, n = np.unique(distinct_terms(data, bounds)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    total = docs.count()
    counts = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counts.where(F.col("n").between(total * math.exp(-highest), total * math.exp(-lowest)))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint(
    docs: DataFrame, terms: np.ndarray, *, text: str = "text", into: str = "fingerprint", keep: Sequence[str] | None = None
) -> DataFrame:
    """The kept columns and the fingerprint of each whole text under a lexicon.

    Equal texts have equal fingerprints, as have texts with the same distinct terms. A text
    without lexicon terms is judged by all its terms. Null counts as an empty text; all texts
    without any term share one fingerprint. A kept column named like the new one gives way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def compute(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        return [pa.array(_fingerprints(data, bounds, shared.value))]

    return with_text_columns(docs, text, keep or docs.columns, [StructField(into, StringType())], compute, PIECE_BYTES)


def _fingerprints(data: np.ndarray, bounds: np.ndarray, lexicon_terms: np.ndarray) -> list[str]:
    n = len(bounds) - 1
    terms, owner = distinct_terms(data, bounds)
    place = np.searchsorted(lexicon_terms, terms)
    listed = np.append(lexicon_terms, np.uint64(0))[place] == terms
    listed &= place < len(lexicon_terms)
    listed |= (np.bincount(owner[listed], minlength=n) == 0)[owner]
    terms, owner = terms[listed], owner[listed]
    # Parts of the first size hold one term in 2^level, so about one or less of the text's terms.
    level = np.ceil(np.log2(np.maximum(np.bincount(owner, minlength=n), 1))).astype(np.uint64)
    hashes = np.zeros((n, SIZES, PARTS), ">u2")
    for part, seed in enumerate(_SEEDS):
        draw = mixed(terms ^ seed)
        for size in range(SIZES):
            inside = np.flatnonzero(draw >> (np.uint64(63) - level[owner] - np.uint64(size)) <= 1)
            if len(inside):
                first = np.flatnonzero(np.append(True, owner[inside[1:]] != owner[inside[:-1]]))
                nth = np.arange(len(inside)) - np.repeat(first, np.diff(np.append(first, len(inside))))
                chained = np.add.reduceat(mixed(terms[inside] + nth.astype(np.uint64) * np.uint64(BASE)), first)
                hashes[owner[inside[first]], size, part] = chained % np.uint64(0xFFFF) + np.uint64(1)
    digits, width = hashes.tobytes().hex(), SIZES * PARTS * DIGITS
    return [f"{level[i]:02d}{digits[i * width : (i + 1) * width]}" for i in range(n)]


def likeness(left: str | Column, right: str | Column) -> Column:
    """Likeness of two fingerprints, from 0 to 1: the share of equal hashes among the parts of
    the same size in which either text has a term.

    Two texts of which one has more than twice as many terms as the other may have no such size;
    their likeness is 0. Texts without any term are alike only to each other. Null is like
    nothing.
    """
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    further = F.substring(right, 1, 2).cast("int") - F.substring(left, 1, 2).cast("int")

    def hashes(print_: Column, skipped: Column) -> Column:
        start = F.lit(3) + F.greatest(skipped, F.lit(0)) * PARTS * DIGITS
        return F.regexp_extract_all(F.substring(print_, start, F.length(print_)), F.lit("." * DIGITS), 0)

    empty = F.lit("0" * DIGITS)
    equal = F.zip_with(hashes(left, further), hashes(right, -further), lambda a, b: F.when((a != empty) | (b != empty), a == b))
    share = F.try_divide(F.size(F.filter(equal, lambda same: same)), F.size(F.filter(equal, lambda same: same.isNotNull())))
    return F.when(left == right, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))
