"""Importance resampling: draws documents that together look like a target corpus.

Every run of words is a feature, counted in hashed buckets over all documents and over the
target texts. A bucket's gain is the logarithm of how much more often the target holds it; a
document weighs the mean gain of its features. Random Gumbel noise, fixed by the document's key
and the seed, is added to the weights, so that taking the highest sums draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from hearth.llm.arrays import pieces, with_text_columns
from hearth.sources.sinks import stored

#: For every byte of UTF-8 text: ASCII letters in lower case, digits and all bytes beyond ASCII
#: as they are, and a space for everything else.
WORD_BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))
COLUMNS = ("n_words", "n_features", "weight", "score", "rank")


def feature_hashes(text: bytes, longest: int = 1) -> tuple[int, list[int]]:
    """Number of words, and checksums of all runs of 1 to `longest` words joined by a space.

    The checksum of a run seeds that of the run with one word more.
    """
    words = text.translate(WORD_BYTES).split()
    runs = [zlib.crc32(word) for word in words]
    features = list(runs)
    for size in range(1, longest):
        runs = [zlib.crc32(b" " + word, seed) for word, seed in zip(words[size:], runs)]
        features += runs
    return len(words), features


def bucket_counts(docs: DataFrame, buckets: int, longest: int = 1, text: str = "text") -> list[int]:
    """How many features of all texts fall in each bucket.

    Each task sends one row for each bucket that it has met, so at most `buckets` sums reach
    the Spark driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for _, data, bounds in pieces(batches, text):
            for low, high in zip(bounds[:-1], bounds[1:]):
                total.update(h % buckets for h in feature_hashes(data[low:high].tobytes(), longest)[1])
        yield pa.RecordBatch.from_pydict({"bucket": list(total.keys()), "n": list(total.values())}, pa.schema([("bucket", pa.int64()), ("n", pa.int64())]))

    sums = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    found = dict(map(tuple, sums.collect()))
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: Sequence[int], target: Sequence[int]) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share of the target over its share
    of the corpus, rounded down; every bucket counts one feature more than it holds."""
    all_corpus, all_target = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    *,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    text: str = "text",
    key: str = "doc_id",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """All documents with their weight and score, and with a rank (1, 2, 3 ...) if drawn.

    Of the documents with at least `least_words` words, `percent` in a hundred are drawn: those
    with the highest scores, of equal ones those with the smaller key. `keep` names the columns
    to keep, all by default; one named like a new column gives way to it.

    Null and empty texts have no features and weigh 0. Repeated rows are documents of their own.
    A null key counts as an empty one and comes first. Without target texts, rare features weigh
    more; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest, text), bucket_counts(target, buckets, longest, text))

    def weigh(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        out = np.zeros((3, len(bounds) - 1), np.int64)
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            n_words, features = feature_hashes(data[low:high].tobytes(), longest)
            total = int(gains[np.array(features, np.int64) % buckets].sum())
            out[:, i] = n_words, len(features), total // len(features) if features else 0
        return [pa.array(column) for column in out]

    kept = [c for c in keep or docs.columns if c.lower() not in COLUMNS]
    fields = [StructField(name, LongType()) for name in COLUMNS[:3]]
    weighed = with_text_columns(docs, text, list(dict.fromkeys([*kept, key])), fields, weigh)
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.coalesce(F.col(key).cast("string"), F.lit("")), seed)))
    return _ranked(scored, F.col("n_words") >= least_words, percent, key).select(*kept, *COLUMNS)


def _noise(key, seed: int):
    """Gumbel noise in thousandths, from the first 32 bits of a hash of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _ranked(scored: DataFrame, eligible, percent: int, key: str) -> DataFrame:
    """The rows with their rank among the eligible ones, null beyond the share to draw.

    Scores are whole numbers in a narrow range, and the noise spreads equal weights over it. So
    rows are counted for each score, and a row's rank is the number of rows with a higher score
    and its place among those of its own: no task sorts them all.
    """
    levels = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.lit(True).alias("_able"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("rank"))
    drawn = scored.where(eligible).count() * percent // 100
    place = F.row_number().over(Window.partitionBy("score", "_able").orderBy(F.asc_nulls_first(key)))
    ranked = scored.withColumn("_able", eligible).join(levels, ["score", "_able"], "left").withColumn("rank", F.col("rank") + place)
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
