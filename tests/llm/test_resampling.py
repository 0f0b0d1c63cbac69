"""Importance resampling against a plain calculation, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from hearth.llm.resampling import bucket_counts, feature_hashes, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, weight string, Rank string, place long"


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["Apple", "pear", "été", "ÉTÉ", "x1", "日本", "b-c", "don't", "7.5", "plum pie"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", "...", texts[3], texts[3], "word " * 5000, "\x00\x7f a\x85b"]
    return [(i, t, "w", "r", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("longest,buckets,percent", [(1, 10_000, 10), (2, 50, 37), (3, 7, 100)])
def test_ranks_equal_a_plain_calculation(spark, rows, longest, buckets, percent):
    target = ["pear plum pie x1 pear", None, "pear", "日本 pear."]
    count = [Counter(h % buckets for text in side for h in features(text, longest)[1]) for side in ([r[1] for r in rows], target)]
    all_s, all_t = (sum(c.values()) + buckets for c in count)
    gain = [math.floor(1000 * math.log((count[1][b] + 1) * all_s / ((count[0][b] + 1) * all_t))) for b in range(buckets)]
    expected, able = {}, []
    for key, text, *_ in rows:
        n, found = features(text, longest)
        weight = sum(gain[h % buckets] for h in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[key] = [key, n, len(found), weight, score, None]
        able += [(-score, key)] * (n >= 20)
    for rank, (_, key) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        expected[key][-1] = rank
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    drawn = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest, buckets=buckets)
    assert drawn.columns == ["doc_id", "text", "place", "n_words", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: [r.doc_id, *r[3:]] for r in drawn.collect()} == expected


def test_ties_repeated_rows_and_empty_tables(spark, rows):
    docs = spark.createDataFrame([(None, "a " * 30), (4, "a " * 30), (4, "a " * 30), (4, "a " * 30)], "doc_id long, text string")
    nothing = docs.limit(0)
    ranks = [(r.doc_id, r["rank"]) for r in resample(docs, nothing, 50).collect()]
    assert len(ranks) == 4 and sorted(r for _, r in ranks if r) == [1, 2]
    assert resample(nothing, docs).count() == 0
    assert bucket_counts(nothing, 3) == [0, 0, 0]


def test_chained_checksums_equal_those_of_joined_words():
    assert feature_hashes(b"One two,three", 3) == (3, [zlib.crc32(w) for w in (b"one", b"two", b"three", b"one two", b"two three", b"one two three")])
