"""I-Match fingerprints on texts made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from hearth.llm import imatch
from hearth.llm.words import word_hashes


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    out = [" ".join(["the", *rng.choices(vocabulary, k=rng.choice([30, 200, 900]))]) for _ in range(300)]
    return out


def hashed(terms):
    out = []
    for term in terms:
        data = np.frombuffer(term.encode(), np.uint8)
        out.append(int(word_hashes(data, np.array([0]), np.array([len(data)]))[0]))
    return sorted(out)


def test_lexicon_holds_the_terms_of_the_band(spark, texts):
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(4)
    frequency = Counter(term for text in texts for term in set(text.split()))
    low, high = math.log(9), math.log(12)
    expected = [term for term, n in frequency.items() if low <= math.log((len(texts) + 1) / n) <= high]
    assert imatch.lexicon(docs, low, high).tolist() == hashed(expected) and len(expected) > 100


def test_likeness_tells_edited_texts_from_others(spark, texts):
    rng = random.Random(4)
    edited = []
    for text in texts:
        words = text.split()
        for at in rng.sample(range(len(words)), len(words) // 20):
            words[at] = "changed"
        edited.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Fingerprint string")
    terms = imatch.lexicon(docs)
    own = imatch.fingerprint(docs, terms)
    assert own.columns == ["doc_id", "text", "fingerprint"]
    other = imatch.fingerprint(spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string"), terms, into="edited", keep=["doc_id"])
    after = own.selectExpr("doc_id - 1 AS doc_id", "fingerprint AS next")
    found = own.join(other, "doc_id").join(after, "doc_id").select(
        imatch.likeness("fingerprint", "edited").alias("edited"), imatch.likeness("fingerprint", "next").alias("next")
    ).toPandas()
    assert len(found) == 299 and found.edited.mean() > 0.8 and found.next.mean() < 0.15
    assert (found.edited > found.next).all() and found.min().min() >= 0 and found.max().max() <= 1


def test_equal_terms_and_odd_texts(spark):
    odd = ["b a the", "The, a! B b", None, "", "...", "c", "日本 été", "w " * 100_000, "the", "a b"]
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    for terms in (imatch.lexicon(table), np.zeros(0, np.uint64), imatch.lexicon(table.limit(0))):
        got = {r.doc_id: r.fingerprint for r in imatch.fingerprint(table, terms).collect()}
        assert len(got) == 10 and None not in got.values()
        assert got[0] == got[1] and got[2] == got[3] == got[4]
        assert len({got[0], got[2], got[5], got[6], got[7]}) == 5
    pairs = spark.createDataFrame([(got[2], got[2]), (got[2], got[5]), (None, got[5])], "a string, b string")
    assert [r[0] for r in pairs.select(imatch.likeness("a", "b")).collect()] == [1.0, 0.0, 0.0]
    assert imatch.fingerprint(table.limit(0), terms).count() == 0
