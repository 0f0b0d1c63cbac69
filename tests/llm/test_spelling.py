"""Spelling groups against a comparison of all words, on words made up for these tests."""

from __future__ import annotations

import random

import pytest

from hearth.llm import spelling
from hearth.llm.spelling import count_words, near_words, spelling_forms
from hearth.sources.sinks import stored


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(7)
    out = {"".join(rng.choices("abeéÉtn", k=rng.randint(1, 6))): rng.choice([3, 4, 8, 8, 16, 40]) for _ in range(700)}
    base = "extraordinary"
    out |= {base: 900} | {base[:i] + base[i + 1 :]: 5 for i in range(len(base))} | {base + "é": 30, base + "éé": 10, "ÿ" * 400: 3, "ÿ" * 401: 9}
    return out


def test_near_words_equal_brute_force(spark, words):
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    found = [tuple(r) for r in near_words(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, words[a], b, words[b]) for a in words for b in words if near(a, b)}


def test_near_words_meet_once(spark):
    """Two choices of parts to leave out must not both count a pair."""
    table = spark.createDataFrame([(w, 3) for w in ("othwh", "rthwh", "thtwh", "thowh")], "word string, n long")
    found = sorted((r.word, r.other) for r in near_words(table).collect())
    assert found == [("othwh", "rthwh"), ("rthwh", "othwh"), ("thowh", "thtwh"), ("thtwh", "thowh")]


def test_joins_gather_no_side(spark, words, monkeypatch):
    """Tables of words and signatures grow with the texts, however small Spark takes them to be."""
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return stored(df)

    monkeypatch.setattr(spelling, "stored", noted)
    noted(spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")))
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_forms_and_roots_equal_brute_force(spark, words):
    expected = {}
    for a, n in words.items():
        others = sorted((-words[b], b) for b in words if near(a, b))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        expected[a] = (n, form, words.get(form), len(others))
    table = spark.createDataFrame([*words.items(), ("", 9), (None, 9)], "word string, n long")
    got = {r.word: r for r in spelling_forms(table).collect()}
    assert got.pop("").n_near == 0 and got.pop(None).form is None
    assert {w: (r.n, r.form, r.form_n, r.n_near) for w, r in got.items()} == expected
    for word, row in got.items():
        root = word
        while expected[root][1]:
            root = expected[root][1]
        assert row.root == root
    assert spelling_forms(table.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Été-ÉTÉ été x2y", None, "", "Don't DON œuf", "a" * 70_000]
    got = dict(map(tuple, count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n long")).collect()))
    assert got == {"Été": 1, "ÉtÉ": 1, "été": 1, "x": 1, "y": 1, "don": 2, "t": 1, "uf": 1, "a" * 70_000: 1}
