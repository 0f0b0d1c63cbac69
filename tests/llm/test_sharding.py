"""Shards keep copies of a text together; texts and columns are made up for these tests."""

from __future__ import annotations

import collections
import random

import pytest

from hearth.llm import sharding

SHARDS = 8


@pytest.fixture(scope="module")
def rows():
    """Random texts, groups of copies that fill 5 to 90 % of a shard, and one that fills three."""
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdef ", k=rng.randint(50, 900))) for _ in range(4000)]
    shard = sum(map(len, texts)) / SHARDS / 2
    for part in (0.05, 0.2, 0.2, 0.6, 0.9, 3):
        text = "".join(rng.choices("xyz", k=500))
        texts += [text] * int(part * shard / 500)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_copies_share_a_shard_that_has_room_for_them(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = sharding.shard_layout(docs, SHARDS).collect()
    sizes, shards, slots = collections.Counter(), collections.defaultdict(set), collections.defaultdict(list)
    texts = dict(rows)
    copies = collections.Counter(texts.values())
    for r in found:
        sizes[r.shard] += r["size"]
        shards[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    even = sum(sizes.values()) / SHARDS
    assert len(found) == len(rows) and set(sizes) == set(range(SHARDS))
    assert all(abs(size - even) < 0.03 * even for size in sizes.values())
    parted = {text for text, where in shards.items() if len(where) > 1}
    assert [copies[text] * 508 > even for text in parted] == [True]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6, 7, 8), (None, None, 5, 6, 7, 8)], "doc_id long, text string, _text int, _key int, large int, Shard int")
    got = sharding.assign_shards(docs, 1)
    assert got.columns == ["doc_id", "text", "_text", "_key", "large", "shard"]
    assert {tuple(r) for r in got.collect()} == {(1, "a", 5, 6, 7, 0), (None, None, 5, 6, 7, 0)}
