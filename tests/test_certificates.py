"""Kept certificate tables over files that land one after the other; records made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import json
import random

import pytest

from hearth.plans.certificates import merge_history, merge_latest
from hearth.schemas import CERTIFICATE_DOCS, LAKE_FILES


def path(number: int) -> str:
    return f"s3a://lake/dpe/34/dpe_batch_{number:04d}.json"


@pytest.fixture(scope="module")
def landed(spark):
    """Seven files, two of them uploaded at the same time, which repeat certificates in other classes."""
    rng = random.Random(11)
    records = []
    for file, position in itertools.product(range(7), range(60)):
        payload = {"numero_dpe": rng.choice([f"n{i}" for i in range(40)] + [None]), "classe_consommation_energie": rng.choice(["A", " A ", "B", "", None])}
        records.append((path(file), position, json.dumps(payload)))
    day = [datetime.datetime(2023, 1, d) for d in (1, 2, 3, 3, 4, 5, 6)]
    files = spark.createDataFrame([(path(i), 1, d, None) for i, d in enumerate(day)], LAKE_FILES)
    return records, dict(zip(map(path, range(7)), day)), files


def expected_tables(records, day):
    seen: dict = {}
    for file, position, payload in sorted(records):
        fields = json.loads(payload)
        if fields["numero_dpe"] is not None:
            seen.setdefault(fields["numero_dpe"], {})[day[file]] = (file, position, (fields["classe_consommation_energie"] or "").strip() or None)
    latest, history = set(), set()
    for number, sightings in seen.items():
        times = sorted(sightings)
        latest.add((number, *sightings[times[-1]]))
        opened = [t for i, t in enumerate(times) if i == 0 or sightings[t][2] != sightings[times[i - 1]][2]]
        history |= {(number, i + 1, sightings[t][2], t, until) for i, (t, until) in enumerate(zip(opened, [*opened[1:], None]))}
    return latest, history


@pytest.mark.parametrize("order", [range(7), [4, 0, 6, 2, 1, 5, 3]])
def test_tables_follow_files_in_any_order(spark, landed, tmp_path, order):
    records, day, files = landed
    for step in (3, 6, 7):
        there = {path(i) for i in list(order)[:step]}
        so_far = [r for r in records if r[0] in there]
        docs = spark.createDataFrame(so_far, CERTIFICATE_DOCS)
        latest = merge_latest(docs, files, f"{tmp_path}/latest")
        history = merge_history(docs, files, f"{tmp_path}/history")
        want = expected_tables(so_far, day)
        assert {(r.numero_dpe, r.file_path, r.position, r.classe_consommation_energie) for r in latest.collect()} == want[0]
        assert sorted(map(tuple, history.collect()), key=repr) == sorted(want[1], key=repr)


def test_a_rerun_rewrites_nothing_and_other_data_begin_anew(spark, landed, tmp_path):
    records, day, files = landed
    docs = spark.createDataFrame(records, CERTIFICATE_DOCS)
    first = merge_history(docs, files, f"{tmp_path}/t")
    stamps = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    merge_history(docs, files, f"{tmp_path}/t")
    assert {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")} == stamps and first.count() > 0
    fewer = records[:70]
    other = merge_history(spark.createDataFrame(fewer, CERTIFICATE_DOCS), files, f"{tmp_path}/t")
    assert set(map(tuple, other.collect())) == expected_tables(fewer, day)[1]
    assert merge_latest(docs.limit(0), files, f"{tmp_path}/none").count() == 0
