"""Certificate batches and table descriptions on rows made up for the tests."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from hearth.config import CERTIFICATE_FIELDS
from hearth.operators.relational import number_rows
from hearth.plans.landing import land_certificate_batches
from hearth.plans.quality import describe_table


def test_rows_are_numbered_without_gaps_across_tasks(spark):
    df = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 > 0, "b").alias("k")).repartition(9)
    numbers: dict = {}
    for row in number_rows(df, ["k"], "n").collect():
        numbers.setdefault(row.k, []).append(row.n)
    assert {k: len(v) for k, v in numbers.items()} == {"hot": 666, "b": 167, None: 167}
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in numbers.values())


def test_every_record_lands_once_in_bounded_batches(spark, tmp_path):
    rows = [(f"n{i}", None, 'a "b" |', "é", None, "x", ["59", " 59 ", "34.0"][i % 3]) for i in range(200)]
    records = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CERTIFICATE_FIELDS)).repartition(6)

    def landed():
        files: dict = {}
        for file in tmp_path.rglob("*.txt"):
            department, batch = re.search(r"departement=(\w+)/fichier=dpe_batch_(\d{4})_T1.json/", str(file)).groups()
            files.setdefault(department, {})[int(batch)] = json.loads(file.read_text())
        return files

    for _ in range(2):
        report = land_certificate_batches(records, str(tmp_path), "T1", batch_size=25)
        assert {tuple(r) for r in report.collect()} == {("59", 134, 6), ("34", 66, 3)}
        files = landed()
        assert {d: [len(b[i + 1]) for i in range(len(b))] for d, b in files.items()} == {"59": [25] * 5 + [9], "34": [25, 25, 16]}
        assert sorted(tuple(r.values()) for b in files.values() for batch in b.values() for r in batch) == sorted(rows)
    report = land_certificate_batches(records, str(tmp_path), "T1", batch_size=25, max_batches=2)
    assert {tuple(r) for r in report.collect()} == {("59", 50, 2), ("34", 50, 2)} and len(landed()["59"]) == 2


def test_a_table_is_described_column_by_column(spark, tmp_path):
    path = str(tmp_path / "table")
    values = spark.range(100).selectExpr("id % 4 AS d", "if(id = 7, null, concat('v', id % 3)) AS `a.b`", "repeat('x', 5000) AS long")
    values.write.partitionBy("d").parquet(path)
    rows = {r.colonne: r for r in describe_table(spark.read.parquet(path), "t", ["a.b"]).collect()}
    assert [(r.colonne, r.type, r.partition, r.nb_lignes, r.nb_nuls) for r in sorted(rows.values(), key=lambda r: r.rang)] == [
        ("a.b", "string", False, 100, 1), ("long", "string", False, 100, 0), ("d", "int", True, 100, 0)]
    assert {(v.valeur, v.nb) for v in rows["a.b"].valeurs} == {("v0", 34), ("v1", 32), ("v2", 33), (None, 1)}
    assert rows["d"].valeurs is None and rows["d"].nb_valeurs_env == 4
    assert rows["long"].exemples == ["x" * 200] * 3
    empty = describe_table(spark.read.parquet(path).where("d > 9"), "t", ["d"]).collect()
    assert [(r.nb_lignes, r.exemples) for r in empty] == [(0, [])] * 3
