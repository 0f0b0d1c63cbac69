"""Merged exports, suspect sales and the local energy effect on small rows made up for the tests."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.operators.relational import repeat_rows
from hearth.plans.exports import merge_sale_exports, sales_reject_counts_all_files
from hearth.plans.local import local_energy_effect, suspect_sales
from hearth.schemas import SALE_RECORDS, SILVER_SALES

FIRST, SECOND = "s3a://lake/dvf/2020/a.txt", "s3a://lake/dvf/2020/b_maj.txt"


def line(path: str, value: str | None = "100,00", street: str | None = "RUE X") -> tuple:
    row = dict.fromkeys(SALE_RECORDS.fieldNames()) | {
        "file_path": path, "date_mutation": "05/03/2020", "valeur_fonciere": value, "voie": street,
        "code_departement": "34", "code_commune": "172", "type_local": "Maison", "surface_reelle_bati": "10"}
    return tuple(row.values())


@pytest.fixture(scope="module")
def lines():
    """Two exports: one line 2 and 3 times, one in the first only, one in the second only, and
    lines that differ in null, case or white space."""
    return ([line(FIRST)] * 2 + [line(SECOND)] * 3 + [line(FIRST, "7"), line(SECOND, "8"), line(SECOND, None)]
            + [line(FIRST, street=None), line(SECOND, street=""), line(SECOND, street="rue x"), line(SECOND, street="RUE X ")])


@pytest.mark.parametrize("job", [merge_sale_exports, sales_reject_counts_all_files])
def test_lines_are_dealt_out_before_they_are_counted(spark, lines, job):
    """Else a task holds the distinct lines of a whole piece of the table in memory."""
    plan = job(spark.createDataFrame(lines, SALE_RECORDS))._jdf.queryExecution().executedPlan().toString()
    first_count = plan.rindex("partial_count(1)")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan[first_count:]


def test_each_line_counts_as_in_its_fullest_file(spark, lines):
    def merged(rows):
        return sorted(map(tuple, merge_sale_exports(spark.createDataFrame(rows, SALE_RECORDS)).collect()))

    expected = merged(lines)
    assert [r[4] for r in expected] == [7.0, 8.0] + [100.0] * 7
    copy = [("s3a://lake/dvf/2020/0_copy.txt", *row[1:]) for row in lines if row[0] == SECOND]
    assert merged([*copy, *reversed(lines)]) == expected
    assert merged(lines[:0]) == []


def test_repeats_of_an_earlier_file_are_counted(spark, lines):
    elsewhere = [("s3a://lake/dvf/2021/a.txt", *line(FIRST)[1:])]
    counted = sales_reject_counts_all_files(spark.createDataFrame([*lines, *elsewhere], SALE_RECORDS)).collect()
    assert {(r.file_path, r.reason): (r.nb_lignes, r.nb_repetees) for r in counted} == {
        (FIRST, "kept"): (4, 0), (SECOND, "kept"): (7, 3), (SECOND, "missing"): (1, 0), (elsewhere[0][0], "kept"): (1, 0)}


def test_rows_are_repeated_across_portions(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2500), ("c", 1000)], "k string, n long")
    assert dict(map(tuple, repeat_rows(df, "n").groupBy("k").count().collect())) == {"a": 1, "b": 2500, "c": 1000}


def sale(price: float, kind: str | None = "Maison", commune: str = "34001", year: int = 2020) -> tuple:
    day = datetime.date(year, 1, 1)
    return ("34", year, f"{year}Q1", day, price * 10, 10.0, price, commune, kind)


def test_suspect_sales_with_one_large_group(spark):
    prices = [float(100 + i % 50) for i in range(5000)] + [5000.0, 5.0, 0.0]
    rows = [sale(p, kind) for p, kind in zip(prices, ["Maison", " MAISON ", "maison"] * 2000)]
    rows += [sale(7000.0, None), sale(1.0, ""), sale(2.0, " "), sale(7000.0, year=2021)]
    found = suspect_sales(spark.createDataFrame(rows, SILVER_SALES).repartition(7))
    got = sorted((r.prix_m2, r.type_local, r.prix_m2_reference) for r in found.collect() if r.type_local)
    middle = float(np.median(prices))
    assert [(p, m) for p, _, m in got] == [(0.0, middle), (5.0, middle), (5000.0, middle)]
    assert [(r.prix_m2, r.prix_m2_reference) for r in found.where("type_local IS NULL").collect()] == [(7000.0, 2.0)]


def test_energy_effect_equals_weighted_least_squares(spark):
    rng = np.random.default_rng(3)
    sales, ratings, points = [], [], []
    for commune in range(12):
        code, poor, n = f"34{commune:03d}", int(rng.integers(0, 9)), int(rng.integers(1, 30))
        prices = np.exp(8 + 1e-6 * rng.normal(size=n))
        sales += [sale(float(p), "maison", code) for p in prices]
        sales += [sale(float(prices[0]), "Appartement", "34000")]
        ratings += [(code, "F" if i < poor else "C") for i in range(9)]
        points.append((poor / 9, np.log(prices).mean(), n))
    certificates = spark.createDataFrame(ratings, "code_insee_commune_actualise string, classe_consommation_energie string")
    table = spark.createDataFrame(sales, SILVER_SALES)
    x, y, w = np.array(points).T
    slope = np.polyfit(x, y - y.mean(), 1, w=np.sqrt(w))[0]
    for scale in (1.0, 1000.0):
        scaled = table.withColumn("prix_m2", F.col("prix_m2") * scale)
        got = {r.type_bien: r for r in local_energy_effect(scaled, certificates).collect()}
        assert got["maison"].pente == pytest.approx(slope, rel=1e-6) and got["maison"].nb_communes == 12
        assert got["maison"].effet_pct == pytest.approx((math.exp(slope / 10) - 1) * 100, rel=1e-6)
        assert got["appartement"].pente is None and got["appartement"].nb_ventes == 12
