"""Whole sales and the price index on small rows made up for the tests."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from hearth.plans.prices import price_index, whole_sales
from hearth.schemas import SALE_RECORDS, SILVER_SALES

QUARTERS = ["2020Q1", "2020Q2", "2020Q3", "2020Q4", "2021Q1"]


def sale(price: float, quarter: str, commune: str | None = "34001", kind: str | None = "Maison", department: str = "34") -> tuple:
    year = int(quarter[:4])
    return (department, year, quarter, datetime.date(year, 1, 1), price * 10.0, 10.0, float(price), commune, kind)


def index(spark, rows, **options) -> dict:
    found = price_index(spark.createDataFrame(rows, SILVER_SALES), **options).collect()
    return {(r.departement, r.trimestre): (r.nb_ventes, r.indice) for r in found}


def test_index_equals_a_fit_with_all_terms(spark):
    rng = random.Random(3)
    rows = [sale(rng.uniform(500, 9000), rng.choice(QUARTERS), f"3400{rng.randrange(6)}", rng.choice(["Maison", " appartement"])) for _ in range(200)]
    places = sorted({(r[7], r[8]) for r in rows})
    terms = np.zeros((len(rows), len(places) + len(QUARTERS)))
    for i, r in enumerate(rows):
        terms[i, places.index((r[7], r[8]))] = terms[i, len(places) + QUARTERS.index(r[2])] = 1
    fitted = np.linalg.lstsq(terms, np.log([r[6] for r in rows]), rcond=None)[0][len(places):]
    found = index(spark, rows)
    assert [found["34", q][1] for q in QUARTERS] == pytest.approx(100 * np.exp(fitted - fitted[0]))
    assert sum(n for n, _ in found.values()) == len(rows)
    dearer = [sale(r[6] * 7, *r[2:3], *r[7:]) if r[7] == "34002" else r for r in rows]
    once = sale(9999, "2020Q3", "34099")
    for changed in (dearer, rows * 2, [*rows, once]):
        assert {k: v for k, (_, v) in index(spark, changed).items()} == pytest.approx({k: v for k, (_, v) in found.items()})


def test_quarters_without_a_way_to_the_base_have_no_index(spark):
    rows = [sale(100, "2020Q1"), sale(200, "2020Q2"), sale(300, "2020Q2", "34002"), sale(150, "2020Q3", "34002")]
    rows += [sale(100, "2020Q4", "34003"), sale(110, "2021Q1", "34003"), sale(100, "2020Q2", department="59")]
    rows += [sale(1, "2021Q2", None), sale(1, "2021Q2", kind="Local"), sale(0, "2021Q2")]
    found = index(spark, rows)
    assert found == {
        ("34", "2020Q1"): (1, 100), ("34", "2020Q2"): (2, pytest.approx(200)), ("34", "2020Q3"): (1, pytest.approx(100)),
        ("34", "2020Q4"): (1, None), ("34", "2021Q1"): (1, None), ("59", "2020Q2"): (1, None)}
    assert index(spark, []) == {}
    assert index(spark, rows, base="2020Q4")["34", "2021Q1"] == (1, pytest.approx(110))


def test_lots_of_one_sale_share_its_price(spark):
    def lot(surface: str | None, kind: str | None, street: str | None = "RUE X", value: str = "1000,00") -> tuple:
        row = dict.fromkeys(SALE_RECORDS.fieldNames()) | {
            "file_path": "s3a://lake/dvf/2020/a.txt", "date_mutation": "05/03/2020", "valeur_fonciere": value, "voie": street,
            "code_departement": "34", "code_commune": "172", "type_local": kind, "surface_reelle_bati": surface}
        return tuple(row.values())

    lots = [lot("10", "Maison"), lot("10", "Maison"), lot("30", " APPARTEMENT ", value="1000"), lot(None, "Maison")]
    lots += [lot("20", None, street="rue x"), lot("5", "Local", street="NA"), lot("5", None, street=""), lot("10", None, street=None)]
    found = {r.voie: r for r in whole_sales(spark.createDataFrame(lots, SALE_RECORDS)).collect()}
    assert {k: (r.nb_lots, r.nb_maisons, r.nb_appartements, r.surface_totale, r.prix_m2) for k, r in found.items()} == {
        "RUE X": (3, 2, 1, 50, 20), "rue x": (1, 0, 0, 20, 50), None: (3, 0, 0, 20, 50)}
