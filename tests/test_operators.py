"""Operators checked against brute-force answers computed in plain Python."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from hearth.operators.aggregate import exact_medians
from hearth.operators.joins import commune_pairs
from hearth.operators.relational import pinned_select
from hearth.plans.discount import discount_from_pairs


def skewed_values(seed: int = 7):
    """One hot group holding most rows, small groups, repeats, a null and a single row."""
    rng = random.Random(seed)
    rows = [("hot", float(rng.randint(1, 50))) for _ in range(3001)]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [("same", 5.0)] * 6 + [("single", 42.0), ("withnull", None), ("withnull", 3.0), ("withnull", 1.0)]
    return rows


@pytest.mark.parametrize("margin", [0.0, 0.002, 0.5])
def test_exact_medians_match_brute_force(spark, margin):
    """Also with no margin around the approximate median, so that groups are searched again."""
    rng = random.Random(1)
    rows = [(*row, rng.choice([None, 1.0, 2.5, 7.0])) for row in skewed_values()]
    rows += [(None, 2.0, None), (None, 5.0, None), ("none", None, None)]
    rows += [("large", rng.random(), rng.random()) for _ in range(30_000)]
    df = spark.createDataFrame(rows, "k string, v double, w double").repartition(5)
    got = {r.k: tuple(r)[1:] for r in exact_medians(
        df, ["k"], {"m": "v", "of_w": F.when(F.col("w") > 0.25, F.col("w"))}, [F.count("*").alias("n")], margin).collect()}
    expected = {}
    for key in {k for k, *_ in rows}:
        group = [(v, w) for k, v, w in rows if k == key]
        columns = [v for v, _ in group if v is not None], [w for _, w in group if w is not None and w > 0.25]
        expected[key] = (len(group), *(statistics.median(c) if c else None for c in columns))
    assert got == expected


def test_exact_median_of_a_whole_table(spark):
    df = spark.range(1000)
    assert [tuple(r) for r in exact_medians(df, [], {"m": "id"}).collect()] == [(499.5,)]
    assert exact_medians(df.limit(0), ["id"], {"m": "id"}).count() == 0


def test_commune_pairs_equal_explicit_pairs(spark):
    sales = [("59183", 10.0), ("59183", 20.0), ("59183", 20.0), ("34172", 5.0), (None, 7.0), ("92012", 1.0)]
    certs = [("59183", "D"), ("59183", "D"), ("59183", "F"), ("34172", "G"), (None, "D"), ("34172", None),
             ("00000", "D")]
    s = spark.createDataFrame(sales, "code_commune string, prix_m2 double")
    c = spark.createDataFrame(certs, "code_insee_commune_actualise string, classe_consommation_energie string")
    got = {(r.code_commune, r.classe): (r.nb_paires, r.prix_m2_somme) for r in commune_pairs(
        s, c, F.col("code_commune"), F.col("code_insee_commune_actualise"),
        F.col("classe_consommation_energie")).collect()}
    expected: dict = {}
    for sk, p in sales:
        for ck, cls in certs:
            if sk == ck and cls is not None:
                n, total = expected.get((sk, cls), (0, 0.0))
                expected[(sk, cls)] = (n + 1, total + p)
    assert got == expected


def test_discount_against_reference_class(spark):
    pairs = spark.createDataFrame(
        [("a", "D", 2, 400.0), ("b", "D", 2, 400.0), ("a", "F", 4, 600.0), ("a", "B", 1, 1.0)],
        "code_commune string, classe string, nb_paires long, prix_m2_somme double")
    got = {r.classe: (r.nb_paires, r.prix_m2_moyen, r.decote_pct) for r in discount_from_pairs(pairs).collect()}
    assert got == {"D": (4, 200.0, None), "F": (4, 150.0, 25.0)}


def test_discount_without_reference_has_no_discount(spark):
    pairs = spark.createDataFrame([("a", "G", 3, 30.0)],
                                  "code_commune string, classe string, nb_paires long, prix_m2_somme double")
    assert [tuple(r) for r in discount_from_pairs(pairs).collect()] == [("G", 3, 10.0, None)]


def test_pinned_select_keeps_filter_above(spark):
    df = spark.createDataFrame([("x/1",), ("x/1",), ("y/2",)], "p string").distinct()
    pinned = pinned_select(df, ["p"], {"head": F.split("p", "/")[0]}).where(F.col("head") == "x")
    assert [tuple(r) for r in pinned.collect()] == [("x/1", "x")]
    plan = pinned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")


def test_approx_quantiles_within_rank_bound(spark):
    from hearth.plans.refresh import approx_cell_price_quantiles
    rng = random.Random(3)
    rows = [("59", "2020Q1", float(rng.randint(1, 400))) for _ in range(5000)]
    rows += [("34", "2020Q1", 7.0), ("34", "2020Q1", 7.0), ("34", "2020Q2", 1.0), ("34", "2020Q2", 9.0)]
    df = spark.createDataFrame(rows, "code_departement string, trimestre string, prix_m2 double")
    for r in approx_cell_price_quantiles(df).collect():
        values = sorted(v for d, t, v in rows if (d, t) == (r.departement, r.trimestre))
        n = len(values)
        assert r.nb_ventes == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_hedonic_effects_equal_least_squares_on_explicit_pairs(spark):
    import numpy as np

    from hearth.plans.hedonic import hedonic_price_model
    rng = random.Random(5)
    sales = [(f"{d}{c:03d}", d, float(rng.randint(1000, 5000))) for d in ("34", "59") for c in range(4)
             for _ in range(rng.randint(1, 6))]
    certs = [(f"{d}{c:03d}", rng.choice("ABDFG")) for d in ("34", "59") for c in range(4) for _ in range(3)]
    certs += [(None, "D"), ("34000", " d ")]
    s = spark.createDataFrame(sales, "code_commune string, code_departement string, prix_m2 double")
    c = spark.createDataFrame(certs, "code_insee_commune_actualise string, classe_consommation_energie string")
    got = {r.classe: r.effet_prix_m2 for r in hedonic_price_model(s, c).collect()}
    pairs = [(p, d, k) for commune, d, p in sales for cc, k in certs if cc == commune and k in "ABCDEFG"]
    classes = sorted({k for _, _, k in pairs})
    others = [k for k in classes if k != "D"]
    x = np.array([[1.0] + [float(k == o) for o in others] + [float(d == "59")] for _, d, k in pairs])
    y = np.array([p for p, _, _ in pairs])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    expected = {"D": 0.0, **{o: beta[1 + i] for i, o in enumerate(others)}}
    assert got == pytest.approx({k: round(v, 2) for k, v in expected.items()}, abs=0.02)
