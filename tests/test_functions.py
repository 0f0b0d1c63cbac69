"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearth.functions import (
    clean_code,
    lake_key,
    parse_day_first_date,
    parse_decimal_comma,
    parse_iso_date_prefix,
    price_per_m2,
    quarter_label,
    round_half_even,
    threshold_label,
)
from hearth.functions.paths import in_folders
from hearth.plans.silver import sale_year_folder


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_clean_code_normalises_text_integers_and_floats(spark):
    values = [" 59183 ", "59183.0", "1924", "\t D \n", "", "  ", ".0", "1.5", "12.00", "a.0", None]
    got = [r[0] for r in one_column(spark, values).select(clean_code("v")).collect()]
    assert got == ["59183", "59183", "1924", "D", None, None, None, "1.5", "12.00", "a.0", None]


def test_lake_key_of_uris_and_plain_paths(spark):
    values = ["s3a://lake-bronze/dvf/2020/a.txt", "s3a://lake-bronze", "/abs/x", "rel/x", "a/b://c/d"]
    got = [r[0] for r in one_column(spark, values).select(lake_key("v")).collect()]
    assert got == ["dvf/2020/a.txt", "", "abs/x", "rel/x", "a/b://c/d"]


def test_day_first_dates(spark):
    values = ["05/03/2020", "5/3/2020", "31/02/2020", "2020-03-05", " 05/03/2020", "", None, "05/03/20"]
    got = [r[0] for r in one_column(spark, values).select(parse_day_first_date("v")).collect()]
    assert got == [dt.date(2020, 3, 5), dt.date(2020, 3, 5), None, None, None, None, None, None]


def test_iso_date_prefix(spark):
    values = ["2020-03-05", "2020-03-05T10:00:00", "2020-03-05 10:00", "2020-02-30", "bad", "05/03/2020",
              "2020-03-05x", None]
    got = [r[0] for r in one_column(spark, values).select(parse_iso_date_prefix("v")).collect()]
    d = dt.date(2020, 3, 5)
    assert got == [d, d, d, None, None, None, None, None]


def test_decimal_comma_and_price(spark):
    values = ["245000,00", "12.5", "245 000,00", "NA", "", "NaN", None, "0,00"]
    got = [r[0] for r in one_column(spark, values).select(parse_decimal_comma("v")).collect()]
    assert got == [245000.0, 12.5, None, None, None, None, None, 0.0]
    row = spark.range(1).select(price_per_m2(F.lit(100.0), F.lit(0.0)).alias("a"),
                                price_per_m2(F.lit(100.0), F.lit(8.0)).alias("b")).first()
    assert row.a is None and row.b == 12.5


def test_round_half_even_matches_numpy_style(spark):
    values = [0.5, 1.5, 2.5, -0.5, 2.675, 1234.5]
    got = [r[0] for r in one_column(spark, values, "double").select(round_half_even("v", 0)).collect()]
    assert got == [0.0, 2.0, 2.0, 0.0, 3.0, 1234.0]
    assert str(got[3]) == "0.0"


def test_quarter_label(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2021, 12, 31),), (None,)], "d date")
    assert [r[0] for r in df.select(quarter_label("d")).collect()] == ["2020Q1", "2021Q4", None]


def test_threshold_label_first_rule_wins_and_null_fails(spark):
    rules = [(">", 10.0, "high"), ("<", 5.0, "low")]
    got = [r[0] for r in one_column(spark, [11.0, 10.0, 4.0, None], "double")
           .select(threshold_label("v", rules, "mid")).collect()]
    assert got == ["high", "mid", "low", "mid"]


def test_in_folders_agrees_with_the_parts_of_the_key(spark):
    """Also for paths made up for this test that only look like a lake's."""
    paths = ["s3a://b/dvf/2020/x.txt", "s3a:///dvf/2021/", "s3a://b//dvf/2020/x", "s3a://b/dvf/2020", "s3a://dvf/2020/x", "dvf/2020/x", "//dvf/2021/a/b",
             "dvf://2020/x", "a/s3a://b/dvf/2020/x", "://b/dvf/2020/x", "dvf/20201/x", "dvf/2022/x", "xdvf/2020/x", "dvf//x", "", "a\nb://c/dvf/2020/x", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    for names in (["2020", "2021"], [""], []):
        rows = df.select(in_folders("p", "dvf", names).alias("got"), sale_year_folder("p").isin(*names).alias("due")).collect()
        assert [bool(r.got) for r in rows] == [bool(r.due) for r in rows]
    assert len(in_folders("p", "dvf", ["2020", "2021"])._jc.toString()) < len(sale_year_folder("p")._jc.toString()) / 5
