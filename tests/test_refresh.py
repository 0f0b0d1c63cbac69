"""Jobs that write: reruns, statuses, and the rules of parsing and routing raw files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth import catalog
from hearth.functions.dates import parse_iso_date_start
from hearth.functions.numeric import parse_decimal_comma
from hearth.plans import refresh
from hearth.plans.hedonic import hedonic_price_model
from hearth.plans.landing import route_sales_files
from hearth.sources.bronze import read_sales_text
from tests.conftest import lake_folder


def test_only_plain_decimal_numbers_parse(spark):
    texts = ["245000,00", "-3", "1e3", "100d", "12,5D", "0x10p0", "Infinity", "NaN", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", parse_decimal_comma("t").alias("v")).orderBy("i").collect()]
    assert got == [245000.0, -3.0, 1000.0] + [None] * 7


def test_issue_date_may_be_followed_by_any_text(spark):
    df = spark.createDataFrame([(0, "2020-03-05x"), (1, "2020-02-30"), (2, "bad")], "i int, t string")
    got = [r.v for r in df.select("i", parse_iso_date_start("t").alias("v")).orderBy("i").collect()]
    assert got == [dt.date(2020, 3, 5), None, None]


def test_upload_year_is_read_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        when = F.timestamp_seconds(F.lit(int(dt.datetime(2018, 12, 31, 23, 30, tzinfo=dt.timezone.utc).timestamp())))
        files = spark.range(1).select(F.lit("s3a://lake-bronze/incoming/ventes.txt").alias("path"), when.alias("last_modified"))
        assert [r.annee for r in route_sales_files(files).collect()] == [2018]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sale_files_with_other_header_orders(spark, tmp_path):
    (tmp_path / "a.txt").write_text("Date mutation|Code departement\n05/03/2020|34\n")
    (tmp_path / "b.txt").write_text("Code departement|Date mutation\n59|06/03/2020\n")
    rows = read_sales_text(spark, str(tmp_path)).select("date_mutation", "code_departement").collect()
    assert sorted(map(tuple, rows)) == [("05/03/2020", "34"), ("06/03/2020", "59")]


def test_silver_counts_follow_the_last_run(spark, tmp_path):
    rows = spark.createDataFrame([("34", "2020", 1), ("59", "2020", 2)], "d string, a string, v int")
    path = str(tmp_path / "silver")
    assert refresh.write_silver(rows, path, ("d", "a")) == (2, 2)
    assert refresh.write_silver(rows.where("d = '34'"), path, ("d", "a")) == (1, 1)
    assert refresh.write_silver(rows.where("false"), path, ("d", "a")) == (0, 0)
    assert spark.read.parquet(path).count() == 1


def test_fit_is_measured_on_single_pairs(spark):
    sales = spark.createDataFrame(
        [("34001", "34", 1.0), ("34001", "34", 99.0), ("34002", "34", 50.0), ("59001", "59", 50.0)],
        "code_commune string, code_departement string, prix_m2 double")
    certificates = spark.createDataFrame(
        [("34001", "D"), ("34002", "F"), ("59001", "D")],
        "code_insee_commune_actualise string, classe_consommation_energie string")
    assert {r.r2 for r in hedonic_price_model(sales, certificates).collect()} == {0.0}


@pytest.mark.parametrize("job", ["discover_partitions", "export_gold_csv", "gold_refresh", "silver_refresh"])
def test_results_outlive_a_rerun(spark, data_dir, job):
    root = lake_folder(data_dir, "odd")
    first, second = (getattr(catalog, job)(spark, root) for _ in range(2))
    assert sorted(map(repr, first.collect())) == sorted(map(repr, second.collect())) != []


def test_failing_analysis_is_reported_and_others_run(spark, data_dir, tmp_path):
    root = lake_folder(data_dir, "sf0.001")
    sales, certificates = catalog.silver_sales(spark, root), catalog.silver_certificates(spark, root)
    none = certificates.where("false")
    report = refresh.run_analyses(sales, none, catalog.gold(spark, root), str(tmp_path)).collect()
    states = {r.analyse: r.statut for r in report}
    assert states.pop("decote_verte") == "erreur"
    assert set(states.values()) == {"succès"}
    assert spark.read.parquet(str(tmp_path / "statuses")).count() == 9


def test_export_holds_the_gold_table(spark, data_dir):
    root = lake_folder(data_dir, "sf0.001")
    assert catalog.export_gold_csv(spark, root).count() == catalog.gold(spark, root).count()


def test_missing_column_is_refused(spark):
    with pytest.raises(ValueError):
        route_sales_files(spark.range(1))
