"""Recovery of dropped sale lines: odd rows made up for the test, and the lines of whole tables."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import lake_folder
from hearth.config import DEFAULT_DEPARTMENTS
from hearth.plans.recovery import mended, recover_sales
from hearth.plans.silver import clean_sales, select_sale_files, with_reject_reason
from hearth.schemas import SALE_RECORDS
from hearth.sources.tables import Landing


def line(**fields: str | None) -> tuple:
    row = dict.fromkeys(SALE_RECORDS.fieldNames()) | {
        "file_path": "s3a://lake/dvf/2020/a.txt", "date_mutation": "05/03/2020", "valeur_fonciere": "1000,00", "code_departement": "34",
        "code_commune": "172", "type_local": "Maison", "surface_reelle_bati": "10"}
    return tuple((row | fields).values())


def test_mended_lines_and_quarantine(spark, tmp_path):
    rows = [
        line(), line(valeur_fonciere="1\u202f000 ,50"), line(date_mutation="\u00a02020-03-05\t", surface_reelle_bati="2 0"),
        line(code_departement="NA", code_commune=" 34172 "), line(code_departement=None, code_commune="172"), line(code_departement="3 4 "),
        line(code_departement="9"), line(valeur_fonciere="NA"), line(valeur_fonciere=" "), line(surface_reelle_bati="0 "),
        line(date_mutation="2020-02-30"), line(valeur_fonciere="1 0", code_departement="75")]
    rows += rows[1:2]
    df = spark.createDataFrame(rows, SALE_RECORDS)
    for _ in range(2):
        found = recover_sales(df, f"{tmp_path}/quarantine").collect()
        assert Counter((r.valeur_fonciere, r.surface_reelle_bati, r.code_departement, r.code_commune, *r.champs_repares) for r in found) == {
            (1000.5, 10, "34", "172", "valeur_fonciere"): 2, (1000, 20, "34", "172", "date_mutation", "surface_reelle_bati"): 1,
            (1000, 10, "34", " 34172 ", "code_departement"): 1, (1000, 10, "34", "172", "code_departement"): 1}
        aside = spark.read.parquet(f"{tmp_path}/quarantine").collect()
        assert Counter((r.valeur_fonciere, r.surface_reelle_bati, r.reason) for r in aside) == {
            ("NA", "10", "missing"): 1, (" ", "10", "missing"): 1, ("1000,00", "0 ", "surface_not_positive"): 1, ("1000,00", "10", "bad_date"): 1}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_each_line_ends_in_one_place(spark, data_dir, tmp_path, folder):
    records = Landing(spark, lake_folder(data_dir, folder)).sale_records()
    recovered = recover_sales(records, f"{tmp_path}/quarantine")
    lines = select_sale_files(records)
    out = with_reject_reason(mended(lines), DEFAULT_DEPARTMENTS).where("reason = 'out_of_scope'").count()
    aside = spark.read.parquet(f"{tmp_path}/quarantine")
    assert aside.columns == [*records.columns, "reason"]
    assert clean_sales(records).count() + recovered.count() + aside.count() + out == lines.count()
    assert recovered.where("size(champs_repares) = 0").isEmpty()
