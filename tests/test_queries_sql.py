"""Every named job that has a DuckDB statement returns the same rows as the statement.

The statements sit beside the jobs (``*_SQL`` constants of the plan modules) and are
run by DuckDB over the same Parquet tables, registered as views under their names.
The ``odd`` folder holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from hearth import catalog
from hearth.plans import anticipation, certificates, discount, exports, gold, landing, local, premium, prices, quality, refresh, segments, serving, silver, spatial, temporal
from hearth.sources import bronze

from conftest import lake_folder

TABLES = ("sale_records", "certificate_docs", "lake_files", "departments")


def statements() -> dict[str, str]:
    found = {}
    for module in (silver, gold, discount, premium, temporal, spatial, segments, anticipation, serving, quality,
                   bronze, landing, local, prices, exports, certificates, refresh):
        for name, value in vars(module).items():
            job = name.removesuffix("_SQL").lower()
            if name.endswith("_SQL") and isinstance(value, str) and hasattr(catalog, job):
                found[job] = value
    return found


STATEMENTS = statements()


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, list):
        return tuple(value)
    return value


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, sorted(repr(tuple(norm(v) for v in row)) for row in result.fetchall())


def test_every_query_with_sql_is_found():
    assert len(STATEMENTS) >= 74


# Jobs that read the raw tables directly are also checked on a scale-factor folder;
# the analyses all read gold, which the odd folder already exercises.
RAW_JOBS = ("clean_sales", "sales_reject_counts", "clean_certificates", "gold_indicators",
            "energy_discount", "energy_discount_full_code", "commune_class_pairs", "suspect_sales", "commune_indicators",
            "local_energy_effect", "whole_sales", "merge_sale_exports", "sales_reject_counts_all_files", "gold_all_files",
            "latest_certificates", "certificate_history")
CASES = [("odd", job) for job in sorted(STATEMENTS)] + [("sf0.001", job) for job in RAW_JOBS]


@pytest.mark.parametrize(("folder", "job"), CASES)
def test_query_matches_sql(spark, data_dir, folder, job):
    root = lake_folder(data_dir, folder)
    df = getattr(catalog, job)(spark, root)
    got = sorted(repr(tuple(norm(v) for v in row)) for row in df.collect())
    columns, expected = duck_rows(root, STATEMENTS[job])
    assert df.columns == columns
    assert got == expected
