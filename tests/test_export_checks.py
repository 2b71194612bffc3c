"""The export checks against their expected-result SQL in DuckDB over the same Parquet files."""

import os

import pytest

from helpers import same_rows
from vatio.plans import export_checks

TABLES = ("clientes_ext", "proveedores_ext", "transacciones_ext")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def export_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(export_checks.EXPECTED_SQL))
def test_check_matches_expected_sql(spark, export_dir, name):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{export_dir}/{t}.parquet')")
    want = con.execute(export_checks.EXPECTED_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(export_checks, name)(spark, export_dir).collect()]
    assert same_rows(got, want)
