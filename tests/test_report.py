"""The transactions report: rows, order, plan and the current database."""

import datetime as dt

from helpers import layout, raw_frames
from vatio.operators import cleaning
from vatio.operators.report import transactions_report_frame
from vatio.plans import curation, reporting


def curated(spark, run_dates=("2025-05-09",)):
    lay = layout(spark)
    c, s, t = raw_frames(spark)
    for d in run_dates:
        curation.curate_customers(c, lay, d)
        curation.curate_suppliers(s, lay, d)
        curation.curate_transactions(t, lay, d)
    return lay


def test_report_rows_and_order(spark):
    lay = curated(spark)
    before = spark.catalog.currentDatabase()
    rows = reporting.transactions_report(spark, lay.database).collect()
    assert spark.catalog.currentDatabase() == before
    # customer 1 has two identical rows and its transaction is repeated: 2 x 2 x supplier copies 2
    assert [r.transaccion_id for r in rows] == [100] * 8 + [101, 102]
    assert rows[-1].fecha is None and rows[-2].fecha == dt.date(2025, 4, 30)
    assert rows[-2].nombre_proveedor is None and rows[-1].nombre_proveedor is None


def test_repeated_loads_multiply_and_single_load_does_not(spark):
    lay = curated(spark, ("2025-05-08", "2025-05-09"))
    one = reporting.transactions_report(spark, lay.database, "2025-05-09").count()
    both = reporting.transactions_report(spark, lay.database).count()
    assert one == 10
    # 100: 2 tx x 2 customers x 2 suppliers per load -> (2n)(2n)(2n); 101 and 102: n x n (x 1)
    assert both == 8 * 8 + 2 * 2 * 1 + 2 * 2 * 1


def test_dataframe_form_equals_sql(spark):
    lay = curated(spark)
    c, s, t = raw_frames(spark)
    frame = transactions_report_frame(
        cleaning.curate_transactions_frame(t, "2025-05-09"),
        cleaning.curate_customers_frame(c, "2025-05-09"),
        cleaning.curate_suppliers_frame(s, "2025-05-09"),
    )
    assert frame.collect() == reporting.transactions_report(spark, lay.database).collect()


def test_top_k_is_planned_as_take_ordered(spark):
    lay = curated(spark)
    top = reporting.recent_transactions(spark, lay.database, 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert [r.transaccion_id for r in top.collect()] == [100, 100, 100]


def test_report_csv_round_trip(spark):
    from vatio.sources.storage import new_folder

    lay = curated(spark)
    report = reporting.transactions_report(spark, lay.database)
    folder = new_folder(spark, "report")
    assert reporting.export_report_csv(report, folder) == 10
    assert sorted(reporting.read_report_csv(spark, folder).collect()) == sorted(report.collect())


def test_salted_sql_equals_plain_sql(spark):
    lay = curated(spark, ("2025-05-08", "2025-05-09"))
    for run_date in (None, "2025-05-09"):
        salted = reporting.transactions_report(spark, lay.database, run_date, tasks=4).collect()
        plain = reporting.transactions_report(spark, lay.database, run_date, tasks=1).collect()
        assert salted == plain


def test_catalog_sql_restores_database_on_error(spark):
    import pytest

    from vatio.sources.catalog import catalog_sql

    lay = curated(spark)
    before = spark.catalog.currentDatabase()
    assert catalog_sql(spark, "SELECT count(*) AS n FROM co_clientes", lay.database).first().n == 3
    with pytest.raises(Exception):
        catalog_sql(spark, "SELECT * FROM no_such_table", lay.database)
    assert spark.catalog.currentDatabase() == before


def test_top_k_equals_the_start_of_the_report(spark):
    lay = curated(spark, ("2025-05-08", "2025-05-09"))
    for run_date in (None, "2025-05-09"):
        whole = reporting.transactions_report(spark, lay.database, run_date).collect()
        for k in (1, 8, 9, len(whole), len(whole) + 5):
            assert reporting.recent_transactions(spark, lay.database, k, run_date).collect() == whole[:k]
