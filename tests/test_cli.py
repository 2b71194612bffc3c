"""The command line and the catalog reports, end to end on an export folder built here."""

from helpers import raw_frames
from vatio.__main__ import main
from vatio.operators import analytics, cleaning
from vatio.plans.catalog_reports import REPORTS, catalog_report
from vatio.sources.storage import new_folder, unique_name


def make_exports(spark):
    folder = new_folder(spark, "exports")
    c, s, t = raw_frames(spark)
    for name, df in (("clientes_ext", c), ("proveedores_ext", s), ("transacciones_ext", t)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_cli_curate_report_analytics_check(spark):
    exports = make_exports(spark)
    root, db = new_folder(spark, "tables"), unique_name("energy_data")
    main(["curate", "--exports", exports, "--tables-root", root, "--database", db, "--run-date", "2025-05-09"])
    assert spark.table(f"{db}.co_transacciones").count() == 6
    out = new_folder(spark, "report")
    main(["report", "--database", db, "--output", out])
    assert spark.read.option("header", True).csv(out).count() == 10
    out = new_folder(spark, "daily")
    main(["analytics", "daily_transaction_totals", "--database", db, "--output", out])
    want = analytics.daily_transaction_totals(
        cleaning.curate_transactions_frame(raw_frames(spark)[2], "2025-05-09"))
    assert sorted(spark.read.parquet(out).collect()) == sorted(want.collect())
    out = new_folder(spark, "check")
    main(["check", "duplicate_transaction_ids", "--exports", exports, "--output", out])
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(100, 2, 1)]


def test_every_catalog_report_runs(spark):
    exports = make_exports(spark)
    root, db = new_folder(spark, "tables"), unique_name("energy_data")
    main(["curate", "--exports", exports, "--tables-root", root, "--database", db, "--run-date", "2025-05-09"])
    for name in REPORTS:
        catalog_report(spark, name, db, run_date="2025-05-09").collect()
