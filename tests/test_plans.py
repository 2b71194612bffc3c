"""Plan shape: everything stays in the JVM and the curation pipelines do not shuffle."""

from helpers import raw_frames
from vatio.operators import cleaning
from vatio.sources import exports
from vatio.sources.storage import new_folder


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_python_and_no_exchange(spark):
    c, s, t = raw_frames(spark)
    for df in (cleaning.curate_customers_frame(c, "2025-05-09"),
               cleaning.curate_suppliers_frame(s, "2025-05-09"),
               cleaning.curate_transactions_frame(t, "2025-05-09")):
        p = plan(df)
        assert "Exchange" not in p
        assert "EvalPython" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
        assert "WholeStageCodegen" in p or "*(" in p


def test_report_joins_on_salted_keys_when_dimensions_are_large(spark):
    from helpers import layout
    from vatio.plans import curation, reporting

    lay = layout(spark)
    c, s, t = raw_frames(spark)
    curation.curate_customers(c, lay, "2025-05-09")
    curation.curate_suppliers(s, lay, "2025-05-09")
    curation.curate_transactions(t, lay, "2025-05-09")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = reporting.transactions_report(spark, lay.database)
        report.collect()
        p = plan(report)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin [cliente_id" in p and "c_salt" in p and "p_salt" in p
    assert "BroadcastHashJoin" in p  # the bounded hot-key lists only


def test_only_small_exports_are_dealt_out(spark, monkeypatch):
    folder = new_folder(spark, "export")
    raw_frames(spark)[2].write.parquet(exports.export_path(folder, exports.TRANSACTIONS))
    read = lambda: exports.read_export(spark, folder, exports.TRANSACTIONS, partitions=8)
    rows = read().collect()
    assert "Exchange" in plan(read())
    monkeypatch.setattr(exports, "DEALT_BYTES", 0)
    assert "Exchange" not in plan(read()) and sorted(map(str, read().collect())) == sorted(map(str, rows))
