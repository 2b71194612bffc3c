"""Catalog tables partitioned by run date: real writes in fresh folders."""

import pytest
from pyspark.sql import functions as F

from helpers import layout, raw_frames
from vatio.operators import cleaning
from vatio.plans import curation
from vatio.sources.catalog import read_run_date_partition, save_table


def counts_by_day(spark, name):
    return {r.day: r["count"] for r in spark.table(name).groupBy("day").count().collect()}


def test_append_two_run_dates_and_padding(spark):
    lay = layout(spark)
    _, _, tx = raw_frames(spark)
    curation.curate_transactions(tx, lay, "2025-05-08")
    m = curation.curate_transactions(tx, lay, "2025-05-09")
    name = lay.name("co_transacciones")
    assert (m.rows_read, m.rows_written) == (6, 6)
    assert counts_by_day(spark, name) == {"08": 6, "09": 6}
    assert spark.table(name).schema["month"].dataType.simpleString() == "string"
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert parts == ["year=2025/month=05/day=08", "year=2025/month=05/day=09"]


def test_replace_partition_after_partial_run(spark):
    lay = layout(spark)
    _, _, tx = raw_frames(spark)
    curation.curate_transactions(tx, lay, "2025-05-08")
    curation.curate_transactions(tx.limit(2), lay, "2025-05-09")  # a run that stopped midway
    for _ in range(2):
        curation.curate_transactions(tx, lay, "2025-05-09", mode="replace_partition")
    assert counts_by_day(spark, lay.name("co_transacciones")) == {"08": 6, "09": 6}


def test_overwrite_replaces_every_partition(spark):
    lay = layout(spark)
    _, _, tx = raw_frames(spark)
    curation.curate_transactions(tx, lay, "2025-05-07")
    curation.curate_transactions(tx, lay, "2025-05-08")
    for _ in range(2):
        curation.curate_transactions(tx, lay, "2025-05-09", mode="overwrite")
    name = lay.name("co_transacciones")
    assert counts_by_day(spark, name) == {"09": 6}
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()] == ["year=2025/month=05/day=09"]


def test_overwrite_ignores_dynamic_session_mode(spark):
    lay = layout(spark)
    _, _, tx = raw_frames(spark)
    curation.curate_transactions(tx, lay, "2025-05-08")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        curation.curate_transactions(tx, lay, "2025-05-09", mode="overwrite")
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert counts_by_day(spark, lay.name("co_transacciones")) == {"09": 6}


def test_append_after_catalog_loss_keeps_files(spark):
    lay = layout(spark)
    _, _, tx = raw_frames(spark)
    curation.curate_transactions(tx, lay, "2025-05-08")
    spark.sql(f"DROP DATABASE `{lay.database}` CASCADE")
    curation.curate_transactions(tx, lay, "2025-05-09")
    assert counts_by_day(spark, lay.name("co_transacciones")) == {"08": 6, "09": 6}


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_formats_round_trip(spark, fmt):
    lay = layout(spark)
    c, _, _ = raw_frames(spark)
    curation.curate_customers(c, lay, "2025-05-09", file_format=fmt)
    back = spark.table(lay.name("co_clientes"))
    want = cleaning.curate_customers_frame(c, "2025-05-09")
    assert sorted(back.collect()) == sorted(want.select(*back.columns).collect())


def test_ignore_and_error_modes(spark):
    lay = layout(spark)
    c, _, _ = raw_frames(spark)
    curation.curate_customers(c, lay, "2025-05-09")
    df = cleaning.curate_customers_frame(c, "2025-05-10")
    save_table(df, lay.database, "co_clientes", lay.path("co_clientes"), mode="ignore")
    assert counts_by_day(spark, lay.name("co_clientes")) == {"09": 3}
    with pytest.raises(ValueError):
        save_table(df, lay.database, "co_clientes", lay.path("co_clientes"), mode="error")


def test_append_with_extra_column_raises(spark):
    lay = layout(spark)
    c, _, _ = raw_frames(spark)
    curation.curate_customers(c, lay, "2025-05-09")
    df = cleaning.curate_customers_frame(c, "2025-05-10").withColumn("extra", F.lit(1))
    with pytest.raises(ValueError):
        save_table(df, lay.database, "co_clientes", lay.path("co_clientes"))


def test_run_date_partition_is_pruned(spark):
    lay = layout(spark)
    _, _, tx = raw_frames(spark)
    for d in ("2025-05-08", "2025-05-09"):
        curation.curate_transactions(tx, lay, d)
    df = read_run_date_partition(spark, lay.name("co_transacciones"), "2025-05-09")
    files = df.inputFiles()
    assert files and all("/day=09/" in f for f in files)
    assert df.count() == 6


def test_metrics_of_a_transaction_run(spark):
    lay = layout(spark)
    _, _, tx = raw_frames(spark)
    m = curation.curate_transactions(tx, lay, "2025-05-09")
    # valor "N/A"; consumo "veinte" is a word, "" is blank; one null date
    assert (m.valor_zero_filled, m.kwh_zero_filled, m.undated) == (1, 1, 1)


def test_metrics_of_one_table_replace_only_its_row(spark):
    lay = layout(spark)
    c, s, t = raw_frames(spark)
    runs = [curation.curate_customers(c, lay, "2025-05-09"), curation.curate_suppliers(s, lay, "2025-05-09")]
    curation.record_metrics(spark, lay, runs)
    again = curation.curate_customers(c, lay, "2025-05-09", mode="replace_partition")
    stored = curation.record_metrics(spark, lay, [again]).collect()
    assert sorted((r.table_name, r.rows_read, r.rows_written) for r in stored) == [
        ("co_clientes", 5, 3), ("co_proveedores", 3, 2)]


def test_curate_an_export_delivered_as_csv(spark):
    from vatio.sources.csv import write_csv
    from vatio.sources.storage import new_folder

    folder = new_folder(spark, "exports")
    c, s, t = raw_frames(spark)
    for name, df in (("clientes_ext", c), ("proveedores_ext", s), ("transacciones_ext", t)):
        write_csv(df, f"{folder}/{name}.csv")
    lay = layout(spark)
    runs = curation.curate_export(spark, folder, lay, "2025-05-09", export_format="csv")
    assert [(m.table_name, m.rows_read, m.rows_written) for m in runs] == [
        ("co_clientes", 5, 3), ("co_proveedores", 3, 2), ("co_transacciones", 6, 6)]
    got = sorted(spark.table(lay.name("co_transacciones")).collect(), key=str)
    want = cleaning.curate_transactions_frame(t, "2025-05-09")
    assert got == sorted(want.select(*spark.table(lay.name("co_transacciones")).columns).collect(), key=str)
