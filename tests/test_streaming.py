"""Streams over files landing in a folder: restarts, repeats and totals."""

import datetime as dt

import pytest
from helpers import TRANSACTIONS, TX_DDL, CUSTOMERS, CUSTOMER_DDL
from vatio.operators import analytics, cleaning
from vatio.plans.curation import curate_transactions
from vatio.plans.layout import sandbox_layout
from vatio.sources.catalog import append_once
from vatio.sources.storage import new_folder
from vatio.streaming import curation as streaming


def test_curation_stream_resumes_without_repeats(spark):
    lay = sandbox_layout(spark)
    landing, cp = new_folder(spark, "landing"), new_folder(spark, "cp")
    first, second = TRANSACTIONS[:3], TRANSACTIONS[3:]
    spark.createDataFrame(first, TX_DDL).write.parquet(landing)
    streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09")
    streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09")  # nothing new
    spark.createDataFrame(second, TX_DDL).write.mode("append").parquet(landing)
    streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09")
    got = sorted(spark.table(lay.name("co_transacciones")).collect(), key=str)
    want = cleaning.curate_transactions_frame(spark.createDataFrame(TRANSACTIONS, TX_DDL), "2025-05-09")
    assert got == sorted(want.select(*spark.table(lay.name("co_transacciones")).columns).collect(), key=str)


def test_customer_stream_quarantines_rejects(spark):
    lay = sandbox_layout(spark)
    landing, cp = new_folder(spark, "landing"), new_folder(spark, "cp")
    spark.createDataFrame(CUSTOMERS, CUSTOMER_DDL).write.parquet(landing)
    streaming.stream_curate_customers(spark, landing, lay, cp, "2025-05-09")
    assert spark.table(lay.name("co_clientes")).count() == 3
    assert {r.reason for r in spark.table(lay.name("co_clientes_rechazos")).collect()} == {
        "null_field", "invalid_email"}


def test_daily_totals_stream_equals_batch(spark):
    lay = sandbox_layout(spark)
    landing, cp = new_folder(spark, "landing"), new_folder(spark, "cp")
    for part in (TRANSACTIONS[:2], TRANSACTIONS[2:]):
        spark.createDataFrame(part, TX_DDL).write.mode("append").parquet(landing)
        streaming.stream_daily_totals(spark, landing, lay, cp)
    got = sorted(streaming.daily_totals(spark, lay).collect())
    batch = analytics.daily_transaction_totals(
        cleaning.curate_transactions_frame(spark.createDataFrame(TRANSACTIONS, TX_DDL)))
    assert got == sorted(batch.select(*streaming.daily_totals(spark, lay).columns).collect())
    assert dt.date(2025, 5, 1) in {r.fecha for r in got}


def test_upsert_stream_later_file_wins(spark):
    lay = sandbox_layout(spark)
    landing, cp = new_folder(spark, "landing"), new_folder(spark, "cp")
    rows1 = [(1, "ana", "residencial", "a@mail.co", "3001234567")]
    rows2 = [(1, "ANA MARIA", "residencial", "a@mail.co", "3001234567"),
             (2, "luz", "oficial", "l@mail.co", "3001234568")]
    spark.createDataFrame(rows1, CUSTOMER_DDL).coalesce(1).write.parquet(f"{landing}/load=0001")
    streaming.stream_customer_upsert(spark, f"{landing}/*", lay, cp, order_pattern=r"/load=(\d+)/")
    spark.createDataFrame(rows2, CUSTOMER_DDL).coalesce(1).write.parquet(f"{landing}/load=0002")
    streaming.stream_customer_upsert(spark, f"{landing}/*", lay, cp, order_pattern=r"/load=(\d+)/")
    got = {r.cliente_id: (r.nombre, r.load_order)
           for r in spark.table(lay.name(streaming.STREAM_CURRENT_CUSTOMERS_TABLE)).collect()}
    assert got == {1: ("Ana Maria", 2), 2: ("Luz", 2)}


def test_file_arriving_again_under_its_name_is_read_once(spark):
    import glob
    import os
    import shutil

    lay = sandbox_layout(spark)
    landing, cp = new_folder(spark, "landing"), new_folder(spark, "cp")
    spark.createDataFrame(TRANSACTIONS, TX_DDL).coalesce(1).write.parquet(landing)
    streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09")
    local = landing.replace("file:", "", 1)
    (part,) = glob.glob(os.path.join(local, "part-*.parquet"))
    shutil.copyfile(part, part + ".again")
    os.replace(part + ".again", part)  # the same file delivered again under its name
    streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09")
    assert spark.table(lay.name("co_transacciones")).count() == len(TRANSACTIONS)


def test_interrupted_batch_lands_once(spark):
    import glob
    import os

    lay = sandbox_layout(spark)
    landing, cp = new_folder(spark, "landing"), new_folder(spark, "cp")
    spark.createDataFrame(TRANSACTIONS, TX_DDL).repartition(3).write.parquet(landing)
    streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09")
    name, local = lay.name("co_transacciones"), cp.replace("file:", "", 1)
    want = sorted(spark.table(name).collect(), key=str)
    # as if the run had stopped after moving all files but one, before committing the batch
    (written,) = glob.glob(f"{local}/batches/0/*")
    moved = glob.glob(lay.path("co_transacciones").replace("file:", "", 1) + "/*/*/*/part-*")[0]
    os.rename(moved, moved.replace(moved[: moved.index("/year=")], written))
    for file in glob.glob(f"{local}/commits/*") + glob.glob(f"{local}/commits/.*crc"):
        os.remove(file)
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() < len(TRANSACTIONS)
    streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09")
    assert sorted(spark.table(name).collect(), key=str) == want


def test_unfinished_batch_is_invisible_and_written_again(spark):
    lay = sandbox_layout(spark)
    rows = cleaning.curate_transactions_frame(spark.createDataFrame(TRANSACTIONS, TX_DDL), "2025-05-09")
    name, folder = lay.name("co_transacciones"), new_folder(spark, "batch")
    # a try that stopped halfway leaves files without the mark of success
    unmarked = rows.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.partitionBy("year", "month", "day").parquet(f"{folder}/stopped")
    for _ in range(2):
        append_once(rows, lay.database, "co_transacciones", lay.path("co_transacciones"), folder)
        assert spark.table(name).count() == len(TRANSACTIONS)


@pytest.mark.parametrize("stream_first", [True, False])
def test_stream_and_batch_runs_share_a_table(spark, stream_first):
    lay = sandbox_layout(spark)
    landing, cp = new_folder(spark, "landing"), new_folder(spark, "cp")
    raw = spark.createDataFrame(TRANSACTIONS, TX_DDL)
    raw.write.parquet(landing)
    runs = [
        lambda: streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09"),
        lambda: curate_transactions(raw, lay, "2025-05-08"),
        lambda: curate_transactions(raw, lay, "2025-05-09"),
    ]
    for run in runs if stream_first else reversed(runs):
        run()
    days = {r.day: r["count"] for r in spark.table(lay.name("co_transacciones")).groupBy("day").count().collect()}
    assert days == {"08": len(TRANSACTIONS), "09": 2 * len(TRANSACTIONS)}


def test_csv_landing_files(spark):
    from vatio.sources.csv import write_csv

    lay = sandbox_layout(spark)
    landing, cp = new_folder(spark, "landing"), new_folder(spark, "cp")
    # made-up rows with a comment that spans two lines and one with a quote
    rows = TRANSACTIONS + [(105, 1, 10, "2025-05-04", "3", "1", 'línea uno\nlínea "dos"')]
    write_csv(spark.createDataFrame(rows, TX_DDL), landing, mode="append")
    streaming.stream_curate_transactions(spark, landing, lay, cp, "2025-05-09", file_format="csv")
    got = sorted(spark.table(lay.name("co_transacciones")).collect(), key=str)
    want = cleaning.curate_transactions_frame(spark.createDataFrame(rows, TX_DDL), "2025-05-09")
    assert got == sorted(want.select(*spark.table(lay.name("co_transacciones")).columns).collect(), key=str)
