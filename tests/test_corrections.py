"""Repairs, checked publishing, changed exports, corrected amounts and data requests."""

import datetime as dt
import os

import pyarrow.dataset as ds
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import CUSTOMER_DDL, TX_DDL, layout, raw_frames
from vatio.plans import curation, partitions
from vatio.plans.corrections import reread_stored_amounts
from vatio.plans.layout import CURATED_TABLES, CUSTOMERS_TABLE, SUPPLIERS_TABLE, TRANSACTIONS_TABLE
from vatio.plans.publishing import held_layout, publish_checked_day
from vatio.plans.requests import customer_data_request
from vatio.plans.warehouse import load_missing, warehouse_repair
from vatio.sources.storage import new_folder, unique_name
from vatio.sources.warehouse import DatedWarehouse

FIRST, SECOND = dt.date(2025, 5, 8), dt.date(2025, 5, 9)


def frames(spark):
    return dict(zip((CUSTOMERS_TABLE, SUPPLIERS_TABLE, TRANSACTIONS_TABLE), raw_frames(spark)))


def rows_of(spark, name, *drop):
    return sorted(spark.table(name).drop(*drop).collect(), key=str)


def curated_days(spark):
    lay = layout(spark)
    for day in (FIRST, SECOND):
        raw = frames(spark)
        curation.curate_customers(raw[CUSTOMERS_TABLE], lay, day)
        curation.quarantine_customer_rejects(raw[CUSTOMERS_TABLE], lay, day)
        curation.curate_suppliers(raw[SUPPLIERS_TABLE], lay, day)
        curation.curate_transactions(raw[TRANSACTIONS_TABLE], lay, day)
    return lay


def test_warehouse_days_are_brought_in_line(spark):
    lay = curated_days(spark)
    target = DatedWarehouse(location=new_folder(spark, "warehouse"), schema=unique_name("public"))
    load_missing(spark, lay, target, FIRST)
    name = target.table_name(TRANSACTIONS_TABLE)
    spark.table(name).where("transaccion_id = 100").limit(1).write.insertInto(name)  # one repeat too many
    own = dt.date(2025, 1, 1)  # a day that only the warehouse has
    target.load_day(spark.table(name).where("transaccion_id = 101"), TRANSACTIONS_TABLE, own)
    changed = spark.table(lay.name(TRANSACTIONS_TABLE)).where("day = '09'").drop("year", "month", "day")
    target.load_day(changed.withColumn("comentarios", F.concat("comentarios", F.lit(" "))), TRANSACTIONS_TABLE, SECOND)

    found = {(r.table_name, r.run_date): (r.missing_rows, r.surplus_rows, r.warehouse_rows) for r in warehouse_repair(spark, lay, target).collect()}
    assert found == {
        (CUSTOMERS_TABLE, FIRST): (0, 0, 3), (CUSTOMERS_TABLE, SECOND): (3, 0, 3),
        (SUPPLIERS_TABLE, FIRST): (0, 0, 2), (SUPPLIERS_TABLE, SECOND): (2, 0, 2),
        (TRANSACTIONS_TABLE, FIRST): (0, 1, 6), (TRANSACTIONS_TABLE, SECOND): (5, 5, 6),
    }
    for table in CURATED_TABLES:
        stored = spark.table(target.table_name(table)).where(F.col("fecha_ejecucion") != own)
        assert sorted(stored.collect(), key=str) == rows_of(spark, lay.name(table), "year", "month", "day")
    assert spark.table(name).where(F.col("fecha_ejecucion") == own).count() == 1
    assert all(r.missing_rows == r.surplus_rows == 0 for r in warehouse_repair(spark, lay, target).collect())


def test_bad_days_are_held_until_a_corrected_delivery(spark, monkeypatch):
    lay, good = layout(spark), frames(spark)
    limits = dict.fromkeys(CURATED_TABLES, 0.5)
    bad = good | {TRANSACTIONS_TABLE: good[TRANSACTIONS_TABLE].withColumn("fecha", F.lit(None).cast("string"))}
    assert {r.published for r in publish_checked_day(spark, lay, good, FIRST, limits).collect()} == {True}
    shares = {r.table_name: (r.bad_share, r.published) for r in publish_checked_day(spark, lay, bad, SECOND, limits).collect()}
    assert shares == {CUSTOMERS_TABLE: (0.4, False), SUPPLIERS_TABLE: (1 / 3, False), TRANSACTIONS_TABLE: (1.0, False)}
    days = lambda table: {r.day: r["count"] for r in spark.table(lay.name(table)).groupBy("day").count().collect()}
    assert [days(t) for t in CURATED_TABLES] == [{"08": 3}, {"08": 2}, {"08": 6}]
    assert spark.table(held_layout(lay).name(TRANSACTIONS_TABLE)).where("day = '09'").count() == 6

    with monkeypatch.context() as patched:  # a stop before the rows are switched leaves none of them
        patched.setattr(partitions, "_point_at", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish_checked_day(spark, lay, good, SECOND, limits)
    assert [days(t) for t in CURATED_TABLES] == [{"08": 3}, {"08": 2}, {"08": 6}]
    for _ in range(2):
        publish_checked_day(spark, lay, good, SECOND, limits)
        assert [days(t) for t in CURATED_TABLES] == [{"08": 3, "09": 3}, {"08": 2, "09": 2}, {"08": 6, "09": 6}]


def test_an_empty_export_is_no_obstacle(spark):
    empty = {table: frame.where("false") for table, frame in frames(spark).items()}
    assert {(r.bad_share, r.published) for r in publish_checked_day(spark, layout(spark), empty, FIRST).collect()} == {(None, True)}


def test_exports_may_gain_and_lose_columns(spark):
    lay, tx = layout(spark), frames(spark)[TRANSACTIONS_TABLE]
    curation.append_changed_transactions(tx, lay, "2025-05-07")
    wider = tx.select(F.lit("ñ").alias("nota"), F.lit(7).alias("lote"), *reversed(tx.columns))
    assert curation.append_changed_transactions(wider, lay, FIRST) == ["nota", "lote"]
    assert curation.append_changed_transactions(tx, lay, SECOND) == []
    name = lay.name(TRANSACTIONS_TABLE)
    assert {(r.day, r.nota, r.lote) for r in spark.table(name).collect()} == {("07", None, None), ("08", "ñ", 7), ("09", None, None)}
    before = rows_of(spark, name)
    known = spark.table(name).where("day = '07'").drop("nota", "lote", "fecha_ejecucion", "day")
    assert sorted(known.collect(), key=str) == sorted(spark.table(name).where("day = '08'").select(known.columns).collect(), key=str)
    for column in ("fecha", "valor", "consumo_kwh", "comentarios"):
        with pytest.raises(AnalysisException):
            curation.append_changed_transactions(wider.drop(column).withColumn("otra", F.lit(1)), lay, SECOND)
    assert rows_of(spark, name) == before


def test_amounts_with_marks_are_recovered_once(spark):
    texts = ["$ 12.345", "$ 12.345", "12345", "1.234.567,89", "-1.234,5", "$-1.000", "1.2345,6", "N/A", "", None, "1,5", "$ 0", "12.34.567", "mil", "\t$7\n"]
    values = [12345.0, 12345.0, 12345.0, 1234567.875, -1234.5, -1000.0, 0.0, 0.0, 0.0, 0.0, 1.5, 0.0, 0.0, 1000.0, 7.0]
    # the first rows share everything but the amount
    rows = [(1 if k < 8 else k, 1, 10, "2025-05-01", text, "1", None) for k, text in enumerate(texts)]
    raw, lay = spark.createDataFrame(rows, TX_DDL), layout(spark)
    curation.curate_transactions(raw, lay, FIRST)
    curation.curate_transactions(raw.where("valor = 'mil'"), lay, SECOND)
    name = lay.name(TRANSACTIONS_TABLE)
    others = rows_of(spark, name, "valor")
    kept = {FIRST: raw, SECOND: raw.where("valor = 'mil'")}
    report = {(r.run_date, r.month): (r.rows_changed, r.valor_before, r.valor_after) for r in reread_stored_amounts(spark, lay, kept).collect()}
    may = dt.date(2025, 5, 1)
    assert report == {(FIRST, may): (6, 12345.0 + 1.5 + 1000.0, sum(values)), (SECOND, may): (0, 1000.0, 1000.0)}
    stored = rows_of(spark, name)
    assert sorted(r.valor for r in stored if r.day == "08") == sorted(values)
    assert rows_of(spark, name, "valor") == others
    assert {r.rows_changed for r in reread_stored_amounts(spark, lay, kept).collect()} == {0}
    assert rows_of(spark, name) == stored


def test_customers_get_their_own_rows_only(spark):
    lay, folder = curated_days(spark), new_folder(spark, "requests")
    ids = spark.createDataFrame([(1,), (1,), (4,), (99,), (None,)], CUSTOMER_DDL.split(",")[0])
    found = customer_data_request(spark, lay, ids, folder)
    counts = {(r.cliente_id, r.source): r["count"] for r in found.groupBy("cliente_id", "source").count().collect()}
    assert counts == {(1, "co_clientes"): 4, (1, "co_transacciones"): 4, (4, "quarantine"): 2}
    assert {r.reason for r in found.where("source = 'quarantine'").collect()} != {None}
    root = folder.removeprefix("file:")
    assert sorted(f for f in os.listdir(root) if "=" in f) == ["cliente_id=1", "cliente_id=4"]
    assert ds.dataset(f"{root}/cliente_id=4").to_table().column("email").to_pylist() == ["luz@", "luz@"]
