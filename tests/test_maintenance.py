"""Erasing customers and merging small files: real tables, stopped midway and run again."""

import os
import re

import pyarrow.dataset as ds
import pytest

from helpers import CUSTOMER_DDL, CUSTOMERS, layout, raw_frames
from vatio.plans import curation, partitions
from vatio.plans.layout import CUSTOMER_REJECTS_TABLE, CUSTOMERS_TABLE, TRANSACTIONS_TABLE
from vatio.plans.maintenance import compact_table, erase_customers

DAYS = ("2025-05-08", "2025-05-09")


def rows_of(spark, lay, table):
    return sorted(spark.table(lay.name(table)).collect(), key=str)


def files_of(lay, table):
    root = re.sub("^file:", "", lay.path(table))
    return sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet"))


@pytest.fixture
def customers(spark):
    lay = layout(spark)
    for day in DAYS:
        raw = spark.createDataFrame(CUSTOMERS + [(None, "sin id", "oficial", "a@b.co", "3000000009")], CUSTOMER_DDL)
        curation.curate_customers(raw, lay, day)
        curation.quarantine_customer_rejects(raw, lay, day)
    return lay


@pytest.fixture
def transactions(spark):
    lay = layout(spark)
    _, _, tx = raw_frames(spark)
    for day in DAYS:
        curation.curate_transactions(tx.repartition(5), lay, day)
    return lay


def test_erased_customers_leave_tables_and_files(spark, customers):
    before = rows_of(spark, customers, CUSTOMERS_TABLE)
    ids = spark.createDataFrame([(1,), (1,), (4,), (77,), (None,)], "cliente_id bigint")
    changed = erase_customers(spark, customers, ids)
    assert {table: len(specs) for table, specs in changed.items()} == {CUSTOMERS_TABLE: 2, CUSTOMER_REJECTS_TABLE: 2}
    assert rows_of(spark, customers, CUSTOMERS_TABLE) == [r for r in before if r.cliente_id != 1]
    assert {r.cliente_id for r in rows_of(spark, customers, CUSTOMER_REJECTS_TABLE)} == {3, None}
    for table in (CUSTOMERS_TABLE, CUSTOMER_REJECTS_TABLE):
        stored = ds.dataset(files_of(customers, table)).to_table().column("cliente_id").to_pylist()
        assert not {1, 4} & set(stored)
    assert erase_customers(spark, customers, ids) == {CUSTOMERS_TABLE: [], CUSTOMER_REJECTS_TABLE: []}


def test_partitions_without_listed_ids_are_not_written(spark, customers):
    curation.curate_customers(spark.createDataFrame([(9, "eva", "oficial", "e@mail.co", "3000000002")], CUSTOMER_DDL), customers, "2025-05-10")
    before = files_of(customers, CUSTOMERS_TABLE)
    erase_customers(spark, customers, spark.createDataFrame([(9,)], "cliente_id bigint"), [CUSTOMERS_TABLE])
    after = files_of(customers, CUSTOMERS_TABLE)
    assert [f for f in before if "day=10" not in f] == [f for f in after if "day=10" not in f]
    assert 9 not in {r.cliente_id for r in rows_of(spark, customers, CUSTOMERS_TABLE)}


@pytest.mark.parametrize("step", ["_point_at", "_bring_home", "save_table"])
def test_stopped_erasure_loses_nobody_else_and_can_be_finished(spark, customers, monkeypatch, step):
    before = rows_of(spark, customers, CUSTOMERS_TABLE)
    ids = spark.createDataFrame([(1,)], "cliente_id bigint")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(partitions, step, stop)
        with pytest.raises(KeyboardInterrupt):
            erase_customers(spark, customers, ids)
    others = [r for r in before if r.cliente_id != 1]
    assert [r for r in rows_of(spark, customers, CUSTOMERS_TABLE) if r.cliente_id != 1] == others
    erase_customers(spark, customers, ids)
    assert rows_of(spark, customers, CUSTOMERS_TABLE) == others
    assert 1 not in ds.dataset(files_of(customers, CUSTOMERS_TABLE)).to_table().column("cliente_id").to_pylist()


def test_compaction_keeps_rows_and_rewrites_once(spark, transactions):
    before = rows_of(spark, transactions, TRANSACTIONS_TABLE)
    assert len(files_of(transactions, TRANSACTIONS_TABLE)) > 4
    assert len(compact_table(spark, transactions, TRANSACTIONS_TABLE)) == 2
    compacted = files_of(transactions, TRANSACTIONS_TABLE)
    assert len(compacted) == 2 and rows_of(spark, transactions, TRANSACTIONS_TABLE) == before
    assert compact_table(spark, transactions, TRANSACTIONS_TABLE) == []
    assert files_of(transactions, TRANSACTIONS_TABLE) == compacted

    curation.curate_transactions(raw_frames(spark)[2].coalesce(1), transactions, DAYS[1])  # appended as usual
    assert spark.table(transactions.name(TRANSACTIONS_TABLE)).where("day = '09'").count() == 12
    assert len(compact_table(spark, transactions, TRANSACTIONS_TABLE)) == 1
    assert spark.table(transactions.name(TRANSACTIONS_TABLE)).where("day = '09'").count() == 12


def test_large_partitions_end_in_several_files(spark):
    lay = layout(spark)
    rows = [(k, k % 7, 10, "2025-05-01", str(k), "1", f"nota {k * 7919 % 10007}") for k in range(4000)]
    tx = spark.createDataFrame(rows, "transaccion_id bigint, cliente_id bigint, proveedor_id bigint, fecha string, valor string, consumo_kwh string, comentarios string")
    curation.curate_transactions(tx.repartition(16), lay, DAYS[0])
    target = 30_000
    compact_table(spark, lay, TRANSACTIONS_TABLE, target)
    sizes = [os.path.getsize(f) for f in files_of(lay, TRANSACTIONS_TABLE)]
    assert 1 < len(sizes) < 16 and sum(sizes) / len(sizes) >= target / 2
    assert compact_table(spark, lay, TRANSACTIONS_TABLE, target) == []
    assert spark.table(lay.name(TRANSACTIONS_TABLE)).count() == 4000


def test_compaction_stopped_before_its_end(spark, transactions, monkeypatch):
    before = rows_of(spark, transactions, TRANSACTIONS_TABLE)
    with monkeypatch.context() as patched:
        patched.setattr(partitions, "_bring_home", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact_table(spark, transactions, TRANSACTIONS_TABLE)
    assert rows_of(spark, transactions, TRANSACTIONS_TABLE) == before
    compact_table(spark, transactions, TRANSACTIONS_TABLE)
    assert rows_of(spark, transactions, TRANSACTIONS_TABLE) == before
    assert len(files_of(transactions, TRANSACTIONS_TABLE)) == 2
