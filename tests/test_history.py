"""Merges across loads and the history of customer versions."""

import datetime as dt

from vatio.operators import history
from vatio.plans import history as history_plans
from vatio.plans.layout import sandbox_layout

DDL = "cliente_id bigint, nombre string, tipo_cliente string, email string, telefono string, fecha_ejecucion date"
D1, D2, D3 = dt.date(2025, 5, 7), dt.date(2025, 5, 8), dt.date(2025, 5, 9)


def test_merge_newer_load_wins_and_is_idempotent(spark):
    lay = sandbox_layout(spark)
    l1 = spark.createDataFrame([(1, "a", "t", "e", "p", D1), (2, "b", "t", "e", "p", D1)], DDL)
    l2 = spark.createDataFrame([(1, "A", "t", "e", "p", D2), (3, "c", "t", "e", "p", D2)], DDL)
    history_plans.merge_customer_load(spark, l1, lay)
    history_plans.merge_customer_load(spark, l2, lay)
    once = sorted(spark.table(lay.name(history_plans.CURRENT_CUSTOMERS_TABLE)).collect())
    history_plans.merge_customer_load(spark, l2, lay)
    twice = sorted(spark.table(lay.name(history_plans.CURRENT_CUSTOMERS_TABLE)).collect())
    assert once == twice
    got = {r.cliente_id: (r.nombre, r.fecha_ejecucion) for r in once}
    assert got == {1: ("A", D2), 2: ("b", D1), 3: ("c", D2)}


def test_merge_picks_one_whole_row_of_newest_load(spark):
    load = spark.createDataFrame([(1, "x", "t1", "e1", "p1", D1), (1, "y", "t2", "e2", "p2", D1)], DDL)
    rows = history.merge_latest(None, load, "cliente_id", "fecha_ejecucion",
                                history.CUSTOMER_ATTRIBUTES).collect()
    assert len(rows) == 1 and tuple(rows[0])[1:5] in {("x", "t1", "e1", "p1"), ("y", "t2", "e2", "p2")}


def test_history_versions(spark):
    loads = spark.createDataFrame([
        (1, "a", "t", "e", "p", D1), (1, "b", "t", "e", "p", D2), (1, "a", "t", "e", "p", D3),
        (2, "x", "t", "e", "p", D1), (2, "x", "t", "e", "p", D3),
        (3, "m", "t", "e", "p", D2), (3, "n", "t", "e", "p", D2), (3, "m", "t", "e", "p", D3),
    ], DDL)
    got = sorted((r.cliente_id, r.nombre, r.valid_from, r.valid_to)
                 for r in history.customer_history_versions(loads).collect())
    assert got == [
        (1, "a", D1, D2), (1, "a", D3, None), (1, "b", D2, D3),
        (2, "x", D1, None),
        (3, "m", D2, D3), (3, "m", D3, None), (3, "n", D2, D3),
    ]


def test_dedup_keeps_distinct_versions(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None)], "id bigint, s string")
    assert sorted(history.transactions_dedup(df).collect(), key=str) == sorted(
        [(1, "a"), (1, "b"), (2, None)], key=str)


def _customers(spark, rows):
    ddl = "cliente_id long, nombre string, tipo_cliente string, email string, telefono string, fecha_ejecucion date"
    return spark.createDataFrame([(k, name, "t", "e", "p", day) for k, name, day in rows], ddl)


def test_merge_keeps_earlier_customers_when_the_catalog_entry_is_lost(spark):
    layout, day = sandbox_layout(spark), dt.date(2025, 5, 8)
    history_plans.merge_customer_load(spark, _customers(spark, [(1, "Zoe", day), (2, "Luz", day)]), layout)
    spark.sql(f"DROP DATABASE {layout.database} CASCADE")
    merged = history_plans.merge_customer_load(spark, _customers(spark, [(1, "Ana", day)]), layout)
    assert {r.cliente_id: r.nombre for r in merged.collect()} == {1: "Ana", 2: "Luz"}


def test_details_are_those_known_on_the_transaction_date(spark):
    loads = _customers(spark, [(1, "b", D1), (1, "a", D1), (1, "a", D1), (1, "c", D3), (2, "x", D2), (None, "y", D1)])
    after = dt.date(2025, 6, 1)
    rows = [(1, 1, dt.date(2025, 5, 6)), (2, 1, D1), (2, 1, D1), (3, 1, D2), (4, 1, D3), (5, 1, after), (6, 2, D1), (7, 2, after), (8, None, D3), (9, 1, None), (10, 3, D3)]
    tx = spark.createDataFrame([(*r, 1.5) for r in rows], "transaccion_id long, cliente_id long, fecha date, valor float")
    found = history.customer_details_at_billing(tx, loads)
    assert found.columns[-4:] == history.CUSTOMER_ATTRIBUTES
    known = {1: None, 2: (D1, "a"), 3: (D1, "a"), 4: (D3, "c"), 5: (D3, "c"), 6: None, 7: (D2, "x"), 8: None, 9: None, 10: None}
    got = sorted((r.transaccion_id, r.known_since, r.nombre) for r in found.collect())
    assert got == sorted(((k, *(known[k] or (None, None))) for k, *_ in rows), key=lambda r: r[0])
