"""Merging loads into current-state tables.

``merge_customer_load`` and ``merge_transaction_load`` apply one load to a table keyed
by id: matched ids take the load's row, new ids are inserted, ids missing from the load
keep their row. Each merge is one aggregation over the load and the current rows of the id
ranges that it touches (see ``vatio.operators.history``). Other ranges are not read or
written, and the table stays readable during the merge (see ``vatio.sources.ranged``).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vatio.operators.history import (
    CUSTOMER_ATTRIBUTES,
    TRANSACTION_ATTRIBUTES,
    merge_latest,
)
from vatio.plans.layout import TableLayout
from vatio.sources.ranged import merge_by_range

CURRENT_CUSTOMERS_TABLE = "co_clientes_actual"
LATEST_TRANSACTIONS_TABLE = "co_transacciones_vigentes"


def _merge_into(
    spark: SparkSession,
    load: DataFrame,
    layout: TableLayout,
    table: str,
    key: str,
    attributes: list[str],
    order_col: str = "fecha_ejecucion",
) -> DataFrame:
    merge = partial(merge_latest, key=key, order_col=order_col, attributes=attributes)
    merge_by_range(load, layout.database, table, layout.path(table), key, merge)
    return spark.table(layout.name(table))


def merge_customer_load(spark: SparkSession, load: DataFrame, layout: TableLayout) -> DataFrame:
    """Merge one load of curated customers into the current-customer table."""
    return _merge_into(spark, load, layout, CURRENT_CUSTOMERS_TABLE, "cliente_id", CUSTOMER_ATTRIBUTES)


def merge_transaction_load(spark: SparkSession, load: DataFrame, layout: TableLayout) -> DataFrame:
    """Merge one load of curated transactions into the latest-version transaction table."""
    return _merge_into(
        spark, load, layout, LATEST_TRANSACTIONS_TABLE, "transaccion_id", TRANSACTION_ATTRIBUTES
    )


def merge_loads(
    spark: SparkSession, loads: Iterable[DataFrame], layout: TableLayout, kind: str = "customers"
) -> DataFrame:
    """Merge several loads in the order given (oldest first); returns the final table."""
    merge = merge_customer_load if kind == "customers" else merge_transaction_load
    result = None
    for load in loads:
        result = merge(spark, load, layout)
    if result is None:
        raise ValueError("no loads to merge")
    return result
