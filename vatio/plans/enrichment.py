"""A wide transaction table for reporting: each transaction with its customer's type and
name and its supplier's region and name, partitioned by the transaction month.

Every curated transaction row is combined with each curated customer row of equal
cliente_id and each supplier row of equal proveedor_id (left joins: a side without a
match gives nulls, so every transaction appears at least once; repeated rows multiply).
A customer or supplier holding a large share of all transactions is spread over several
tasks by salting its key (``vatio.operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.operators.joins import salted_join
from vatio.plans.layout import TableLayout
from vatio.sources.catalog import save_table

ENRICHED_TABLE = "co_transacciones_enriquecidas"
MONTH_PARTITION = "mes"
ENRICHED_COLUMNS = [
    "transaccion_id", "cliente_id", "proveedor_id", "fecha", "valor", "consumo_kwh",
    "tipo_cliente", "nombre_cliente", "region", "nombre_proveedor",
]


def enriched_transactions(tx: DataFrame, customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The enriched rows, with ``mes`` (yyyy-MM of fecha; null without a date)."""
    c = customers.select(
        "cliente_id", "tipo_cliente", F.col("nombre").alias("nombre_cliente")
    )
    p = suppliers.select("proveedor_id", "region", F.col("nombre").alias("nombre_proveedor"))
    facts = tx.select("transaccion_id", "cliente_id", "proveedor_id", "fecha", "valor", "consumo_kwh")
    joined = salted_join(salted_join(facts, c, "cliente_id", "left"), p, "proveedor_id", "left", counted=facts)
    return joined.select(*ENRICHED_COLUMNS, F.date_format("fecha", "yyyy-MM").alias(MONTH_PARTITION))


def write_enriched_transactions(
    tx: DataFrame,
    customers: DataFrame,
    suppliers: DataFrame,
    layout: TableLayout,
    mode: str = "overwrite",
) -> str:
    """Write the enriched table partitioned by transaction month; returns its name."""
    return save_table(
        enriched_transactions(tx, customers, suppliers),
        layout.database,
        ENRICHED_TABLE,
        layout.path(ENRICHED_TABLE),
        mode=mode,
        partition_cols=[MONTH_PARTITION],
    )
