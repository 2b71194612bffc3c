"""Keeping current state and history across loads.

Picking "the row of the newest load" is written as a maximum over a struct whose first
field is the load's date (or position): a hash aggregate that combines map-side, so an
id repeated many times, even a third of a load, never gathers in one task as rows.
Among several rows of the newest load the struct order picks one whole row,
deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_ATTRIBUTES = ["nombre", "tipo_cliente", "email", "telefono"]
TRANSACTION_ATTRIBUTES = ["cliente_id", "proveedor_id", "fecha", "valor", "consumo_kwh", "comentarios"]


def latest_per_key(
    rows: DataFrame, key: str, order_col: str, attributes: list[str]
) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``, whole."""
    best = F.max(F.struct(F.col(order_col), *[F.col(a) for a in attributes])).alias("best")
    return rows.groupBy(key).agg(best).select(
        key, *[F.col(f"best.{a}").alias(a) for a in attributes], F.col(f"best.{order_col}").alias(order_col)
    )


def merge_latest(
    current: DataFrame | None, load: DataFrame, key: str, order_col: str, attributes: list[str]
) -> DataFrame:
    """Upsert one load into a current table: matched keys take the load's row when the
    load is at least as new, new keys are inserted, other keys keep their row. Merging
    the same load again gives the same table."""
    columns = [key, *attributes, order_col]
    both = load.select(*columns, F.lit(1).alias("_incoming"))
    if current is not None:
        both = both.unionByName(current.select(*columns, F.lit(0).alias("_incoming")))
    # among rows of one date the load's come first, so a corrected load replaces its rows
    return latest_per_key(both, key, order_col, ["_incoming", *attributes]).select(*columns)


def transactions_dedup(curated: DataFrame) -> DataFrame:
    """Distinct curated rows, comparing all columns (null equal to null)."""
    return curated.distinct()


def customer_history_versions(loads: DataFrame) -> DataFrame:
    """Each customer's distinct attribute states across loads, with validity ranges.

    ``loads`` holds curated customer rows of several run dates (fecha_ejecucion). A
    customer's state at a date is the set of its distinct attribute tuples in that load;
    a new state starts at its first date and wherever the set differs from the previous
    date the customer appears in. One row per customer, state start and member of the
    state; valid_to is the next state's start (null for the current state).

    A state is compared by a signature, not gathered: the number of distinct tuples and
    two XOR-combined 64-bit hashes of them, which partial aggregation merges map-side.
    So even an id with very many versions in one load never becomes one large row; the
    window then runs over one row per customer and load date.
    """
    members = loads.select("cliente_id", "fecha_ejecucion", *CUSTOMER_ATTRIBUTES).distinct()
    attrs = [F.col(a) for a in CUSTOMER_ATTRIBUTES]
    states = members.groupBy("cliente_id", "fecha_ejecucion").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(*attrs)).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("state"), *attrs)).alias("h2"),
    )
    w = Window.partitionBy("cliente_id").orderBy("fecha_ejecucion")
    same_as_previous = (
        (F.lag("n").over(w) == F.col("n"))
        & (F.lag("h1").over(w) == F.col("h1"))
        & (F.lag("h2").over(w) == F.col("h2"))
    )
    starts = states.withColumn("starts", F.coalesce(~same_as_previous, F.lit(True))).where("starts")
    ranged = starts.select(
        "cliente_id", "fecha_ejecucion", F.lead("fecha_ejecucion").over(w).alias("valid_to")
    )
    return members.join(ranged, ["cliente_id", "fecha_ejecucion"]).select(
        "cliente_id", *CUSTOMER_ATTRIBUTES, F.col("fecha_ejecucion").alias("valid_from"), "valid_to"
    )


def customer_details_at_billing(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Each transaction with its customer's details as known on its date: those of the
    latest load up to that date that holds the customer, or nulls if there is none.

    ``customers`` holds curated rows of several loads (fecha_ejecucion). Where a load holds
    differing rows of a customer, the smallest counts. The details are looked up once per
    customer and date, so a customer with very many transactions is a window of at most one
    row per day, and its transactions are joined date by date.
    """
    details = F.min(F.struct(*CUSTOMER_ATTRIBUTES)).alias("details")
    known = customers.groupBy("cliente_id", F.col("fecha_ejecucion").alias("at")).agg(details)
    known = known.select("cliente_id", "at", F.struct(F.col("at").alias("known_since"), "details.*").alias("known"))
    asked = tx.where("cliente_id IS NOT NULL AND fecha IS NOT NULL").select("cliente_id", F.col("fecha").alias("at")).distinct()
    timeline = known.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # rows of one date are peers in this window, so a load counts for its own day
    latest = F.last("known", ignorenulls=True).over(Window.partitionBy("cliente_id").orderBy("at"))
    found = timeline.select("cliente_id", F.col("at").alias("fecha"), "asked", latest.alias("known")).where("asked")
    return tx.join(found, ["cliente_id", "fecha"], "left").select(
        "transaccion_id", "cliente_id", "fecha", "valor", "known.known_since", *[f"known.{a}" for a in CUSTOMER_ATTRIBUTES]
    )
