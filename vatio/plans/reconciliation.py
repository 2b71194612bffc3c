"""Reconciliation of curation runs: does what the tables hold match what the runs report?

Compares, per run date and table, the metrics that the curation runs store
(``record_metrics``) with the rows of the curated table and of the quarantine (transactions
drop no row, so they quarantine none). Rows are counted per partition, from the partition
columns alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.plans.layout import (
    CURATED_TABLES,
    CUSTOMER_REJECTS_TABLE,
    CUSTOMERS_TABLE,
    METRICS_TABLE,
    SUPPLIER_REJECTS_TABLE,
    SUPPLIERS_TABLE,
    TableLayout,
)
from vatio.sources.catalog import partition_rows

QUARANTINES = {CUSTOMERS_TABLE: CUSTOMER_REJECTS_TABLE, SUPPLIERS_TABLE: SUPPLIER_REJECTS_TABLE}


def load_reconciliation(spark: SparkSession, layout: TableLayout) -> DataFrame:
    """One row per run date and curated table: rows_read, rows_written and rows_rejected from
    the metrics, rows_stored and rows_quarantined as the tables hold them, and balanced: all
    rows read are stored or quarantined, and as many are stored as were written. A date
    appended twice is not balanced."""
    keys = ["fecha_ejecucion", "table_name"]
    metrics = spark.table(layout.name(METRICS_TABLE)).select(*keys, "rows_read", "rows_written", "rows_rejected")
    stored = partition_rows(spark, layout.database, CURATED_TABLES).select(*keys, F.col("rows").alias("rows_stored"))
    set_aside = partition_rows(spark, layout.database, list(QUARANTINES.values())).select(
        *keys, F.col("rows").alias("rows_quarantined")
    )
    set_aside = set_aside.replace({name: table for table, name in QUARANTINES.items()}, subset=["table_name"])
    joined = metrics.join(stored, keys, "left").join(set_aside, keys, "left").fillna(0, ["rows_stored", "rows_quarantined"])
    matches = F.col("rows_read") == F.col("rows_stored") + F.col("rows_quarantined")
    return joined.select(
        F.col("fecha_ejecucion").alias("run_date"), "table_name", "rows_read", "rows_written", "rows_rejected",
        "rows_stored", "rows_quarantined", (matches & (F.col("rows_stored") == F.col("rows_written"))).alias("balanced"),
    )
