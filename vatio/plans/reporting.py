"""The report jobs: SQL against the curated database, CSV export, and the nightly run
that curates the three exports and then writes the report."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vatio.functions import dates
from vatio.operators.joins import join_tasks
from vatio.operators.report import REPORT_SCHEMA, report_sql, top_k_recent
from vatio.plans import curation
from vatio.plans.layout import (
    CUSTOMERS_TABLE,
    SUPPLIERS_TABLE,
    TRANSACTIONS_TABLE,
    TableLayout,
)
from vatio.sources.catalog import quote_name, read_run_date_partition
from vatio.sources.csv import read_csv, write_csv


def transactions_report(
    spark: SparkSession,
    database: str,
    run_date: str | _dt.date | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """The transactions report as SQL against ``database``.

    Without ``run_date`` it covers every load the tables hold, so repeated loads
    multiply rows. With ``run_date`` all three tables are restricted to that run date's
    partition (pruned at the scan). Hot customers and suppliers are split
    for joins over ``tasks`` tasks (default: the session's shuffle partitions; 1: plain joins). The tables are named with their
    database, so the session's current database is never changed (and queries running
    concurrently in the session are not affected)."""
    partition = dates.partition_spec(run_date) if run_date is not None else None
    db = quote_name(database)
    return spark.sql(
        report_sql(
            f"{db}.{TRANSACTIONS_TABLE}",
            f"{db}.{CUSTOMERS_TABLE}",
            f"{db}.{SUPPLIERS_TABLE}",
            partition,
            tasks or join_tasks(spark),
        )
    )


def recent_transactions(
    spark: SparkSession, database: str, k: int = 100, run_date: str | _dt.date | None = None
) -> DataFrame:
    """The report's first k rows in its order; only these are joined."""
    names = (TRANSACTIONS_TABLE, CUSTOMERS_TABLE, SUPPLIERS_TABLE)
    if run_date is None:
        tables = [spark.table(f"{database}.{name}") for name in names]
    else:
        tables = [read_run_date_partition(spark, f"{database}.{name}", run_date) for name in names]
    return top_k_recent(*tables, k)


def export_report_csv(report: DataFrame, folder: str) -> int:
    """Write report rows as CSV with a header into ``folder`` (which must not exist yet
    and should lie outside every table's folder). Returns the rows written."""
    obs = Observation(f"report_csv_{uuid.uuid4().hex[:12]}")
    write_csv(report.observe(obs, F.count(F.lit(1)).alias("rows")), folder)
    return obs.get["rows"]


def read_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported report back with its column names and types."""
    return read_csv(spark, folder, schema=REPORT_SCHEMA)


def nightly_curation_run(
    spark: SparkSession,
    export_dir: str,
    layout: TableLayout,
    report_folder: str,
    run_date: str | _dt.date | None = None,
    export_format: str = "parquet",
    partitions: int | None = None,
) -> DataFrame:
    """Curate customers, suppliers and transactions for one run date, then write the
    report over the tables as CSV. Each step raises on failure, which stops the run.

    Returns one row per output (co_clientes, co_proveedores, co_transacciones, report)
    with the rows this run wrote there."""
    d = dates.resolve_run_date(run_date)
    runs = curation.curate_export(spark, export_dir, layout, d, "append", export_format, partitions=partitions)
    report_rows = export_report_csv(transactions_report(spark, layout.database), report_folder)
    rows = [(m.table_name, m.rows_written) for m in runs] + [("report", report_rows)]
    return spark.createDataFrame(rows, "name string, rows bigint")
