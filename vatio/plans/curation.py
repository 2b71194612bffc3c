"""The curation jobs: raw export -> cleaned rows -> run-date partition of a catalog table.

Each job reads its export once under the declared schema, cleans it with built-in
expressions and writes it in the same stage: no shuffle, no cache, no second pass. Row
counts (read, written, zero-filled, undated) are gathered while the write runs, through
observed metrics, instead of by counting the data again.

Write modes (see ``vatio.sources.catalog.save_table``):

* ``append`` (default) adds the run's files to the run date's partition; a rerun adds
  them again.
* ``replace_partition`` replaces only the run date's partition, so a run restarted after
  a stop leaves that date complete exactly once and other dates untouched.
* ``overwrite`` rebuilds the whole table from this run (full refresh).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vatio.functions import dates
from vatio.operators import cleaning, quality
from vatio.plans.layout import (
    CUSTOMER_REJECTS_TABLE,
    CUSTOMERS_TABLE,
    METRICS_TABLE,
    SUPPLIER_REJECTS_TABLE,
    SUPPLIERS_TABLE,
    TRANSACTIONS_TABLE,
    TableLayout,
)
from vatio.sources import exports
from vatio.sources.catalog import quote_name, save_table

METRICS_COLUMNS = [
    "table_name", "rows_read", "rows_written", "rows_rejected", "valor_zero_filled",
    "kwh_zero_filled", "undated",
]


@dataclass(frozen=True)
class CurationMetrics:
    """What one curation run read, wrote and could not parse."""

    table_name: str
    run_date: _dt.date
    rows_read: int
    rows_written: int
    valor_zero_filled: int = 0
    kwh_zero_filled: int = 0
    undated: int = 0

    @property
    def rows_rejected(self) -> int:
        return self.rows_read - self.rows_written

    def as_row(self) -> dict:
        row = asdict(self)
        row["rows_rejected"] = self.rows_rejected
        return row


def _observation(label: str) -> Observation:
    return Observation(f"{label}_{uuid.uuid4().hex[:12]}")


def _count():
    return F.count(F.lit(1))


def _write(
    df: DataFrame, layout: TableLayout, table: str, run_date, mode: str, file_format: str
) -> None:
    save_table(
        df,
        layout.database,
        table,
        layout.path(table),
        file_format=file_format,
        mode=mode,
        partition_values=dates.partition_spec(run_date) if mode == "replace_partition" else None,
    )


def curate_customers(
    raw: DataFrame,
    layout: TableLayout,
    run_date: str | _dt.date | None = None,
    mode: str = "append",
    file_format: str = "parquet",
) -> CurationMetrics:
    """Clean the raw customer export and write it to co_clientes for the run date."""
    d = dates.resolve_run_date(run_date)
    read_obs, write_obs = _observation("customers_read"), _observation("customers_written")
    observed = raw.observe(read_obs, _count().alias("rows"))
    curated = cleaning.curate_customers_frame(observed, d).observe(write_obs, _count().alias("rows"))
    _write(curated, layout, CUSTOMERS_TABLE, d, mode, file_format)
    return CurationMetrics(CUSTOMERS_TABLE, d, read_obs.get["rows"], write_obs.get["rows"])


def curate_suppliers(
    raw: DataFrame,
    layout: TableLayout,
    run_date: str | _dt.date | None = None,
    mode: str = "append",
    file_format: str = "parquet",
) -> CurationMetrics:
    """Clean the raw supplier export and write it to co_proveedores for the run date."""
    d = dates.resolve_run_date(run_date)
    read_obs, write_obs = _observation("suppliers_read"), _observation("suppliers_written")
    observed = raw.observe(read_obs, _count().alias("rows"))
    curated = cleaning.curate_suppliers_frame(observed, d).observe(write_obs, _count().alias("rows"))
    _write(curated, layout, SUPPLIERS_TABLE, d, mode, file_format)
    return CurationMetrics(SUPPLIERS_TABLE, d, read_obs.get["rows"], write_obs.get["rows"])


def curate_transactions(
    raw: DataFrame,
    layout: TableLayout,
    run_date: str | _dt.date | None = None,
    mode: str = "append",
    file_format: str = "parquet",
    dtype: str = "float",
) -> CurationMetrics:
    """Parse the raw transaction export and write every row to co_transacciones.

    Also counts the measures that become 0 without the text giving a number (null,
    blank or unreadable) and the rows left without a date."""
    d = dates.resolve_run_date(run_date)
    obs = _observation("transactions")
    parsed = cleaning.parse_transactions(raw, dtype).observe(
        obs,
        _count().alias("rows"),
        F.count_if(F.col("valor").isNull()).alias("valor_zero_filled"),
        F.count_if(F.col("consumo_kwh").isNull()).alias("kwh_zero_filled"),
        F.count_if(F.col("fecha").isNull()).alias("undated"),
    )
    curated = cleaning.complete_transactions(parsed, d)
    _write(curated, layout, TRANSACTIONS_TABLE, d, mode, file_format)
    m = obs.get
    return CurationMetrics(
        TRANSACTIONS_TABLE,
        d,
        m["rows"],
        m["rows"],
        m["valor_zero_filled"] or 0,
        m["kwh_zero_filled"] or 0,
        m["undated"] or 0,
    )


def append_changed_transactions(
    raw: DataFrame, layout: TableLayout, run_date: str | _dt.date | None = None
) -> list[str]:
    """Curate a transaction export whose columns differ from earlier ones and append it.

    Columns that the curation does not know pass through unchanged. New ones join the table,
    where earlier loads hold null; those that the export lacks are null in its rows. A missing
    column of the curation itself raises before anything is written. Returns the new columns."""
    spark, name = raw.sparkSession, layout.name(TRANSACTIONS_TABLE)
    known = {*cleaning.TRANSACTION_COLUMNS, *cleaning.STAMP_COLUMNS}
    further = [c for c in raw.columns if c not in known]
    rows = cleaning.complete_transactions(cleaning.parse_transactions(raw, keep=further), run_date)
    added = []
    if spark.catalog.tableExists(name):
        stored = spark.table(name).schema
        added = [c for c in further if c not in stored.names]
        if added:
            fields = ", ".join(f"`{c}` {raw.schema[c].dataType.simpleString()}" for c in added)
            spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({fields})")
        missing = [f for f in stored if f.name not in rows.columns]
        rows = rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
    _write(rows, layout, TRANSACTIONS_TABLE, run_date, "append", "parquet")
    return added


def quarantine_customer_rejects(
    raw: DataFrame, layout: TableLayout, run_date: str | _dt.date | None = None
) -> int:
    """Write the raw customer rows the curation drops, with their reason, to the
    quarantine table's run-date partition (replacing that partition). Returns the rows."""
    d = dates.resolve_run_date(run_date)
    obs = _observation("customer_rejects")
    rejects = cleaning.stamp_run_date(quality.customer_rejects(raw), d).observe(obs, _count().alias("rows"))
    _write(rejects, layout, CUSTOMER_REJECTS_TABLE, d, "replace_partition", "parquet")
    return obs.get["rows"]


def quarantine_supplier_rejects(
    raw: DataFrame, layout: TableLayout, run_date: str | _dt.date | None = None
) -> int:
    """Write the raw supplier rows with a null field, naming the null columns, to the
    quarantine table's run-date partition (replacing that partition). Returns the rows."""
    d = dates.resolve_run_date(run_date)
    obs = _observation("supplier_rejects")
    rejects = cleaning.stamp_run_date(quality.supplier_rejects(raw), d).observe(obs, _count().alias("rows"))
    _write(rejects, layout, SUPPLIER_REJECTS_TABLE, d, "replace_partition", "parquet")
    return obs.get["rows"]


def record_metrics(spark: SparkSession, layout: TableLayout, runs: list[CurationMetrics]) -> DataFrame:
    """Store one metrics row per table and run date in the metrics table, replacing the
    row of the same table and date (other tables and dates stay), and return the rows
    stored for the run date."""
    if not runs:
        raise ValueError("no curation runs to record")
    schema = (
        "rows_read bigint, rows_written bigint, rows_rejected bigint, valor_zero_filled bigint, "
        "kwh_zero_filled bigint, undated bigint, table_name string"
    )
    for run in runs:
        row = run.as_row()
        values = [tuple(row[c] for c in METRICS_COLUMNS[1:]) + (run.table_name,)]
        df = cleaning.stamp_run_date(spark.createDataFrame(values, schema), run.run_date)
        df = df.select(*METRICS_COLUMNS[1:], "fecha_ejecucion", "year", "month", "day", "table_name")
        spec = {**dates.partition_spec(run.run_date), "table_name": run.table_name}
        save_table(
            df,
            layout.database,
            METRICS_TABLE,
            layout.path(METRICS_TABLE),
            mode="replace_partition",
            partition_cols=("year", "month", "day", "table_name"),
            partition_values=spec,
        )
    d = runs[0].run_date
    stored = spark.table(layout.name(METRICS_TABLE))
    for k, v in dates.partition_spec(d).items():
        stored = stored.where(F.col(k) == v)
    return stored.select(*METRICS_COLUMNS)


def curate_export(
    spark: SparkSession,
    export_dir: str,
    layout: TableLayout,
    run_date: str | _dt.date | None = None,
    mode: str = "append",
    export_format: str = "parquet",
    separator: str = ",",
    partitions: int | None = None,
) -> list[CurationMetrics]:
    """Curate the three raw tables of an export folder for one run date, in order
    customers, suppliers, transactions; the first failure stops the run and raises.
    ``partitions`` spreads the cleaning of exports that cannot be split over so many tasks."""
    d = dates.resolve_run_date(run_date)

    def export(table: str) -> DataFrame:
        return exports.read_export(spark, export_dir, table, export_format, separator, partitions)

    return [
        curate_customers(export(exports.CUSTOMERS), layout, d, mode),
        curate_suppliers(export(exports.SUPPLIERS), layout, d, mode),
        curate_transactions(export(exports.TRANSACTIONS), layout, d, mode),
    ]
