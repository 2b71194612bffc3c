"""Curation of export files as they arrive in a landing folder (Structured Streaming).

Every stream reads its files with the declared raw schema and keeps its progress in a
checkpoint folder, so a stopped job resumes where it stopped; a file that arrives again
under the same name is not read twice.

* Curated rows are appended to the same partitioned tables as the batch runs write. Each
  batch is first stored whole under the checkpoint folder, then its files are moved into
  the table, so a batch repeated after a stop lands once and hides nobody's rows. The
  checkpoint folder must lie on the file system of the tables.
* Merges and totals use ``foreachBatch`` and publish each batch's result as a new table
  version. Totals are the complete per-date result; merges take the newest row per id,
  so applying a replayed batch again changes nothing and each batch lands once.
* Daily totals keep no watermark: no row is dropped for being late, however old its
  date. Their state is one row per date (row counts and sums) and one key per distinct
  (date, customer) pair.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vatio.functions import dates
from vatio.operators import cleaning, history, quality
from vatio.plans.layout import (
    CUSTOMER_REJECTS_TABLE,
    CUSTOMERS_TABLE,
    TRANSACTIONS_TABLE,
    TableLayout,
)
from vatio.sources import exports
from vatio.sources.catalog import append_once, ensure_table
from vatio.sources.csv import CSV_READ_OPTIONS
from vatio.sources.ranged import merge_by_range
from vatio.sources.versioned import publish_version

DAILY_ROW_TOTALS_TABLE = "totales_diarios_filas"
DAILY_CUSTOMER_TOTALS_TABLE = "totales_diarios_clientes"
STREAM_CURRENT_CUSTOMERS_TABLE = "co_clientes_actual_stream"


def read_landing(
    spark: SparkSession, landing: str, table: str, file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the raw export files of one table arriving in ``landing``."""
    reader = spark.readStream.schema(exports.RAW_SCHEMAS[table]).format(file_format)
    if file_format == "csv":
        # a malformed record stops the stream (and is raised) instead of being read as nulls
        reader = reader.options(**{**CSV_READ_OPTIONS, "mode": "FAILFAST"})
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def _append_stream(
    raw: DataFrame,
    curate: Callable[[DataFrame, _dt.date], DataFrame],
    layout: TableLayout,
    table: str,
    checkpoint: str,
    run_date: str | _dt.date | None,
    available_now: bool,
) -> StreamingQuery:
    """Curate each batch and append it to a table partitioned by run date. Without a given
    run date each batch is stamped with the day on which it is curated."""
    spark, path = raw.sparkSession, layout.path(table)
    ensure_table(spark, curate(raw, dates.resolve_run_date(run_date)), layout.database, table, path)

    def append(batch: DataFrame, batch_id: int) -> None:
        curated = curate(batch, dates.resolve_run_date(run_date))
        append_once(curated, layout.database, table, path, f"{checkpoint.rstrip('/')}/batches/{batch_id}")
        spark.catalog.refreshTable(layout.name(table))

    writer = raw.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_curate_transactions(
    spark: SparkSession,
    landing: str,
    layout: TableLayout,
    checkpoint: str,
    run_date: str | _dt.date | None = None,
    file_format: str = "parquet",
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Curate transaction files as they arrive and append them to co_transacciones.

    With ``available_now`` the stream processes every file present and stops (a
    scheduled run); otherwise it keeps running and picks up new files every minute."""
    raw = read_landing(spark, landing, exports.TRANSACTIONS, file_format)
    query = _append_stream(
        raw, cleaning.curate_transactions_frame, layout, TRANSACTIONS_TABLE, checkpoint, run_date, available_now
    )
    return _run(query, wait)


def stream_curate_customers(
    spark: SparkSession,
    landing: str,
    layout: TableLayout,
    checkpoint: str,
    run_date: str | _dt.date | None = None,
    file_format: str = "parquet",
    available_now: bool = True,
    wait: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Curate customer files as they arrive: good rows to co_clientes, dropped rows with
    their reason to the quarantine table. Two streams, each with its own checkpoint
    under ``checkpoint``, read the same files."""
    raw = read_landing(spark, landing, exports.CUSTOMERS, file_format)

    def rejects(batch: DataFrame, day: _dt.date) -> DataFrame:
        return cleaning.stamp_run_date(quality.customer_rejects(batch), day)

    cp = checkpoint.rstrip("/")
    q_good = _append_stream(
        raw, cleaning.curate_customers_frame, layout, CUSTOMERS_TABLE, f"{cp}/curated", run_date, available_now
    )
    q_bad = _append_stream(raw, rejects, layout, CUSTOMER_REJECTS_TABLE, f"{cp}/rejects", run_date, available_now)
    _run(q_good, wait)
    _run(q_bad, wait)
    return q_good, q_bad


def stream_daily_totals(
    spark: SparkSession,
    landing: str,
    layout: TableLayout,
    checkpoint: str,
    file_format: str = "parquet",
    available_now: bool = True,
    wait: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep per-date transaction totals up to date while transaction files stream in.

    One stream keeps rows and sums per date; the other keeps each (date, customer) pair
    once and counts distinct customers per date. Each rewrites its small per-date table
    every batch (idempotent on replay); ``daily_totals`` joins the two."""
    curated = cleaning.curate_transactions_frame(
        read_landing(spark, landing, exports.TRANSACTIONS, file_format)
    ).where(F.col("fecha").isNotNull())
    rows = curated.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("valor").cast("double")).alias("valor"),
        F.sum(F.col("consumo_kwh").cast("double")).alias("consumo_kwh"),
    )
    customers = (
        curated.select("fecha", "cliente_id")
        .dropDuplicates(["fecha", "cliente_id"])
        .groupBy("fecha")
        .agg(F.count("cliente_id").alias("distinct_customers"))
    )
    cp = checkpoint.rstrip("/")

    def sink(table: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            publish_version(batch, layout.database, table, layout.path(table), str(batch_id))
            spark.catalog.refreshTable(layout.name(table))  # the batch has a session of its own

        return write

    queries = []
    for df, table, name in ((rows, DAILY_ROW_TOTALS_TABLE, "rows"), (customers, DAILY_CUSTOMER_TOTALS_TABLE, "customers")):
        w = (
            df.writeStream.outputMode("complete")
            .foreachBatch(sink(table))
            .option("checkpointLocation", f"{cp}/{name}")
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    for query in queries:
        _run(query, wait)
    return queries[0], queries[1]


def daily_totals(spark: SparkSession, layout: TableLayout) -> DataFrame:
    """The per-date totals kept by ``stream_daily_totals``."""
    rows = spark.table(layout.name(DAILY_ROW_TOTALS_TABLE))
    customers = spark.table(layout.name(DAILY_CUSTOMER_TOTALS_TABLE))
    return rows.join(customers, "fecha", "left").select(
        "fecha",
        "transactions",
        F.coalesce("distinct_customers", F.lit(0)).cast("bigint").alias("distinct_customers"),
        "valor",
        "consumo_kwh",
    )


def stream_customer_upsert(
    spark: SparkSession,
    landing: str,
    layout: TableLayout,
    checkpoint: str,
    file_format: str = "parquet",
    order_pattern: str = r"(\d+)[^\d/]*$",
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Merge customer export files into a current-customer table as they arrive.

    Each file is one load, curated as the customer curation does; its position in the
    arrival order (load_order, from 1) is the number ``order_pattern`` captures in its
    file path (by default the last number in the file name). The newest file holding an
    id wins. Each batch rewrites the id ranges it touches; merging a replayed batch again
    changes nothing."""
    raw = read_landing(spark, landing, exports.CUSTOMERS, file_format)
    ordered = raw.withColumn(
        "load_order", F.regexp_extract(F.input_file_name(), order_pattern, 1).try_cast("int")
    )
    curated = cleaning.customer_text_fixes(ordered)
    curated = cleaning.normalize_phones(cleaning.filter_valid_emails(cleaning.drop_null_rows(curated)))
    table = STREAM_CURRENT_CUSTOMERS_TABLE
    latest = partial(history.merge_latest, key="cliente_id", order_col="load_order", attributes=history.CUSTOMER_ATTRIBUTES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_range(batch, layout.database, table, layout.path(table), "cliente_id", latest)
        spark.catalog.refreshTable(layout.name(table))  # the batch has a session of its own

    w = curated.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _run(w.start(), wait)
