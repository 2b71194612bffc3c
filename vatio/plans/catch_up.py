"""Running missed days after an outage.

A day consists of steps: curate the three exports, write the day's report, load the three
tables into the warehouse. Every finished step is recorded in a table, so a day that stopped
halfway goes on with its first unfinished step. Each step can be repeated without harm, in
case the stop fell between its end and its record: curation replaces the run date's
partition, and the report and the warehouse's days appear in one step and are left alone
once they are there.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions import dates
from vatio.operators.cleaning import stamp_run_date
from vatio.plans import curation
from vatio.plans.layout import CURATED_TABLES, CUSTOMERS_TABLE, SUPPLIERS_TABLE, TRANSACTIONS_TABLE, TableLayout
from vatio.plans.reporting import export_report_csv, read_report_csv, transactions_report
from vatio.plans.warehouse import load_missing
from vatio.sources import exports
from vatio.sources.catalog import RUN_DATE_PARTITIONS, partition_rows, read_run_date_partition, save_table
from vatio.sources.storage import file_system, unique_name
from vatio.sources.warehouse import LOAD_DATE, DatedWarehouse

STEPS_TABLE = "co_pasos"
REPORT = "report"

CURATORS = {
    CUSTOMERS_TABLE: (exports.CUSTOMERS, curation.curate_customers),
    SUPPLIERS_TABLE: (exports.SUPPLIERS, curation.curate_suppliers),
    TRANSACTIONS_TABLE: (exports.TRANSACTIONS, curation.curate_transactions),
}

ReadExport = Callable[[_dt.date, str], DataFrame]


def finished_steps(spark: SparkSession, layout: TableLayout, run_date: _dt.date) -> dict[str, int]:
    """The finished steps of a run date, each with the rows it wrote."""
    name = layout.name(STEPS_TABLE)
    if not spark.catalog.tableExists(name):
        return {}
    return {r["step"]: r["rows"] for r in read_run_date_partition(spark, name, run_date).collect()}


def _record(spark: SparkSession, layout: TableLayout, run_date: _dt.date, step: str, rows: int) -> None:
    row = stamp_run_date(spark.createDataFrame([(rows, step)], "rows bigint, step string"), run_date)
    save_table(
        row.select("rows", LOAD_DATE, *RUN_DATE_PARTITIONS, "step"), layout.database, STEPS_TABLE, layout.path(STEPS_TABLE),
        mode="replace_partition", partition_cols=(*RUN_DATE_PARTITIONS, "step"),
        partition_values={**dates.partition_spec(run_date), "step": step},
    )


def report_folder(report_root: str, run_date: _dt.date) -> str:
    return f"{report_root.rstrip('/')}/{run_date.isoformat()}"


def write_day_report(spark: SparkSession, layout: TableLayout, report_root: str, run_date: _dt.date) -> int:
    """Write the report over one run date's loads as CSV into a folder named after the date,
    which appears when it is complete and is kept if it is there. Returns its rows."""
    target = report_folder(report_root, run_date)
    files, path = file_system(spark, target)
    if files.exists(path):
        return read_report_csv(spark, target).count()
    written = f"{report_root.rstrip('/')}/_{unique_name(REPORT)}"
    rows = export_report_csv(transactions_report(spark, layout.database, run_date), written)
    if not files.rename(file_system(spark, written)[1], path):
        raise OSError(f"could not move {written} to {target}")
    return rows


def _days(first: _dt.date, last: _dt.date) -> Iterator[_dt.date]:
    for number in range((last - first).days + 1):
        yield first + _dt.timedelta(days=number)


def catch_up(
    spark: SparkSession,
    layout: TableLayout,
    warehouse: DatedWarehouse,
    read_export: ReadExport,
    report_root: str,
    first_date: str | _dt.date,
    last_date: str | _dt.date,
) -> DataFrame:
    """Run every unfinished step of every date from first_date to last_date, in order.

    ``read_export`` gives a date's raw export by its name (see ``vatio.sources.exports``); it
    is called only for exports that are still to be curated. The first failing step stops the
    run and raises. Running the same dates again changes nothing. Returns what each date's
    tables and report hold, see ``day_contents``."""
    first, last = dates.resolve_run_date(first_date), dates.resolve_run_date(last_date)
    if last < first:
        raise ValueError("last_date is before first_date")
    for day in _days(first, last):
        done = finished_steps(spark, layout, day)
        for table, (export, curate) in CURATORS.items():
            if table not in done:
                metrics = curate(read_export(day, export), layout, day, mode="replace_partition")
                _record(spark, layout, day, table, metrics.rows_written)
        if REPORT not in done:
            _record(spark, layout, day, REPORT, write_day_report(spark, layout, report_root, day))
        load_missing(spark, layout, warehouse, day)
    return day_contents(spark, layout, warehouse, first, last)


def day_contents(
    spark: SparkSession, layout: TableLayout, warehouse: DatedWarehouse, first: _dt.date, last: _dt.date
) -> DataFrame:
    """Per run date and output (the curated tables and ``report``): the rows it holds, and
    those of the same-named warehouse table."""
    between = F.col("run_date").between(first, last)
    curated = partition_rows(spark, layout.database, CURATED_TABLES).select(
        F.col(LOAD_DATE).alias("run_date"), F.col("table_name").alias("name"), F.col("rows").alias("curated_rows")
    )
    loaded = [
        spark.table(warehouse.table_name(table)).groupBy(F.col(LOAD_DATE).alias("run_date"), F.lit(table).alias("name"))
        .agg(F.count(F.lit(1)).alias("warehouse_rows"))
        for table in CURATED_TABLES
    ]
    every = [(day, table) for day in _days(first, last) for table in CURATED_TABLES]
    out = spark.createDataFrame(every, "run_date date, name string")
    for held in (curated, reduce(DataFrame.unionByName, loaded)):
        out = out.join(held.where(between), ["run_date", "name"], "left")
    reports = [(day, REPORT, finished_steps(spark, layout, day).get(REPORT, 0), None) for day in _days(first, last)]
    return out.fillna(0).unionByName(
        spark.createDataFrame(reports, "run_date date, name string, curated_rows bigint, warehouse_rows bigint")
    )
