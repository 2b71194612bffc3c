"""Loading run-date partitions of the curated tables into the warehouse.

For each table, in order, the run date's partition is read (a partition filter: other
dates' files are never listed), the partition columns are dropped, and the rows are
appended to the same-named warehouse table. A failure stops the remaining tables and is
raised; tables loaded before it stay loaded. ``load_missing`` finishes such a day in a
warehouse that commits each table's day in one step.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions import dates
from vatio.plans.layout import CURATED_TABLES, TableLayout
from vatio.plans.partitions import finish_replacements, replace_rows
from vatio.sources.catalog import RUN_DATE_PARTITIONS, read_run_date_partition
from vatio.sources.warehouse import LOAD_DATE, DatedWarehouse


def run_date_rows(
    spark: SparkSession, layout: TableLayout, table: str, run_date: str | _dt.date | None
) -> DataFrame:
    """One run date's curated rows of a table, without the partition columns."""
    return read_run_date_partition(spark, layout.name(table), run_date).drop(*RUN_DATE_PARTITIONS)


def load_tables(
    spark: SparkSession,
    layout: TableLayout,
    warehouse,
    run_date: str | _dt.date | None = None,
    tables: Sequence[str] = CURATED_TABLES,
) -> list[tuple[str, int]]:
    """Append one run date's partition of each table to the warehouse, in order.
    Returns (table_name, rows_loaded) per table; a date without a partition loads 0."""
    d = dates.resolve_run_date(run_date)
    loaded = []
    for table in tables:
        loaded.append((table, warehouse.append(run_date_rows(spark, layout, table, d), table)))
    return loaded


def daily_warehouse_load(
    spark: SparkSession,
    layout: TableLayout,
    warehouse,
    run_date: str | _dt.date | None = None,
    tables: Sequence[str] = CURATED_TABLES,
) -> DataFrame:
    """Load one run date into the warehouse and report the rows loaded per table."""
    rows = load_tables(spark, layout, warehouse, run_date, tables)
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def load_missing(
    spark: SparkSession,
    layout: TableLayout,
    warehouse: DatedWarehouse,
    run_date: str | _dt.date | None = None,
    tables: Sequence[str] = CURATED_TABLES,
) -> list[tuple[str, int]]:
    """Load one run date into the tables that do not have it yet, in order. A failure is
    raised and leaves no row of the failing table; running again goes on from there.
    Returns (table_name, rows_loaded), 0 for tables that were complete."""
    d = dates.resolve_run_date(run_date)
    return [
        (table, 0 if warehouse.holds(spark, table, d) else warehouse.load_day(run_date_rows(spark, layout, table, d), table, d))
        for table in tables
    ]


def warehouse_backfill(
    spark: SparkSession,
    layout: TableLayout,
    warehouse,
    first_date: str | _dt.date,
    last_date: str | _dt.date,
    tables: Sequence[str] = CURATED_TABLES,
) -> DataFrame:
    """Load every run date from first_date to last_date, one date after another.
    Returns (run_date, table_name, rows_loaded) per date and table."""
    start, end = dates.resolve_run_date(first_date), dates.resolve_run_date(last_date)
    if end < start:
        raise ValueError("last_date is before first_date")
    rows = []
    day = start
    while day <= end:
        for table, n in load_tables(spark, layout, warehouse, day, tables):
            rows.append((day, table, n))
        day += _dt.timedelta(days=1)
    return spark.createDataFrame(rows, "run_date date, table_name string, rows_loaded bigint")


def _differences(curated: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per load date, how many rows each side has that the other lacks. Rows are compared in
    all columns and as often as they occur; nulls are equal."""
    columns = [c for c in loaded.columns if c != LOAD_DATE]
    # a digest stands for the row, so that long texts are not shuffled
    row = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256).alias("row")
    sides = curated.select(LOAD_DATE, row, F.lit(1).alias("n")).unionByName(loaded.select(LOAD_DATE, row, F.lit(-1).alias("n")))
    balance = sides.groupBy(LOAD_DATE, "row").agg(F.sum("n").alias("n"))
    return balance.groupBy(F.col(LOAD_DATE).alias("run_date")).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("surplus_rows")
    )


def warehouse_repair(
    spark: SparkSession, layout: TableLayout, warehouse: DatedWarehouse, tables: Sequence[str] = CURATED_TABLES
) -> DataFrame:
    """Bring the warehouse's days back in line with the curated tables.

    Each run date of a curated table whose warehouse rows differ is replaced as a whole, in
    one step for readers; equal ones, and days that only the warehouse has, stay untouched.
    Returns table_name, run_date, the missing_rows and surplus_rows found, and the
    warehouse_rows of the date afterwards."""
    stored = TableLayout(root=warehouse.location, database=warehouse.schema)
    found = []
    for table in tables:
        curated = spark.table(layout.name(table)).drop(*RUN_DATE_PARTITIONS)
        warehouse.ensure(curated, table)
        finish_replacements(spark, stored, table)
        loaded = spark.table(warehouse.table_name(table))
        days = {r["run_date"]: r for r in _differences(curated, loaded).collect()}
        for run_date, rows in curated.groupBy(LOAD_DATE).count().collect():
            missing, surplus = days[run_date]["missing_rows"], days[run_date]["surplus_rows"]
            if missing or surplus:
                replace_rows(run_date_rows(spark, layout, table, run_date), stored, table, {LOAD_DATE: run_date.isoformat()})
            found.append((table, run_date, missing, surplus, rows))
    return spark.createDataFrame(found, "table_name string, run_date date, missing_rows bigint, surplus_rows bigint, warehouse_rows bigint")
