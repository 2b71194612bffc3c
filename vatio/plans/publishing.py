"""Publishing a day's curated tables only if its exports are good enough.

A day is first curated into tables of its own, apart from those that readers use. If the
share of unusable rows or values stays within the limits, its three tables are published
together; otherwise the rows stay where they are until a corrected delivery replaces them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vatio.functions import dates
from vatio.plans import curation
from vatio.plans.layout import CUSTOMERS_TABLE, SUPPLIERS_TABLE, TRANSACTIONS_TABLE, TableLayout
from vatio.plans.partitions import finish_replacements, partition_rows_of, replace_together
from vatio.sources.catalog import ensure_table

LIMITS = {CUSTOMERS_TABLE: 0.7, SUPPLIERS_TABLE: 0.3, TRANSACTIONS_TABLE: 0.2}
CURATORS = {
    CUSTOMERS_TABLE: curation.curate_customers,
    SUPPLIERS_TABLE: curation.curate_suppliers,
    TRANSACTIONS_TABLE: curation.curate_transactions,
}


def held_layout(layout: TableLayout) -> TableLayout:
    """Where days wait that are not published."""
    return TableLayout(root=f"{layout.root.rstrip('/')}/_held", database=f"{layout.database}_held")


def bad_share(run: curation.CurationMetrics) -> float | None:
    """The share of rows that a curation dropped, or in which the worst-read field was
    unreadable; null for an empty export."""
    bad = max(run.rows_rejected, run.undated, run.valor_zero_filled, run.kwh_zero_filled)
    return bad / run.rows_read if run.rows_read else None


def publish_checked_day(
    spark: SparkSession,
    layout: TableLayout,
    exports: Mapping[str, DataFrame],
    run_date: str | _dt.date | None = None,
    limits: Mapping[str, float] = LIMITS,
) -> DataFrame:
    """Curate one run date's exports (raw rows by curated table) and publish them if no
    table's share of bad rows exceeds its limit.

    Publishing replaces what the tables hold of the date, so a repeated run changes nothing. A
    day that is held leaves the tables as they are. Returns table_name, bad_share and
    published, which is the same for all three."""
    held, day = held_layout(layout), dates.resolve_run_date(run_date)
    shares = {table: bad_share(curate(exports[table], held, day, mode="replace_partition")) for table, curate in CURATORS.items()}
    good = all(share is None or share <= limits[table] for table, share in shares.items())
    if good:
        spec = dates.partition_spec(day)
        rows = {table: partition_rows_of(spark, held.name(table), spec) for table in CURATORS}
        for table, frame in rows.items():
            ensure_table(spark, frame, layout.database, table, layout.path(table))
            finish_replacements(spark, layout, table)
        replace_together(rows, layout, spec)
    return spark.createDataFrame(
        [(table, share, good) for table, share in shares.items()], "table_name string, bad_share double, published boolean"
    )
