"""Reports over the curated catalog tables, by name.

``catalog_report(spark, name, database)`` reads co_transacciones, co_clientes and
co_proveedores of ``database`` (every load, or only one run date's partition with
``run_date``) and returns the named report as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vatio.operators import analytics, history, identity, models, quality
from vatio.plans.layout import CUSTOMERS_TABLE, SUPPLIERS_TABLE, TRANSACTIONS_TABLE
from vatio.sources.catalog import read_run_date_partition

Report = Callable[[DataFrame, DataFrame, DataFrame, _dt.date | None], DataFrame]

REPORTS: dict[str, Report] = {
    "monthly_consumption_by_customer": lambda t, c, s, d: analytics.monthly_consumption_by_customer(t),
    "daily_transaction_totals": lambda t, c, s, d: analytics.daily_transaction_totals(t),
    "revenue_by_supplier_region": lambda t, c, s, d: analytics.revenue_by_supplier_region(t, s),
    "customer_type_summary": lambda t, c, s, d: analytics.customer_type_summary(t, c),
    "top_customers_by_consumption": lambda t, c, s, d: analytics.top_customers_by_consumption(t, c),
    "customer_last_transaction": lambda t, c, s, d: analytics.customer_last_transaction(t, d),
    "supplier_monthly_share": lambda t, c, s, d: analytics.supplier_monthly_share(t),
    "price_per_kwh_by_supplier": lambda t, c, s, d: analytics.price_per_kwh_by_supplier(t),
    "supplier_price_anomalies": lambda t, c, s, d: analytics.supplier_price_anomalies(t),
    "customer_running_consumption": lambda t, c, s, d: analytics.customer_running_consumption(t),
    "month_over_month_consumption": lambda t, c, s, d: analytics.month_over_month_consumption(t),
    "consumption_outliers": lambda t, c, s, d: analytics.consumption_outliers(t),
    "inactive_customers": lambda t, c, s, d: analytics.inactive_customers(c, t, d),
    "customer_monthly_cohorts": lambda t, c, s, d: analytics.customer_monthly_cohorts(t),
    "approx_distinct_customers_per_supplier": lambda t, c, s, d: analytics.approx_distinct_customers_per_supplier(t),
    "approx_daily_distinct_customers": lambda t, c, s, d: analytics.approx_daily_distinct_customers(t),
    "approx_consumption_quantiles": lambda t, c, s, d: analytics.approx_consumption_quantiles(t),
    "heavy_hitter_customers": lambda t, c, s, d: analytics.heavy_hitter_customers(t),
    "orphan_customer_references": lambda t, c, s, d: analytics.orphan_customer_references(t, c),
    "orphan_supplier_references": lambda t, c, s, d: analytics.orphan_supplier_references(t, s),
    "supplier_record_conflicts": lambda t, c, s, d: quality.supplier_record_conflicts(s),
    "transactions_dedup": lambda t, c, s, d: history.transactions_dedup(t),
    "customer_history_versions": lambda t, c, s, d: history.customer_history_versions(c),
    "customer_identity_clusters": lambda t, c, s, d: identity.customer_identity_clusters(c),
    "customer_consumption_segments": lambda t, c, s, d: models.customer_consumption_segments(t, c),
    "consumption_forecast": lambda t, c, s, d: models.consumption_forecast(t, d),
}


def curated_tables(
    spark: SparkSession, database: str, run_date: str | _dt.date | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(transactions, customers, suppliers) of a curated database, optionally one date."""
    frames = []
    for table in (TRANSACTIONS_TABLE, CUSTOMERS_TABLE, SUPPLIERS_TABLE):
        name = f"{database}.{table}"
        frames.append(read_run_date_partition(spark, name, run_date) if run_date else spark.table(name))
    return frames[0], frames[1], frames[2]


def catalog_report(
    spark: SparkSession,
    name: str,
    database: str,
    run_date: str | _dt.date | None = None,
    as_of: str | _dt.date | None = None,
) -> DataFrame:
    """The named report over the curated tables of ``database``.

    ``run_date`` restricts the input to one load; ``as_of`` is the date the report is
    relative to (last transaction, inactivity, forecast), by default the run date or
    today."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; known: {sorted(REPORTS)}")
    from vatio.functions.dates import resolve_run_date

    as_of_date = resolve_run_date(as_of or run_date)
    t, c, s = curated_tables(spark, database, run_date)
    return REPORTS[name](t, c, s, as_of_date)
