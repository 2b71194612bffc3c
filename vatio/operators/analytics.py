"""Reports over the curated tables.

Inputs are curated DataFrames (as the curation jobs write them); every row counts,
repeated rows included. Scale rules these plans follow:

* Aggregate before joining: transactions are reduced to one row per key (customer,
  supplier, date, month) with partial, map-side aggregation before they meet a
  dimension, so a customer holding a large share of all rows costs nothing extra.
* Windows only run over pre-aggregated rows (one row per customer and date or month),
  so a window partition is bounded by the calendar, not by the number of rows.
* No broadcast hints: dimensions grow with every load, and Spark's adaptive execution
  broadcasts a side only when its measured size is under the threshold.
* Top-k with ties is written as ``rank() <= k`` so the optimizer adds a per-partition
  group limit before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.dates import month_start, resolve_run_date
from vatio.operators.joins import salted_join


def _d(c: str):
    return F.col(c).cast("double")


def _count():
    return F.count(F.lit(1))


def monthly_consumption_by_customer(tx: DataFrame) -> DataFrame:
    """Rows, consumption and billed value per customer and calendar month."""
    return (
        tx.where(F.col("cliente_id").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("cliente_id", month_start("fecha").alias("month"))
        .agg(
            _count().alias("transactions"),
            F.sum(_d("consumo_kwh")).alias("consumo_kwh"),
            F.sum(_d("valor")).alias("valor"),
        )
    )


def daily_transaction_totals(tx: DataFrame) -> DataFrame:
    """Per transaction date: rows, distinct customers, billed value and consumption.

    Two aggregation levels: first per (date, customer), which partial aggregation
    shrinks map-side, then per date."""
    per_customer = (
        tx.where(F.col("fecha").isNotNull())
        .groupBy("fecha", "cliente_id")
        .agg(
            _count().alias("n"),
            F.sum(_d("valor")).alias("v"),
            F.sum(_d("consumo_kwh")).alias("k"),
        )
    )
    return per_customer.groupBy("fecha").agg(
        F.sum("n").alias("transactions"),
        F.count("cliente_id").alias("distinct_customers"),
        F.sum("v").alias("valor"),
        F.sum("k").alias("consumo_kwh"),
    )


def revenue_by_supplier_region(tx: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Billed value and consumption per supplier region.

    A transaction counts once in each region its supplier has among the curated rows;
    transactions of unknown suppliers (null id included) fall under a null region."""
    per_supplier = tx.groupBy("proveedor_id").agg(
        _count().alias("n"), F.sum(_d("valor")).alias("v"), F.sum(_d("consumo_kwh")).alias("k")
    )
    regions = suppliers.select("proveedor_id", "region").distinct()
    matched = per_supplier.join(regions, "proveedor_id", "left")
    totals = matched.groupBy("region").agg(
        F.sum("n").alias("transactions"),
        F.sum("v").alias("valor"),
        F.sum("k").alias("consumo_kwh"),
    )
    supplier_counts = regions.groupBy("region").agg(
        F.count_distinct("proveedor_id").alias("suppliers")
    )
    a, b = supplier_counts.alias("a"), totals.alias("b")
    return a.join(b, F.col("a.region").eqNullSafe(F.col("b.region")), "full").select(
        F.coalesce(F.col("a.region"), F.col("b.region")).alias("region"),
        F.coalesce(F.col("a.suppliers"), F.lit(0)).cast("bigint").alias("suppliers"),
        F.coalesce(F.col("b.transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("b.valor"), F.lit(0.0)).alias("valor"),
        F.coalesce(F.col("b.consumo_kwh"), F.lit(0.0)).alias("consumo_kwh"),
    )


def customer_type_summary(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, transactions, consumption and billed value per customer type.

    A transaction counts once in each type its customer has; transactions of customers
    with no curated row are left out; types without transactions show zeros."""
    per_customer = (
        tx.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(_count().alias("n"), F.sum(_d("consumo_kwh")).alias("k"), F.sum(_d("valor")).alias("v"))
    )
    types = customers.select("cliente_id", "tipo_cliente").distinct()
    return (
        types.join(per_customer, "cliente_id", "left")
        .groupBy("tipo_cliente")
        .agg(
            F.count_distinct("cliente_id").alias("customers"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce(F.sum("k"), F.lit(0.0)).alias("consumo_kwh"),
            F.coalesce(F.sum("v"), F.lit(0.0)).alias("valor"),
        )
    )


def top_customers_by_consumption(tx: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k largest consumers of each customer type, ties kept.

    rank is 1 plus the number of customers of the type with a strictly larger total;
    ``rank() <= k`` lets the optimizer keep only each partition's top k (with ties)
    before the shuffle, so a type with many customers never meets in one task whole."""
    totals = (
        tx.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(F.sum(_d("consumo_kwh")).alias("consumo_kwh"))
    )
    types = customers.select("cliente_id", "tipo_cliente").distinct()
    ranked = types.join(totals, "cliente_id").withColumn(
        "rank",
        F.rank().over(Window.partitionBy("tipo_cliente").orderBy(F.desc("consumo_kwh"))),
    )
    return ranked.where(F.col("rank") <= k).select(
        "tipo_cliente", "cliente_id", "consumo_kwh", F.col("rank").cast("int").alias("rank")
    )


def customer_last_transaction(tx: DataFrame, run_date: str | _dt.date | None = None) -> DataFrame:
    """Per customer id: rows, latest transaction date and days since it at the run date."""
    d = resolve_run_date(run_date)
    return (
        tx.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(_count().alias("transactions"), F.max("fecha").alias("last_fecha"))
        .withColumn("days_since", F.datediff(F.lit(d), F.col("last_fecha")).cast("int"))
    )


def supplier_monthly_share(tx: DataFrame) -> DataFrame:
    """Each supplier's billed value per month and its share of the month's total."""
    per_supplier = (
        tx.where(F.col("fecha").isNotNull() & F.col("proveedor_id").isNotNull())
        .groupBy("proveedor_id", month_start("fecha").alias("month"))
        .agg(F.sum(_d("valor")).alias("valor"))
    )
    month_total = per_supplier.groupBy("month").agg(F.sum("valor").alias("month_valor"))
    return per_supplier.join(month_total, "month").select(
        "proveedor_id",
        "month",
        "valor",
        F.when(F.col("month_valor") != 0, F.col("valor") / F.col("month_valor")).alias("share"),
    )


def price_per_kwh_by_supplier(tx: DataFrame) -> DataFrame:
    """Average billed value per kWh per supplier, over rows with positive consumption."""
    return (
        tx.where((F.col("consumo_kwh") > 0) & F.col("proveedor_id").isNotNull())
        .groupBy("proveedor_id")
        .agg(
            _count().alias("transactions"),
            F.sum(_d("consumo_kwh")).alias("consumo_kwh"),
            F.sum(_d("valor")).alias("valor"),
        )
        .withColumn("price_per_kwh", F.col("valor") / F.col("consumo_kwh"))
    )


def customer_running_consumption(tx: DataFrame) -> DataFrame:
    """Per customer and date: the day's consumption and the running total to that date."""
    daily = (
        tx.where(F.col("cliente_id").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("cliente_id", "fecha")
        .agg(F.sum(_d("consumo_kwh")).alias("day_kwh"))
    )
    w = (
        Window.partitionBy("cliente_id")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("cumulative_kwh", F.sum("day_kwh").over(w))


def month_over_month_consumption(tx: DataFrame) -> DataFrame:
    """Each customer's monthly consumption beside the previous calendar month's."""
    monthly = (
        tx.where(F.col("cliente_id").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("cliente_id", month_start("fecha").alias("month"))
        .agg(F.sum(_d("consumo_kwh")).alias("consumo_kwh"))
    )
    w = Window.partitionBy("cliente_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_kwh = F.lag("consumo_kwh").over(w)
    with_prev = monthly.withColumn(
        "previous_kwh",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_kwh),
    )
    return with_prev.withColumn(
        "change",
        F.when(
            F.col("previous_kwh") != 0,
            (F.col("consumo_kwh") - F.col("previous_kwh")) / F.col("previous_kwh"),
        ),
    )


def consumption_outliers(tx: DataFrame, min_rows: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Transactions whose consumption lies more than ``sigmas`` sample standard deviations
    from their customer's mean (customers with at least ``min_rows`` rows).

    Per-customer statistics come from a partially aggregated group-by, then meet the
    transactions in an equi-join salted for hot customers; no window or task holds a
    whole large customer."""
    rows = tx.where(F.col("cliente_id").isNotNull()).select(
        "transaccion_id", "cliente_id", _d("consumo_kwh").alias("consumo_kwh")
    )
    stats = (
        rows.groupBy("cliente_id")
        .agg(
            _count().alias("n"),
            F.avg("consumo_kwh").alias("mean"),
            F.stddev_samp("consumo_kwh").alias("std"),
        )
        .where((F.col("n") >= min_rows) & (F.col("std") > 0))
        .drop("n")
    )
    joined = salted_join(rows, stats, "cliente_id", "inner")
    return joined.where(
        F.abs(F.col("consumo_kwh") - F.col("mean")) > sigmas * F.col("std")
    ).select(
        "transaccion_id",
        "cliente_id",
        "consumo_kwh",
        "mean",
        "std",
        ((F.col("consumo_kwh") - F.col("mean")) / F.col("std")).alias("z"),
    )


def inactive_customers(
    customers: DataFrame,
    tx: DataFrame,
    run_date: str | _dt.date | None = None,
    window_days: int = 90,
) -> DataFrame:
    """Curated customers with no transaction dated from run_date - window_days through
    run_date, with their latest transaction date on or before the run date."""
    d = resolve_run_date(run_date)
    start = d - _dt.timedelta(days=window_days)
    ids = customers.select("cliente_id").distinct()
    dated = tx.where(F.col("cliente_id").isNotNull() & (F.col("fecha") <= F.lit(d)))
    per_customer = dated.groupBy("cliente_id").agg(F.max("fecha").alias("last_fecha"))
    active = per_customer.where(F.col("last_fecha") >= F.lit(start)).select("cliente_id")
    return (
        ids.join(active, "cliente_id", "left_anti")
        .join(per_customer, "cliente_id", "left")
        .select("cliente_id", "last_fecha")
    )


def customer_monthly_cohorts(tx: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first transaction, counted per later
    month in which they have a row."""
    active = (
        tx.where(F.col("cliente_id").isNotNull() & F.col("fecha").isNotNull())
        .select("cliente_id", month_start("fecha").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("cliente_id").agg(F.min("month").alias("cohort"))
    months_after = (F.year("month") - F.year("cohort")) * 12 + (F.month("month") - F.month("cohort"))
    return (
        active.join(cohorts, "cliente_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("cohort", "month", months_after.cast("int").alias("months_after"), "customers")
    )


def approx_distinct_customers_per_supplier(tx: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per supplier (HyperLogLog++, mergeable map-side)."""
    return (
        tx.where(F.col("proveedor_id").isNotNull() & F.col("cliente_id").isNotNull())
        .groupBy("proveedor_id")
        .agg(F.approx_count_distinct("cliente_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_daily_distinct_customers(tx: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows and estimated distinct customers per transaction date."""
    return (
        tx.where(F.col("fecha").isNotNull() & F.col("cliente_id").isNotNull())
        .groupBy("fecha")
        .agg(
            _count().alias("transactions"),
            F.approx_count_distinct("cliente_id", rsd).cast("double").alias("customers_estimate"),
        )
    )


def approx_consumption_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of consumption per month.

    ``percentile_approx`` keeps a mergeable sketch per month; its rank error is at most
    n / accuracy."""
    q = F.percentile_approx(_d("consumo_kwh"), [0.5, 0.9, 0.99], accuracy)
    return (
        tx.where(F.col("fecha").isNotNull())
        .groupBy(month_start("fecha").alias("month"))
        .agg(_count().alias("transactions"), q.alias("q"))
        .select(
            "month",
            "transactions",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_hitter_customers(tx: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all transaction rows, with their share.

    Counts are exact (partial aggregation makes a per-customer count as cheap as a
    sketch); the total is a scalar subquery, so nothing is joined to every row."""
    total = tx.select(_count()).scalar()
    return (
        tx.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(_count().alias("n"))
        .select("cliente_id", (F.col("n") / total).alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )


def _references(tx: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    per_pair = tx.groupBy(key, "transaccion_id").agg(_count().alias("n"))
    per_key = per_pair.groupBy(key).agg(
        F.sum("n").alias("transactions"), F.count("transaccion_id").alias("distinct_transactions")
    )
    known = dim.select(key).distinct()
    return per_key.join(known, key, "left_anti")


def orphan_customer_references(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids used by transactions (null as one group) that no curated customer
    has, with their rows and distinct transaction ids."""
    return _references(tx, customers, "cliente_id")


def orphan_supplier_references(tx: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier ids used by transactions (null as one group) that no curated supplier
    has, with their rows and distinct transaction ids."""
    return _references(tx, suppliers, "proveedor_id")


def supplier_price_anomalies(tx: DataFrame, months: int = 3, threshold: float = 0.5) -> DataFrame:
    """Months in which a supplier's price per kWh moves more than ``threshold`` (a
    share) away from the median of its previous ``months`` priced months.

    Prices come from rows with positive consumption; the window runs over one row per
    supplier and month, so its partitions are bounded by the calendar. One row per
    supplier and month with a trailing median: price_per_kwh, trailing_median,
    deviation ((price - median) / |median|) and is_anomaly."""
    monthly = (
        tx.where((F.col("consumo_kwh") > 0) & F.col("proveedor_id").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("proveedor_id", month_start("fecha").alias("month"))
        .agg((F.sum(_d("valor")) / F.sum(_d("consumo_kwh"))).alias("price_per_kwh"))
    )
    w = Window.partitionBy("proveedor_id").orderBy("month").rowsBetween(-months, -1)
    # the frame holds at most ``months`` prices: take the median of the sorted list
    prev = F.array_sort(F.collect_list("price_per_kwh").over(w))
    n = F.size(prev)
    half = F.floor(n / 2).cast("int")
    median = F.when(n % 2 == 1, F.try_element_at(prev, half + 1)).when(
        n > 0, (F.try_element_at(prev, half) + F.try_element_at(prev, half + 1)) / 2
    )
    with_median = monthly.withColumn("trailing_median", median).where(
        F.col("trailing_median").isNotNull()
    )
    deviation = F.when(
        F.col("trailing_median") != 0,
        (F.col("price_per_kwh") - F.col("trailing_median")) / F.abs(F.col("trailing_median")),
    )
    return with_median.withColumn("deviation", deviation).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("deviation")) > threshold, F.lit(False))
    )
