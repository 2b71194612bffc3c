"""Models over the curated tables: customer segments and a consumption forecast.

Both keep the work on the cluster: features are group-by aggregates, the segments are
learned by Spark ML's distributed k-means, and the forecast is a per-customer
least-squares trend computed from five sums per customer, so no customer's history is
gathered in Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.dates import month_start, resolve_run_date
from vatio.sources.storage import cut_lineage


def _months_index(c):
    """Months since year 0, so consecutive months differ by one."""
    return F.year(c) * 12 + F.month(c) - 1


def monthly_history(tx: DataFrame) -> DataFrame:
    """(cliente_id, month, consumo_kwh, valor) sums per customer and month."""
    return (
        tx.where(F.col("cliente_id").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("cliente_id", month_start("fecha").alias("month"))
        .agg(
            F.sum(F.col("consumo_kwh").cast("double")).alias("consumo_kwh"),
            F.sum(F.col("valor").cast("double")).alias("valor"),
        )
    )


def segment_features(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Per curated customer: active months and average monthly consumption and billed
    value over them (zeros for customers without transactions)."""
    monthly = monthly_history(tx)
    per_customer = monthly.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.avg("consumo_kwh").alias("monthly_kwh"),
        F.avg("valor").alias("monthly_valor"),
    )
    ids = customers.select("cliente_id").distinct()
    return ids.join(per_customer, "cliente_id", "left").select(
        "cliente_id",
        F.coalesce("active_months", F.lit(0)).cast("int").alias("active_months"),
        F.coalesce("monthly_kwh", F.lit(0.0)).alias("monthly_kwh"),
        F.coalesce("monthly_valor", F.lit(0.0)).alias("monthly_valor"),
    )


def customer_consumption_segments(
    tx: DataFrame, customers: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30
) -> DataFrame:
    """Learn k customer segments from monthly consumption and billed value and assign
    every curated customer to one.

    Features are log-scaled (consumption spans orders of magnitude) and standardised
    before k-means; segment numbers are ordered by the segment's mean monthly
    consumption, so segment 0 is the lightest. One row per cliente_id: segment,
    monthly_kwh, monthly_valor, active_months."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # one row per customer, read by the size check, the scaler and every k-means pass:
    # checkpointed once so the transactions are aggregated once
    feats = cut_lineage(segment_features(tx, customers)).withColumns(
        {
            "f_kwh": F.log1p(F.greatest(F.col("monthly_kwh"), F.lit(0.0))),
            "f_valor": F.log1p(F.greatest(F.col("monthly_valor"), F.lit(0.0))),
            "f_months": F.log1p(F.col("active_months").cast("double")),
        }
    )
    assembled = VectorAssembler(
        inputCols=["f_kwh", "f_valor", "f_months"], outputCol="raw_features"
    ).transform(feats)
    scaled = (
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
        .fit(assembled)
        .transform(assembled)
    )
    # the row solver also takes fewer distinct customers than segments
    means = KMeans(k=k, seed=seed, maxIter=max_iter, solver="row", featuresCol="features", predictionCol="cluster")
    model = means.fit(scaled)
    assigned = model.transform(scaled).select(
        "cliente_id", "cluster", "monthly_kwh", "monthly_valor", "active_months"
    )
    order = assigned.groupBy("cluster").agg(F.avg("monthly_kwh").alias("center_kwh"))
    ranked = order.select(
        "cluster",
        # k rows only: ordering the segment centres needs no partitioning
        (F.rank().over(Window.orderBy("center_kwh", "cluster")) - 1)
        .cast("int")
        .alias("segment"),
    )
    return assigned.join(ranked, "cluster").select(
        "cliente_id", "segment", "monthly_kwh", "monthly_valor", "active_months"
    )


def consumption_forecast(
    tx: DataFrame, run_date: str | _dt.date | None = None
) -> DataFrame:
    """Forecast each customer's consumption for the month after the run date's month.

    History: the customer's monthly sums of rows dated up to the run date, months without
    rows counting as 0 from its first active month on. A
    least-squares line through them is extended one month ahead (never below 0); with
    fewer than three months of history the forecast is the mean. One row per customer
    with history: cliente_id, forecast_month, forecast_kwh, history_months, method."""
    d = resolve_run_date(run_date)
    last = _dt.date(d.year, d.month, 1)
    target_idx = d.year * 12 + d.month  # index of the month after the run date's month
    window = monthly_history(tx.where(F.col("fecha") <= F.lit(d))).withColumn("x", _months_index("month"))
    starts = window.groupBy("cliente_id").agg(F.min("x").alias("x0"))
    grid = starts.select(
        "cliente_id", F.explode(F.sequence(F.col("x0"), F.lit(target_idx - 1))).alias("x")
    )
    series = grid.join(window.select("cliente_id", "x", "consumo_kwh"), ["cliente_id", "x"], "left").select(
        "cliente_id", "x", F.coalesce("consumo_kwh", F.lit(0.0)).alias("y")
    )
    # x relative to the forecast month (-1 for the run date's month), which keeps the
    # sums small and makes the forecast the line's intercept
    rel = (F.col("x") - F.lit(target_idx)).cast("double")
    sums = series.groupBy("cliente_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(rel).alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(rel * F.col("y")).alias("sxy"),
        F.sum(rel * rel).alias("sxx"),
    )
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx"))
    denom = n * sxx - sx * sx
    slope = F.try_divide(n * sxy - sx * sy, denom)
    intercept = F.try_divide(sy - slope * sx, n)
    use_trend = (n >= 3) & (denom != 0)
    forecast = F.when(use_trend, intercept).otherwise(F.try_divide(sy, n))
    next_month = F.add_months(F.lit(last), 1)
    return sums.select(
        "cliente_id",
        next_month.alias("forecast_month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_kwh"),
        F.col("n").cast("int").alias("history_months"),
        F.when(use_trend, F.lit("trend")).otherwise(F.lit("mean")).alias("method"),
    )
