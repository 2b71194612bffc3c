"""Reports that compare the loads of a curated table.

Inputs are curated DataFrames holding several loads, told apart by ``fecha_ejecucion``.
Rows are grouped, and so combined before the shuffle, ahead of every window; a window then
holds one row per load or month of a customer, or per version of one transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.dates import month_start


def late_arrivals_by_load(tx: DataFrame, late_days: int = 90) -> DataFrame:
    """Per load and supplier, the transactions dated more than ``late_days`` days before the
    load's run date, beside all its dated transactions. Suppliers without late rows are left
    out; a null supplier is one group; every row counts."""
    delay = F.date_diff("fecha_ejecucion", "fecha")
    late = delay > late_days
    return (
        tx.where(F.col("fecha").isNotNull())
        .groupBy(F.col("fecha_ejecucion").alias("run_date"), "proveedor_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(late).alias("late_transactions"),
            F.min("fecha").alias("oldest_fecha"),
            F.avg(F.when(late, delay)).alias("mean_delay_days"),
        )
        .where("late_transactions > 0")
    )


def customer_contact_changes(customers: DataFrame) -> DataFrame:
    """Customers whose emails or phones differ from those of the latest earlier load that
    holds them: one row per customer, load and changed field, with both sets of values."""
    fields = ("email", "telefono")
    sets = [F.array_sort(F.collect_set(field)).alias(field) for field in fields]
    loads = customers.groupBy("cliente_id", F.col("fecha_ejecucion").alias("run_date")).agg(*sets)
    earlier = F.lag(F.struct("run_date", *fields)).over(Window.partitionBy("cliente_id").orderBy("run_date"))
    each = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("field"), F.col(f"earlier.{f}").alias("old_values"), F.col(f).alias("new_values"))
                for f in fields
            ]
        )
    )
    compared = loads.withColumn("earlier", earlier).where("earlier is not null")
    changes = compared.select("cliente_id", "run_date", F.col("earlier.run_date").alias("previous_run_date"), each.alias("change"))
    return changes.where("change.old_values != change.new_values").select(
        "cliente_id", "run_date", "change.field", "previous_run_date", "change.old_values", "change.new_values"
    )


def billing_gaps(tx: DataFrame) -> DataFrame:
    """Unbroken runs of months without a bill between two billed months of a customer."""
    billed = tx.where("cliente_id is not null and fecha is not null").select("cliente_id", month_start("fecha").alias("month")).distinct()
    previous = F.lag("month").over(Window.partitionBy("cliente_id").orderBy("month"))
    months = F.months_between("month", "previous").cast("int") - 1
    return (
        billed.withColumn("previous", previous)
        .where(months > 0)
        .select(
            "cliente_id",
            F.add_months("previous", 1).alias("gap_start"),
            F.add_months("month", -1).alias("gap_end"),
            months.alias("months"),
        )
    )


def double_billed_transactions(tx: DataFrame) -> DataFrame:
    """Charges of one customer, supplier, date, value and consumption that occur under
    several transaction numbers. Of each number only the rows of its newest load count."""
    charge = ["cliente_id", "proveedor_id", "fecha", "valor", "consumo_kwh"]
    versions = tx.select("transaccion_id", "fecha_ejecucion", *charge).distinct()
    newest = F.max("fecha_ejecucion").over(Window.partitionBy("transaccion_id"))
    current = versions.withColumn("newest", newest).where("fecha_ejecucion = newest")
    complete = current.where("cliente_id is not null and proveedor_id is not null and fecha is not null and valor > 0")
    numbers = complete.groupBy(*charge).agg(
        F.count(F.lit(1)).alias("transactions"), F.min("transaccion_id").alias("first_transaccion_id")
    )
    excess = F.col("valor").cast("double") * (F.col("transactions") - 1)
    return numbers.where("transactions > 1").withColumn("excess_valor", excess)


def _tallied(measure: str) -> dict[str, Column]:
    """Sums that can be taken back by subtracting them: infinite values are only counted."""
    value = F.col(measure).cast("double")
    return {
        measure: F.coalesce(F.sum(F.when(F.abs(value) < float("inf"), value)), F.lit(0.0)),
        f"{measure}_up": F.count_if(value == float("inf")),
        f"{measure}_down": F.count_if(value == float("-inf")),
    }


def _total(measure: str) -> Column:
    up, down = F.col(f"{measure}_up") > 0, F.col(f"{measure}_down") > 0
    return (
        F.when(up & down, float("nan")).when(up, float("inf")).when(down, float("-inf")).otherwise(F.col(measure)).alias(measure)
    )


def monthly_revenue_restatements(tx: DataFrame) -> DataFrame:
    """Each month's transactions, billed value and consumption as known at every load.

    Known at a load are, for each transaccion_id, its rows in the newest load up to then that
    holds it; rows equal in all columns count once, differing ones all. Each version adds to
    its month when it is loaded and is taken away when a later load replaces it, so a row is
    handled once however many loads follow; a running sum then gives the state at each load.
    Rows without a date are in no month, but do replace earlier versions. ``previous_valor``
    is the month's value at the preceding load, null if it had no known rows then.
    """
    measures = ("valor", "consumo_kwh")
    # long comments only matter for telling rows apart
    rows = tx.withColumn("comentarios", F.sha2("comentarios", 256)).distinct()
    versions = rows.groupBy("transaccion_id", "fecha_ejecucion", month_start("fecha").alias("month")).agg(
        *[column.alias(name) for measure in measures for name, column in _tallied(measure).items()]
    )
    later = (
        Window.partitionBy("transaccion_id")
        .orderBy(F.unix_date("fecha_ejecucion"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    versions = versions.withColumn("replaced", F.min("fecha_ejecucion").over(later)).withColumn("transactions", F.lit(1).cast("long"))
    sums = ["transactions", *[name for measure in measures for name in _tallied(measure)]]
    added = versions.select(F.col("fecha_ejecucion").alias("run_date"), "month", *sums)
    taken = versions.where("replaced IS NOT NULL").select(
        F.col("replaced").alias("run_date"), "month", *[(-F.col(c)).alias(c) for c in sums]
    )
    changes = added.unionByName(taken).where("month IS NOT NULL").groupBy("run_date", "month").agg(*[F.sum(c).alias(c) for c in sums])

    # from here on one row per load and month at most
    by_month = Window.partitionBy("month").orderBy("run_date")
    states = changes.select("run_date", "month", *[F.sum(c).over(by_month).alias(c) for c in sums])
    loads = tx.select(F.array_sort(F.collect_set("fecha_ejecucion"))).scalar()
    until = F.lead("run_date").over(by_month)
    lasting = states.select("*", until.alias("until"), loads.alias("loads")).select(
        F.explode(F.filter("loads", lambda d: (d >= F.col("run_date")) & (F.col("until").isNull() | (d < F.col("until"))))).alias("at"),
        F.array_position("loads", F.col("at")).alias("place"), "*",
    )
    known = lasting.where("transactions > 0").select(F.col("at").alias("run_date"), "month", "place", "transactions", *map(_total, measures))
    follows = F.lag("place").over(by_month) == F.col("place") - 1
    return known.select(
        "run_date", "month", "transactions", *measures, F.when(follows, F.lag("valor").over(by_month)).alias("previous_valor")
    )
