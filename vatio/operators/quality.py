"""Data-quality checks over the raw exports and the curated tables.

Each check is one aggregation plan. Exact repeats collapse in the map-side partial
aggregation, so a row repeated a million times, or one id holding a third of the export,
does not reach one task as a million rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.functions import dates, numbers, text
from vatio.operators.cleaning import CUSTOMER_COLUMNS, SUPPLIER_COLUMNS, TRANSACTION_COLUMNS


def _count():
    return F.count(F.lit(1))


def customer_rejects(raw: DataFrame) -> DataFrame:
    """Raw customer rows the customer curation drops, with the first rule each fails:
    null_field, invalid_email, then invalid_phone. Together with the curated rows they
    are exactly the raw rows."""
    cols = [F.col(c) for c in CUSTOMER_COLUMNS]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    reason = (
        F.when(any_null, F.lit("null_field"))
        .when(~text.is_valid_email("email"), F.lit("invalid_email"))
        .when(~text.is_valid_phone("telefono"), F.lit("invalid_phone"))
    )
    return (
        raw.select(*CUSTOMER_COLUMNS)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def supplier_rejects(raw: DataFrame) -> DataFrame:
    """Raw supplier rows with a null in any column, naming the null columns in table
    order, joined by a comma."""
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in SUPPLIER_COLUMNS])
    return (
        raw.select(*SUPPLIER_COLUMNS)
        .withColumn("null_columns", names)
        .where(F.col("null_columns") != "")
    )


def _exact_versions(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct whole rows (null equal to null) with their copy counts."""
    return raw.groupBy(*columns).agg(_count().alias("copies"))


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Transaction ids held by two or more raw rows: copies and distinct versions."""
    versions = _exact_versions(raw, TRANSACTION_COLUMNS)
    return (
        versions.groupBy("transaccion_id")
        .agg(F.sum("copies").alias("copies"), _count().alias("versions"))
        .where(F.col("copies") >= 2)
    )


def conflicting_customer_records(raw: DataFrame) -> DataFrame:
    """Customer ids exported more than once: copies, distinct versions and the columns
    whose values disagree among the copies (null counting as a value)."""
    versions = _exact_versions(raw, CUSTOMER_COLUMNS)
    compared = [c for c in CUSTOMER_COLUMNS if c != "cliente_id"]
    values = {
        c: F.count_distinct(c) + F.max(F.col(c).isNull().cast("int")) for c in compared
    }
    per_id = versions.groupBy("cliente_id").agg(
        F.sum("copies").alias("copies"),
        _count().alias("versions"),
        *[v.alias(f"n_{c}") for c, v in values.items()],
    )
    differing = F.concat_ws(",", *[F.when(F.col(f"n_{c}") > 1, F.lit(c)) for c in compared])
    return per_id.where(F.col("copies") >= 2).select(
        "cliente_id", "copies", "versions", differing.alias("differing_columns")
    )


def supplier_record_conflicts(curated: DataFrame) -> DataFrame:
    """Supplier ids whose curated rows hold more than one distinct (nombre, region)."""
    pairs = curated.groupBy("proveedor_id", "nombre", "region").agg(_count().alias("copies"))
    return (
        pairs.groupBy("proveedor_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count_distinct("nombre").alias("names"),
            F.count_distinct("region").alias("regions"),
            _count().alias("pairs"),
        )
        .where(F.col("pairs") > 1)
        .drop("pairs")
    )


def column_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, blanks and distinct non-null values of every column of one table.

    The table is unpivoted into (column, value) pairs and counted per distinct pair, so
    the exact distinct counts of all columns come from one shuffle."""
    cells = []
    for f in raw.schema.fields:
        is_text = isinstance(f.dataType, T.StringType)
        value = F.col(f.name).cast("string")
        blank = text.is_blank(value) if is_text else F.lit(False)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                value.alias("value"),
                F.coalesce(blank, F.lit(False)).alias("blank"),
            )
        )
    per_value = (
        raw.select(F.inline(F.array(*cells)))
        .groupBy("column_name", "value", "blank")
        .agg(_count().alias("n"))
    )
    order = {f.name: i for i, f in enumerate(raw.schema.fields)}
    position = F.create_map(*[x for k, i in order.items() for x in (F.lit(k), F.lit(i))])
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("blanks").cast("bigint").alias("blanks"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        position[F.col("column_name")].alias("column_position"),
    )


def raw_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every column of several raw tables, one row per table and column."""
    out = None
    for name, df in tables.items():
        p = column_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out.drop("column_position")


def date_category(
    fecha: str = "fecha", run_date: str | _dt.date | None = None, late_days: int = 90
):
    """missing / unreadable / future / late / on_time for a raw date text."""
    d = dates.resolve_run_date(run_date)
    parsed = dates.text_date(F.col(fecha))
    return (
        F.when(F.col(fecha).isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("unreadable"))
        .when(parsed > F.lit(d), F.lit("future"))
        .when(F.datediff(F.lit(d), parsed) > late_days, F.lit("late"))
        .otherwise(F.lit("on_time"))
    )


def transaction_date_audit(
    raw: DataFrame, run_date: str | _dt.date | None = None, late_days: int = 90
) -> DataFrame:
    """Raw transaction rows per date-quality category, with oldest and newest dates."""
    parsed = dates.text_date(F.col("fecha"))
    return (
        raw.select(date_category("fecha", run_date, late_days).alias("category"), parsed.alias("d"))
        .groupBy("category")
        .agg(_count().alias("rows"), F.min("d").alias("oldest"), F.max("d").alias("newest"))
    )


def email_domain_profile(raw: DataFrame) -> DataFrame:
    """Rows and distinct customers per email domain, over emails that pass the pattern."""
    return (
        raw.where(text.is_valid_email("email"))
        .groupBy(text.email_domain("email").alias("domain"))
        .agg(_count().alias("rows"), F.count_distinct("cliente_id").alias("customers"))
    )


def unparsed_measure_values(raw: DataFrame, columns=("valor", "consumo_kwh")) -> DataFrame:
    """Texts of the measure columns that are neither null nor blank but give no number,
    which the curation silently turns into 0: rows per column and exact text."""
    frames = []
    for c in columns:
        v = F.col(c)
        frames.append(
            raw.where(v.isNotNull() & ~text.is_blank(v) & ~numbers.is_readable_number(v)).select(
                F.lit(c).alias("column_name"), v.alias("raw_text")
            )
        )
    unioned = frames[0]
    for f in frames[1:]:
        unioned = unioned.unionByName(f)
    return unioned.groupBy("column_name", "raw_text").agg(_count().alias("rows"))


def unparsed_dates(raw: DataFrame) -> DataFrame:
    """Non-null raw date texts that give no date, with their row counts."""
    return (
        raw.where(F.col("fecha").isNotNull() & dates.text_date(F.col("fecha")).isNull())
        .groupBy(F.col("fecha").alias("raw_text"))
        .agg(_count().alias("rows"))
    )
