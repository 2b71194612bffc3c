"""Cleaning steps as DataFrame -> DataFrame transforms, and the three curation transforms.

Every step is a projection or a filter of built-in expressions, so a curation job runs as
one stage with no shuffle: read, clean, stamp and write are pipelined per task. None of
them caches, counts or collects.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.functions import dates, numbers, text

CUSTOMER_COLUMNS = ["cliente_id", "nombre", "tipo_cliente", "email", "telefono"]
SUPPLIER_COLUMNS = ["proveedor_id", "nombre", "region"]
TRANSACTION_COLUMNS = [
    "transaccion_id", "cliente_id", "proveedor_id", "fecha", "valor", "consumo_kwh",
    "comentarios",
]
STAMP_COLUMNS = ["fecha_ejecucion", "year", "month", "day"]
PARTITION_COLUMNS = ["year", "month", "day"]


def _require(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise ValueError(f"column '{column}' does not exist in the DataFrame")


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null (or NaN) in any column; empty text is kept."""
    return df.dropna(how="any")


def filter_valid_emails(df: DataFrame, column: str = "email") -> DataFrame:
    """Keep rows whose email matches the curation pattern as written."""
    return df.where(text.is_valid_email(F.col(column)))


def normalize_phones(df: DataFrame, column: str = "telefono") -> DataFrame:
    """Cut two characters off 12-character values and keep rows left with 10 characters."""
    phone = text.normalized_phone(F.col(column))
    return df.withColumn(column, phone).where(F.length(F.col(column)) == 10)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with a non-null value in one column."""
    return df.where(F.col(column).isNotNull())


def strip_accents_column(df: DataFrame, column: str, target: str | None = None) -> DataFrame:
    """Replace the twelve Spanish accented letters, in place or into ``target``."""
    return df.withColumn(target or column, text.strip_accents(F.col(column)))


def title_case_column(df: DataFrame, column: str = "nombre") -> DataFrame:
    """Capitalise each space-separated word and lower-case the rest."""
    return df.withColumn(column, text.title_case(F.col(column)))


def truncate_to_date(df: DataFrame, column: str, target: str | None = None) -> DataFrame:
    """Turn a timestamp, date or date text into a date, in place or into ``target``.

    Text follows the date rule (yyyy-m-d at the start); anything else gives null, with
    ANSI mode on or off. An unknown column raises AnalysisException."""
    data_type = df.schema[column].dataType.simpleString() if column in df.columns else "string"
    return df.withColumn(target or column, dates.as_date(F.col(column), data_type))


def parse_numbers(df: DataFrame, column: str, dtype: str = "float") -> DataFrame:
    """Read a column of Spanish number words and decimal text as numbers (null if not).

    Numeric columns are cast directly."""
    _require(df, column)
    field = df.schema[column].dataType
    if isinstance(field, T.StringType):
        value = numbers.text_number(F.col(column), dtype)
    else:
        value = F.col(column).cast(dtype)
    return df.withColumn(column, value)


def fill_zero(df: DataFrame, column: str) -> DataFrame:
    """Replace null or blank values by zero of the column's own type.

    Text columns get the text "0"; blank means empty after trimming spaces. NaN stays."""
    _require(df, column)
    field = df.schema[column].dataType
    c = F.col(column)
    if isinstance(field, T.StringType):
        return df.withColumn(column, F.when(c.isNull() | text.is_blank(c), F.lit("0")).otherwise(c))
    return df.withColumn(column, F.coalesce(c, F.lit(0).cast(field)))


def stamp_run_date(df: DataFrame, run_date: str | _dt.date | None = None) -> DataFrame:
    """Add year, month, day (zero-padded text) and fecha_ejecucion, all from one run date."""
    stamps = dates.run_date_columns(run_date)
    return df.withColumns(stamps).select(
        *[c for c in df.columns if c not in stamps], *STAMP_COLUMNS
    )


# ---------------------------------------------------------------------------------------
# The three curation transforms: raw export -> curated rows, without reading or writing.
# ---------------------------------------------------------------------------------------


def customer_text_fixes(df: DataFrame) -> DataFrame:
    """Accent stripping then title case for nombre and tipo_cliente (no row dropped)."""
    return df.withColumns(
        {c: text.title_case(text.strip_accents(F.col(c))) for c in ("nombre", "tipo_cliente")}
    )


def curate_customers_frame(raw: DataFrame, run_date: str | _dt.date | None = None) -> DataFrame:
    """Clean the raw customer export: fix names and types, drop rows with a null, a bad
    email or a bad phone, normalise the phone and stamp the run date."""
    df = customer_text_fixes(raw.select(*CUSTOMER_COLUMNS))
    df = drop_null_rows(df)
    df = filter_valid_emails(df)
    df = normalize_phones(df)
    return stamp_run_date(df, run_date)


def curate_suppliers_frame(raw: DataFrame, run_date: str | _dt.date | None = None) -> DataFrame:
    """Clean the raw supplier export: fix nombre and region, drop rows with a null and
    stamp the run date."""
    df = raw.select(*SUPPLIER_COLUMNS).withColumns(
        {c: text.title_case(text.strip_accents(F.col(c))) for c in ("nombre", "region")}
    )
    return stamp_run_date(drop_null_rows(df), run_date)


def parse_transactions(raw: DataFrame, dtype: str = "float", keep: Sequence[str] = ()) -> DataFrame:
    """The raw transaction export with amounts and consumption as numbers and fecha as a date,
    each null where the text gives none, and comentarios without accents. Columns named in
    ``keep`` follow unchanged."""
    c = F.col
    return raw.select(*TRANSACTION_COLUMNS, *keep).withColumns(
        {
            "valor": numbers.text_number(c("valor"), dtype),
            "consumo_kwh": numbers.text_number(c("consumo_kwh"), dtype),
            "comentarios": text.strip_accents(c("comentarios")),
            "fecha": dates.text_date(c("fecha")),
        }
    )


def complete_transactions(parsed: DataFrame, run_date: str | _dt.date | None = None) -> DataFrame:
    """Parsed transactions with 0 for missing amounts and consumption, and the run date."""
    return stamp_run_date(fill_zero(fill_zero(parsed, "valor"), "consumo_kwh"), run_date)


def curate_transactions_frame(
    raw: DataFrame, run_date: str | _dt.date | None = None, dtype: str = "float"
) -> DataFrame:
    """Parse amounts, consumption and dates of the raw transaction export; keep every row.

    valor and consumo_kwh become numbers (0 when unreadable, null or blank), comentarios
    loses its accents, fecha becomes a date (null when it gives none) and the run date is
    stamped."""
    return complete_transactions(parse_transactions(raw, dtype), run_date)
