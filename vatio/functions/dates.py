"""The transaction date rule and the run-date stamp, as Column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date yyyy-m-d (month and day of one or two digits) at the start of the text, alone
# or followed by a space or a "T" and anything; white space around it is ignored.
DATE_PATTERN = r"(?s)^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?\s*$"
# The same rule capturing the whole date, so one regex evaluation reads it.
_DATE_PART = r"(?s)^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_date(c: str | Column) -> Column:
    """The date written at the start of the text, or null.

    Impossible dates ("2024-02-30"), other layouts ("07/05/2024") and other text give
    null. Date and timestamp columns are truncated to their date directly."""
    s = _col(c).cast("string")
    parts = F.split(F.regexp_extract(s, _DATE_PART, 1), "-")
    padded = F.concat_ws(
        "-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0")
    )
    # no match extracts "" and gives null; impossible dates fail the cast and give null
    return F.when(F.size(parts) == 3, padded.try_cast("date"))


def as_date(c: str | Column, data_type: str = "string") -> Column:
    """Truncate a timestamp or date to its date, or read a text date by the date rule."""
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return _col(c).cast("date")
    return text_date(c)


def resolve_run_date(run_date: str | _dt.date | None) -> _dt.date:
    """The run date as a date; None means today on the machine running Spark's driver."""
    if run_date is None:
        return _dt.date.today()
    if isinstance(run_date, _dt.datetime):
        return run_date.date()
    if isinstance(run_date, _dt.date):
        return run_date
    return _dt.date.fromisoformat(str(run_date))


def run_date_columns(run_date: str | _dt.date | None) -> dict[str, Column]:
    """year (yyyy), month (MM), day (dd) as text and fecha_ejecucion, all one date."""
    d = resolve_run_date(run_date)
    return {
        "year": F.lit(f"{d.year:04d}"),
        "month": F.lit(f"{d.month:02d}"),
        "day": F.lit(f"{d.day:02d}"),
        "fecha_ejecucion": F.lit(d),
    }


def partition_spec(run_date: str | _dt.date | None) -> dict[str, str]:
    """The year/month/day partition values of a run date, zero-padded."""
    d = resolve_run_date(run_date)
    return {"year": f"{d.year:04d}", "month": f"{d.month:02d}", "day": f"{d.day:02d}"}


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")
