"""Putting right stored amounts that the curation could not read."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.functions import dates, numbers
from vatio.functions.dates import month_start
from vatio.operators import cleaning
from vatio.plans.layout import TRANSACTIONS_TABLE, TableLayout
from vatio.plans.partitions import finish_replacements, partition_rows_of, replace_rows
from vatio.sources.storage import cut_lineage

#: an amount with dots as thousands marks, a comma as decimal mark and perhaps a peso sign
MARKED_AMOUNT = r"^\s*([$]\s*)?-?[0-9]{1,3}([.][0-9]{3})*(,[0-9]+)?\s*$"


def marked_amount(text: Column) -> Column:
    """The value of an amount written with thousands marks or a peso sign, else null."""
    plain = F.translate(F.regexp_replace(text, r"[$.\s]", ""), ",", ".")
    return F.when(text.rlike(MARKED_AMOUNT), plain.try_cast("double").cast("float"))


def _told_apart(rows: DataFrame) -> DataFrame:
    """Rows with a digest (row) of everything but valor."""
    others = [c for c in (*cleaning.TRANSACTION_COLUMNS, "fecha_ejecucion") if c != "valor"]
    return rows.withColumn("row", F.sha2(F.to_json(F.struct(*others), {"ignoreNullFields": "false"}), 256))


def _numbered(rows: DataFrame, *same: str) -> DataFrame:
    """Rows with their number (copy) among those that agree in the columns ``same``."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*same).orderBy("valor")))


def _missing_amounts(raw: DataFrame, stored: DataFrame, run_date: _dt.date) -> DataFrame:
    """(row, copy, amount): amounts that the export holds and the stored rows lack, for rows
    that share everything else with one whose amount was not read."""
    read, marked = numbers.text_number(F.col("valor")), marked_amount(F.col("valor"))
    amounts = raw.withColumns({"amount": F.coalesce(read, marked), "recovered": read.isNull() & (marked != 0)})
    parsed = cleaning.complete_transactions(cleaning.parse_transactions(amounts, keep=["amount", "recovered"]), run_date)
    exported = _told_apart(parsed.withColumn("valor", F.col("amount")))
    affected = exported.where("recovered").select("row").distinct()
    present, expected = (
        _numbered(rows.where("valor <> 0").join(affected, "row", "left_semi").select("row", "valor"), "row", "valor")
        for rows in (stored, exported)
    )
    missing = expected.join(present, ["row", "valor", "copy"], "left_anti").drop("copy")
    return _numbered(missing, "row").withColumnRenamed("valor", "amount")


def reread_stored_amounts(
    spark: SparkSession, layout: TableLayout, exports: Mapping[_dt.date, DataFrame], table: str = TRANSACTIONS_TABLE
) -> DataFrame:
    """Recover amounts stored as zero because of thousands marks or a peso sign.

    ``exports`` holds the raw transaction export of each run date. Its rows with such an
    amount are found again among the stored ones by all their other values, and those get the
    amount; everything else stays as it is. Run dates without such rows are not written. Each
    changes in one step for readers, and a second run changes nothing. Returns, per run_date
    and month, rows_changed and the sums valor_before and valor_after."""
    finish_replacements(spark, layout, table)
    reports = []
    for run_date, raw in exports.items():
        spec = dates.partition_spec(run_date)
        stored = _told_apart(partition_rows_of(spark, layout.name(table), spec))
        amounts = _missing_amounts(raw, stored, run_date)
        zeros = _numbered(stored.where("valor = 0"), "row").join(amounts, ["row", "copy"], "left").drop("copy")
        others = stored.where("valor <> 0 OR valor IS NULL")
        corrected = cut_lineage(others.unionByName(zeros, allowMissingColumns=True).drop("row"))
        value = F.coalesce("amount", "valor")
        reports.append(
            corrected.groupBy(F.lit(run_date).alias("run_date"), month_start("fecha").alias("month")).agg(
                F.count("amount").alias("rows_changed"),
                F.sum(F.col("valor").cast("double")).alias("valor_before"), F.sum(value.cast("double")).alias("valor_after"),
            )
        )
        if corrected.where("amount IS NOT NULL").take(1):
            replace_rows(corrected.withColumn("valor", value), layout, table, spec)
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
