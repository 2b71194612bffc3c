"""Upkeep of the curated tables: erasing customers and merging small files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vatio.plans.layout import CUSTOMER_REJECTS_TABLE, CUSTOMERS_TABLE, TableLayout
from vatio.sources.catalog import RUN_DATE_PARTITIONS
from vatio.plans.partitions import (
    Spec,
    file_sizes,
    finish_replacements,
    list_partitions,
    partition_location,
    partition_rows_of,
    replace_rows,
)

TARGET_BYTES = 128 * 1024 * 1024


def erase_customers(
    spark: SparkSession,
    layout: TableLayout,
    ids: DataFrame,
    tables: Sequence[str] = (CUSTOMERS_TABLE, CUSTOMER_REJECTS_TABLE),
) -> dict[str, list[Spec]]:
    """Remove every stored row of the customers in ``ids`` (cliente_id), whatever its load.

    Only partitions that hold such a row are written anew; their other rows stay as they are,
    repeated ones too. Ids that are null, listed twice or held by no row make no difference.
    A stop loses no other row, and running the job again completes it. Returns the partitions
    written anew, by table."""
    listed = ids.select("cliente_id").where("cliente_id IS NOT NULL").distinct()
    changed = {}
    for table in tables:
        name = layout.name(table)
        if not spark.catalog.tableExists(name):
            continue
        finish_replacements(spark, layout, table)
        holders = spark.table(name).join(listed, "cliente_id", "left_semi").select(*RUN_DATE_PARTITIONS).distinct()
        changed[table] = [row.asDict() for row in holders.collect()]
        for spec in changed[table]:
            kept = partition_rows_of(spark, name, spec).join(listed, "cliente_id", "left_anti")
            replace_rows(kept, layout, table, spec)
    return changed


def compact_table(spark: SparkSession, layout: TableLayout, table: str, target_bytes: int = TARGET_BYTES) -> list[Spec]:
    """Merge the small files of each partition into files of about ``target_bytes``.

    A partition is left alone if it has a single file, or if its files are on average at
    least half the target. One that is smaller than the target ends up as one file. Rows and
    their partitions stay the same. Returns the partitions written anew."""
    finish_replacements(spark, layout, table)
    name, merged = layout.name(table), []
    for spec in list_partitions(spark, name):
        sizes = file_sizes(spark, partition_location(spark, name, spec))
        if len(sizes) > 1 and sum(sizes) < len(sizes) * target_bytes / 2:
            replace_rows(partition_rows_of(spark, name, spec), layout, table, spec, target_bytes)
            merged.append(spec)
    return merged
