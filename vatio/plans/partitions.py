"""Replacing the rows of a run-date partition in steps that readers never see halfway.

``replace_rows`` works on one partition of a curated table:

1. The new rows are written to a folder of their own.
2. The catalog entry of the partition is pointed at that folder. This is the moment at
   which readers change from the old rows to the new ones.
3. The partition's own folder is replaced by a copy of the new rows, and the entry is
   pointed back at it.

A stop before step 2 leaves the old rows, a stop after it the new ones; no row is lost or
doubled. After a stop in step 3 the partition stays readable from the other folder until
``finish_replacements`` completes it; every job that replaces rows calls that first. While a
partition is replaced, no other job may append to it, and a query that had already listed its
old files may have to be run again.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.plans.layout import TableLayout
from vatio.sources.catalog import quote_name, save_table, sql_string
from vatio.sources.storage import file_system, new_folder, unique_name

Spec = dict[str, str]


def list_partitions(spark: SparkSession, name: str) -> list[Spec]:
    """The partitions that the catalog knows of a table, each as column values."""
    rows = spark.sql(f"SHOW PARTITIONS {quote_name(name)}").collect()
    return [dict(unquote(part).split("=", 1) for part in row[0].split("/")) for row in rows]


def _clause(spec: Spec) -> str:
    return "PARTITION (" + ", ".join(f"`{c}` = {sql_string(v)}" for c, v in spec.items()) + ")"


def partition_rows_of(spark: SparkSession, name: str, spec: Spec) -> DataFrame:
    """The rows of one partition; other partitions are neither listed nor read."""
    rows = spark.table(name)
    for column, value in spec.items():
        rows = rows.where(F.col(column) == value)
    return rows


def partition_location(spark: SparkSession, name: str, spec: Spec) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)} {_clause(spec)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Sizes in bytes of the data files that lie directly in a folder."""
    files, path = file_system(spark, folder)
    if not files.exists(path):
        return []
    found = files.listStatus(path)
    return [f.getLen() for f in found if f.isFile() and not f.getPath().getName().startswith(("_", "."))]


def _own_folder(layout: TableLayout, table: str, spec: Spec) -> str:
    return "/".join([layout.path(table), *(f"{c}={v}" for c, v in spec.items())])


def _same_folder(spark: SparkSession, one: str, other: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(one).toUri().getPath() == path(other).toUri().getPath()


def _point_at(spark: SparkSession, name: str, spec: Spec, folder: str) -> None:
    place = f"LOCATION {sql_string(folder)}"
    spark.sql(f"ALTER TABLE {quote_name(name)} ADD IF NOT EXISTS {_clause(spec)} {place}")
    spark.sql(f"ALTER TABLE {quote_name(name)} {_clause(spec)} SET {place}")
    spark.catalog.refreshTable(name)


def _bring_home(spark: SparkSession, layout: TableLayout, table: str, spec: Spec, target_bytes: int | None) -> None:
    """Step 3: copy what the partition holds into its own folder and point it there."""
    name = layout.name(table)
    aside = partition_location(spark, name, spec)
    stored = spark.read.schema(spark.table(name).drop(*spec).schema).parquet(aside)
    if target_bytes:
        stored = stored.coalesce(max(1, -(-sum(file_sizes(spark, aside)) // target_bytes)))
    # a second entry over the table's folder: its partition is replaced while readers use the first
    twin = unique_name(table)
    try:
        whole = stored.withColumns({c: F.lit(v) for c, v in spec.items()})
        save_table(whole, layout.database, twin, layout.path(table), mode="replace_partition", partition_cols=list(spec), partition_values=spec)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(layout.name(twin))}")
    _point_at(spark, name, spec, _own_folder(layout, table, spec))


def replace_rows(rows: DataFrame, layout: TableLayout, table: str, spec: Spec, target_bytes: int | None = None) -> None:
    """Let ``rows`` take the place of everything the partition ``spec`` of a Parquet table
    holds; the partition may be new. ``rows`` may be read from it. With ``target_bytes`` the
    rows end up in files of about that size, otherwise in as many as their tasks write."""
    replace_together({table: rows}, layout, spec, target_bytes)


def replace_together(rows: dict[str, DataFrame], layout: TableLayout, spec: Spec, target_bytes: int | None = None) -> None:
    """``replace_rows`` for the same partition of several tables. Nothing changes for readers
    before all rows are written; then the tables change one right after the other."""
    written = {}
    for table, frame in rows.items():
        written[table] = new_folder(frame.sparkSession, f"{table}-replacement")
        columns = [c for c in frame.sparkSession.table(layout.name(table)).columns if c not in spec]
        frame.select(*columns).write.parquet(written[table])
    for table, frame in rows.items():
        _point_at(frame.sparkSession, layout.name(table), spec, written[table])
    for table, frame in rows.items():
        _bring_home(frame.sparkSession, layout, table, spec, target_bytes)
        files, path = file_system(frame.sparkSession, written[table])
        files.delete(path, True)  # made above


def finish_replacements(spark: SparkSession, layout: TableLayout, table: str) -> list[Spec]:
    """Complete the replacements of a table that a stop left in step 3. Returns their
    partitions."""
    name, unfinished = layout.name(table), []
    for spec in list_partitions(spark, name):
        if not _same_folder(spark, partition_location(spark, name, spec), _own_folder(layout, table, spec)):
            _bring_home(spark, layout, table, spec, None)
            unfinished.append(spec)
    return unfinished
