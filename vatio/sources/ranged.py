"""Tables with one current row per id, of which a merge rewrites only what a load touches.

The rows lie in parts, each holding a range of ids (all ids that agree but for their last
``range_bits`` bits). A merge writes new parts for the ranges that the load's ids fall into
and leaves all others as they are. The table's catalog entry is a view that names the parts
in use, so readers change from one state of the whole table to the next in one step.

``<root>/versions`` lists the parts of every published state. It tells the newest one where
the catalog entry was lost, and ``unused_parts`` finds in it what may be removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.sources.catalog import ensure_table, quote_name, sql_string
from vatio.sources.storage import file_system, unique_name

PART = "parte"
RANGE_BITS = 20  # about a million ids a part

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def _range_of(key: str, range_bits: int) -> Column:
    return F.coalesce(F.shiftright(F.col(key).cast("bigint"), range_bits).cast("string"), F.lit("none"))


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the states that were written to the end, oldest first."""
    files, folder = file_system(spark, f"{root}/versions")
    found = [f.getPath() for f in files.listStatus(folder)] if files.exists(folder) else []
    path = spark._jvm.org.apache.hadoop.fs.Path
    return sorted(f.toString() for f in found if files.exists(path(f, "_SUCCESS")))


def _parts_of(spark: SparkSession, version: str) -> list[str]:
    return [row[0] for row in spark.read.schema(f"{PART} string").parquet(version).collect()]


def _publish(spark: SparkSession, store: str, name: str, root: str, parts: list[str], columns: list[str]) -> None:
    versions = _versions(spark, root)
    number = int(versions[-1].rpartition("/")[2].partition("_")[0]) + 1 if versions else 1
    listed = spark.createDataFrame([(part,) for part in parts], f"{PART} string").coalesce(1)
    marked = listed.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    marked.parquet(f"{root}/versions/{unique_name(f'{number:09d}')}")
    chosen = f"`{PART}` IN ({', '.join(map(sql_string, parts))})" if parts else "false"
    selected = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS SELECT {selected} FROM {quote_name(store)} WHERE {chosen}")


def merge_by_range(
    load: DataFrame, database: str, table: str, root: str, key: str, merge: Merge, range_bits: int = RANGE_BITS
) -> list[str]:
    """Merge a load into a table stored under ``root``. ``merge`` takes the current rows of
    the load's id ranges (None if there are none) and the load, and returns their new rows.
    Null ids form a range of their own. Returns the parts written.

    A merge that stops before its end leaves the table as it was. Merges of one table must
    follow one another."""
    spark, root = load.sparkSession, root.rstrip("/")
    name, store = f"{database}.{table}", f"{database}.{table}_partes"
    versions = _versions(spark, root)
    parts = {part.rpartition("-")[0]: part for part in (_parts_of(spark, versions[-1]) if versions else [])}
    touched = [row[0] for row in load.select(_range_of(key, range_bits)).distinct().collect()]

    before = [parts[ids] for ids in touched if ids in parts]
    current = None
    if before:
        schema = merge(None, load).schema
        current = spark.read.schema(schema).parquet(*[f"{root}/parts/{PART}={part}" for part in before])
    merged = merge(current, load)
    version = unique_name("v")
    placed = merged.withColumn(PART, F.concat(_range_of(key, range_bits), F.lit(f"-{version}")))
    placed.repartition(PART).write.mode("append").partitionBy(PART).parquet(f"{root}/parts")

    written = [f"{ids}-{version}" for ids in touched]
    ensure_table(spark, placed, database, f"{table}_partes", f"{root}/parts", partition_cols=(PART,))
    if written:
        added = " ".join(f"PARTITION (`{PART}` = {sql_string(part)})" for part in written)
        spark.sql(f"ALTER TABLE {quote_name(store)} ADD IF NOT EXISTS {added}")
    parts.update(zip(touched, written))
    _publish(spark, store, name, root, sorted(parts.values()), merged.columns)
    spark.catalog.refreshTable(store)
    return written


def unused_parts(spark: SparkSession, root: str, keep_versions: int = 1) -> list[str]:
    """The folders of parts that none of the newest ``keep_versions`` states of a table
    uses, for a retention job to remove. They include what stopped merges left."""
    root = root.rstrip("/")
    used = {part for version in _versions(spark, root)[-keep_versions:] for part in _parts_of(spark, version)}
    files, folder = file_system(spark, f"{root}/parts")
    stored = [f.getPath() for f in files.listStatus(folder) if f.isDirectory()] if files.exists(folder) else []
    return sorted(f.toString() for f in stored if f.getName().removeprefix(f"{PART}=") not in used)
