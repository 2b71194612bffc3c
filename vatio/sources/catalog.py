"""Catalog tables partitioned by run date, and SQL against a catalog database.

A curated table is an external table: its files live in a folder the caller names and
the catalog entry points at it, partitioned by ``year``, ``month``, ``day`` (the run
date, as zero-padded text). Writes go through the catalog, so new partitions are
registered as they are written.

Safety rules the writers follow:

* The database and table are created before any write, over the existing folder, and
  existing partitions are recovered first. Appending through ``saveAsTable`` to a folder
  the catalog does not know would replace its files; this order keeps them.
* Replacing one run date uses a static partition spec, so only that partition is
  deleted and rewritten, whatever the session's partition-overwrite mode.
* A full refresh replaces every partition and drops them from the catalog.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions.dates import partition_spec
from vatio.sources.storage import unique_name

DEFAULT_DATABASE = "energy_data"
RUN_DATE_PARTITIONS = ("year", "month", "day")

WRITE_MODES = ("append", "replace_partition", "overwrite", "ignore", "error")


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_string(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session settings for the duration of a block and restore them after."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@contextlib.contextmanager
def current_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Make ``database`` current for a block and restore the previous one after."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{loc}")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def ensure_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    file_format: str = "parquet",
    partition_cols: Sequence[str] = RUN_DATE_PARTITIONS,
) -> str:
    """Create the database and an external table over ``path`` if missing, then recover
    the partitions already present in the folder. Returns the qualified name."""
    ensure_database(spark, database)
    name = f"{database}.{table}"
    if not spark.catalog.tableExists(name):
        data_cols = [f for f in df.schema.fields if f.name not in partition_cols]
        part_fields = [df.schema[c] for c in partition_cols]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_fields)
        parts = ", ".join(f"`{c}`" for c in partition_cols)
        spark.sql(
            f"CREATE TABLE {quote_name(name)} ({cols}) USING {file_format} "
            + (f"PARTITIONED BY ({parts}) " if partition_cols else "")
            + f"LOCATION {sql_string(path)}"
        )
        if partition_cols:
            recover_partitions(spark, name)
    return name


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register in the catalog the partitions present in the table's folder. A folder
    that does not exist yet holds no partitions."""
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as exc:
        if "FileNotFoundException" not in str(exc) and "does not exist" not in str(exc):
            raise


def save_table(
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    file_format: str = "parquet",
    mode: str = "append",
    partition_cols: Sequence[str] = RUN_DATE_PARTITIONS,
    partition_values: dict[str, str] | None = None,
) -> str:
    """Write a DataFrame into a partitioned catalog table stored at ``path``.

    Modes: ``append`` adds files; ``replace_partition`` replaces the partition named by
    ``partition_values`` (every partition column must be given) and nothing else;
    ``overwrite`` replaces every partition; ``ignore`` leaves an existing table alone;
    ``error`` raises if the table exists. Columns are matched by name.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    spark = df.sparkSession
    name = f"{database}.{table}"
    exists = spark.catalog.tableExists(name)
    if exists and mode == "ignore":
        return name
    if exists and mode == "error":
        raise ValueError(f"table {name} already exists")
    ensure_table(spark, df, database, table, path, file_format, partition_cols)
    columns = spark.table(name).columns
    missing = [c for c in columns if c not in df.columns]
    extra = [c for c in df.columns if c not in columns]
    if missing or extra:
        raise ValueError(f"columns do not match table {name}: missing {missing}, extra {extra}")

    if mode == "replace_partition":
        if not partition_values or set(partition_values) != set(partition_cols):
            raise ValueError("replace_partition needs a value for every partition column")
        data_cols = [c for c in columns if c not in partition_cols]
        view = unique_name("vatio_insert")
        df.select(*data_cols).createOrReplaceTempView(view)
        spec = ", ".join(f"`{c}` = {sql_string(partition_values[c])}" for c in partition_cols)
        try:
            spark.sql(
                f"INSERT OVERWRITE TABLE {quote_name(name)} PARTITION ({spec}) "
                f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM `{view}`"
            )
        finally:
            spark.catalog.dropTempView(view)
        return name

    ordered = df.select(*columns)
    if mode == "overwrite":
        with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
            ordered.write.insertInto(name, overwrite=True)
    else:
        ordered.write.insertInto(name, overwrite=False)
    return name


def append_once(
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    batch_folder: str,
    partition_cols: Sequence[str] = RUN_DATE_PARTITIONS,
) -> None:
    """Append a batch that may be delivered again after a stop, so that it lands once.

    ``batch_folder`` names the batch: it is the same for every delivery, belongs to this
    batch alone and lies on the table's file system. The rows are first written there
    whole, then their files are moved into the table's Parquet partitions. A repeated
    delivery writes nothing anew and moves only the files that are left, so other files of
    the partitions, from batch runs or other streams, are never touched."""
    spark = df.sparkSession
    name = ensure_table(spark, df, database, table, path, partition_cols=partition_cols)
    fs = spark._jvm.org.apache.hadoop.fs
    folder = fs.Path(batch_folder)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def complete() -> list[str]:
        tries = files.listStatus(folder) if files.exists(folder) else []
        return [t.getPath().toString() for t in tries if files.exists(fs.Path(t.getPath(), "_SUCCESS"))]

    if not complete():
        writer = df.select(*spark.table(name).columns).write.partitionBy(*partition_cols)
        marked = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        marked.parquet(f"{batch_folder}/{unique_name('try')}")
    (written,) = complete()

    moves, found = [], files.listFiles(fs.Path(written), True)
    while found.hasNext():
        source = found.next().getPath()
        if source.getName() != "_SUCCESS":
            moves.append((source, source.toString().removeprefix(f"{written}/")))
    for partition in sorted({target.rpartition("/")[0] for _, target in moves}):
        values = (unquote(part).split("=", 1) for part in partition.split("/"))
        spec = ", ".join(f"`{c}` = {sql_string(v)}" for c, v in values)
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD IF NOT EXISTS PARTITION ({spec})")
        files.mkdirs(fs.Path(f"{path}/{partition}"))
    for source, target in moves:
        if not files.rename(source, fs.Path(f"{path}/{target}")):
            raise OSError(f"could not move {source} into table {name}")
    spark.catalog.refreshTable(name)


def register_existing_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema_ddl: str,
    file_format: str = "parquet",
    partition_cols: Sequence[str] = RUN_DATE_PARTITIONS,
) -> str:
    """Re-create a catalog entry over a table folder whose entry was lost, and recover
    its partitions, keeping every file."""
    ensure_database(spark, database)
    name = f"{database}.{table}"
    if not spark.catalog.tableExists(name):
        parts = ", ".join(f"`{c}`" for c in partition_cols)
        spark.sql(
            f"CREATE TABLE {quote_name(name)} ({schema_ddl}) USING {file_format} "
            + (f"PARTITIONED BY ({parts}) " if partition_cols else "")
            + f"LOCATION {sql_string(path)}"
        )
    partitioned = any(c.isPartition for c in spark.catalog.listColumns(name))
    if partition_cols and partitioned:
        recover_partitions(spark, name)
    return name


def read_run_date_partition(
    spark: SparkSession, name: str, run_date: str | _dt.date | None
) -> DataFrame:
    """One run date's partition of a table; the filter reaches the scan as a partition
    filter, so other dates' files are never listed or read."""
    spec = partition_spec(run_date)
    cond = None
    for c in RUN_DATE_PARTITIONS:
        term = F.col(c) == F.lit(spec[c])
        cond = term if cond is None else cond & term
    return spark.table(name).where(cond)


def catalog_sql(spark: SparkSession, query: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run caller-supplied SQL with ``database`` as the current database.

    The statement is analysed while the database is current, so unqualified names bind
    to it; the session's previous current database is restored before returning."""
    with current_database(spark, database):
        return spark.sql(query)


def partition_rows(spark: SparkSession, database: str, tables: Sequence[str]) -> DataFrame:
    """Rows per run-date partition of each table: table_name, year, month, day,
    fecha_ejecucion, rows. Only the partition columns and fecha_ejecucion are read."""
    frames = []
    for t in tables:
        name = f"{database}.{t}"
        if not spark.catalog.tableExists(name):
            continue
        frames.append(
            spark.table(name)
            .groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(t).alias("table_name"),
                "year",
                "month",
                "day",
                F.concat_ws("-", "year", "month", "day").try_cast("date").alias("fecha_ejecucion"),
                "rows",
            )
        )
    if not frames:
        return spark.createDataFrame(
            [],
            "table_name string, year string, month string, day string, "
            "fecha_ejecucion date, rows bigint",
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
