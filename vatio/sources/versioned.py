"""Tables replaced whole by new versions, readable throughout.

A job that recomputes a table writes the new contents into a new, uniquely named version
folder and then points the catalog entry at it. Readers that already planned against
the old version keep reading its files; new readers see the new version; nobody sees a
half-written table. No folder is ever overwritten or removed: old versions are kept for
a retention policy outside the job to clean.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vatio.sources.catalog import ensure_database, quote_name, sql_string


def version_path(table_root: str, version: str) -> str:
    return f"{table_root.rstrip('/')}/v={version}-{uuid.uuid4().hex[:12]}"


def publish_version(
    df: DataFrame,
    database: str,
    table: str,
    table_root: str,
    version: str,
    file_format: str = "parquet",
) -> str:
    """Write ``df`` as a new version of the table (its folder named after ``version``
    plus a unique suffix) and point the table at it."""
    spark = df.sparkSession
    path = version_path(table_root, version)
    df.write.mode("error").format(file_format).save(path)
    ensure_database(spark, database)
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION {sql_string(path)}")
        spark.catalog.refreshTable(name)
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {quote_name(name)} ({cols}) USING {file_format} LOCATION {sql_string(path)}")
    return name
