"""The warehouse sink: appending curated rows to warehouse tables.

Two targets share one interface, a third commits whole days:

* ``JdbcWarehouse`` appends over JDBC to ``schema.table``. Spark writes from every
  executor task in batches and commits per task, so a failed load can leave part of a
  table loaded (the warehouse's own bulk copy would commit per table). ``batchsize``
  and ``num_partitions`` bound the load on the warehouse.
* ``CatalogWarehouse`` appends to tables of a Spark catalog database, for warehouses
  reached as catalog tables (and for runs without a reachable warehouse).

* ``DatedWarehouse`` keeps each load date of a table as a partition that appears in one
  step, so a failed load leaves nothing and a repeated one can tell what is there.

All match columns by name and return the rows appended, counted while writing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vatio.sources.catalog import ensure_database, ensure_table, quote_name
from vatio.sources.storage import file_system, unique_name

LOAD_DATE = "fecha_ejecucion"


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"warehouse_{uuid.uuid4().hex[:12]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


@dataclass
class JdbcWarehouse:
    """A warehouse reached over JDBC."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema: str = "public"
    batchsize: int = 10000
    num_partitions: int | None = None

    def append(self, df: DataFrame, table: str) -> int:
        observed, obs = _observed(df)
        writer = observed.write.mode("append").option("batchsize", str(self.batchsize))
        if self.num_partitions:
            writer = writer.option("numPartitions", str(self.num_partitions))
        writer.jdbc(self.url, f"{self.schema}.{table}", properties=self.properties)
        return obs.get["rows"]


@dataclass
class CatalogWarehouse:
    """A warehouse whose tables are Spark catalog tables of one database (the schema)."""

    schema: str = "public"
    file_format: str = "parquet"
    location: str | None = None

    def table_name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def append(self, df: DataFrame, table: str) -> int:
        spark = df.sparkSession
        name = self.table_name(table)
        observed, obs = _observed(df)
        ensure_database(spark, self.schema, f"{self.location.rstrip('/')}/_database" if self.location else None)
        root = self.location or spark.catalog.getDatabase(self.schema).locationUri
        # an entry over the table's folder first: rows stored there stay if the entry was lost
        ensure_table(spark, df, self.schema, table, f"{root.rstrip('/')}/{table}", self.file_format, partition_cols=())
        columns = spark.table(name).columns
        missing = [c for c in columns if c not in df.columns]
        extra = [c for c in df.columns if c not in columns]
        if missing or extra:
            raise ValueError(f"columns do not match warehouse table {name}: missing {missing}, extra {extra}")
        observed.select(*columns).write.insertInto(name)
        return obs.get["rows"]


@dataclass
class DatedWarehouse:
    """A warehouse of catalog tables partitioned by load date, committed a day at a time.

    A day's rows are written to a folder of their own. When all of them are there, the folder
    is moved into the table and entered in the catalog. Readers see the day whole or not at
    all, and a failed load removes what it wrote."""

    location: str
    schema: str = "public"

    def table_name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def _day_folder(self, table: str, run_date: _dt.date) -> str:
        return f"{self.location.rstrip('/')}/{table}/{LOAD_DATE}={run_date.isoformat()}"

    def _enter(self, spark: SparkSession, table: str, run_date: _dt.date) -> None:
        name = quote_name(self.table_name(table))
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({LOAD_DATE} = DATE'{run_date.isoformat()}')")
        spark.catalog.refreshTable(self.table_name(table))

    def holds(self, spark: SparkSession, table: str, run_date: _dt.date) -> bool:
        """Whether the table has the day's rows (a loaded day may be empty)."""
        files, folder = file_system(spark, self._day_folder(table, run_date))
        if not files.exists(folder) or not spark.catalog.tableExists(self.table_name(table)):
            return False
        self._enter(spark, table, run_date)  # in case a load stopped just before this
        return True

    def ensure(self, df: DataFrame, table: str) -> str:
        """Make the table for rows like those of ``df`` if it is missing; returns its name."""
        ensure_database(df.sparkSession, self.schema, f"{self.location.rstrip('/')}/_database")
        path = f"{self.location.rstrip('/')}/{table}"
        return ensure_table(df.sparkSession, df, self.schema, table, path, partition_cols=(LOAD_DATE,))

    def load_day(self, df: DataFrame, table: str, run_date: _dt.date) -> int:
        """Add the rows of one load date; raises if the table has that date already."""
        spark, name = df.sparkSession, self.ensure(df, table)
        columns = spark.table(name).columns
        if set(columns) != set(df.columns):
            raise ValueError(f"columns do not match warehouse table {name}: {df.columns}")
        if self.holds(spark, table, run_date):
            raise ValueError(f"{name} already holds {run_date}")
        observed, obs = _observed(df)
        written = f"{self.location.rstrip('/')}/_loads/{unique_name(table)}"
        files, source = file_system(spark, written)
        try:
            observed.select(*[c for c in columns if c != LOAD_DATE]).write.parquet(written)
            _, target = file_system(spark, self._day_folder(table, run_date))
            files.mkdirs(target.getParent())
            if not files.rename(source, target):
                raise OSError(f"could not move {written} into {name}")
        except BaseException:
            files.delete(source, True)  # written by this load alone
            raise
        self._enter(spark, table, run_date)
        return obs.get["rows"]
