"""The raw exports: declared schemas and readers.

An export folder holds one dataset per table, named after the table
(``clientes_ext``, ``proveedores_ext``, ``transacciones_ext``), as Parquet
(``<name>.parquet``) or as CSV files with a header (``<name>.csv``). Both are read with
the declared schema below, so no inference pass scans the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vatio.sources.storage import file_system

CUSTOMERS = "clientes_ext"
SUPPLIERS = "proveedores_ext"
TRANSACTIONS = "transacciones_ext"

RAW_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: T.StructType(
        [
            T.StructField("cliente_id", T.LongType()),
            T.StructField("nombre", T.StringType()),
            T.StructField("tipo_cliente", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("telefono", T.StringType()),
        ]
    ),
    SUPPLIERS: T.StructType(
        [
            T.StructField("proveedor_id", T.LongType()),
            T.StructField("nombre", T.StringType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    TRANSACTIONS: T.StructType(
        [
            T.StructField("transaccion_id", T.LongType()),
            T.StructField("cliente_id", T.LongType()),
            T.StructField("proveedor_id", T.LongType()),
            T.StructField("fecha", T.StringType()),
            T.StructField("valor", T.StringType()),
            T.StructField("consumo_kwh", T.StringType()),
            T.StructField("comentarios", T.StringType()),
        ]
    ),
}


#: Exports of more bytes are left in the splits that Spark reads them in.
DEALT_BYTES = 64 << 20


def export_path(export_dir: str, table: str, fmt: str = "parquet") -> str:
    """Where a raw table lies inside an export folder."""
    return f"{export_dir.rstrip('/')}/{table}.{fmt}"


def _stored_bytes(spark: SparkSession, path: str) -> int:
    files, folder = file_system(spark, path)
    return files.getContentSummary(folder).getLength()


def read_export(
    spark: SparkSession, export_dir: str, table: str, fmt: str = "parquet", separator: str = ",", partitions: int | None = None
) -> DataFrame:
    """Read one raw table of an export folder under its declared schema; ``separator`` is
    that of CSV files. ``partitions`` deals the rows of a small export, which one task would
    read, out to so many tasks. Those of a large one stay in the splits that they are read in,
    so that tasks do not grow with the export and its rows are not shuffled."""
    schema = RAW_SCHEMAS[table]
    path = export_path(export_dir, table, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        from vatio.sources.csv import read_csv

        df = read_csv(spark, path, schema=schema, sep=separator)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    return df.repartition(partitions) if partitions and _stored_bytes(spark, path) <= DEALT_BYTES else df
