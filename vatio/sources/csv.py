"""CSV exports: reading under a declared schema, exact round trips, inference and
quarantine of malformed records.

Dialect (the one the exports use and the result export writes): a header row, comma
separator, fields quoted when needed, quotes doubled inside a quoted field, null written
as an empty field and empty text written as two quotes.

* Null and empty text stay apart: an unquoted empty field reads as null and a quoted
  empty field (``""``) reads as empty text.
* Quoted fields may hold line breaks, so files are read in multi-line mode. Such a file
  cannot be split between tasks: large exports should arrive as many files, which Spark
  then reads in parallel. ``write_csv`` starts a new file after so many records.
* White space is never trimmed, on read or on write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark reads an empty unquoted field as the "null value" and an empty quoted field as
# the "empty value"; giving the null value a marker that never occurs in text keeps the
# two apart. A field holding exactly this marker would read as null.
_NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # a header whose names differ from the declared schema raises instead of swapping columns
    "enforceSchema": "false",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

RECORDS_PER_FILE = 500_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read CSV files with a header under a declared schema (no inference pass). Columns go
    by their header name, so their order in the files does not matter; all files of one
    read have the same order.

    With ``schema=None`` the types are inferred, which scans the data once more. A
    missing path raises. ``mode`` is Spark's parse mode; FAILFAST raises on a malformed
    record instead of guessing."""
    reader = spark.read.options(**{**CSV_READ_OPTIONS, "sep": sep, "mode": mode})
    if schema is None:
        return reader.option("inferSchema", "true").option("samplingRatio", "1.0").csv(path)
    declared = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    header = reader.csv(path).columns
    if sorted(header) != sorted(declared.names):
        return reader.schema(declared).csv(path)  # raises when read, or reads files without rows
    return reader.schema(T.StructType([declared[name] for name in header])).csv(path).select(*declared.names)


def write_csv(
    df: DataFrame, path: str, mode: str = "error", sep: str = ",", records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write a DataFrame as CSV with a header into its own folder, so that ``read_csv``
    with the same schema and separator gives back the same rows. No file holds more than
    ``records_per_file`` records, so a task that reads one stays small."""
    options = {**CSV_WRITE_OPTIONS, "sep": sep, "maxRecordsPerFile": records_per_file}
    df.write.mode(mode).options(**options).csv(path)


def infer_csv_types(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Infer each column's type from CSV files with a header, scanning every row.

    One row per column in file order: column_position (from 1), column_name,
    data_type (Spark's simple type name) and nullable."""
    schema = read_csv(spark, path, schema=None, sep=sep, mode="PERMISSIVE").schema
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "column_position int, column_name string, data_type string, nullable boolean"
    )


_CORRUPT = "_corrupt_record"


def _field_count(record):
    """Fields in one raw CSV record: separators are the commas outside quoted text."""
    unquoted = F.regexp_replace(record, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def split_csv_records(
    spark: SparkSession, path: str | list[str], schema: T.StructType, output: str
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files once and split well-formed records from malformed ones.

    A record is malformed when it has more or fewer fields than the schema (reason
    ``field_count``) or when a field cannot be read as its declared type, such as an id
    that is not a whole number in the 64-bit range (reason ``bad_id``); the field count
    is checked first. Empty fields are null and never malformed.

    Both kinds are written in one pass to ``output`` (a new folder), partitioned by
    status: ``status=clean`` holds the well-formed records typed by ``schema`` and
    ``status=quarantine`` holds file_name (base name of the file), record (the raw text
    without its final line break), reason, and file_position, which orders the records
    of one file as they appear in it. Returns ``(clean, quarantine)`` read back.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    raw = (
        spark.read.options(**{**CSV_READ_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})
        .schema(with_corrupt)
        .csv(path)
    )
    bad = F.col(_CORRUPT).isNotNull()
    record = F.regexp_replace(F.col(_CORRUPT), r"\r?\n$", "")
    tagged = raw.select(
        *[F.when(~bad, F.col(f.name)).alias(f.name) for f in schema.fields],
        F.when(bad, F.element_at(F.split(F.input_file_name(), "/"), -1)).alias("file_name"),
        record.alias("record"),
        F.when(bad & (_field_count(record) != len(schema.fields)), F.lit("field_count"))
        .when(bad, F.lit("bad_id"))
        .alias("reason"),
        F.when(bad, F.monotonically_increasing_id()).alias("file_position"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")).alias("status"),
    )
    tagged.write.partitionBy("status").parquet(output)
    stored = spark.read.schema(
        T.StructType(
            list(schema.fields)
            + [
                T.StructField("file_name", T.StringType()),
                T.StructField("record", T.StringType()),
                T.StructField("reason", T.StringType()),
                T.StructField("file_position", T.LongType()),
                T.StructField("status", T.StringType()),
            ]
        )
    ).parquet(output)
    clean = stored.where(F.col("status") == "clean").select(*[f.name for f in schema.fields])
    quarantine = stored.where(F.col("status") == "quarantine").select(
        "file_name", "record", "reason", "file_position"
    )
    return clean, quarantine
