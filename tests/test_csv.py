"""CSV exports: exact round trips, inference and quarantine."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from vatio.operators.report import REPORT_SCHEMA
from vatio.sources.csv import infer_csv_types, read_csv, split_csv_records, write_csv
from vatio.sources.storage import new_folder

TEXTS = [
    None, "", " ", "  lead", "trail  ", "tab\tinside", "final tab\t", 'quote "x"', "a,b",
    "line\nbreak", "cr\r\nlf", "ñandú", "ñ", "\"", ",", "ends with comma,",
]


def test_exact_round_trip_of_text(spark):
    rows = [(i, t, float(i) / 3, dt.date(2024, 1, 1 + i % 28)) for i, t in enumerate(TEXTS)]
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
        T.StructField("f", T.FloatType()), T.StructField("d", T.DateType()),
    ])
    df = spark.createDataFrame(rows, schema)
    folder = new_folder(spark, "csv")
    write_csv(df, folder)
    back = read_csv(spark, folder, schema=schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_report_schema_round_trip(spark):
    rows = [(1, " Ana ", None, None, 1234567.875, 0.0), (2, "", "a,\"b\"\n", dt.date(2025, 1, 1), -3.5, 22.0)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    folder = new_folder(spark, "report")
    write_csv(df, folder)
    assert sorted(read_csv(spark, folder, schema=REPORT_SCHEMA).collect()) == sorted(df.collect())


def test_missing_path_raises(spark):
    with pytest.raises(AnalysisException):
        read_csv(spark, new_folder(spark, "missing"), schema="a string").collect()


def test_inference_reads_header_names(spark):
    folder = new_folder(spark, "infer")
    spark.createDataFrame([(1, "Ana"), (2, "Juan")], "id bigint, nombre string").coalesce(1).write.option(
        "header", True
    ).csv(folder)
    types = {r.column_name: r.data_type for r in infer_csv_types(spark, folder).collect()}
    assert types == {"id": "int", "nombre": "string"}
    assert read_csv(spark, folder).count() == 2


def test_quarantine_reasons_and_clean_rows(spark):
    # made-up export lines for the test
    lines = [
        "a,b,c",
        "1,x,y",
        "2,x",
        "3,x,y,z",
        "abc,x,y",
        '4,"multi\nline",y',
        "99999999999999999999,x,y",
        ",x,y",
    ]
    src = new_folder(spark, "bad_csv")
    spark.createDataFrame([("\n".join(lines) + "\n",)], "value string").coalesce(1).write.text(src)
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.StringType())])
    clean, quarantine = split_csv_records(spark, src, schema, new_folder(spark, "split"))
    assert sorted(clean.collect(), key=lambda r: (r.a is None, r.a)) == [
        (1, "x", "y"), (4, "multi\nline", "y"), (None, "x", "y")
    ]
    bad = [(r.record, r.reason) for r in quarantine.orderBy("file_position").collect()]
    assert bad == [("2,x", "field_count"), ("3,x,y,z", "field_count"), ("abc,x,y", "bad_id"),
                   ("99999999999999999999,x,y", "bad_id")]


def test_columns_go_by_their_header_name(spark):
    folder = new_folder(spark, "csv")
    write_csv(spark.createDataFrame([("x@mail.co", "12,5")], "email string, nombre string"), folder, sep=";")
    got = read_csv(spark, folder, "nombre string, email string", sep=";")
    assert [r.asDict() for r in got.collect()] == [{"nombre": "12,5", "email": "x@mail.co"}]
    with pytest.raises(Exception):
        read_csv(spark, folder, "nombre string, correo string", sep=";").collect()


def test_long_quoted_text_in_a_malformed_record_is_quarantined(spark):
    folder = new_folder(spark, "csv")
    text = "id,note\n1,ok\nbad,\"" + "x, " * 20_000 + "\"\n"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    clean, quarantine = split_csv_records(spark, folder, schema, new_folder(spark, "split"))
    assert clean.count() == 1 and [r.reason for r in quarantine.collect()] == ["bad_id"]


def test_exports_are_cut_into_files_that_tasks_share(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("nota", T.StringType())])
    rows = [(k, f"línea {k}\notra") for k in range(10)]
    folder = new_folder(spark, "cut")
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), folder, records_per_file=3)
    back = read_csv(spark, folder, schema)
    assert len(back.inputFiles()) == 4 and sorted(map(tuple, back.collect())) == rows
