"""DataFrame cleaning steps, each at the boundaries of its rule."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from vatio.operators import cleaning


def one_column(spark, name, items, kind="string"):
    return spark.createDataFrame([(item,) for item in items], f"{name} {kind}")


def test_dates_replace_their_column_or_fill_another(spark, ansi):
    readings = one_column(spark, "leido", ["2023-12-31 23:59:59", "2024-2-29", "2023-2-29"])
    expected = [dt.date(2023, 12, 31), dt.date(2024, 2, 29), None]
    replaced = cleaning.truncate_to_date(readings, "leido")
    assert replaced.schema["leido"].dataType == T.DateType()
    assert [r.leido for r in replaced.collect()] == expected
    beside = cleaning.truncate_to_date(readings, "leido", "dia").collect()
    assert [r.dia for r in beside] == expected and beside[0].leido == "2023-12-31 23:59:59"


def test_timestamps_keep_the_day_up_to_midnight(spark):
    nights = one_column(spark, "t", [dt.datetime(2023, 3, 1), dt.datetime(2023, 2, 28, 23, 59, 59, 999999)], "timestamp")
    assert [r.t for r in cleaning.truncate_to_date(nights, "t").collect()] == [dt.date(2023, 3, 1), dt.date(2023, 2, 28)]


@pytest.mark.parametrize("step", [cleaning.truncate_to_date, cleaning.filter_valid_emails])
def test_unknown_columns_raise(spark, step):
    with pytest.raises(AnalysisException):
        step(one_column(spark, "a", ["x"]), "b").collect()


def test_accents_go_into_a_second_column(spark):
    row = cleaning.strip_accents_column(one_column(spark, "zona", ["Chocó ÑU"]), "zona", "plana").first()
    assert row.asDict() == {"zona": "Chocó ÑU", "plana": "Choco NU"}


def test_email_filter_keeps_rows_in_which_every_part_is_present(spark):
    kept = ["f_%+-.9@a-1.b.es", "z@z.zz"]
    dropped = ["z@z.z", "z@.zz1", "@z.zz", "z@zz", "z.z.zz", "z@@z.zz", "", None]
    rows = cleaning.filter_valid_emails(one_column(spark, "email", [*dropped, *kept]))
    assert [r.email for r in rows.collect()] == kept


def test_drop_null_rows_nan_is_null_empty_is_not(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, 1.0), (3, "b", float("nan")), (4, "", 2.0)],
                               "id int, s string, x double")
    assert sorted(r.id for r in cleaning.drop_null_rows(df).collect()) == [1, 4]


def test_fill_zero_text_and_numbers(spark, ansi):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("\t",), ("1.5",)], "s string")
    assert [r[0] for r in cleaning.fill_zero(df, "s").collect()] == ["0", "0", "0", "\t", "1.5"]
    f = spark.createDataFrame([(None,), (2.5,), (float("nan"),)], "x float")
    got = [r[0] for r in cleaning.fill_zero(f, "x").collect()]
    assert got[:2] == [0.0, 2.5] and got[2] != got[2]
    assert isinstance(cleaning.fill_zero(f, "x").schema["x"].dataType, T.FloatType)


def test_fill_zero_unknown_column_raises(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        cleaning.fill_zero(df, "X")


def test_stamp_run_date_pads(spark):
    df = spark.createDataFrame([(1,)], "x int")
    r = cleaning.stamp_run_date(df, "2025-05-09").first()
    assert (r.year, r.month, r.day, r.fecha_ejecucion) == ("2025", "05", "09", dt.date(2025, 5, 9))
    assert cleaning.stamp_run_date(df, "2025-05-09").columns == ["x", "fecha_ejecucion", "year", "month", "day"]


def test_normalize_phones(spark):
    df = spark.createDataFrame([("573001234567",), ("+573001234567",), ("1234567",), (None,)], "telefono string")
    # "+573001234567" has 13 characters: it keeps them and is dropped
    assert [r[0] for r in cleaning.normalize_phones(df).collect()] == ["3001234567"]


def test_curate_transactions_keeps_every_row(spark, ansi):
    # made-up transaction rows for the test
    rows = [
        (1, 10, 100, "2024-05-07 10:00:00", "mil", "VEINTIDÓS", "Facturación"),
        (1, 10, 100, "2024-05-07 10:00:00", "mil", "VEINTIDÓS", "Facturación"),
        (2, None, None, None, None, " ", None),
        (3, -1, 5, "2024-02-30", "1.234,56", "12f", "año"),
    ]
    raw = spark.createDataFrame(rows, "transaccion_id bigint, cliente_id bigint, proveedor_id bigint, "
                                      "fecha string, valor string, consumo_kwh string, comentarios string")
    out = cleaning.curate_transactions_frame(raw, "2025-05-09").orderBy("transaccion_id").collect()
    assert len(out) == 4
    assert (out[0].valor, out[0].consumo_kwh, out[0].comentarios) == (1000.0, 22.0, "Facturacion")
    assert (out[2].valor, out[2].consumo_kwh, out[2].fecha) == (0.0, 0.0, None)
    assert (out[3].valor, out[3].consumo_kwh, out[3].fecha) == (0.0, 0.0, None)


def test_curate_customers_rules(spark):
    # made-up customer rows for the test
    rows = [
        (1, "josé PÉREZ", "PEQUEÑA industria", "jose@mail.co", "573001234567"),
        (2, None, "residencial", "a@mail.co", "3001234567"),
        (3, "ana", "residencial", "bad@", "3001234567"),
        (4, "ana", "residencial", "a@mail.co", "12345"),
        (5, "", "residencial", "a@mail.co\n", "3001234567"),
    ]
    raw = spark.createDataFrame(rows, "cliente_id bigint, nombre string, tipo_cliente string, "
                                      "email string, telefono string")
    out = cleaning.curate_customers_frame(raw, "2025-05-09").orderBy("cliente_id").collect()
    assert [r.cliente_id for r in out] == [1, 5]
    assert (out[0].nombre, out[0].tipo_cliente, out[0].telefono) == ("Jose Perez", "Pequena Industria", "3001234567")
    assert out[1].email == "a@mail.co\n"
