"""Segments and forecast: exact answers on series and groups built here."""

import datetime as dt

import pytest

from vatio.operators import models

TX_DDL = ("transaccion_id bigint, cliente_id bigint, proveedor_id bigint, fecha date, "
          "valor float, consumo_kwh float")


def test_forecast_extends_a_linear_series(spark):
    rows = []
    for m in range(1, 6):  # Jan..May 2025: 100, 110, ..., 140
        rows.append((m, 1, 1, dt.date(2025, m, 3), 1.0, float(90 + 10 * m)))
    rows += [(10, 2, 1, dt.date(2025, 5, 3), 1.0, 50.0), (11, 2, 1, dt.date(2025, 5, 4), 1.0, 20.0)]
    got = {r.cliente_id: r for r in models.consumption_forecast(spark.createDataFrame(rows, TX_DDL),
                                                                 "2025-05-09").collect()}
    assert got[1].forecast_month == dt.date(2025, 6, 1)
    assert got[1].forecast_kwh == pytest.approx(150.0) and got[1].method == "trend"
    assert got[2].forecast_kwh == pytest.approx(70.0) and got[2].method == "mean"


def test_forecast_counts_months_without_rows_as_zero(spark):
    rows = [(1, 1, 1, dt.date(2025, 1, 3), 1.0, 30.0), (2, 1, 1, dt.date(2025, 3, 3), 1.0, 30.0)]
    r = models.consumption_forecast(spark.createDataFrame(rows, TX_DDL), "2025-03-15").first()
    # the series is 30, 0, 30: its least-squares line is flat at the mean
    assert r.history_months == 3
    assert r.forecast_kwh == pytest.approx(20.0)


def test_segments_separate_clear_groups(spark):
    rows, custs = [], []
    i = 0
    for c in range(60):
        kwh = 10.0 if c < 30 else 10000.0
        custs.append((c, "t"))
        for m in range(1, 4):
            rows.append((i, c, 1, dt.date(2025, m, 1), kwh * 3, kwh))
            i += 1
    seg = models.customer_consumption_segments(
        spark.createDataFrame(rows, TX_DDL), spark.createDataFrame(custs, "cliente_id bigint, tipo_cliente string"), k=2
    ).collect()
    by = {r.cliente_id: r.segment for r in seg}
    assert len(by) == 60
    assert {by[c] for c in range(30)} == {0} and {by[c] for c in range(30, 60)} == {1}
