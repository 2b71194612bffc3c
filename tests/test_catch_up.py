"""Days that stopped halfway, in the warehouse and from export to report."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import layout, raw_frames
from vatio.plans import catch_up as runs
from vatio.plans import curation
from vatio.plans.warehouse import load_missing
from vatio.sources import exports
from vatio.sources.storage import new_folder, unique_name
from vatio.sources.warehouse import DatedWarehouse

FIRST, LAST = dt.date(2025, 5, 8), dt.date(2025, 5, 10)


@pytest.fixture
def warehouse(spark):
    return DatedWarehouse(location=new_folder(spark, "warehouse"), schema=unique_name("public"))


def frame(spark, table):
    return dict(zip((exports.CUSTOMERS, exports.SUPPLIERS, exports.TRANSACTIONS), raw_frames(spark)))[table]


def by_day(spark, name):
    return {r.fecha_ejecucion.day: r["count"] for r in spark.table(name).groupBy("fecha_ejecucion").count().collect()}


def test_a_failed_table_keeps_no_row_and_is_resumed(spark, warehouse, monkeypatch):
    lay = layout(spark)
    for day in (FIRST, LAST):
        for export, curate in runs.CURATORS.values():
            curate(frame(spark, export), lay, day)
    load_missing(spark, lay, warehouse, FIRST)
    whole = DatedWarehouse.load_day

    def breaking(self, df, table, run_date):
        if table == "co_transacciones":  # the last rows fail when others are written already
            df = df.repartition(3).where(F.when(F.spark_partition_id() < 2, True).otherwise(F.raise_error(F.lit("lost")).cast("boolean")))
        return whole(self, df, table, run_date)

    with monkeypatch.context() as patched:
        patched.setattr(DatedWarehouse, "load_day", breaking)
        with pytest.raises(PySparkException):
            load_missing(spark, lay, warehouse, LAST)
    assert by_day(spark, warehouse.table_name("co_transacciones")) == {8: 6}
    assert by_day(spark, warehouse.table_name("co_clientes")) == {8: 3, 10: 3}
    assert os.listdir(f"{warehouse.location.removeprefix('file:')}/_loads") == []
    assert [n for _, n in load_missing(spark, lay, warehouse, LAST)] == [0, 0, 6]
    assert [n for _, n in load_missing(spark, lay, warehouse, LAST)] == [0, 0, 0]
    assert by_day(spark, warehouse.table_name("co_transacciones")) == {8: 6, 10: 6}
    assert "year" not in spark.table(warehouse.table_name("co_clientes")).columns
    with pytest.raises(ValueError, match="already holds"):
        warehouse.load_day(spark.table(lay.name("co_clientes")).drop("year", "month", "day"), "co_clientes", LAST)


def test_an_empty_day_is_complete_and_survives_a_lost_entry(spark, warehouse):
    rows = spark.createDataFrame([(1, FIRST)], "id bigint, fecha_ejecucion date")
    assert warehouse.load_day(rows, "t", FIRST) == 1
    assert warehouse.load_day(rows.where("false"), "t", LAST) == 0
    spark.sql(f"DROP TABLE {warehouse.table_name('t')}")
    middle = dt.date(2025, 5, 9)
    warehouse.load_day(rows, "t", middle)
    assert warehouse.holds(spark, "t", LAST) and by_day(spark, warehouse.table_name("t")) == {8: 1, 9: 1}


class Exports:
    """Hands out exports until the outage, and notes which were read."""

    def __init__(self, spark, outage=None):
        self.spark, self.outage, self.read = spark, outage, []

    def __call__(self, day, table):
        if (day.day, table) == self.outage:
            raise ConnectionError("outage")
        self.read.append((day.day, table))
        return frame(self.spark, table)


def test_missed_days_are_finished_once(spark, warehouse):
    lay, reports = layout(spark), new_folder(spark, "reports")
    with pytest.raises(ConnectionError):
        runs.catch_up(spark, lay, warehouse, Exports(spark, (9, exports.SUPPLIERS)), reports, FIRST, LAST)
    later = Exports(spark)
    result = {(r.run_date.day, r.name): (r.curated_rows, r.warehouse_rows) for r in runs.catch_up(spark, lay, warehouse, later, reports, FIRST, LAST).collect()}
    assert later.read == [(9, exports.SUPPLIERS), (9, exports.TRANSACTIONS), *((10, t) for t in exports.RAW_SCHEMAS)]
    names = {"co_clientes": (3, 3), "co_proveedores": (2, 2), "co_transacciones": (6, 6), "report": (10, None)}
    assert result == {(day, name): counts for day in (8, 9, 10) for name, counts in names.items()}
    assert sorted(os.listdir(reports.removeprefix("file:"))) == ["2025-05-08", "2025-05-09", "2025-05-10"]

    idle = Exports(spark)
    again = runs.catch_up(spark, lay, warehouse, idle, reports, FIRST, LAST)
    assert {(r.run_date.day, r.name): (r.curated_rows, r.warehouse_rows) for r in again.collect()} == result
    assert idle.read == []


def test_a_step_that_ended_without_its_record_is_not_doubled(spark, warehouse, monkeypatch):
    lay, reports = layout(spark), new_folder(spark, "reports")
    record = runs._record
    for lost in ("co_clientes", "co_transacciones", "report"):
        with monkeypatch.context() as patched:
            patched.setattr(runs, "_record", lambda *a, lost=lost: 1 / 0 if a[3] == lost else record(*a))
            with pytest.raises(ZeroDivisionError):
                runs.catch_up(spark, lay, warehouse, Exports(spark), reports, FIRST, FIRST)
    result = runs.catch_up(spark, lay, warehouse, Exports(spark), reports, FIRST, FIRST).collect()
    assert {r.name: (r.curated_rows, r.warehouse_rows) for r in result} == {
        "co_clientes": (3, 3), "co_proveedores": (2, 2), "co_transacciones": (6, 6), "report": (10, None),
    }


def test_reversed_range_raises(spark, warehouse):
    with pytest.raises(ValueError):
        runs.catch_up(spark, layout(spark), warehouse, Exports(spark), "unused", LAST, FIRST)
