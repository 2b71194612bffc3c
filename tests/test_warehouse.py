"""Warehouse loads: only the run date arrives, without partition columns; a failure stops
the load, keeps earlier tables loaded and is raised."""

import pytest

from helpers import layout, raw_frames
from vatio.plans import curation, warehouse
from vatio.sources.storage import new_folder, unique_name
from vatio.sources.warehouse import CatalogWarehouse


def curated(spark):
    lay = layout(spark)
    c, s, t = raw_frames(spark)
    for d in ("2025-05-08", "2025-05-09"):
        curation.curate_customers(c, lay, d)
        curation.curate_suppliers(s, lay, d)
        curation.curate_transactions(t, lay, d)
    return lay


class FailingOn(CatalogWarehouse):
    """A target made up for the test: appending to one table fails."""

    def __init__(self, table, **kw):
        super().__init__(**kw)
        self.fail_table = table

    def append(self, df, table):
        if table == self.fail_table:
            raise RuntimeError(f"warehouse refused {table}")
        return super().append(df, table)


def test_daily_load_reads_one_date_without_partition_columns(spark):
    lay = curated(spark)
    target = CatalogWarehouse(schema=unique_name("public"), location=new_folder(spark, "wh"))
    rows = {r.table_name: r.rows_loaded for r in warehouse.daily_warehouse_load(spark, lay, target, "2025-05-09").collect()}
    assert rows == {"co_clientes": 3, "co_proveedores": 2, "co_transacciones": 6}
    loaded = spark.table(target.table_name("co_transacciones"))
    assert "year" not in loaded.columns and {r.fecha_ejecucion.day for r in loaded.collect()} == {9}


def test_failure_stops_and_raises(spark):
    lay = curated(spark)
    target = FailingOn("co_proveedores", schema=unique_name("public"), location=new_folder(spark, "wh"))
    with pytest.raises(RuntimeError):
        warehouse.daily_warehouse_load(spark, lay, target, "2025-05-09")
    assert spark.table(target.table_name("co_clientes")).count() == 3
    assert not spark.catalog.tableExists(target.table_name("co_transacciones"))


def test_backfill_counts_dates_without_partitions_as_zero(spark):
    lay = curated(spark)
    target = CatalogWarehouse(schema=unique_name("public"), location=new_folder(spark, "wh"))
    rows = warehouse.warehouse_backfill(spark, lay, target, "2025-05-07", "2025-05-09").collect()
    got = {(r.run_date.day, r.table_name): r.rows_loaded for r in rows}
    assert got[(7, "co_transacciones")] == 0 and got[(8, "co_transacciones")] == 6
    assert spark.table(target.table_name("co_transacciones")).count() == 12


def test_unreachable_jdbc_warehouse_raises_and_stops(spark):
    from vatio.sources.warehouse import JdbcWarehouse

    lay = curated(spark)
    # a made-up address that no driver serves: the first table's load must raise
    target = JdbcWarehouse("jdbc:vatio-test-none://nowhere/db", {"user": "x"})
    with pytest.raises(Exception):
        warehouse.daily_warehouse_load(spark, lay, target, "2025-05-09")


def test_nightly_run_stops_at_the_first_failing_step(spark):
    from vatio.plans import reporting

    folder = new_folder(spark, "exports")
    c, _, t = raw_frames(spark)
    c.write.parquet(f"{folder}/clientes_ext.parquet")
    t.write.parquet(f"{folder}/transacciones_ext.parquet")  # the supplier export is missing
    lay = layout(spark)
    with pytest.raises(Exception):
        reporting.nightly_curation_run(spark, folder, lay, new_folder(spark, "report"), "2025-05-09")
    assert spark.table(lay.name("co_clientes")).count() == 3
    assert not spark.catalog.tableExists(lay.name("co_transacciones"))


def test_append_keeps_stored_rows_when_the_catalog_entry_is_lost(spark):
    target = CatalogWarehouse(unique_name("lost"), location=new_folder(spark, "warehouse"))
    assert target.append(spark.createDataFrame([(1, "a")], "id long, name string"), "t") == 1
    spark.sql(f"DROP TABLE {target.table_name('t')}")
    target.append(spark.createDataFrame([(2, "b")], "id long, name string"), "t")
    assert sorted(r.id for r in spark.table(target.table_name("t")).collect()) == [1, 2]
    with pytest.raises(ValueError):
        target.append(spark.createDataFrame([(3, "c", 0)], "id long, name string, more int"), "t")
