"""Merges that rewrite only the id ranges a load touches."""

from functools import partial

import pytest

from vatio.operators.history import merge_latest
from vatio.plans.layout import sandbox_layout
from vatio.sources import ranged

DDL = "id bigint, name string, load int"
latest = partial(merge_latest, key="id", order_col="load", attributes=["name"])


class Table:
    def __init__(self, spark):
        self.spark, self.layout = spark, sandbox_layout(spark)
        self.root = self.layout.path("t")

    def merge(self, rows, bits=4):
        load = self.spark.createDataFrame(rows, DDL)
        return ranged.merge_by_range(load, self.layout.database, "t", self.root, "id", latest, bits)

    def rows(self):
        return {r.id: (r.name, r.load) for r in self.spark.table(self.layout.name("t")).collect()}


@pytest.fixture
def table(spark):
    made = Table(spark)
    made.merge([(k, "old", 1) for k in (-20, -1, 0, 15, 16, 40, None, 9_000_000_000_000)])
    return made


def test_only_touched_ranges_are_written(table):
    assert len(table.rows()) == 8
    written = table.merge([(15, "new", 2), (14, "new", 2), (None, "new", 2)])
    assert sorted(part.rpartition("-")[0] for part in written) == ["0", "none"]
    old = dict.fromkeys((-20, -1, 0, 16, 40, 9_000_000_000_000), ("old", 1))
    assert table.rows() == old | dict.fromkeys((14, 15, None), ("new", 2))
    again = table.rows()
    table.merge([(15, "new", 2), (14, "new", 2), (None, "new", 2)])
    assert table.rows() == again


def test_readers_keep_the_whole_table_while_a_merge_runs_or_stops(table, monkeypatch):
    before, reader = table.rows(), table.spark.table(table.layout.name("t"))
    with monkeypatch.context() as patched:
        patched.setattr(ranged, "_publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge([(0, "new", 2), (77, "new", 2)])
    assert table.rows() == before
    table.merge([(0, "newer", 3)])
    assert {r.id: (r.name, r.load) for r in reader.collect()} == before
    assert table.rows() == before | {0: ("newer", 3)}


def test_unused_parts_are_those_no_kept_version_reads(table):
    table.merge([(0, "new", 2)])
    table.merge([(1, "new", 3)])
    assert len(ranged.unused_parts(table.spark, table.root)) == 2
    (oldest,) = ranged.unused_parts(table.spark, table.root, keep_versions=2)
    assert "parte=0-" in oldest
    assert ranged.unused_parts(table.spark, table.root, keep_versions=3) == []


def test_an_empty_load_changes_nothing(spark, table):
    before = table.rows()
    assert table.merge([]) == [] and table.rows() == before
    fresh = Table(spark)
    assert fresh.merge([]) == [] and fresh.rows() == {}
    fresh.merge([(1, "a", 1)])
    assert fresh.rows() == {1: ("a", 1)}


def test_a_version_that_was_not_written_to_the_end_is_ignored(spark, table):
    before = table.rows()
    unfinished = f"{table.root}/versions/{'9' * 9}_unfinished"
    spark.createDataFrame([("lost",)], "parte string").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    table.merge([(0, "new", 2)])
    assert table.rows() == before | {0: ("new", 2)}
