"""The salted join gives the plain join's rows, hot keys included."""

from vatio.operators.joins import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    fact_rows = [(i, 1 if i % 3 else (i % 17), float(i)) for i in range(600)] + [(9000, None, 0.0)]
    fact = spark.createDataFrame(fact_rows, "id bigint, k bigint, v double")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (5, "d"), (None, "z")], "k bigint, name string")
    for how in ("left", "inner"):
        got = sorted(salted_join(fact, dim, "k", how, tasks=4).collect(), key=str)
        want = sorted(fact.join(dim, "k", how).collect(), key=str)
        assert got == want
    assert [r.k for r in hot_keys(fact, "k", 2).collect()] == [1]


def test_salts_follow_the_rows_of_a_key(spark):
    rows = [(1,)] * 50 + [(2,)] * 26 + [(3,)] * 24 + [(None,)] * 100
    fact = spark.createDataFrame(rows, "k bigint")
    assert {r.k: r.salts for r in hot_keys(fact, "k", 20).collect()} == {1: 5, 2: 3, 3: 3}
    assert {r.k: r.salts for r in hot_keys(fact, "k", 8).collect()} == {1: 2, 2: 2}
    assert hot_keys(fact, "k", 4).collect() == []
