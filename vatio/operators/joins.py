"""Equi-joins of a large fact table to a dimension, split for hot keys.

One customer or supplier can hold a large share of all transactions (a tenth, or a third).
In a sort-merge join every row of that key meets in one task. ``salted_join`` spreads such
keys:

1. A key is hot if it holds more rows than a task gets on average, when the fact rows are
   dealt out over ``tasks`` tasks. So there are fewer hot keys than tasks, and their list is
   broadcast. It comes from a partially aggregated count of the key column.
2. Each hot key gets as many salts as the average tasks that its rows would fill. Its fact
   rows take one of them from a hash of their own columns (deterministic, so a retried task
   sends every row where it went before); other rows get salt 0.
3. Dimension rows of a hot key are repeated once per salt; other rows keep salt 0.
4. The join runs on (key, salt).

The result is the same as the plain join, for inner and left joins. Null keys never
match, as in the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SALT = "_vatio_salt"
_SALTS = "_vatio_salts"


def join_tasks(spark: SparkSession) -> int:
    """The number of tasks that the session deals a join's rows out to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(fact: DataFrame, key: str, tasks: int) -> DataFrame:
    """(key, salts) of the keys that hold more than one of ``tasks`` equal shares of the
    rows (fewer than ``tasks`` keys), with the shares they fill."""
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = fact.select(F.count(F.lit(1))).scalar()
    return counts.select(key, F.ceil(F.col("n") * tasks / total).cast("int").alias("salts")).where("salts > 1")


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    tasks: int | None = None,
    salt_columns: Sequence[str] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys spread over several tasks.

    ``tasks`` defaults to the session's number of shuffle partitions. ``counted`` may name a
    cheaper table with the same keys in about the same shares, such as the base table where
    ``fact`` is a join's result."""
    if how not in ("left", "inner"):
        raise ValueError("salted_join supports left and inner joins")
    keys = hot_keys(fact if counted is None else counted, key, tasks or join_tasks(fact.sparkSession))
    hot = F.broadcast(keys.withColumnRenamed("salts", _SALTS))
    salts = F.coalesce(_SALTS, F.lit(1))
    hashed = F.xxhash64(*[F.col(c) for c in salt_columns or fact.columns])
    salted_fact = fact.join(hot, key, "left").withColumn(_SALT, F.pmod(hashed, salts)).drop(_SALTS)
    salted_dim = dim.join(hot, key, "left").withColumn(_SALT, F.explode(F.sequence(F.lit(0), salts - 1))).drop(_SALTS)
    return salted_fact.join(salted_dim.withColumn(_SALT, F.col(_SALT).cast("bigint")), [key, _SALT], how).drop(_SALT)
