"""Recognising the same customers in two exports without trusting their numbers.

Two records are compared by name, type, email and phone, each equal, close, different or
missing. How much each outcome says is learnt from the exports themselves: expectation
maximisation splits the compared pairs into matches and others and estimates how often each
outcome occurs among both (the model of Fellegi and Sunter). It works on the counts of the
at most 256 combinations of outcomes, so only these reach the driver.

Only pairs that share a cheap key are compared: the beginning or end of a name, email or
phone. A key that very many earlier customers share cannot tell them apart and is left out;
pairs that agree in more than that share another key.

There are many times more pairs than customers, so pairs are never stored or shuffled. Each
customer brings its values to every key it has, a pair is compared where its first shared key
is, and only the number of candidates with the same outcomes leaves that task. Customers with
very many rows in an export are too large to be repeated for each key: their pairs are joined
to their values instead.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.operators.joins import salted_join
from vatio.sources.storage import cut_lineage

FIELDS = ("name", "type", "email", "phone")
MOST_SHARED = 50  # earlier customers that may share a key
MOST_ROWS = 20  # rows of a customer whose values are repeated for each of its keys
EQUAL, CLOSE, DIFFERENT = 2, 1, 0
ROUNDS = 100

#: Latin letters with marks, and the plain letters they are built on
_MARKED = [chr(c) for c in range(0xC0, 0x250) if len(unicodedata.normalize("NFD", chr(c))) > 1]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _MARKED]


def _plain(text: Column) -> Column:
    """Lower-case letters and digits without accents; null if none are left."""
    letters = F.lower(F.translate(text, "".join(_MARKED), "".join(_PLAIN)))
    return F.nullif(F.regexp_replace(letters, "[^\\p{Ll}\\p{Lo}\\p{Nd}]", ""), F.lit(""))


def _described(customers: DataFrame, id_name: str) -> DataFrame:
    """The distinct descriptions of each customer number in comparable form."""
    digits = F.regexp_replace("telefono", "[^0-9]", "")
    local = F.when(F.col("email").contains("@"), F.substring_index("email", "@", 1))
    return customers.where("cliente_id IS NOT NULL").select(
        F.col("cliente_id").alias(id_name),
        _plain(F.col("nombre")).alias("name"),
        _plain(F.col("tipo_cliente")).alias("type"),
        _plain(local).alias("email"),
        # the last ten digits leave out a country code
        F.when(F.length(digits) >= 6, F.right(digits, F.lit(10))).alias("phone"),
    ).distinct()


def _keys(described: DataFrame, id_name: str) -> DataFrame:
    lengths = {"name": 10, "email": 8, "phone": 7}
    ends = [
        F.concat(F.lit(f"{field} {side.__name__} "), side(F.col(field), F.lit(length)))
        for field, length in lengths.items() for side in (F.left, F.right)
    ]
    return described.select(id_name, F.explode(F.array_compact(F.array(*ends))).alias("key")).distinct()


def _often_exported(customers: DataFrame, id_name: str) -> DataFrame:
    rows = customers.where("cliente_id IS NOT NULL").groupBy(F.col("cliente_id").alias(id_name)).count()
    return rows.where(F.col("count") > MOST_ROWS).select(id_name, F.lit(True).alias(f"{id_name}_often"))


def _at_keys(described: DataFrame, keys: DataFrame, id_name: str, side: str) -> DataFrame:
    """Each customer with all its values and keys, once for each of its keys."""
    values = described.groupBy(id_name).agg(*[F.collect_set(field).alias(field) for field in FIELDS])
    held = keys.groupBy(id_name).agg(F.collect_set("key").alias("keys"))
    return held.join(values, id_name).select(id_name, F.explode("keys").alias("key"), F.struct("keys", *FIELDS).alias(side))


def _outcome_of_values(field: str) -> Column:
    new, old = F.col(f"new.{field}"), F.col(f"old.{field}")
    close = F.exists(new, lambda x: F.exists(old, lambda y: F.levenshtein(x, y, 2) >= 0))
    missing = (F.size(new) == 0) | (F.size(old) == 0)
    return F.when(missing, -1).when(F.arrays_overlap(new, old), EQUAL).when(close, CLOSE).otherwise(DIFFERENT).alias(field)


def _compared_at_keys(new: DataFrame, old: DataFrame, new_keys: DataFrame, old_keys: DataFrame) -> DataFrame:
    """The outcomes of every pair that shares a key, found where its first shared key is."""
    met = salted_join(
        _at_keys(new, new_keys, "new_id", "new"), _at_keys(old, old_keys, "cliente_id", "old"), "key", "inner",
        salt_columns=["new_id"], counted=new_keys,
    )
    first = F.array_min(F.array_intersect("new.keys", "old.keys"))
    return met.where(F.col("key") == first).select("new_id", "cliente_id", *map(_outcome_of_values, FIELDS))


def _outcome(field: str) -> Column:
    new, old = F.col(f"new.{field}"), F.col(f"old.{field}")
    close = F.levenshtein(new, old, 2) >= 0
    return F.max(F.when(new == old, EQUAL).when(close, CLOSE).when(new.isNotNull() & old.isNotNull(), DIFFERENT)).alias(field)


def _compared_by_pair(new: DataFrame, old: DataFrame, pairs: DataFrame) -> DataFrame:
    """The outcomes of the given pairs, whose values are joined to them row by row."""
    return (
        pairs.join(new.alias("new"), "new_id").join(old.alias("old"), "cliente_id")
        .groupBy("new_id", "cliente_id").agg(*map(_outcome, FIELDS)).fillna(-1, list(FIELDS))
    )


def _compared(earlier: DataFrame, later: DataFrame, most_shared: int) -> DataFrame:
    """(new_id, cliente_id) of all pairs that share a telling key, with their outcomes."""
    new, old = _described(later, "new_id"), _described(earlier, "cliente_id")
    old_keys = _keys(old, "cliente_id")
    telling = old_keys.groupBy("key").count().where(F.col("count") <= most_shared)
    new_keys, old_keys = (keys.join(telling, "key", "left_semi") for keys in (_keys(new, "new_id"), old_keys))
    new_often, old_often = _often_exported(later, "new_id"), _often_exported(earlier, "cliente_id")
    if new_often.isEmpty() and old_often.isEmpty():
        return _compared_at_keys(new, old, new_keys, old_keys)
    few = [
        rows.join(often, id_name, "left_anti")
        for rows, often, id_name in (
            (new, new_often, "new_id"), (old, old_often, "cliente_id"), (new_keys, new_often, "new_id"), (old_keys, old_often, "cliente_id")
        )
    ]
    marked = salted_join(new_keys.join(new_often, "new_id", "left"), old_keys.join(old_often, "cliente_id", "left"), "key", "inner")
    pairs = marked.where("new_id_often OR cliente_id_often").select("new_id", "cliente_id").distinct()
    return _compared_at_keys(*few).unionByName(_compared_by_pair(new, old, pairs))


def match_probabilities(outcomes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each combination of outcomes (a row, -1 for missing), the probability that a pair
    showing it is a match, estimated from how often each combination occurs."""
    levels = np.arange(3)
    shows = (outcomes[:, :, None] == levels).astype(float)  # combination, field, level
    matches, others = np.tile([0.05, 0.1, 0.85], (outcomes.shape[1], 1)), np.tile([0.8, 0.1, 0.1], (outcomes.shape[1], 1))
    share = 0.5
    for _ in range(ROUNDS):
        likely, unlikely = (np.exp((shows * np.log(rates)).sum(axis=(1, 2))) for rates in (matches, others))
        belief = share * likely / (share * likely + (1 - share) * unlikely)
        share = np.clip((belief * counts).sum() / counts.sum(), 1e-6, 1 - 1e-6)
        matches, others = (
            (seen := (shows * (weight * counts)[:, None, None]).sum(axis=0) + 0.1) / seen.sum(axis=1, keepdims=True)
            for weight in (belief, 1 - belief)
        )
    return belief


def customer_probable_matches(earlier: DataFrame, later: DataFrame, most_shared: int = MOST_SHARED) -> DataFrame:
    """For each customer number of ``later``, the customer of ``earlier`` that it probably is.

    Returns new_id, cliente_id and probability, one row per new_id whose best candidate has a
    probability of at least 0.5; of equally likely ones the smallest number. All rows of a
    number count together, and a field agrees as well as its most similar values. Missing
    values neither agree nor differ. Case, accents and punctuation do not matter. Rows
    without a number are left out; an empty export gives no rows."""
    # of the candidates with the same outcomes, their number and the smallest one are enough
    candidates = _compared(earlier, later, most_shared).groupBy("new_id", *FIELDS).agg(
        F.count(F.lit(1)).alias("pairs"), F.min("cliente_id").alias("cliente_id")
    )
    candidates = cut_lineage(candidates)
    seen = candidates.groupBy(*FIELDS).agg(F.sum("pairs")).collect()
    if not seen:
        return candidates.select("new_id", "cliente_id", F.lit(0.0).alias("probability"))  # no rows
    found = match_probabilities(np.array([row[:-1] for row in seen]), np.array([row[-1] for row in seen], float))
    odds = [(*row[:-1], float(p / max(1 - p, 1e-12))) for row, p in zip(seen, found)]
    weighed = candidates.join(F.broadcast(candidates.sparkSession.createDataFrame(odds, [*FIELDS, "odds"])), list(FIELDS))
    best = F.max(F.struct("odds", (-F.col("cliente_id")).alias("id"))).alias("best")
    # a customer is at most one of the candidates, or none of them
    chosen = weighed.groupBy("new_id").agg(best, F.sum(F.col("odds") * F.col("pairs")).alias("all"))
    probability = F.col("best.odds") / (1 + F.col("all"))
    return chosen.select("new_id", (-F.col("best.id")).alias("cliente_id"), probability.alias("probability")).where("probability >= 0.5")
