"""Lasting changes of level in each customer's monthly consumption."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.functions.dates import month_start

SHORTEST = 3  # months a level must last
PENALTY = 3.0
CELLS_AT_ONCE = 1 << 22


def segment_costs(series: np.ndarray) -> np.ndarray:
    """For each series (a row), the squared deviations from the mean of every stretch
    [i, j) at place [i, j]; infinite for stretches that are too short."""
    count, months = series.shape
    centred = series - series.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred**2))
    length = np.arange(months + 1)[None, :] - np.arange(months + 1)[:, None]
    between = sums[:, None, :] - sums[:, :, None]
    costs = squares[:, None, :] - squares[:, :, None] - between**2 / np.maximum(length, 1)
    return np.where(length >= SHORTEST, np.maximum(costs, 0), np.inf)


def best_cuts(series: np.ndarray) -> list[list[int]]:
    """Where to cut each of several series of equal length.

    For every number of cuts the cheapest segmentation is found by dynamic programming; the
    number with the smallest penalised cost wins, the fewest among equals."""
    count, months = series.shape
    cuts: list[list[int]] = [[] for _ in range(count)]
    if months < 2 * SHORTEST:
        return cuts
    penalty = PENALTY * (np.diff(series, axis=1) ** 2).mean(axis=1) / 2 * np.log(months)
    slack = 1e-9 * (series**2).sum(axis=1)
    costs = segment_costs(series)
    reached, backs = costs[:, 0, :], []
    totals = [reached[:, -1]]
    while len(totals) < months // SHORTEST:
        if (len(totals) * penalty > np.min(totals, axis=0) + slack).all():
            break  # the penalty alone is dearer from here on
        step = reached[:, :, None] + costs
        backs.append(step.argmin(axis=1))
        reached = step.min(axis=1)
        totals.append(reached[:, -1] + len(totals) * penalty)
    totals = np.array(totals)
    chosen = (totals <= totals.min(axis=0) + slack).argmax(axis=0)
    for row in np.flatnonzero(chosen):
        end = months
        for back in reversed(backs[: chosen[row]]):
            end = int(back[row, end])
            cuts[row].insert(0, end)
    return cuts


RESULT = pa.schema([("cliente_id", pa.int64()), ("month", pa.date32()), ("mean_before", pa.float64()), ("mean_after", pa.float64())])


def _find_cuts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, months, values = (batch.column(c).to_pylist() for c in ("cliente_id", "months", "consumption"))
        lengths = np.array([len(v) for v in values])
        found = []
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            at_once = max(1, CELLS_AT_ONCE // (int(length) + 1) ** 2)
            for part in np.split(rows, range(at_once, len(rows), at_once)):
                series = np.array([values[row] for row in part])
                for row, one, cuts in zip(part, series, best_cuts(series)):
                    means = [stretch.mean() for stretch in np.split(one, cuts)]
                    found += [(ids[row], months[row][cut], *pair) for cut, pair in zip(cuts, zip(means, means[1:]))]
        if found:
            yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*found), RESULT)], schema=RESULT)


def consumption_change_points(tx: DataFrame) -> DataFrame:
    """The months in which a customer's consumption moved to a lasting new level.

    A customer's series is its consumption per calendar month, in order, without the months
    that have no rows. It is cut into segments of at least three months so that the squared
    deviations from the segments' means, plus a penalty per cut, are smallest. The penalty is
    three times the noise (half the mean squared difference of neighbouring months) times
    the logarithm of the series' length. A series with an infinite month has no cut. Rows
    without a customer or date are left out. Returns cliente_id, month (the first of the new
    level), mean_before and mean_after."""
    dated = tx.where("cliente_id IS NOT NULL AND fecha IS NOT NULL")
    monthly = dated.groupBy("cliente_id", month_start("fecha").alias("month")).agg(F.sum(F.col("consumo_kwh").cast("double")).alias("kwh"))
    # one entry per calendar month, however many transactions a customer has
    series = monthly.groupBy("cliente_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "kwh"))).alias("series"), F.max(F.abs("kwh")).alias("largest")
    )
    finite = series.where((F.size("series") >= 2 * SHORTEST) & (F.col("largest") < float("inf")))
    arrays = finite.select("cliente_id", F.col("series.month").alias("months"), F.col("series.kwh").alias("consumption"))
    return arrays.mapInArrow(_find_cuts, "cliente_id bigint, month date, mean_before double, mean_after double")
