"""Change points against trying every way to cut a series."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from vatio.operators.changes import best_cuts, consumption_change_points


def cost(series, cuts):
    borders = [0, *cuts, len(series)]
    parts = [series[a:b] for a, b in zip(borders, borders[1:])]
    if min(map(len, parts)) < 3:
        return math.inf
    noise = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (len(series) - 1) / 2
    return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 3 * noise * math.log(len(series)) * len(cuts)


def every_way(series):
    for count in range(len(series) // 3):
        yield from (list(cuts) for cuts in itertools.combinations(range(3, len(series) - 2), count))


@pytest.mark.parametrize("months", [3, 5, 6, 9, 14])
def test_no_way_to_cut_is_cheaper(months):
    rnd = random.Random(months)
    series = [[rnd.choice([10, 11, 12]) + (80 if start <= k < start + 5 else 0) for k in range(months)] for start in range(-5, months)]
    for one, cuts in zip(series, best_cuts(np.array(series, float))):
        best = min((cost(one, way) for way in every_way(one)), default=0) if months >= 6 else 0
        assert (cost(one, cuts) if months >= 6 else len(cuts)) <= best + 1e-9 * sum(x * x for x in one)


def test_levels_of_customers(spark):
    months = [dt.date(2024, 1 + k, 5) for k in range(12)]
    series = {
        1: [10.0] * 6 + [50.0] * 6,
        2: [7.0] * 12,
        3: [1.0, 1.0, 90.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0],  # one odd month is no level
        4: [10.0] * 6 + [float("inf")] + [50.0] * 5,
        5: [10.0, 50.0],
        None: [10.0] * 6 + [50.0] * 6,
    }
    rows = [(c, m, v / 2) for c, values in series.items() for m, v in zip(months, values) for _ in (1, 2)]
    rows += [(1, None, 1000.0), (6, None, 1.0)]
    tx = spark.createDataFrame(rows, "cliente_id bigint, fecha date, consumo_kwh float")
    assert [tuple(r) for r in consumption_change_points(tx).collect()] == [(1, dt.date(2024, 7, 1), 10.0, 50.0)]
    assert consumption_change_points(tx.where("false")).collect() == []
