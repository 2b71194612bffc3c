"""Mined negatives against scoring every pair. All vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vatio.llm import hard_negatives as mining

DDL = "vec_id bigint, embedding array<float>, label int, code string, alignment string"


def brute_force(rows, anchor):
    usable = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, *_ in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    best = {}
    for i, label, v in usable:
        best[i] = min(best.get(i, (label, v)), (label, v))
    out = []
    for a, (label, v) in best.items():
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in best.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out += [(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def clustered(seed, count, size):
    rnd = np.random.default_rng(seed)
    middles = rnd.standard_normal((6, size))
    vectors = middles[rnd.integers(0, 6, count)] + 0.4 * rnd.standard_normal((count, size))
    return [(i, [float(x) for x in v], int(rnd.integers(0, 3)), "clash", None) for i, v in enumerate(vectors)]


ODD = [
    (0, [0.5, -0.25], 1), (1, [0.5, -0.25], 1), (2, [0.5, -0.25], 2), (2, [0.5, -0.25], 2), (2, [0.75, 0.0], 2), (3, [0.0, 0.0], 1), (4, [0.0, 0.0], 2),
    (5, None, 1), (6, [0.5, None], 1), (7, [0.5, float("nan")], 2), (8, [float("inf"), 0.1], 2), (9, [0.5, 0.5], None), (None, [0.5, 0.5], 1),
    (10, [], 1), (11, [], 2), (12, [0.5], 1), (13, [0.4], 2), (14, [0.6], 1), (15, [-0.5, 0.25], 1), (16, [0.4, -0.25], 2),
]


@pytest.mark.parametrize(
    "rows, every",
    [(clustered(1, 400, 70), 10), (clustered(2, 300, 3), 7), ([(*r, None, None) for r in ODD], 1), ([], 1)],
    ids=["long", "short", "odd", "empty"],
)
def test_equals_scoring_every_pair(spark, monkeypatch, rows, every):
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", 30)
    mined = mining.hard_negatives(spark.createDataFrame(rows, DDL), F.col("vec_id") % every == 0)
    expected = brute_force(rows, lambda i: i % every == 0)
    assert sorted(map(tuple, mined.collect())) == expected
    assert bool(expected) == bool(rows)


def test_intervals_hold_the_scores_and_rule_rows_out():
    rnd = np.random.default_rng(3)
    vectors = rnd.integers(-200, 200, (500, 64))
    anchors = mining.Anchors(np.arange(20), np.zeros(20), vectors[:20])
    turned = vectors @ mining.rotation(64)
    alignment = np.abs(turned).sum(axis=1) / 8
    rest = np.sqrt((turned**2).sum(axis=1) - alignment**2)
    least, most = anchors.intervals(mining._packed(turned > 0), alignment, rest)
    scores = vectors[:20] @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()
    assert (most < 0.8 * np.diag(scores)[:, None]).mean() > 0.5
