"""Reports over curated rows, checked against plain-Python computations of the same
definitions on small rows built here (repeated rows, null ids and null dates included)."""

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from vatio.operators import analytics

TX_DDL = ("transaccion_id bigint, cliente_id bigint, proveedor_id bigint, fecha date, "
          "valor float, consumo_kwh float")
CUST_DDL = "cliente_id bigint, tipo_cliente string"


def make_rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cid = rnd.choice([None, 1, 1, 1, 2, 3, 4, 5, 6, 7])  # customer 1 is a hot key
        sup = rnd.choice([None, 10, 10, 11, 12])
        day = None if rnd.random() < 0.05 else dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randrange(150))
        kwh = float(rnd.choice([0, rnd.randrange(1, 50), rnd.randrange(1, 50), 900]))
        rows.append((i, cid, sup, day, float(rnd.randrange(-5, 500)), kwh))
    rows += rows[:20]  # exact repeats
    # customer 8: steady consumption and one reading far outside it, repeated once
    rows += [(1000 + i, 8, 10, dt.date(2025, 3, 1 + i % 28), 1.0, float(10 + i % 3)) for i in range(60)]
    rows += [(2000, 8, 10, dt.date(2025, 3, 20), 1.0, 5000.0)] * 2
    return rows


@pytest.fixture(scope="module")
def tx_rows():
    return make_rows()


@pytest.fixture(scope="module")
def tx(spark, tx_rows):
    return spark.createDataFrame(tx_rows, TX_DDL)


def month(d):
    return d.replace(day=1)


def test_daily_totals(tx, tx_rows):
    want = defaultdict(lambda: [0, set(), 0.0, 0.0])
    for _, c, _, d, v, k in tx_rows:
        if d is None:
            continue
        w = want[d]
        w[0] += 1
        if c is not None:
            w[1].add(c)
        w[2] += v
        w[3] += k
    got = {r.fecha: r for r in analytics.daily_transaction_totals(tx).collect()}
    assert set(got) == set(want)
    for d, (n, cs, v, k) in want.items():
        r = got[d]
        assert (r.transactions, r.distinct_customers) == (n, len(cs))
        assert r.valor == pytest.approx(v) and r.consumo_kwh == pytest.approx(k)


def test_monthly_consumption(tx, tx_rows):
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for _, c, _, d, v, k in tx_rows:
        if c is None or d is None:
            continue
        w = want[(c, month(d))]
        w[0] += 1
        w[1] += k
        w[2] += v
    got = {(r.cliente_id, r.month): (r.transactions, r.consumo_kwh, r.valor)
           for r in analytics.monthly_consumption_by_customer(tx).collect()}
    assert got.keys() == want.keys()
    for key, (n, k, v) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(k) and got[key][2] == pytest.approx(v)


def test_running_consumption(tx, tx_rows):
    per_day = defaultdict(float)
    for _, c, _, d, _, k in tx_rows:
        if c is not None and d is not None:
            per_day[(c, d)] += k
    got = {(r.cliente_id, r.fecha): (r.day_kwh, r.cumulative_kwh)
           for r in analytics.customer_running_consumption(tx).collect()}
    assert got.keys() == per_day.keys()
    for (c, d), day in per_day.items():
        cum = sum(v for (c2, d2), v in per_day.items() if c2 == c and d2 <= d)
        assert got[(c, d)][0] == pytest.approx(day) and got[(c, d)][1] == pytest.approx(cum)


def test_month_over_month_does_not_bridge_gaps(spark):
    rows = [(1, 1, 10, dt.date(2025, 1, 5), 1.0, 10.0), (2, 1, 10, dt.date(2025, 2, 5), 1.0, 15.0),
            (3, 1, 10, dt.date(2025, 4, 5), 1.0, 30.0), (4, 2, 10, dt.date(2025, 1, 5), 1.0, 0.0),
            (5, 2, 10, dt.date(2025, 2, 5), 1.0, 5.0)]
    got = {(r.cliente_id, r.month): (r.previous_kwh, r.change) for r in
           analytics.month_over_month_consumption(spark.createDataFrame(rows, TX_DDL)).collect()}
    assert got[(1, dt.date(2025, 1, 1))] == (None, None)
    assert got[(1, dt.date(2025, 2, 1))] == (10.0, 0.5)
    assert got[(1, dt.date(2025, 4, 1))] == (None, None)
    assert got[(2, dt.date(2025, 2, 1))] == (0.0, None)


def test_outliers(tx, tx_rows):
    by_c = defaultdict(list)
    for r in tx_rows:
        if r[1] is not None:
            by_c[r[1]].append(r)
    want = Counter()
    for c, rs in by_c.items():
        ks = [r[5] for r in rs]
        if len(ks) < 5:
            continue
        mean, std = statistics.fmean(ks), statistics.stdev(ks)
        for r in rs:
            if std > 0 and abs(r[5] - mean) > 3 * std:
                want[(r[0], c)] += 1
    got = Counter((r.transaccion_id, r.cliente_id) for r in analytics.consumption_outliers(tx).collect())
    assert got == want and sum(want.values()) > 0


def test_top_customers_ties_kept(spark):
    # eleven customers of one type; 3 and 4 tie for the tenth place
    totals = {i: float(100 - i) for i in range(1, 12)}
    totals[4] = totals[3]
    rows = [(i, c, 10, dt.date(2025, 1, 1), 1.0, k) for i, (c, k) in enumerate(totals.items())]
    custs = [(c, "Residencial") for c in totals] + [(1, "Comercial")]
    got = analytics.top_customers_by_consumption(
        spark.createDataFrame(rows, TX_DDL), spark.createDataFrame(custs, CUST_DDL), k=3
    ).collect()
    res = sorted((r.tipo_cliente, r.cliente_id, r.rank) for r in got)
    assert res == [("Comercial", 1, 1), ("Residencial", 1, 1), ("Residencial", 2, 2),
                   ("Residencial", 3, 3), ("Residencial", 4, 3)]


def test_top_customers_plan_limits_before_shuffle(spark, tx):
    custs = spark.createDataFrame([(c, "T") for c in range(1, 8)], CUST_DDL)
    plan = analytics.top_customers_by_consumption(tx, custs)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_last_transaction_and_inactive(spark):
    rows = [(1, 1, 10, dt.date(2025, 5, 1), 1.0, 1.0), (2, 2, 10, dt.date(2025, 1, 1), 1.0, 1.0),
            (3, 2, 10, dt.date(2025, 6, 1), 1.0, 1.0), (4, 3, 10, None, 1.0, 1.0)]
    tx = spark.createDataFrame(rows, TX_DDL)
    last = {r.cliente_id: (r.transactions, r.last_fecha, r.days_since)
            for r in analytics.customer_last_transaction(tx, "2025-05-09").collect()}
    assert last == {1: (1, dt.date(2025, 5, 1), 8), 2: (2, dt.date(2025, 6, 1), -23), 3: (1, None, None)}
    custs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (4, "b")], CUST_DDL)
    inactive = {r.cliente_id: r.last_fecha
                for r in analytics.inactive_customers(custs, tx, "2025-05-09", 90).collect()}
    assert inactive == {2: dt.date(2025, 1, 1), 3: None, 4: None}


def test_cohorts(tx, tx_rows):
    first = {}
    active = set()
    for _, c, _, d, _, _ in tx_rows:
        if c is None or d is None:
            continue
        first[c] = min(first.get(c, month(d)), month(d))
        active.add((c, month(d)))
    want = Counter((first[c], m) for c, m in active)
    got = {(r.cohort, r.month): (r.customers, r.months_after)
           for r in analytics.customer_monthly_cohorts(tx).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    for (co, m), (_, after) in got.items():
        assert after == (m.year - co.year) * 12 + m.month - co.month


def test_heavy_hitters_exact_shares(tx, tx_rows):
    total = len(tx_rows)
    counts = Counter(r[1] for r in tx_rows if r[1] is not None)
    want = {c: n / total for c, n in counts.items() if n / total >= 0.01}
    got = {r.cliente_id: r.share_estimate for r in analytics.heavy_hitter_customers(tx).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[c], want[c]) for c in want)


def test_approximate_distinct_and_quantiles(tx, tx_rows):
    per_sup = defaultdict(set)
    for _, c, s, _, _, _ in tx_rows:
        if c is not None and s is not None:
            per_sup[s].add(c)
    got = {r.proveedor_id: r.customers_estimate
           for r in analytics.approx_distinct_customers_per_supplier(tx).collect()}
    assert got.keys() == per_sup.keys()
    assert all(abs(got[s] - len(cs)) <= 5 and got[s] >= 1 for s, cs in per_sup.items())
    by_month = defaultdict(list)
    for r in tx_rows:
        if r[3] is not None:
            by_month[month(r[3])].append(r[5])
    for r in analytics.approx_consumption_quantiles(tx).collect():
        vals = sorted(by_month[r.month])
        n = len(vals)
        assert r.transactions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_supplier_share_and_price(tx, tx_rows):
    sums = defaultdict(float)
    for _, _, s, d, v, _ in tx_rows:
        if s is not None and d is not None:
            sums[(s, month(d))] += v
    month_tot = defaultdict(float)
    for (s, m), v in sums.items():
        month_tot[m] += v
    for r in analytics.supplier_monthly_share(tx).collect():
        assert r.valor == pytest.approx(sums[(r.proveedor_id, r.month)])
        assert r.share == pytest.approx(sums[(r.proveedor_id, r.month)] / month_tot[r.month])
    for r in analytics.price_per_kwh_by_supplier(tx).collect():
        rows = [x for x in tx_rows if x[2] == r.proveedor_id and x[5] > 0]
        assert r.transactions == len(rows)
        assert r.price_per_kwh == pytest.approx(sum(x[4] for x in rows) / sum(x[5] for x in rows))


def test_orphans_include_null_group(spark, tx, tx_rows):
    custs = spark.createDataFrame([(1, "a"), (2, "a")], CUST_DDL)
    got = {r.cliente_id: (r.transactions, r.distinct_transactions)
           for r in analytics.orphan_customer_references(tx, custs).collect()}
    want = defaultdict(list)
    for r in tx_rows:
        if r[1] not in (1, 2):
            want[r[1]].append(r[0])
    assert got == {c: (len(ids), len(set(ids))) for c, ids in want.items()}
    assert None in got


def test_region_and_type_summaries(spark):
    rows = [(1, 1, 10, dt.date(2025, 1, 1), 5.0, 1.0), (2, 1, 11, dt.date(2025, 1, 1), 7.0, 2.0),
            (3, 9, None, dt.date(2025, 1, 1), 1.0, 1.0)]
    tx = spark.createDataFrame(rows, TX_DDL)
    sups = spark.createDataFrame([(10, "Andina"), (10, "Caribe"), (12, "Caribe")],
                                 "proveedor_id bigint, region string")
    got = {r.region: (r.suppliers, r.transactions, r.valor) for r in
           analytics.revenue_by_supplier_region(tx, sups).collect()}
    assert got == {"Andina": (1, 1, 5.0), "Caribe": (2, 1, 5.0), None: (0, 2, 8.0)}
    custs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], CUST_DDL)
    got = {r.tipo_cliente: (r.customers, r.transactions, r.valor) for r in
           analytics.customer_type_summary(tx, custs).collect()}
    assert got == {"a": (1, 2, 12.0), "b": (1, 2, 12.0), "c": (1, 0, 0.0)}


def test_supplier_price_anomalies(spark):
    prices = [1.0, 3.0, 2.0, 2.1, 5.0]  # trailing medians: -, 1, 2, 2, 2.1
    rows = [(m, 1, 10, dt.date(2025, m, 1), p * 10, 10.0) for m, p in enumerate(prices, start=1)]
    rows.append((99, 1, 11, dt.date(2025, 1, 1), 5.0, 0.0))  # no consumption: no price
    got = {r.month.month: (r.trailing_median, r.is_anomaly) for r in
           analytics.supplier_price_anomalies(spark.createDataFrame(rows, TX_DDL)).collect()}
    assert got == {2: (1.0, True), 3: (2.0, False), 4: (2.0, False), 5: (2.1, True)}
