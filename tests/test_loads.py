"""Reports that compare loads, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from vatio.operators import loads

DAY = dt.date.fromisoformat
TX = ("transaccion_id bigint, cliente_id bigint, proveedor_id bigint, fecha date, valor float, "
      "consumo_kwh float, fecha_ejecucion date")


def transactions(spark, rows):
    return spark.createDataFrame([(*r[:3], r[3] and DAY(r[3]), *r[4:6], DAY(r[6])) for r in rows], TX)


def test_late_arrivals_start_after_the_given_days(spark):
    tx = transactions(spark, [
        (1, 1, 10, "2025-04-30", 1.0, 1.0, "2025-05-10"),  # exactly ten days: on time
        (2, 1, 10, "2025-04-29", 1.0, 1.0, "2025-05-10"),
        (2, 1, 10, "2025-04-29", 1.0, 1.0, "2025-05-10"),
        (3, 1, 10, None, 1.0, 1.0, "2025-05-10"),
        (4, 1, 11, "2025-05-01", 1.0, 1.0, "2025-05-10"),
        (5, 1, None, "2025-04-01", 1.0, 1.0, "2025-05-11"),
    ])
    got = {tuple(r) for r in loads.late_arrivals_by_load(tx, late_days=10).collect()}
    assert got == {
        (DAY("2025-05-10"), 10, 3, 2, DAY("2025-04-29"), 11.0),
        (DAY("2025-05-11"), None, 1, 1, DAY("2025-04-01"), 40.0),
    }


def test_contact_changes_pass_over_loads_without_the_customer(spark):
    rows = [
        (1, "b@x.co", "1", "2025-05-01"), (1, "a@x.co", "1", "2025-05-01"), (1, "a@x.co", "1", "2025-05-01"),
        (1, "a@x.co", "1", "2025-05-03"),
        (2, "c@x.co", "2", "2025-05-01"), (2, "c@x.co", "2", "2025-05-02"), (2, "c@x.co", "3", "2025-05-03"),
        (3, "d@x.co", "4", "2025-05-02"),
    ]
    customers = spark.createDataFrame(
        [(*r[:3], DAY(r[3])) for r in rows], "cliente_id bigint, email string, telefono string, fecha_ejecucion date")
    got = sorted(tuple(r) for r in loads.customer_contact_changes(customers).collect())
    assert got == [
        (1, DAY("2025-05-03"), "email", DAY("2025-05-01"), ["a@x.co", "b@x.co"], ["a@x.co"]),
        (2, DAY("2025-05-03"), "telefono", DAY("2025-05-02"), ["2"], ["3"]),
    ]


def test_billing_gaps_lie_between_billed_months(spark):
    tx = transactions(spark, [
        (k, customer, 10, day, 0.0, 1.0, "2025-05-10") for k, (customer, day) in enumerate([
            (1, "2024-11-30"), (1, "2025-02-01"), (1, "2025-02-28"), (1, "2025-03-31"), (1, "2025-05-01"),
            (2, "2025-01-31"), (2, "2025-02-01"), (None, "2024-01-01"), (None, "2025-01-01"), (2, None)])
    ])
    got = sorted(tuple(r) for r in loads.billing_gaps(tx.union(tx)).collect())
    assert got == [
        (1, DAY("2024-12-01"), DAY("2025-01-01"), 2),
        (1, DAY("2025-04-01"), DAY("2025-04-01"), 1),
    ]


def test_double_billing_counts_numbers_in_their_newest_load(spark):
    first, second = "2025-05-08", "2025-05-09"
    tx = transactions(spark, [
        (1, 1, 10, "2025-05-01", 5.0, 2.0, first), (1, 1, 10, "2025-05-01", 5.0, 2.0, first),
        (2, 1, 10, "2025-05-01", 5.0, 2.0, second),
        (3, 1, 10, "2025-05-01", 5.0, 2.0, first), (3, 1, 10, "2025-05-01", 6.0, 2.0, second),  # corrected later
        (4, 2, 10, "2025-05-01", 0.0, 2.0, first), (5, 2, 10, "2025-05-01", 0.0, 2.0, first),
        (6, 2, 10, None, 5.0, 2.0, first), (7, 2, 10, None, 5.0, 2.0, first),
    ])
    (got,) = loads.double_billed_transactions(tx).collect()
    assert tuple(got) == (1, 10, DAY("2025-05-01"), 5.0, 2.0, 2, 1, 5.0)


def known_by_month(rows):
    """The restatements, found by going through all rows again for every load."""
    out, previous = [], {}
    for load in sorted({r[-1] for r in rows}):
        newest = {}
        for row in rows:
            if row[-1] <= load:
                newest[row[0]] = max(newest.get(row[0], row[-1]), row[-1])
        months = {}
        for row in {r for r in rows if newest.get(r[0]) == r[-1] and r[3]}:
            months.setdefault(row[3][:7], []).append(row)
        for month, known in months.items():
            valor = sum(r[4] for r in known)
            out.append((DAY(load), DAY(month + "-01"), len({r[0] for r in known}), valor, sum(r[5] for r in known), previous.get(month)))
        previous = {month: sum(r[4] for r in known) for month, known in months.items()}
    return sorted(out)


def test_months_are_restated_by_later_loads(spark):
    inf = float("inf")
    rows = [
        (1, "2025-01-10", 10.0, 1.0, "2025-05-01"),
        (1, "2025-01-10", 10.0, 1.0, "2025-05-01"),  # an exact repeat counts once
        (1, "2025-01-11", 5.0, 1.0, "2025-05-01"),  # another version in the same load counts too
        (2, "2025-01-20", 7.0, 2.0, "2025-05-01"),
        (2, "2025-02-01", 8.0, 2.0, "2025-05-02"),  # moved to February
        (3, "2025-03-01", inf, 1.0, "2025-05-01"),
        (3, "2025-03-01", 4.0, 1.0, "2025-05-03"),  # an infinite amount put right
        (4, "2025-04-01", 3.0, 1.0, "2025-05-01"),
        (4, None, 3.0, 1.0, "2025-05-02"),  # no month any more, April is empty
        (4, "2025-04-02", 2.0, 1.0, "2025-05-04"),
        (5, "2025-06-01", 0.0, 0.0, "2025-05-04"),
    ]
    rows = [(r[0], 1, 10, *r[1:]) for r in rows]
    tx = transactions(spark, rows).withColumn("comentarios", F.lit("nota"))
    got = sorted(map(tuple, loads.monthly_revenue_restatements(tx).collect()))
    assert got == known_by_month(rows)
    assert loads.monthly_revenue_restatements(tx.where("false")).collect() == []
