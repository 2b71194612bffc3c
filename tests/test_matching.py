"""Customers recognised across exports. All people here are made up for the test."""

import random

import pytest

from helpers import CUSTOMER_DDL
from vatio.operators import matching
from vatio.operators.matching import customer_probable_matches

FIRST = "Ana Luis Marta Jorge Elena Pablo Rosa Diego Clara Iván Nuria Óscar Lucía Hugo Alba Mario".split()
LAST = "Acosta Benítez Cano Duarte Espinosa Fuentes Gallego Herrera Ibarra Jurado Lozano Medina".split()


def people(count):
    rnd = random.Random(4)
    rows = []
    for k in range(count):
        name = f"{rnd.choice(FIRST)} {rnd.choice(LAST)} {rnd.choice(LAST)}"
        email = f"{name.lower().replace(' ', '.')}{rnd.randrange(1000)}@correo.test"
        rows.append((k, name, rnd.choice(["residencial", "comercial"]), email, f"3{rnd.randrange(10**9):09d}"))
    return rows


def mistyped(text, at):
    return text[:at] + text[at + 1 :]


@pytest.fixture(scope="module")
def earlier():
    return people(600)


def matches(spark, earlier, later):
    frames = (spark.createDataFrame(rows, CUSTOMER_DDL) for rows in (earlier, later))
    return {r.new_id: (r.cliente_id, r.probability) for r in customer_probable_matches(*frames).collect()}


def test_changed_and_mistyped_customers_are_found(spark, earlier):
    later = []
    for k, name, kind, email, phone in earlier:
        change = k % 5
        later.append((
            k + 10_000, mistyped(name, 2 + k % 6) if change in (1, 4) else f" {name.upper()} ", kind,
            None if change == 2 else mistyped(email, k % 9) if change == 4 else email,
            "+57" + phone if change == 0 else f"3{k:09d}" if change == 3 else mistyped(phone, 2) if change == 4 else phone,
        ))
    later += [(90_000, "Zacarías Yepes", "oficial", "zy@otro.test", "6011112233"), (90_001, None, None, None, None), (None, *earlier[0][1:])]
    found = matches(spark, earlier, later)
    right = sum(new == old + 10_000 for new, (old, _) in found.items())
    assert right >= 0.97 * len(earlier) and right >= 0.99 * len(found)
    assert not {90_000, 90_001, None} & set(found)
    assert all(0.5 <= p <= 1 for _, p in found.values())


def test_new_numbers_and_spelling_change_nothing_else(spark, earlier):
    later = [(k, name.upper(), kind.title(), email, phone) for k, name, kind, email, phone in earlier[::2]]
    found = matches(spark, earlier, later)
    renumbered = matches(spark, [(k + 7_000, *r) for k, *r in earlier], [(k * 3, n.lower(), *r) for k, n, *r in later])
    assert {new * 3: (old + 7_000, pytest.approx(p)) for new, (old, p) in found.items()} == renumbered


def test_empty_exports(spark, earlier):
    assert matches(spark, [], earlier[:3]) == {} == matches(spark, earlier[:3], [])


def test_pairs_of_a_shared_key_are_not_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(matching, "cut_lineage", lambda df: stored.append(df.count()) or df)
    # 50 customers of one phone in both exports are 2,500 pairs
    office = [(k, f"{chr(97 + k % 25) * 4} {k:04d}", "oficial", None, "6011112233") for k in range(50)]
    matches(spark, office, [(k + 100, *row) for k, *row in office])
    assert sum(stored) <= 50 * 3  # a name is equal, close or different


def test_customers_exported_often_are_compared_alike(spark, earlier, monkeypatch):
    before = earlier[:200] + [(3, *row) for _, *row in earlier[200:230]]
    later = [(k + 1000, mistyped(name, 2), *row) for k, name, *row in before]
    found = matches(spark, before, later)
    assert len(found) > 190 and found[1003][0] == 3
    for most_rows in (0, 1000):  # all customers by pair, then none
        monkeypatch.setattr(matching, "MOST_ROWS", most_rows)
        assert matches(spark, before, later) == {new: (old, pytest.approx(p)) for new, (old, p) in found.items()}
