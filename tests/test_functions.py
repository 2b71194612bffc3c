"""Column rules on small rows built here, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vatio.functions import (
    email_domain,
    is_valid_email,
    normalized_phone,
    strip_accents,
    text_date,
    text_number,
    title_case,
)


def values(spark, items, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_accents_only_twelve_letters(spark, ansi):
    changed, others = "áéíóúñÁÉÍÓÚÑ", "äèîõüçÄÈÎÕÜÇ"
    assert values(spark, [changed, others, "e\u0301", None], strip_accents) == ["aeiounAEIOUN", others, "e\u0301", None]


def test_title_case_only_space_starts_a_word(spark, ansi):
    got = values(spark, ["o'neil ANA-maria", "de la CRUZ", "a\tb  c", " x"], title_case)
    assert got == ["O'neil Ana-maria", "De La Cruz", "A\tb  C", " X"]


def test_email_pattern_as_written(spark, ansi):
    keep = ["a..b@x.co", "A+1@X.COM", "a@x.co\n", "%@-.aa", "a@x.y.z.co"]
    drop = ["a@", "@x.co", "a@.c", "peña@x.co", "a@x.c", " a@x.co", "a@x.co\r", "a@x.co\n\n", "a b@x.co", "a@x.c0"]
    assert values(spark, keep, is_valid_email) == [True] * len(keep)
    assert values(spark, drop, is_valid_email) == [False] * len(drop)
    assert values(spark, [None], is_valid_email) == [None]


def test_email_domain(spark):
    assert values(spark, ["U+1@SUB.Mail.COM\n", "a@b@c.co"], email_domain) == ["sub.mail.com", "c.co"]


def test_phone_rule_by_length(spark, ansi):
    got = values(spark, ["573001234567", "3001234567", "ab-1234567", "+573001234567", "1234567", None],
                 normalized_phone)
    assert got == ["3001234567", "3001234567", "ab-1234567", "+573001234567", "1234567", None]


def test_phone_from_bigint_keeps_digits(spark, ansi):
    assert values(spark, [570012345678], normalized_phone, "bigint") == ["0012345678"]


def test_dates(spark, ansi):
    items = ["2024-5-7", "2024-05-07T23:30:00-05:00", " 2024-05-07 ", "2024-05-07 12:34:56",
             "2024-05-07\t", "07/05/2024", "2024-02-30", "", "sin fecha", None, "2024-05-07x"]
    d = dt.date(2024, 5, 7)
    assert values(spark, items, text_date) == [d, d, d, d, d, None, None, None, None, None, None]


NUMBER_WORDS = """
cero uno dos tres cuatro cinco seis siete ocho nueve diez once doce trece catorce quince dieciséis
diecisiete dieciocho diecinueve veinte veintiuno veintidós veintitrés veinticuatro veinticinco
veintiséis veintisiete veintiocho veintinueve treinta cuarenta cincuenta sesenta setenta ochenta
noventa cien doscientos trescientos cuatrocientos quinientos seiscientos setecientos ochocientos
novecientos mil
""".split()


def test_number_words_each(spark, ansi):
    """From 0 to 30 one by one, then by tens, hundreds and the thousand."""
    expected = [*range(30), *range(30, 100, 10), *range(100, 1001, 100)]
    assert values(spark, NUMBER_WORDS, text_number) == expected
    assert values(spark, [word.upper() for word in NUMBER_WORDS], text_number) == expected


def test_number_text(spark, ansi):
    items = ["12,5", "1,234", " 12 ", "1e3", ".5", "-3,5", "+7", "12.", "16777217"]
    want = [12.5, 1.234, 12.0, 1000.0, 0.5, -3.5, 7.0, 12.0, 16777216.0]
    assert values(spark, items, text_number) == pytest.approx(want, rel=1e-6)


def test_number_unreadable(spark, ansi):
    items = ["veintidos", " mil", "treinta y uno", "1.234,56", "1f", "0x1p3", "", "nan", "inf",
             "1_000", "N/A", "$ 215.742", "12f", None]
    assert values(spark, items, text_number) == [None] * len(items)


def test_number_rounds_to_float32(spark):
    assert values(spark, ["1234567.89"], text_number) == [1234567.875]
