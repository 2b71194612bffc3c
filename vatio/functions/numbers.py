"""Reading amounts and consumption written as text, including Spanish number words.

The rule, in order:

1. Lower-case the text without trimming it; if it is one of the 47 number words, take
   that value. Accents are required and compounds are not words ("veintidos",
   "treinta y uno" and "dos mil" miss).
2. Otherwise replace every comma by a dot and take the number if the text then matches
   NUMBER_PATTERN (surrounding ASCII white space allowed). "1,234" is 1.234 and
   "1.234,56" is unreadable. "nan", "inf", "1_000", "12f" and hex floats are unreadable.
3. Anything else, null included, gives null; the curation then fills 0.

Everything is a built-in expression: the word table is a literal map folded into the
plan, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Spanish number words and their values, as the curation reads them.
SPANISH_NUMBER_WORDS = {
    "cero": 0, "uno": 1, "dos": 2, "tres": 3, "cuatro": 4,
    "cinco": 5, "seis": 6, "siete": 7, "ocho": 8, "nueve": 9,
    "diez": 10, "once": 11, "doce": 12, "trece": 13, "catorce": 14,
    "quince": 15, "dieciséis": 16, "diecisiete": 17, "dieciocho": 18,
    "diecinueve": 19, "veinte": 20, "veintiuno": 21, "veintidós": 22,
    "veintitrés": 23, "veinticuatro": 24, "veinticinco": 25,
    "veintiséis": 26, "veintisiete": 27, "veintiocho": 28,
    "veintinueve": 29, "treinta": 30, "cuarenta": 40, "cincuenta": 50,
    "sesenta": 60, "setenta": 70, "ochenta": 80, "noventa": 90,
    "cien": 100, "doscientos": 200, "trescientos": 300,
    "cuatrocientos": 400, "quinientos": 500, "seiscientos": 600,
    "setecientos": 700, "ochocientos": 800, "novecientos": 900,
    "mil": 1000,
}

# Decimal text accepted after commas become dots: optional sign, digits with an optional
# point (or a point and digits), optional exponent, surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _word_map() -> Column:
    pairs = []
    for word, value in SPANISH_NUMBER_WORDS.items():
        pairs += [F.lit(word), F.lit(float(value))]
    return F.create_map(*pairs)


def number_word_value(c: str | Column) -> Column:
    """The value of a Spanish number word (lower-cased, untrimmed), else null."""
    return F.try_element_at(_word_map(), F.lower(_col(c)))


def decimal_text_value(c: str | Column) -> Column:
    """The number written as decimal text with a comma or dot decimal mark, else null."""
    dotted = F.translate(_col(c), ",", ".")
    # Spark's cast trims the surrounding white space the pattern allows
    return F.when(dotted.rlike(NUMBER_PATTERN), dotted.try_cast("double"))


def text_number(c: str | Column, dtype: str = "float") -> Column:
    """Parse a text column by the rule in the module docstring, as ``dtype``.

    The value is read as a double and then rounded to ``dtype`` (32-bit float by
    default, as the curated tables store it)."""
    s = _col(c)
    return F.coalesce(number_word_value(s), decimal_text_value(s)).cast(dtype)


def is_readable_number(c: str | Column) -> Column:
    """True when the text gives a number under the rule (null for null input)."""
    s = _col(c)
    return number_word_value(s).isNotNull() | decimal_text_value(s).isNotNull()
