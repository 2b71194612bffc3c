"""Text rules of the curation jobs, as Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve Spanish letters that accent stripping replaces, and their plain letters,
# position by position. Nothing else changes: ü, à and combining marks stay.
ACCENTED_LETTERS = "áéíóúÁÉÍÓÚñÑ"
PLAIN_LETTERS = "aeiouAEIOUnN"

# The email pattern the customer curation keeps. Values are matched as written: not
# trimmed and not lower-cased.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Java regex flag (?d), UNIX_LINES: only "\n" ends a line, so "$" accepts one final line
# feed and nothing else (not "\r", not U+2028).
_UNIX_LINES = "(?d)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c: str | Column) -> Column:
    """Replace only the twelve Spanish accented letters by their plain letters."""
    return F.translate(_col(c), ACCENTED_LETTERS, PLAIN_LETTERS)


def title_case(c: str | Column) -> Column:
    """Lower-case everything, then upper-case the first character and each character
    after a space. Tabs, hyphens and apostrophes do not start a word."""
    return F.initcap(_col(c))


def is_valid_email(c: str | Column) -> Column:
    """True when the value matches EMAIL_PATTERN as written; one final line feed is
    ignored in the match (and kept in the value). Null gives null, which filters drop."""
    return _col(c).rlike(_UNIX_LINES + EMAIL_PATTERN)


def email_domain(c: str | Column) -> Column:
    """Text after the last '@', without a final line feed, lower-cased."""
    without_lf = F.regexp_replace(_col(c), r"\n$", "")
    return F.lower(F.substring_index(without_lf, "@", -1))


def normalized_phone(c: str | Column) -> Column:
    """A value of exactly 12 characters loses its first two; others stay as they are.

    The value is read as text first, so a numeric column keeps its digits as written by
    the cast (a bigint loses nothing it still has)."""
    s = _col(c).cast("string")
    return F.when(F.length(s) == 12, F.substring(s, 3, 10)).otherwise(s)


def is_valid_phone(c: str | Column) -> Column:
    """True when the normalised phone has exactly 10 characters, whatever they are."""
    return F.length(normalized_phone(c)) == 10


def is_blank(c: str | Column) -> Column:
    """Empty after removing spaces at both ends (tabs are kept, so a tab is not blank)."""
    return F.trim(_col(c).cast("string")) == ""
