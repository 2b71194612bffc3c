"""Line-first cleaning of documents by fixed quality rules.

Each line is judged on its own: lines that look like navigation, boilerplate, shouting,
symbol noise or repetition, or that neither hold nor end a sentence, are removed. A
document is rejected when removing them costs it too much of its text, when it has fewer
than ten words, or when more than a fifth of its words stand in repeated five-word runs.

Rows are judged one by one in Arrow batches, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vatio.llm.common import by_row, text_bytes

SYMBOLS = tuple(b"#*$%&|<>"[k : k + 1] for k in range(8))
WHITE_SPACE = (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")
MENU_MARKS = frozenset(mark.encode() for mark in "|»›·•>")
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?:;…。！？")
BOILERPLATE = tuple(
    phrase.encode()
    for phrase in (
        "cookie policy",
        "uses cookies",
        "privacy policy",
        "terms of use",
        "terms of service",
        "all rights reserved",
        "enable javascript",
        "subscribe to",
        "newsletter",
        "click here",
        "read more",
        "lorem ipsum",
        "permission is hereby granted",
        "licensed under",
    )
)


@dataclass(frozen=True)
class Rules:
    """Limits of the line and document rules."""

    fewest_words: int = 10
    repeated_percent: int = 20
    lost_percent: int = 50  # of the characters in words
    menu_marks: int = 3  # separators that make a line a menu, if a quarter of its words are such
    symbol_percent: int = 20  # symbols per 100 characters in words
    boilerplate_words: int = 60  # longer lines are prose that happens to hold a stock phrase
    shouted_words: int = 4  # a line of capitals from this many words on


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that stand in a run of ``size`` words found twice or more."""
    runs = list(zip(*(words[k:] for k in range(size))))
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[tuple, int] = {}
    repeated = bytearray(len(words))
    for at, run in enumerate(runs):
        first = seen.setdefault(run, at)
        if first != at:
            repeated[first : first + size] = repeated[at : at + size] = b"\1" * size
    return sum(repeated)


def _characters(text: bytes) -> int:
    """Code points outside ASCII white space."""
    return len(text if text.isascii() else text.decode("utf-8", "replace")) - sum(map(text.count, WHITE_SPACE))


def _is_closed(line: bytes) -> bool:
    end = line.rstrip().rstrip(b"\"')]")
    for quote in ("»", "”", "’"):
        end = end.removesuffix(quote.encode())
    return end.endswith(SENTENCE_ENDS)


def line_fault(line: bytes, words: list[bytes], rules: Rules, phrases: Sequence[bytes] = BOILERPLATE) -> str | None:
    """The first rule that a line with words breaks, or None. ``phrases`` may be narrowed
    to the stock phrases that the whole text holds."""
    menu = sum(map(MENU_MARKS.__contains__, words))
    if menu >= rules.menu_marks and 4 * menu >= len(words):
        return "navigation"
    if phrases and len(words) <= rules.boilerplate_words and any(map(line.lower().__contains__, phrases)):
        return "boilerplate"
    if 100 * sum(map(line.count, SYMBOLS)) > rules.symbol_percent * sum(map(len, words)):
        return "symbols"
    if len(words) >= rules.shouted_words and line.isupper():
        return "capitals"
    if 2 * len(set(words)) < len(words) and 2 * repeated_words(words) > len(words):
        return "repetition"
    return None if b". " in line or _is_closed(line) else "punctuation"


def judge(text: bytes, rules: Rules) -> tuple:
    """Figures, verdict and cleaned text of one document."""
    words = text.split()
    word_chars, symbols, repeats = _characters(text), sum(map(text.count, SYMBOLS)), repeated_words(words)
    phrases = [*filter(text.lower().__contains__, BOILERPLATE)]
    seen: set[bytes] = set()
    kept_lines, duplicates, removed, lost = [], 0, 0, 0
    for line in text.split(b"\n"):
        line_words = line.split()
        again = bool(line_words) and line in seen
        if again or (line_words and line_fault(line, line_words, rules, phrases)):
            duplicates += again
            removed += 1
            lost += _characters(line)
        else:
            kept_lines.append(line)
        seen.add(line)
    failed = len(words) < rules.fewest_words or 100 * repeats > rules.repeated_percent * len(words)
    kept = not failed and 100 * lost <= rules.lost_percent * word_chars
    clean = b"\n".join(kept_lines).decode("utf-8", "replace")
    return len(words), word_chars, symbols, duplicates, repeats, failed, kept, removed, clean


def clean_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Rules = Rules()
) -> DataFrame:
    """Judge every document and return it without the lines that fail.

    Words are runs of anything but ASCII white space. Returns the id, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept``, ``n_removed_lines`` and ``clean_text``. A null or empty text has no words and
    fails; rows that repeat an id are judged one by one; an empty table gives no rows.
    """
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [(name, pa.int64()) for name in figures]
    fields += [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("n_removed_lines", pa.int64()), ("clean_text", pa.string())]
    rows = docs.select(F.col(id_column).alias("row"), text_bytes(text_column).alias("text"))
    schema = pa.schema([("row", to_arrow_type(rows.schema["row"].dataType)), *fields])
    names = ", ".join(f"{name} long" for name in figures)
    out = f"row {rows.schema['row'].dataType.simpleString()}, {names}, base_failed boolean, kept boolean, n_removed_lines long, clean_text string"
    judged = rows.mapInArrow(by_row(lambda: lambda key, text: (key, *judge(text, rules)), schema), out)
    return judged.withColumnRenamed("row", id_column)
