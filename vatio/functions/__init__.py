"""Column expressions used by the curation jobs and the reports."""

from vatio.functions.dates import (
    DATE_PATTERN,
    as_date,
    month_start,
    partition_spec,
    resolve_run_date,
    run_date_columns,
    text_date,
)
from vatio.functions.numbers import (
    NUMBER_PATTERN,
    SPANISH_NUMBER_WORDS,
    is_readable_number,
    text_number,
)
from vatio.functions.text import (
    ACCENTED_LETTERS,
    EMAIL_PATTERN,
    PLAIN_LETTERS,
    email_domain,
    is_blank,
    is_valid_email,
    is_valid_phone,
    normalized_phone,
    strip_accents,
    title_case,
)

__all__ = [
    "ACCENTED_LETTERS", "DATE_PATTERN", "EMAIL_PATTERN", "NUMBER_PATTERN", "PLAIN_LETTERS",
    "SPANISH_NUMBER_WORDS", "as_date", "email_domain", "is_blank", "is_readable_number",
    "is_valid_email", "is_valid_phone", "month_start", "normalized_phone", "partition_spec",
    "resolve_run_date", "run_date_columns", "strip_accents", "text_date", "text_number",
    "title_case",
]
