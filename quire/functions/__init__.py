"""Column expressions: parsing rules and text normalisation."""

from quire.functions.parse import (
    INT_TEXT_PATTERN,
    REVIEW_TIME_LAYOUT,
    date_start_instant,
    parse_int_text,
    parse_review_time,
    parse_timestamp,
    utc_date,
    utc_month_start,
)
from quire.functions.text import (
    normalize_text,
    space_words,
    strip_spaces,
    text_length,
    title_case,
    whitespace_words,
    word_count,
)

__all__ = [
    "INT_TEXT_PATTERN",
    "REVIEW_TIME_LAYOUT",
    "date_start_instant",
    "normalize_text",
    "parse_int_text",
    "parse_review_time",
    "parse_timestamp",
    "space_words",
    "strip_spaces",
    "text_length",
    "title_case",
    "utc_date",
    "utc_month_start",
    "whitespace_words",
    "word_count",
]
