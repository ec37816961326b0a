"""Parsing rules for the text columns of the review lake.

Every rule here is a Column expression built from Spark's own functions, so it
runs inside whole-stage code generation and never fails a job on dirty input:
a value that does not follow the rule becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text as raw exports write it: optional U+0020 padding, an optional
# sign, digits, optionally a '.' with any number of digits.  The integer part
# is kept, so ' 4 ' -> 4, '4.5' -> 4 and '3.0' -> 3.  `\z` (not `$`) so that
# a trailing line feed does not sneak through.
INT_TEXT_PATTERN = r"^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z"

# Layout of review timestamps, e.g. 'Sun Aug 08 04:51:05 -0400 2021'.
REVIEW_TIME_LAYOUT = "EEE MMM dd HH:mm:ss Z yyyy"
# Spark refuses to parse day-of-week names, so the three-letter day and its
# space are checked by a pattern and the rest is parsed with this layout.
_REVIEW_TIME_TAIL = "MMM dd HH:mm:ss Z yyyy"
# English three-letter day names accepted in front of the timestamp.
_DAY_NAME_PATTERN = r"(?i)^(mon|tue|wed|thu|fri|sat|sun) "

_SECONDS_PER_DAY = 86400


def parse_int_text(c: Column | str) -> Column:
    """Integer value of a text (or numeric) column by the integer-text rule.

    NULL when the text does not follow the rule or overflows a 32-bit int.
    Numbers are rendered as text first, so 4.5 and '4.5' agree.
    """
    text = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(text.cast("string"), INT_TEXT_PATTERN, 1)
    return digits.try_cast("int")


def parse_review_time(c: Column | str) -> Column:
    """Instant written as 'EEE MMM dd HH:mm:ss Z yyyy', offset applied.

    The day name must be an English three-letter abbreviation but is not
    checked against the date.  Any other text gives NULL.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    tail = F.substring(text, 5, 1 << 20)
    parsed = F.try_to_timestamp(tail, F.lit(_REVIEW_TIME_TAIL))
    return F.when(text.rlike(_DAY_NAME_PATTERN), parsed)


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Instant of a text in the datetime pattern ``fmt``; NULL when it does not
    parse (never an error, whatever the session's ANSI setting)."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.try_to_timestamp(text, F.lit(fmt))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(t) / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def date_start_instant(d: Column | str) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    day = F.col(d) if isinstance(d, str) else d
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(_SECONDS_PER_DAY))
