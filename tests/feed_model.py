"""A plain-Python statement of feed ingestion, for checking the Spark jobs.

It parses each line with the standard json module and applies the declared
key types directly, row by row, on the small test tables.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

STRING_KEYS = ("user_id", "book_id", "review_id", "review_text", "date_added", "date_updated")
INT_KEYS = ("rating", "n_votes")


def _reject_constant(_):
    raise ValueError("not JSON")


def classify(line: str):
    """(reason, record) for one raw line; reason is None when accepted."""
    try:
        obj = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    for k in STRING_KEYS:
        v = obj.get(k)
        if v is not None and not isinstance(v, str):
            return "bad_type", None
    for k in INT_KEYS:
        v = obj.get(k)
        if v is None:
            continue
        if isinstance(v, bool) or not isinstance(v, int) or not -(2**31) <= v < 2**31:
            return "bad_type", None
    return None, obj


def review_time(text):
    """Instant of 'EEE MMM dd HH:mm:ss Z yyyy' text (UTC, naive), else None."""
    if not isinstance(text, str) or len(text) < 4:
        return None
    if text[:4].lower() not in {d + " " for d in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")}:
        return None
    try:
        t = datetime.strptime(text[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def utc(ts: datetime) -> datetime:
    """A timestamp read from parquet as naive UTC."""
    if ts.tzinfo is not None:
        return ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts
