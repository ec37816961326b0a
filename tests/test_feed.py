"""Feed ingestion, quarantine, drift, latency, trending and merges, checked
against a row-by-row Python statement of the same rules."""

from __future__ import annotations

import os

import duckdb
import pytest
from quire.plans.reference_sql import reference_sql
from quire.sources.feed import classify_lines

from .conftest import duck_views
from .feed_model import classify, review_time, utc

FOLDERS = ["sf0.01", "odd"]


def _feed(folder):
    rows = duckdb.sql(
        f"SELECT seq_no, file_name, line_no, received_at, line FROM read_parquet('{folder}/review_feed.parquet')"
    ).fetchall()
    return [(s, f, n, utc(t), line) for s, f, n, t, line in rows]


def _incoming(d):
    out = []
    for s, f, n, t, line in _feed(d):
        reason, obj = classify(line)
        if reason:
            continue
        text = obj.get("review_text")
        stripped = text.strip(" ") if isinstance(text, str) else None
        rating = obj.get("rating")
        if (
            obj.get("review_id") is None or obj.get("book_id") is None or obj.get("user_id") is None
            or rating is None or not 1 <= rating <= 5 or stripped is None or len(stripped) < 10
        ):
            continue
        n_votes = obj.get("n_votes")
        row = (obj["review_id"], obj["book_id"], obj["user_id"], rating, stripped,
               None if n_votes is None else str(n_votes), obj.get("date_added"))
        out.append((review_time(obj.get("date_updated")), s, row))
    return out


def _clean(d):
    con = duck_views(d)
    return {r[0]: tuple(r) for r in con.execute(reference_sql("reviews_clean")).fetchall()}


def test_a_line_is_exactly_one_object(spark):
    good = ['{"review_id":"r"}', ' {"review_id":"r"} ', '{"review_id":"r","rating":4}\t', "{}"]
    bad = [
        '{"review_id":"r1"}{"review_id":"r2"}', '{"review_id":"r"} {"review_id":"s"}', '{"review_id":"r"} junk }', '{"a":1}}',
        '{"a":1},{"b":2}', '{"a":1},"b":2', '{"a":1}],[{"b":2}', '{"a":1},null', '[{"a":1}]', "null", '"x"', "", " ", "{",
    ]
    lines = spark.createDataFrame([(line,) for line in good + bad], "line string")
    reasons = {row["line"]: row["reason"] for row in classify_lines(lines).select("line", "reason").collect()}
    assert [line for line in good if reasons[line]] == []
    assert [line for line in bad if reasons[line] != "not_object"] == []
