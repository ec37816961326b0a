"""Bronze JSON files: declared-schema ingest and raw line reads.  The review
lines below are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quire.functions import parse_timestamp
from quire.operators.clean import cast_columns
from quire.sources.feed import classify_lines, ingest_json, read_json_lines

LINES = [
    '{"review_id": "r1", "user_id": "u1", "book_id": "b1", "rating": 4, "review_text": "caf\\u00e9 ok", "n_votes": 2}',
    '{"review_id": "r2", "rating": 5, "extra": true}',
    '{"review_id": "r3", "rating": "five"}',
    'not json at all',
]


def _write(folder):
    os.makedirs(folder)
    with open(os.path.join(folder, "reviews-00-000.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES[:2]) + "\n")
    with open(os.path.join(folder, "reviews-01-000.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES[2:]) + "\n")


def test_ingest_json_keeps_bad_records(spark, scratch_dir):
    src = os.path.join(scratch_dir, "bronze")
    _write(src)
    out = ingest_json(spark, src, os.path.join(scratch_dir, "silver"))
    rows = {r.review_id: r for r in out.collect() if r.review_id}
    assert rows["r1"].rating == 4 and rows["r1"].review_text == "café ok" and rows["r1"].n_votes == 2
    assert rows["r2"].rating == 5
    assert out.where(F.col("_corrupt_record").isNotNull()).count() == 2


def test_json_lines_keep_file_and_line_numbers(spark, scratch_dir):
    src = os.path.join(scratch_dir, "bronze")
    _write(src)
    lines = read_json_lines(spark, src)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    assert [(f, n) for f, n, _ in got] == [
        ("reviews-00-000.json", 0), ("reviews-00-000.json", 1),
        ("reviews-01-000.json", 0), ("reviews-01-000.json", 1),
    ]
    reasons = {r.line: r.reason for r in classify_lines(lines).collect()}
    assert reasons == {LINES[0]: None, LINES[1]: None, LINES[2]: "bad_type", LINES[3]: "not_object"}
    assert lines.select("seq_no").distinct().count() == 4


def test_cast_columns_and_timestamps(spark):
    df = spark.createDataFrame([(" 7 ", "x", "2024-01-02 03:04:05")], "n string, s string, t string")
    row = cast_columns(df, {"n": "int", "s": "int"}).select(
        "n", "s", parse_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("t"),
        parse_timestamp("s", "yyyy").alias("bad"),
    ).first()
    assert row.n == 7 and row.s is None and row.t is not None and row.bad is None
