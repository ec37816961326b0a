"""Jobs on top of the Gold features, against plain statements of their rules."""

from __future__ import annotations

import os
import unicodedata
from math import log

import pytest
from quire.plans.intake import load_json_files

FOLDERS = ["sf0.01", "odd"]


def test_json_files_load_once_as_they_arrive(spark, scratch_dir):
    """The reviews in these files are made up for the test."""
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    files = {
        "reviews-2025-01-01.json": '{"review_id":"a","rating":4}\n\nnot json\n{"review_id":"b"}\n',
        "reviews-2025-01-02.json": '{"review_id":"a","rating":5}\r\n{"review_id":"c"}{"review_id":"d"}\n{"review_id":"e"}',
    }

    def load(name: str) -> list[tuple]:
        places = [os.path.join(scratch_dir, name, part) for part in ("silver", "bad", "progress")]
        rows = load_json_files(spark, folder, *places).select("file_name", "line_no", "review_id", "rating").collect()
        return sorted(map(tuple, rows), key=str)

    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)
        load("growing")
    first, second = files
    expected = [(first, 0, "a", 4), (first, 3, "b", None), (second, 0, "a", 5), (second, 2, "e", None)]
    assert load("growing") == load("at_once") == expected
    bad = spark.read.parquet(os.path.join(scratch_dir, "growing", "bad"))
    assert {(row["file_name"], row["line_no"]) for row in bad.collect()} == {(first, 1), (first, 2), (second, 1)}
