"""Early edits and sessions against plain Python, with lines arriving over several runs."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

import pytest

from quire.sources.feed import FEED_ROWS_SCHEMA
from quire.streaming import reader_streams as streams

from .feed_model import review_time
from .test_streaming import _first_rows


def _edits(rows):
    first, out = {}, set()
    for seq, at, review, _, _, rating, *_ in sorted(rows, key=lambda r: r[0]):
        if review is None:
            continue
        if review not in first:
            first[review] = (seq, at, rating)
        elif at - first[review][1] <= timedelta(hours=168):
            out.add((review, first[review][0], seq, first[review][2], rating))
    return out


def _sessions(rows):
    lines, out = defaultdict(list), set()
    for _, _, _, user, book, _, _, _, updated, _ in rows:
        if user is not None and (at := review_time(updated)):
            lines[user].append((at, book))
    for user, own in lines.items():
        own.sort(key=lambda x: x[0])
        run = [own[0]]
        for line in [*own[1:], None]:
            if line and line[0] - run[-1][0] < timedelta(minutes=30):
                run.append(line)
                continue
            out.add((user, run[0][0], run[-1][0], len(run), len({b for _, b in run if b is not None})))
            run = [line]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs(spark, data_root, folder):
    lake = os.path.join(data_root, folder)
    rows = list(_first_rows(lake).values())
    for _ in range(2):  # a second run finds nothing new
        assert {tuple(r) for r in streams.early_review_edits(spark, lake).collect()} == _edits(rows)
        assert {tuple(r) for r in streams.reviewing_sessions(spark, lake).collect()} == _sessions(rows)


def test_lines_of_one_session_over_several_runs(spark, scratch_dir):
    # Made-up lines: gaps of 29 and 30 minutes, and late lines that join sessions.
    def row(seq, minute, arrived_hour, rating):
        text = f"Sun Jan 05 {10 + minute // 60:02d}:{minute % 60:02d}:00 +0000 2025"
        day, hour = divmod(arrived_hour, 24)
        return (seq, f"2025-01-{6 + day:02d} {hour:02d}:00:00", "r", "u", f"b{seq % 2}", rating, "text", text, text, 0)

    rows = [row(1, 0, 0, 5), row(2, 58, 1, None), row(3, 29, 100, 3), row(4, 88, 168, 2), row(5, 200, 169, 1), row(6, 171, 400, 4)]
    silver = f"{scratch_dir}/silver"
    names = FEED_ROWS_SCHEMA.names
    for part in ([rows[0], rows[1]], [rows[2]], [rows[3], rows[4]], [rows[5]]):
        table = spark.createDataFrame(part, ", ".join(f"{n} {'string' if n == 'received_at' else FEED_ROWS_SCHEMA[n].dataType.simpleString()}" for n in names))
        table.withColumn("received_at", table["received_at"].cast("timestamp")).select(*names).coalesce(1).write.mode("append").parquet(silver)
        streams.start_early_edits(spark, silver, f"{scratch_dir}/edits", f"{scratch_dir}/c1").awaitTermination()
        streams.start_sessions(spark, silver, f"{scratch_dir}/sessions", f"{scratch_dir}/c2").awaitTermination()
    edits = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/edits").collect()}
    assert edits == {("r", 1, 2, 5, None), ("r", 1, 3, 5, 3), ("r", 1, 4, 5, 2)}
    found = sorted((r["lines"], r["books"]) for r in spark.read.parquet(f"{scratch_dir}/sessions").collect())
    assert found == [(1, 1), (2, 2), (3, 2)]
