"""Streaming jobs over the feed, checked against plain-Python statements of
their results, including a restart with more feed files arriving."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quire.plans.reference_sql import reference_sql
from quire.sources.feed import FEED_ROWS_SCHEMA
from quire.streaming import feed_stream as fs
from quire.streaming import state_functions

from .conftest import duck_views
from .feed_model import classify, review_time
from .test_feed import _clean, _feed, _incoming


def _first_rows(d):
    seen, out = set(), {}
    for s, f, n, t, line in sorted(_feed(d)):
        if line in seen:
            continue
        seen.add(line)
        reason, obj = classify(line)
        if reason is None:
            out[s] = (s, t, obj.get("review_id"), obj.get("user_id"), obj.get("book_id"),
                      obj.get("rating"), obj.get("review_text"), obj.get("date_added"),
                      obj.get("date_updated"), obj.get("n_votes"))
    return out


def _split_feed(spark, d, root, parts):
    """Write the feed as several files in seq_no order, as arrivals would."""
    feed = pq.read_table(os.path.join(d, "review_feed.parquet")).sort_by("seq_no")
    bounds = [round(i * feed.num_rows / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        path = os.path.join(root, f"part-{i:03d}.parquet")
        pq.write_table(feed.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        files.append(path)
    return files


def test_lines_of_one_large_file_are_dealt_out_before_parsing(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "review_feed.parquet"))
    for found in (fs.first_delivered_rows(lines), fs.rejected_lines(lines)):
        plan = found._jdf.queryExecution().optimizedPlan().toString().lower()
        dealt = max(plan.rfind(step) for step in ("flatmapgroups", "repartition"))
        assert -1 < plan.rfind("parsejson") < dealt  # steps nearer to the input stand lower


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_ingest_resumes_without_loss_or_duplicates(spark, data_root, folder, scratch_dir):
    d = os.path.join(data_root, folder)
    staged = os.path.join(scratch_dir, "staged")
    incoming = os.path.join(scratch_dir, "feed")
    os.makedirs(staged)
    os.makedirs(incoming)
    files = _split_feed(spark, d, staged, 4)
    silver, bad, ck = (os.path.join(scratch_dir, x) for x in ("silver", "bad", "ck"))
    for i, f in enumerate(files):
        os.link(f, os.path.join(incoming, os.path.basename(f)))
        # Each run stops once the files present so far are processed.
        for q in fs.start_ingest(spark, incoming, silver, bad, ck, max_files_per_trigger=1):
            q.awaitTermination()
    got = {r[0]: tuple(r) for r in spark.read.schema(FEED_ROWS_SCHEMA).parquet(silver).collect()}
    assert got == _first_rows(d)
    quarantined = spark.read.parquet(bad).count()
    assert quarantined == sum(1 for *_, line in _feed(d) if classify(line)[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streaming_book_stats(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = _merged_stats(d)
    got = {r[0]: (r[0], round(r[1], 9), r[2]) for r in fs.streaming_book_stats(spark, d).collect()}
    assert got == want
    again = {r[0]: (r[0], round(r[1], 9), r[2]) for r in fs.streaming_book_stats(spark, d).collect()}
    assert again == got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windowed_feed_counts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = defaultdict(lambda: [0, 0])
    for s, t, *rest in _first_rows(d).values():
        ts = review_time(rest[6])
        if ts is None:
            continue
        start = datetime(ts.year, ts.month, ts.day)
        end = start + timedelta(days=1)
        want[start][0 if t < end + timedelta(days=2) else 1] += 1
    got = {r[0]: [r[2], r[3]] for r in fs.windowed_feed_counts(spark, d).collect()}
    assert got == dict(want)
    assert all(r[1] - r[0] == timedelta(days=1) for r in fs.windowed_feed_counts(spark, d).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_enrichment_joins_like_curation(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = []
    for s, t, rid, uid, bid, rating, text, added, updated, votes in _first_rows(d).values():
        stripped = text.strip(" ") if isinstance(text, str) else None
        if rid is None or bid is None or uid is None or rating is None or not 1 <= rating <= 5:
            continue
        if stripped is None or len(stripped) < 10:
            continue
        rows.append({"seq_no": s, "review_id": rid, "book_id": bid, "user_id": uid, "rating": rating,
                     "review_text": stripped, "n_votes": None if votes is None else str(votes),
                     "date_added": added})
    con = duck_views(d)
    con.register("arrivals", pd.DataFrame(rows))
    sql = reference_sql("curated_reviews").replace("FROM reviews_clean r", "FROM arrivals r").replace(
        "SELECT r.review_id,", "SELECT r.seq_no, r.review_id,"
    )
    want = Counter(tuple(r) for r in con.execute(sql).fetchall())
    got = Counter(tuple(r) for r in fs.stream_enrich_feed_reviews(spark, d).collect())
    assert got == want


def test_state_function_columns_match_the_feed_schema():
    from quire.streaming.state_functions import FEED_ROW_COLUMNS

    assert FEED_ROW_COLUMNS == tuple(f.name for f in FEED_ROWS_SCHEMA.fields)


def _merged_stats(d):
    merged = _clean(d)
    latest = {}
    for vts, s, row in _incoming(d):
        key = (vts is not None, vts or 0, s)
        if row[0] not in latest or key > latest[row[0]][0]:
            latest[row[0]] = (key, row)
    for rid, (_, row) in latest.items():
        merged[rid] = row
    per = defaultdict(list)
    for row in merged.values():
        per[row[1]].append(row[3])
    return {b: (b, round(sum(v) / len(v), 9), len(v)) for b, v in per.items()}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_book_stats_and_window_counts_resume_across_restarts(spark, data_root, folder, scratch_dir):
    from quire.plans.lake import read_source
    from quire.plans.silver import clean_reviews
    from quire.sources.tables import write_table

    d = os.path.join(data_root, folder)
    staged, incoming = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "feed")
    os.makedirs(staged)
    os.makedirs(incoming)
    snapshot = os.path.join(scratch_dir, "snapshot")
    write_table(clean_reviews(read_source(spark, d, "reviews")), snapshot)
    out = {k: os.path.join(scratch_dir, k) for k in ("silver", "bad", "ck", "stats", "counts")}
    for f in _split_feed(spark, d, staged, 4):
        os.link(f, os.path.join(incoming, os.path.basename(f)))
        # Each run stops once the files present so far are processed.
        queries = fs.start_ingest(spark, incoming, out["silver"], out["bad"], out["ck"])
        queries.append(fs.start_book_stats(spark, snapshot, incoming, out["stats"], out["ck"], max_files_per_trigger=1))
        for q in queries:
            q.awaitTermination()
        fs.start_window_counts(spark, out["silver"], out["counts"], out["ck"]).awaitTermination()
    got = {r[0]: (r[0], round(r[1], 9), r[2]) for r in fs.book_stats_from_versions(spark, out["stats"]).collect()}
    assert got == _merged_stats(d)
    want = defaultdict(lambda: [0, 0])
    for s, t, *rest in _first_rows(d).values():
        ts = review_time(rest[6])
        if ts is not None:
            start = datetime(ts.year, ts.month, ts.day)
            want[start][0 if t < start + timedelta(days=3) else 1] += 1
    counts = {r[0]: [r[2], r[3]] for r in fs.window_counts_from_updates(spark, out["counts"]).collect()}
    assert counts == dict(want)


def test_lines_are_compared_in_groups_not_one_by_one():
    """Made-up lines: one call finds the first delivery of each of several lines."""
    lines = pa.table({"_line_key": [b"a", b"b", b"a", b"c", b"b"], "seq_no": [5, 2, 3, 9, 4]})
    found = state_functions.first_deliveries(lines).to_pylist()
    assert {row["_line_key"]: row["seq_no"] for row in found} == {b"a": 3, b"b": 2, b"c": 9}
    assert len(found) == 3
