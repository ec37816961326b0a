"""Approximate aggregates within their error bounds, and catalog deduplication."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from quire.plans import inputs, reports
from quire.plans.reference_sql import reference_sql

from .conftest import duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = dict(duck_views(d).execute(
        f"SELECT book_id, count(DISTINCT user_id) FROM ({reference_sql('reviews_clean')}) GROUP BY book_id"
    ).fetchall())
    got = {r[0]: r[1] for r in reports.approx_distinct_reviewers_per_book(spark, d).collect()}
    assert set(got) == set(exact)
    for book, n in exact.items():
        assert abs(got[book] - n) <= max(0.05 * n, 2), (book, got[book], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lengths = defaultdict(list)
    for book, n in inputs.features_v1(spark, d).select("book_id", "review_length").collect():
        lengths[book].append(n)
    got = {r[0]: (r[1], r[2]) for r in reports.approx_review_length_quantiles(spark, d).collect()}
    assert set(got) == set(lengths)
    for book, values in lengths.items():
        n = len(values)
        for q, v in zip((0.5, 0.9), got[book]):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n, (book, q, v, sorted(values))


def _nulls_last(v):
    return (v is None, v if v is not None else "")


def _list_key(authors):
    if authors is None:
        return (1, ())
    return (0, tuple(
        (_nulls_last(e["author_id"] if e else None), _nulls_last(e["role"] if e else None)) for e in authors
    ))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_books_picks_first_listing(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{d}/books.parquet')").fetchall()
    cols = ["book_id", "title", "author_name", "authors", "language_code", "publication_year",
            "num_pages", "publisher", "format"]
    listings = Counter(r[0] for r in rows)
    best = {}
    order = ["title", "author_name", "language_code", "publication_year", "num_pages", "publisher", "format"]
    for r in rows:
        rec = dict(zip(cols, r))
        key = tuple(_nulls_last(rec[c]) for c in order) + (_list_key(rec["authors"]),)
        if rec["book_id"] not in best or key < best[rec["book_id"]][0]:
            best[rec["book_id"]] = (key, rec)
    got = {r["book_id"]: r.asDict(recursive=True) for r in reports.dedupe_books(spark, d).collect()}
    assert set(got) == set(best)
    for book, (_, rec) in best.items():
        g = got[book]
        assert g["listings"] == listings[book]
        for c in cols:
            want = rec[c]
            if c == "authors" and want is not None:
                want = [dict(e) if e is not None else None for e in want]
            assert g[c] == want, (book, c)
