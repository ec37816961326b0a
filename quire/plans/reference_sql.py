"""Reference SQL for the lake's tables, stated independently of the Spark plans.

Each ``sql/<name>.sql`` file is a query over the source tables (``reviews``,
``books``, ``authors``, ``review_feed``) and the other named results it uses.
`reference_sql` inlines those as common table expressions, giving one
self-contained statement that a SQL engine such as DuckDB can run over the
source tables to cross-check a result.
"""

from __future__ import annotations

import re
from importlib import resources

# Named results each reference query reads, besides the source tables.
DEPENDS = {
    "curated_reviews": ("reviews_clean", "book_authors"),
    "clean_curated": ("curated_reviews",),
    "features_v1": ("clean_curated",),
    "standardized_curated": ("curated_reviews",),
    "orphan_reviews": ("reviews_clean",),
    "books_without_authors": ("book_authors",),
    "unknown_author_links": ("book_authors",),
    "duplicate_review_texts": ("reviews_clean",),
    "rating_histogram_per_book": ("reviews_clean",),
    "dated_reviews": ("reviews_clean",),
    "monthly_review_trend": ("dated_reviews",),
    "monthly": ("dated_reviews",),
    "rating_moving_average": ("monthly",),
    "user_activity_stats": ("reviews_clean",),
    "reviewer_cohorts": ("dated_reviews",),
    "user_rating_bias": ("reviews_clean",),
    "column_report": ("curated_reviews",),
    "preview_curated": ("curated_reviews",),
    "book_review_counts": ("curated_reviews",),
    "author_avg_rating": ("curated_reviews",),
    "book_review_rollup": ("standardized_curated",),
    "language_summary": ("standardized_curated",),
    "author_profile": ("book_authors", "curated_reviews"),
    "merged_aggregates": (
        "curated_reviews",
        "book_review_counts",
        "author_avg_rating",
        "review_word_count_stats",
    ),
    "review_word_count_stats": ("features_v1",),
    "book_feature_table": ("features_v1",),
    "top_books_by_reviews": ("features_v1",),
    "top_voted_reviews_per_book": ("features_v1",),
    "review_length_percentiles": ("features_v1",),
    "frequent_review_words": ("features_v1",),
    "ingest_review_feed": ("feed_classified",),
    "feed_quarantine": ("feed_classified",),
    "feed_latency_report": ("feed_classified",),
    "feed_schema_drift": ("feed_classified",),
    "stream_ingest_review_feed": ("feed_classified", "ingest_review_feed"),
    "daily_trending_books": ("stream_ingest_review_feed",),
    "windowed_feed_counts": ("stream_ingest_review_feed",),
    "stream_enrich_feed_reviews": ("stream_ingest_review_feed", "book_authors"),
    "incoming_versions": ("ingest_review_feed",),
    "upsert_review_feed": ("reviews_clean", "incoming_versions"),
    "review_version_history": ("reviews_clean", "incoming_versions"),
    "streaming_book_stats": ("upsert_review_feed",),
    "spoiler_reviews_per_book": ("reviews_clean",),
    "feed_file_health": ("feed_classified",),
    "coauthor_components": ("book_authors",),
    "author_rating_trend": ("curated_reviews",),
    "reviewer_volume_outliers": ("reviews_clean",),
    "also_reviewed_books": ("reviews_clean",),
    "ratings_at_each_delivery": ("review_version_history",),
    "dated_features": ("features_v1",),
    "earlier_reviews_with_more_votes": ("dated_features",),
}

# Gold chain from reviews_clean to features_v1, in order.
_GOLD_CHAIN = ("book_authors", "curated_reviews", "clean_curated")


def _text(name: str) -> str:
    body = resources.files("quire.plans").joinpath("sql", f"{name}.sql").read_text()
    return "\n".join(line for line in body.splitlines() if not line.startswith("--")).strip()


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def _compose(ctes: list[tuple[str, str]], final: str) -> str:
    if not ctes:
        return final
    return "WITH " + ",\n".join(f"{n} AS (\n{t}\n)" for n, t in ctes) + "\n" + final


def _renamed(text: str, old: str, new: str) -> str:
    return re.sub(rf"\b{old}\b", new, text)


def reference_sql(name: str) -> str:
    """One statement computing ``name`` from the source tables."""
    chain: list[str] = []
    _order(name, chain)
    return _compose([(dep, _text(dep)) for dep in chain[:-1]], _text(name))


def refreshed_features_sql() -> str:
    """features_v1 computed with the feed-merged reviews in place of reviews_clean."""
    merge_deps: list[str] = []
    _order("incoming_versions", merge_deps)
    ctes = [("snapshot_clean", _text("reviews_clean"))]
    ctes += [(d, _text(d)) for d in merge_deps]
    ctes.append(("reviews_clean", _renamed(_text("upsert_review_feed"), "reviews_clean", "snapshot_clean")))
    ctes += [(d, _text(d)) for d in _GOLD_CHAIN]
    return _compose(ctes, _text("features_v1"))


def available() -> list[str]:
    """Names that have reference SQL."""
    root = resources.files("quire.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))
