"""Reports and data-quality checks against their reference SQL."""

from __future__ import annotations

import os

import pytest

from quire.plans import reports
from quire.plans.reference_sql import reference_sql

from .conftest import duck_views
from .helpers import assert_same_rows, duck_rows, spark_rows

# Report job and the reference SQL stating its result.
CASES = {
    "profile_reviews": reports.profile_reviews,
    "conflicting_duplicate_reviews": reports.conflicting_duplicate_reviews,
    "rating_cast_failures": reports.rating_cast_failures,
    "date_parse_failures": reports.date_parse_failures,
    "author_namesakes": reports.author_namesakes,
    "author_name_mismatches": reports.author_name_mismatches,
    "books_without_authors": reports.books_without_authors,
    "unknown_author_links": reports.unknown_author_links,
    "orphan_reviews": reports.orphan_reviews,
    "duplicate_review_texts": reports.duplicate_review_texts,
    "rating_histogram_per_book": reports.rating_histogram_per_book,
    "monthly_review_trend": reports.monthly_review_trend,
    "rating_moving_average": reports.rating_moving_average,
    "user_activity_stats": reports.user_activity_stats,
    "reviewer_cohorts": reports.reviewer_cohorts,
    "user_rating_bias": reports.user_rating_bias,
    "column_report": reports.column_report,
    "preview_curated": reports.preview_curated,
    "book_review_counts": reports.book_review_counts,
    "author_avg_rating": reports.author_avg_rating,
    "standardized_curated": reports.standardize_curated,
    "book_review_rollup": reports.book_review_rollup,
    "language_summary": reports.language_summary,
    "author_profile": reports.author_profile,
    "merged_aggregates": reports.merged_aggregates,
    "review_word_count_stats": reports.review_word_count_stats,
    "book_feature_table": reports.book_feature_table,
    "top_books_by_reviews": reports.top_books_by_reviews,
    "top_voted_reviews_per_book": reports.top_voted_reviews_per_book,
    "review_length_percentiles": reports.review_length_percentiles,
    "frequent_review_words": reports.frequent_review_words,
    "spoiler_reviews_per_book": reports.spoiler_reviews_per_book,
    "book_language_conflicts": reports.book_language_conflicts,
    "author_rating_trend": reports.author_rating_trend,
    "reviewer_volume_outliers": reports.reviewer_volume_outliers,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    got = CASES[name](spark, d)
    want = duck_rows(duck_views(d), reference_sql(name))
    assert_same_rows(spark_rows(got), want)
