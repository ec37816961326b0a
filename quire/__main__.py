"""Command line: refresh the lake, or run one job and write its result.

    spark-submit --py-files quire.zip quire/__main__.py run --lake /data/lake --out /data/lakehouse
    python -m quire job book_review_rollup --lake /data/lake --out /data/reports/rollup

``run`` writes every Silver and Gold table under ``--out``; ``job`` writes the
named job's result table to ``--out`` (staged, read back and checked).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quire.plans import analytics, batch, feed, insights, readership, refresh, reports, silver
from quire.plans.lake import layout_for
from quire.session import apply_recommended
from quire.sources.tables import write_table
from quire.streaming import feed_stream

# Jobs runnable by name; each takes (spark, lake_dir) and returns a DataFrame.
JOBS = {
    "clean_reviews": silver.clean_reviews_job,
    "build_book_authors": batch.build_book_authors_job,
    "curate_reviews": batch.curate_reviews_job,
    "publish_curated_reviews": batch.publish_curated_reviews_job,
    "clean_curated": batch.clean_curated_job,
    "build_features_v1": batch.build_features_job,
    "profile_reviews": reports.profile_reviews,
    "conflicting_duplicate_reviews": reports.conflicting_duplicate_reviews,
    "rating_cast_failures": reports.rating_cast_failures,
    "date_parse_failures": reports.date_parse_failures,
    "author_namesakes": reports.author_namesakes,
    "dedupe_books": reports.dedupe_books,
    "author_name_mismatches": reports.author_name_mismatches,
    "books_without_authors": reports.books_without_authors,
    "unknown_author_links": reports.unknown_author_links,
    "orphan_reviews": reports.orphan_reviews,
    "duplicate_review_texts": reports.duplicate_review_texts,
    "rating_histogram_per_book": reports.rating_histogram_per_book,
    "monthly_review_trend": reports.monthly_review_trend,
    "rating_moving_average": reports.rating_moving_average,
    "user_activity_stats": reports.user_activity_stats,
    "user_rating_bias": reports.user_rating_bias,
    "reviewer_cohorts": reports.reviewer_cohorts,
    "approx_distinct_reviewers_per_book": reports.approx_distinct_reviewers_per_book,
    "column_report": reports.column_report,
    "preview_curated": reports.preview_curated,
    "book_review_counts": reports.book_review_counts,
    "author_avg_rating": reports.author_avg_rating,
    "standardize_curated": reports.standardize_curated,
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
    "approx_review_length_quantiles": reports.approx_review_length_quantiles,
    "ingest_review_feed": feed.ingest_review_feed_job,
    "feed_quarantine": feed.feed_quarantine,
    "feed_schema_drift": feed.feed_schema_drift_report,
    "feed_latency_report": feed.feed_latency_report,
    "daily_trending_books": feed.daily_trending_books,
    "upsert_review_feed": feed.upsert_review_feed_job,
    "review_version_history": feed.review_version_history_job,
    "bronze_to_gold_run": refresh.bronze_to_gold_run,
    "refresh_features_incremental": refresh.refresh_features_incremental,
    "bridge_from_name": reports.bridge_from_name,
    "stream_ingest_review_feed": feed_stream.stream_ingest_review_feed,
    "stream_enrich_feed_reviews": feed_stream.stream_enrich_feed_reviews,
    "streaming_book_stats": feed_stream.streaming_book_stats,
    "windowed_feed_counts": feed_stream.windowed_feed_counts,
    "review_fates": insights.review_fates,
    "point_in_time_features": insights.point_in_time_features,
    "feature_table_changes": insights.feature_table_changes,
    "book_keywords": insights.book_keywords,
    "review_text_near_duplicates": analytics.review_text_near_duplicates,
    "review_text_copies": analytics.review_text_copies,
    "coauthor_components": analytics.coauthor_components,
    "rating_from_text_model": analytics.rating_from_text_model,
    "book_recommendations": analytics.book_recommendations,
    "spoiler_reviews_per_book": reports.spoiler_reviews_per_book,
    "book_language_conflicts": reports.book_language_conflicts,
    "feed_file_health": feed.feed_file_health,
    "author_rating_trend": reports.author_rating_trend,
    "reviewer_volume_outliers": reports.reviewer_volume_outliers,
    "adjusted_book_ratings": readership.adjusted_book_ratings,
    "match_printed_authors": readership.match_printed_authors,
}


def find_job(name: str):
    try:
        return JOBS[name]
    except KeyError:
        raise SystemExit(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}") from None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quire", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run_p = sub.add_parser("run", help="refresh the whole lake, Bronze to Gold")
    run_p.add_argument("--lake", required=True, help="folder with the source tables")
    run_p.add_argument("--out", required=True, help="folder for the Silver and Gold tables")
    run_p.add_argument("--format", default="parquet", help="format of the Gold tables")
    job_p = sub.add_parser("job", help="run one job and write its result")
    job_p.add_argument("name")
    job_p.add_argument("--lake", required=True)
    job_p.add_argument("--out", required=True, help="location of the result table")
    args = parser.parse_args(argv)

    spark = apply_recommended(SparkSession.builder.appName(f"quire-{args.command}").getOrCreate())
    if args.command == "run":
        result = refresh.run(spark, layout_for(args.lake, args.out, args.format))
    else:
        result = write_table(find_job(args.name)(spark, args.lake), args.out)
    print(f"{result.count()} rows", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
