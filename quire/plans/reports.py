"""Report jobs over a lake folder: each takes (spark, lake_dir) and returns a
lazy DataFrame built on the standard Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import aggregates as agg
from quire.operators import bridge
from quire.operators import quality
from quire.plans import inputs
from quire.plans.lake import read_source


# Profiles and defect reports on the raw tables.


def profile_reviews(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows and defects of the raw reviews in one row, from one scan."""
    return quality.profile(read_source(spark, lake_dir, "reviews"))


def conflicting_duplicate_reviews(spark: SparkSession, lake_dir: str) -> DataFrame:
    """review_ids exported on rows with differing content."""
    return quality.conflicting_duplicates(read_source(spark, lake_dir, "reviews"))


def rating_cast_failures(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw rating texts that fail validation, how they parse and how often."""
    return quality.rating_cast_failures(read_source(spark, lake_dir, "reviews"))


def date_parse_failures(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw review date texts that do not parse, per column."""
    return quality.date_parse_failures(read_source(spark, lake_dir, "reviews"))


def author_namesakes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Names shared by several authors, where matching by name is ambiguous."""
    return quality.author_namesakes(read_source(spark, lake_dir, "authors"))


def dedupe_books(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The books catalog reduced to one repeatable listing per book_id."""
    return quality.dedupe_books(read_source(spark, lake_dir, "books"))


def author_name_mismatches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Listings whose printed author disagrees with the first credited author."""
    return quality.author_name_mismatches(
        read_source(spark, lake_dir, "books"), read_source(spark, lake_dir, "authors")
    )


def books_without_authors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Books no author links, whose reviews drop out of curation."""
    return quality.books_without_authors(
        read_source(spark, lake_dir, "books"), inputs.book_authors(spark, lake_dir)
    )


def unknown_author_links(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bridge links pointing to authors missing from the authors table."""
    return quality.unknown_author_links(
        inputs.book_authors(spark, lake_dir), read_source(spark, lake_dir, "authors")
    )


def book_language_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Books listed under several language codes, to settle before language reports."""
    return quality.language_conflicts(read_source(spark, lake_dir, "books"))


def bridge_from_name(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Book-author links by exact match of the printed name to author names."""
    return bridge.bridge_from_name(read_source(spark, lake_dir, "books"), read_source(spark, lake_dir, "authors"))


# Reports on Silver reviews_clean.


def orphan_reviews(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean reviews of books missing from the books table."""
    return quality.orphan_reviews(
        inputs.reviews_clean(spark, lake_dir), read_source(spark, lake_dir, "books")
    )


def spoiler_reviews_per_book(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per book, the clean reviews carrying spoiler markup and their share."""
    return quality.spoiler_share(inputs.reviews_clean(spark, lake_dir))


def duplicate_review_texts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Identical texts posted under several review_ids."""
    return quality.duplicate_texts(inputs.reviews_clean(spark, lake_dir))


def rating_histogram_per_book(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per book, clean reviews at each star rating."""
    return agg.rating_histogram(inputs.reviews_clean(spark, lake_dir))


def monthly_review_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly volume and mean rating of clean reviews by date added."""
    return agg.monthly_trend(inputs.reviews_clean(spark, lake_dir))


def rating_moving_average(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per book and month, mean rating and its three-month moving mean."""
    return agg.rating_moving_average(inputs.reviews_clean(spark, lake_dir))


def user_activity_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per reviewer volume, mean rating, breadth and first and last review."""
    return agg.user_activity(inputs.reviews_clean(spark, lake_dir))


def reviewer_cohorts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reviewer retention by month of first review."""
    return agg.reviewer_cohorts(inputs.reviews_clean(spark, lake_dir))


def reviewer_volume_outliers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reviewers with far more clean reviews than the rest (bulk importers, bots)."""
    return agg.volume_outliers(inputs.reviews_clean(spark, lake_dir))


def user_rating_bias(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per reviewer, mean deviation from the reviewed books' mean ratings."""
    return agg.user_rating_bias(inputs.reviews_clean(spark, lake_dir))


def approx_distinct_reviewers_per_book(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per book, an estimate of its distinct reviewers."""
    return agg.approx_distinct_reviewers(inputs.reviews_clean(spark, lake_dir))


# Reports on Gold curated_reviews and its reporting clean-up.


def column_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Type and non-NULL count of every curated column."""
    return quality.column_report(inputs.curated_reviews(spark, lake_dir))


def preview_curated(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A small repeatable sample of the curated table."""
    return quality.preview(inputs.curated_reviews(spark, lake_dir), 10)


def book_review_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per book mean rating and curated row count (a review once per author link)."""
    return agg.book_review_counts(inputs.curated_reviews(spark, lake_dir))


def author_avg_rating(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per author mean rating, co-authors getting full credit."""
    return agg.author_avg_rating(inputs.curated_reviews(spark, lake_dir))


def standardize_curated(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Curated reviews after the reporting clean-up."""
    return inputs.standardized_curated(spark, lake_dir)


def book_review_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Review counts and mean ratings per book, per language and overall."""
    return agg.review_rollup(inputs.standardized_curated(spark, lake_dir))


def language_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Review volume and mean rating per book language."""
    return agg.language_summary(inputs.standardized_curated(spark, lake_dir))


def author_rating_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per author and year, curated review volume and mean rating."""
    return agg.author_rating_trend(inputs.curated_reviews(spark, lake_dir))


def author_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per author books credited, distinct reviews and their mean rating."""
    return agg.author_profile(
        read_source(spark, lake_dir, "authors"),
        inputs.book_authors(spark, lake_dir),
        inputs.curated_reviews(spark, lake_dir),
    )


def merged_aggregates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Curated rows with per-book, per-author and overall word statistics."""
    curated = inputs.curated_reviews(spark, lake_dir)
    return agg.with_aggregates(curated, inputs.features_v1(spark, lake_dir))


# Reports on Gold features_v1.


def review_word_count_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Word-count statistics of the Gold reviews, each counted once."""
    return agg.word_count_stats(inputs.features_v1(spark, lake_dir))


def book_feature_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per book with its Gold features."""
    return agg.book_features(inputs.features_v1(spark, lake_dir))


def top_books_by_reviews(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The twenty most reviewed books in the Gold feature table."""
    return agg.top_books(inputs.features_v1(spark, lake_dir), 20)


def top_voted_reviews_per_book(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per book, the three reviews with most votes."""
    return agg.top_voted_reviews(inputs.features_v1(spark, lake_dir), 3)


def frequent_review_words(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The twenty most frequent words of the Gold review texts per star rating."""
    return agg.frequent_words(inputs.features_v1(spark, lake_dir), 20)


def review_length_percentiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of word counts per star rating."""
    return agg.length_percentiles(inputs.features_v1(spark, lake_dir))


def approx_review_length_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of word counts per book."""
    return agg.approx_length_quantiles(inputs.features_v1(spark, lake_dir))
