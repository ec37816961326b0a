"""Lazy plans of the lake's standard layers, built from a lake folder.

Reports start from one of these.  Nothing here runs an action except the
bounded dimension-size check inside curation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators.bridge import author_bridge
from quire.plans.gold import build_features, curate, standardize
from quire.plans.lake import read_source
from quire.plans.silver import clean_reviews


def reviews_clean(spark: SparkSession, lake_dir: str, only: DataFrame | None = None) -> DataFrame:
    """Silver ``reviews_clean`` of the lake's raw reviews, or of those with the ids in ``only``."""
    return clean_reviews(read_source(spark, lake_dir, "reviews"), only)


def book_authors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The book-to-author bridge of the lake's books."""
    return author_bridge(read_source(spark, lake_dir, "books"), read_source(spark, lake_dir, "authors"))


def curated_reviews(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold ``curated_reviews``: clean reviews joined to books and authors."""
    books = read_source(spark, lake_dir, "books")
    authors = read_source(spark, lake_dir, "authors")
    return curate(reviews_clean(spark, lake_dir), books, author_bridge(books, authors), authors)


def features_v1(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold ``features_v1``: cleaned curated reviews with word counts and book stats."""
    return build_features(curated_reviews(spark, lake_dir))


def standardized_curated(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Curated reviews after the reporting clean-up."""
    return standardize(curated_reviews(spark, lake_dir))
