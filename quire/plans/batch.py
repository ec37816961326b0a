"""Batch jobs that write lake tables.

Each job takes the lake folder (and optionally output locations), writes its
table through `write_table` (staged, swapped in, read back and checked) and
returns the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators.bridge import author_bridge
from quire.plans import inputs
from quire.plans.gold import clean_curated, build_features
from quire.plans.lake import lake_work_dir, read_source
from quire.sources.tables import publish_table, write_table


def build_book_authors_job(spark: SparkSession, lake_dir: str, out: str | None = None) -> DataFrame:
    """Write the book-to-author bridge, choosing the rule from the books columns.

    Fails, writing nothing, when books has no link column.
    """
    books = read_source(spark, lake_dir, "books")
    bridge = author_bridge(books, read_source(spark, lake_dir, "authors"))
    return write_table(bridge, out or lake_work_dir(spark, lake_dir, "silver", "book_authors"))


def curate_reviews_job(
    spark: SparkSession,
    lake_dir: str,
    out: str | None = None,
    name: str = "curated_reviews",
) -> DataFrame:
    """Write Gold ``curated_reviews`` and publish it under ``name``."""
    target = out or lake_work_dir(spark, lake_dir, "gold", "curated_reviews")
    write_table(inputs.curated_reviews(spark, lake_dir), target)
    return publish_table(spark, target, name)


def publish_curated_reviews_job(
    spark: SparkSession, lake_dir: str, name: str = "curated_reviews"
) -> DataFrame:
    """Publish curated reviews under a catalog name and query them with SQL.

    Rerunnable: an existing table of that name is dropped first.
    """
    return curate_reviews_job(spark, lake_dir, name=name)


def clean_curated_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold cleaning of the lake's curated reviews."""
    return clean_curated(inputs.curated_reviews(spark, lake_dir))


def build_features_job(spark: SparkSession, lake_dir: str, out: str | None = None) -> DataFrame:
    """Write Gold ``features_v1``, replacing the previous one, and read it back."""
    target = out or lake_work_dir(spark, lake_dir, "gold", "features_v1")
    return write_table(build_features(inputs.curated_reviews(spark, lake_dir)), target)
