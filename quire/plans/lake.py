"""Where the lake's tables live, and loading them.

A lake folder holds one Parquet table per name (``reviews.parquet``,
``books.parquet``, ``authors.parquet``, ``review_feed.parquet``).  Jobs that
write take a `LakeLayout` naming every output; `default_layout` places the
outputs under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quire.sources.tables import read_table, work_dir

SOURCE_TABLES = ("reviews", "books", "authors", "review_feed")


def table_path(lake_dir: str, name: str) -> str:
    """Location of a source table in a lake folder."""
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Scan one source table of a lake folder."""
    return read_table(spark, table_path(lake_dir, name))


def lake_work_dir(spark: SparkSession, lake_dir: str, *parts: str) -> str:
    """Default output folder of a job over ``lake_dir``, under the shared
    checkpoint folder; distinct lake folders get distinct outputs."""
    key = hashlib.sha1(lake_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, f"lake-{key}", *parts)


@dataclass(frozen=True)
class LakeLayout:
    """Locations of the inputs and of every table a full run writes."""

    reviews: str
    books: str
    authors: str
    review_feed: str
    feed_rows: str
    feed_quarantine: str
    reviews_clean: str
    book_authors: str
    curated_reviews: str
    features_v1: str
    curated_name: str = "curated_reviews"
    gold_format: str = "parquet"


def default_layout(spark: SparkSession, lake_dir: str, job: str = "lake") -> LakeLayout:
    """Inputs from ``lake_dir``; outputs under the shared checkpoint folder."""
    return layout_for(lake_dir, lake_work_dir(spark, lake_dir, job))


def layout_for(lake_dir: str, out: str, gold_format: str = "parquet") -> LakeLayout:
    """Inputs from ``lake_dir``; Silver and Gold tables under ``out``."""
    out = out.rstrip("/")
    return LakeLayout(
        reviews=table_path(lake_dir, "reviews"),
        books=table_path(lake_dir, "books"),
        authors=table_path(lake_dir, "authors"),
        review_feed=table_path(lake_dir, "review_feed"),
        feed_rows=f"{out}/silver/review_feed_rows",
        feed_quarantine=f"{out}/silver/review_feed_quarantine",
        reviews_clean=f"{out}/silver/reviews_clean",
        book_authors=f"{out}/silver/book_authors",
        curated_reviews=f"{out}/gold/curated_reviews",
        features_v1=f"{out}/gold/features_v1",
        gold_format=gold_format,
    )
