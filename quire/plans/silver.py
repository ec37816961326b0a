"""Silver cleaning: raw review exports into ``reviews_clean``.

Order matters: every filter runs before deduplication, so an invalid copy of a
review never displaces a valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quire.functions import strip_spaces
from quire.operators.clean import keep_first, min_length, require, valid_range
from quire.operators.joins import join_dimension
from quire.plans.lake import lake_work_dir, read_source
from quire.sources.tables import rewrite_table, write_table

REVIEWS_CLEAN_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("book_id", StringType()),
        StructField("user_id", StringType()),
        StructField("rating", IntegerType()),
        StructField("review_text", StringType()),
        StructField("n_votes", StringType()),
        StructField("date_added", StringType()),
    ]
)
REVIEWS_CLEAN_COLUMNS = tuple(f.name for f in REVIEWS_CLEAN_SCHEMA.fields)

# Survivor order among copies of one review_id: every other output column.
_DEDUP_ORDER = ("book_id", "user_id", "rating", "review_text", "n_votes", "date_added")


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Rows passing the Silver filters, projected to the Silver columns.

    Ids must be non-NULL ('' passes); the rating must parse to 1..5; the text,
    stripped of U+0020 at both ends, must have at least 10 code points.
    """
    df = require(reviews, ["review_id", "book_id", "user_id"])
    df = valid_range(df, "rating", 1, 5)
    df = df.withColumn("review_text", strip_spaces("review_text"))
    df = min_length(df, "review_text", 10)
    return df.select(
        "review_id",
        "book_id",
        "user_id",
        "rating",
        "review_text",
        F.col("n_votes").cast("string").alias("n_votes"),
        F.col("date_added").cast("string").alias("date_added"),
    )


def clean_reviews(reviews: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """``reviews_clean``: valid reviews, one row per review_id.

    Among copies of a review_id the survivor is the first by book_id, user_id,
    rating, review_text, n_votes, date_added (ascending, NULLs last).
    ``only`` limits the result to its values of review_id before rows are exchanged.
    """
    valid = valid_reviews(reviews)
    if only is not None:
        valid = join_dimension(valid, only, "review_id", "left_semi")
    return keep_first(valid, ["review_id"], _DEDUP_ORDER)


def clean_reviews_job(spark: SparkSession, lake_dir: str, out: str | None = None) -> DataFrame:
    """Clean the lake's raw reviews and write ``reviews_clean``.

    The output goes to ``out`` (never the input's location) and is returned
    read back after its schema and row count are checked.
    """
    target = out or lake_work_dir(spark, lake_dir, "silver", "reviews_clean")
    cleaned = clean_reviews(read_source(spark, lake_dir, "reviews"))
    return write_table(cleaned, target)


def rewrite_reviews_in_place(spark: SparkSession, path: str) -> DataFrame:
    """Replace the raw reviews stored at ``path`` with their cleaned version.

    The cleaned rows are staged apart and swapped in only after they are fully
    written; the location's cached metadata is refreshed.  Cleaning is
    idempotent, so running this again on its own output changes nothing.
    """
    return rewrite_table(spark, path, clean_reviews)
