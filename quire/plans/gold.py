"""Gold: curation, Gold cleaning, features and the reporting clean-up.

Curation joins the dimensions first (books, bridge, authors are small next
to reviews) and then joins the reviews once, so the wide review rows move at
most once.  Per-book statistics are partial aggregates joined back, so a book
holding a large share of the reviews is combined map-side instead of landing
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quire.functions import (
    normalize_text,
    parse_int_text,
    parse_review_time,
    title_case,
    word_count,
)
from quire.operators.bridge import author_bridge
from quire.operators.clean import (
    drop_invalid,
    keep_first,
    min_length,
    require,
    trim_columns,
)
from quire.operators.joins import join_dimension

CURATED_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("book_id", StringType()),
        StructField("title", StringType()),
        StructField("author_id", StringType()),
        StructField("name", StringType()),
        StructField("user_id", StringType()),
        StructField("rating", IntegerType()),
        StructField("review_text", StringType()),
        StructField("language", StringType()),
        StructField("n_votes", StringType()),
        StructField("date_added", StringType()),
    ]
)
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)

CLEAN_CURATED_SCHEMA = StructType(
    [
        f if f.name != "n_votes" else StructField("n_votes", IntegerType())
        for f in CURATED_SCHEMA.fields
    ]
)

FEATURES_SCHEMA = StructType(
    [StructField("book_id", StringType())]
    + [f for f in CLEAN_CURATED_SCHEMA.fields if f.name != "book_id"]
    + [
        StructField("review_length", IntegerType()),
        StructField("avg_rating_per_book", DoubleType()),
        StructField("num_reviews_per_book", LongType()),
    ]
)
FEATURES_COLUMNS = tuple(f.name for f in FEATURES_SCHEMA.fields)

STANDARDIZED_SCHEMA = StructType(
    [
        StructField("n_votes", IntegerType())
        if f.name == "n_votes"
        else StructField("date_added", TimestampType())
        if f.name == "date_added"
        else f
        for f in CURATED_SCHEMA.fields
    ]
)

# Survivor order among the curated rows of one review in Gold cleaning.
_GOLD_DEDUP_ORDER = (
    "author_id",
    "book_id",
    "title",
    "name",
    "user_id",
    "rating",
    "review_text",
    "language",
    "n_votes",
    "date_added",
)


def book_links(books: DataFrame, bridge: DataFrame, authors: DataFrame) -> DataFrame:
    """Per book listing, one row per bridge row of its book_id, with the author.

    A bridge author missing from ``authors`` gives NULL author_id and name.
    """
    listings = books.select("book_id", "title", F.col("language_code").alias("language"))
    people = authors.select(F.col("author_id").alias("_aid"), "author_id", "name")
    links = bridge.select("book_id", F.col("author_id").alias("_aid")).join(
        people, "_aid", "left"
    )
    return listings.join(links.drop("_aid"), "book_id")


def curate(
    reviews_clean: DataFrame,
    books: DataFrame,
    bridge: DataFrame,
    authors: DataFrame,
) -> DataFrame:
    """``curated_reviews``: one row per clean review, books row and bridge row.

    Reviews of unknown books and books without bridge rows drop out; repeated
    listings multiply rows.  Nothing is deduplicated.
    """
    links = book_links(books, bridge, authors)
    joined = join_dimension(reviews_clean, links, "book_id", "inner")
    return joined.select(*CURATED_COLUMNS)


def curate_from_sources(reviews_clean: DataFrame, books: DataFrame, authors: DataFrame) -> DataFrame:
    """`curate` with the bridge built from ``books`` by `author_bridge`."""
    return curate(reviews_clean, books, author_bridge(books, authors), authors)


def clean_curated(curated: DataFrame) -> DataFrame:
    """Gold cleaning of curated rows, one row per review_id.

    In order: require rating, review_text, book_id and author_id; keep the
    first row per review_id by author_id, then the other columns; lower-case
    and strip the text and strip title and name; keep texts of at least 10
    code points; turn n_votes into an int.
    """
    df = require(curated.select(*CURATED_COLUMNS), ["rating", "review_text", "book_id", "author_id"])
    df = keep_first(df, ["review_id"], _GOLD_DEDUP_ORDER)
    df = df.withColumn("review_text", normalize_text("review_text"))
    df = min_length(trim_columns(df, ["title", "name"]), "review_text", 10)
    return df.withColumn("n_votes", parse_int_text("n_votes"))


def book_stats(df: DataFrame) -> DataFrame:
    """Per book: mean rating and number of rows."""
    return df.groupBy("book_id").agg(
        F.avg("rating").alias("avg_rating_per_book"),
        F.count(F.lit(1)).alias("num_reviews_per_book"),
    )


def with_book_stats(df: DataFrame, method: str = "join") -> DataFrame:
    """Attach `book_stats` to every row; ``book_id`` moves to the front.

    ``join`` (the default): partial aggregates (combined map-side) joined back
    on book_id; adaptive execution broadcasts them when their measured size is
    small and otherwise splits the partitions of hot books.  ``window``: one
    scan, aggregates over a window per book; it puts each book's rows in one
    task, so use it only when no book holds a large share of the rows.
    """
    if method == "join":
        return df.join(book_stats(df), "book_id", "left")
    if method == "window":
        per_book = Window.partitionBy("book_id")
        return df.select(
            "book_id",
            *[c for c in df.columns if c != "book_id"],
            F.avg("rating").over(per_book).alias("avg_rating_per_book"),
            F.count(F.lit(1)).over(per_book).alias("num_reviews_per_book"),
        )
    raise ValueError(f"unknown method {method!r}; use 'join' or 'window'")


def add_features(clean: DataFrame) -> DataFrame:
    """Word counts and per-book statistics on Gold-cleaned rows."""
    with_len = clean.withColumn("review_length", word_count("review_text"))
    return with_book_stats(with_len).select(*FEATURES_COLUMNS)


def build_features(curated: DataFrame) -> DataFrame:
    """``features_v1`` from curated rows: Gold cleaning, then features."""
    return add_features(clean_curated(curated))


def standardize(curated: DataFrame) -> DataFrame:
    """Reporting clean-up of curated rows (no deduplication).

    Drops rows with a NULL or blank review_id, book_id, user_id or author_id or
    a rating outside 1..5; NULL language becomes 'Unknown' ('' stays); n_votes
    becomes an int with NULL as 0; title and name are stripped and
    capitalised per word; date_added becomes an instant (NULL if malformed).
    """
    keys = ["review_id", "book_id", "user_id", "author_id"]
    df = drop_invalid(curated.select(*CURATED_COLUMNS), keys, "rating", 1, 5)
    return df.withColumns(
        {
            "language": F.coalesce(F.col("language"), F.lit("Unknown")),
            "n_votes": F.coalesce(parse_int_text("n_votes"), F.lit(0)),
            "title": title_case("title"),
            "name": title_case("name"),
            "date_added": parse_review_time("date_added"),
        }
    )
