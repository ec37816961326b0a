"""Data-quality profiles and defect reports.

Profiles compute every metric in one aggregate, so the input is scanned once
however many metrics are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import parse_int_text, parse_review_time, strip_spaces
from quire.operators.clean import ascending_nulls_last, keep_first


def profile(
    df: DataFrame,
    null_cols: Sequence[str] = ("review_id", "book_id", "user_id", "rating"),
    text_col: str = "review_text",
) -> DataFrame:
    """One row: total rows, NULL counts per column, and NULL-or-blank texts.

    A text is blank when it is '' after removing U+0020 at both ends.  An
    empty input gives one row of zeros.
    """
    metrics = [F.count(F.lit(1)).alias("total_rows")]
    metrics += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in null_cols]
    blank = F.col(text_col).isNull() | (strip_spaces(text_col) == F.lit(""))
    metrics.append(F.count_if(blank).alias("empty_text"))
    return df.agg(*metrics)


def column_report(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type and non-NULL count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
            F.col("_total").alias("total_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows ordered by ``order_by`` (default: every column),
    ascending with NULLs last, so the sample is repeatable."""
    cols = list(order_by) if order_by else df.columns
    return df.orderBy(*ascending_nulls_last(cols)).limit(n)


def conflicting_duplicates(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """Keys whose rows are not all identical: rows and distinct versions per key.

    Rows are first reduced to distinct versions (NULL equal to NULL) with
    their copy counts, then counted per key; both steps combine map-side.
    """
    versions = (
        reviews.where(F.col(key).isNotNull())
        .groupBy(*reviews.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy(key)
        .agg(F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def rating_cast_failures(reviews: DataFrame, col: str = "rating") -> DataFrame:
    """Distinct raw rating texts that do not give 1..5, with their parse and count."""
    parsed = parse_int_text(col)
    failing = reviews.where(~F.coalesce(parsed.between(1, 5), F.lit(False)))
    return failing.groupBy(F.col(col).alias("raw_rating")).agg(
        F.count(F.lit(1)).alias("occurrences")
    ).select("raw_rating", parse_int_text("raw_rating").alias("parsed_rating"), "occurrences")


def date_parse_failures(
    reviews: DataFrame, cols: Sequence[str] = ("date_added", "date_updated")
) -> DataFrame:
    """Per column, distinct raw date texts that do not parse, with counts."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols]
    )
    long = reviews.select(F.inline(pairs))
    failing = long.where(parse_review_time("raw_value").isNull())
    return failing.groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def author_namesakes(authors: DataFrame) -> DataFrame:
    """Names (stripped, lower-cased) held by two or more distinct author_ids."""
    keyed = (
        authors.where(F.col("name").isNotNull())
        .select(F.lower(strip_spaces("name")).alias("name_key"), "author_id")
        .dropDuplicates()
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.sort_array(F.collect_list("author_id")).alias("author_ids"),
            F.count(F.lit(1)).alias("authors"),
        )
        .where(F.col("authors") >= 2)
    )


def _list_sort_key(col: str):
    """Sort key of an authors list: element by element, NULLs last."""
    return F.transform(
        F.col(col),
        lambda e: F.struct(
            e["author_id"].isNull(), e["author_id"], e["role"].isNull(), e["role"]
        ),
    )


BOOK_ORDER = (
    "title",
    "author_name",
    "language_code",
    "publication_year",
    "num_pages",
    "publisher",
    "format",
)


def dedupe_books(books: DataFrame) -> DataFrame:
    """One listing per book_id, the first in a fixed order, with listing counts."""
    order = [*BOOK_ORDER, _list_sort_key("authors").asc_nulls_last()]
    first = keep_first(books, ["book_id"], order)
    listings = books.groupBy("book_id").agg(F.count(F.lit(1)).alias("listings"))
    cols = ["book_id", "title", "author_name", "authors", *BOOK_ORDER[2:]]
    return first.join(listings, "book_id").select(*cols, "listings")


def duplicate_texts(clean: DataFrame) -> DataFrame:
    """Review texts held by two or more review_ids, with distinct users and books.

    Counting goes by a hash of the text; only repeated texts are fetched.
    """
    hashed = clean.withColumn("_text", F.sha2("review_text", 256))
    repeated = (
        hashed.groupBy("_text")
        .agg(
            F.countDistinct("review_id").alias("reviews"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("book_id").alias("books"),
        )
        .where(F.col("reviews") >= 2)
    )
    texts = hashed.join(repeated.select("_text"), "_text", "left_semi").groupBy("_text").agg(
        F.first("review_text").alias("review_text")
    )
    return texts.join(repeated, "_text").select("review_text", "reviews", "users", "books")


def author_name_mismatches(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Listings whose printed author name differs from the first credited author's.

    Names are compared stripped of U+0020 and lower-cased; a NULL on either
    side always differs.  Listings whose first author is unknown are skipped.
    """
    first = books.select(
        "book_id", "author_name", F.get(F.col("authors"), 0)["author_id"].alias("author_id")
    ).where(F.col("author_id").isNotNull())
    named = first.join(authors.select("author_id", "name"), "author_id")

    def key(c):
        return F.lower(strip_spaces(c))

    same = F.coalesce(key("author_name") == key("name"), F.lit(False))
    return named.where(~same).select("book_id", "author_name", "author_id", "name")


def orphan_reviews(clean: DataFrame, books: DataFrame) -> DataFrame:
    """Clean reviews whose book_id matches no books row."""
    return clean.join(books.select("book_id"), "book_id", "left_anti").select(*clean.columns)


def books_without_authors(books: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct book_ids with no bridge row naming an author, and their listings."""
    listings = books.groupBy("book_id").agg(F.count(F.lit(1)).alias("listings"))
    linked = bridge.where(F.col("author_id").isNotNull()).select("book_id")
    return listings.join(linked, "book_id", "left_anti")


def unknown_author_links(bridge: DataFrame, authors: DataFrame) -> DataFrame:
    """Bridge links to a NULL or unknown author_id, counted per (book, author)."""
    unknown = bridge.join(authors.select("author_id"), "author_id", "left_anti")
    return unknown.groupBy("book_id", "author_id").agg(F.count(F.lit(1)).alias("links"))


# Marker the review site puts in front of hidden spoiler text.
SPOILER_MARKER = "(view spoiler)["


def spoiler_share(clean: DataFrame) -> DataFrame:
    """Per book: clean reviews, those carrying spoiler markup, and their share."""
    flagged = F.col("review_text").contains(SPOILER_MARKER)
    per_book = clean.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(flagged).alias("spoiler_reviews")
    )
    return per_book.withColumn("spoiler_share", F.col("spoiler_reviews") / F.col("reviews"))


def language_conflicts(books: DataFrame) -> DataFrame:
    """book_ids listed under two or more language codes.

    Codes are compared exactly after stripping U+0020; NULL and blank codes do
    not count.  ``languages`` lists the distinct codes in code-point order.
    """
    coded = books.select("book_id", strip_spaces("language_code").alias("_code"))
    listings = books.groupBy("book_id").agg(F.count(F.lit(1)).alias("listings"))
    codes = (
        coded.where(F.coalesce(F.col("_code"), F.lit("")) != F.lit(""))
        .dropDuplicates()
        .groupBy("book_id")
        .agg(F.sort_array(F.collect_list("_code")).alias("languages"))
        .where(F.size("languages") >= 2)
    )
    return codes.join(listings, "book_id").select("book_id", "listings", "languages")
