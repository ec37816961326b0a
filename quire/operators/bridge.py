"""The book-to-author bridge.

Book catalogs link authors in one of three shapes: a scalar ``author_id``, an
``authors`` list (of ids, or of structs with an ``author_id`` field), or only a
printed ``author_name``.  `author_bridge` picks the rule from the columns
present, in that order, and fails when none applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class NoAuthorLinkError(ValueError):
    """The books table has no column that links books to authors."""


def bridge_from_id(books: DataFrame) -> DataFrame:
    """One row per books row with a non-NULL scalar ``author_id``; repeats kept."""
    return books.where(F.col("author_id").isNotNull()).select("book_id", "author_id")


def bridge_from_array(books: DataFrame) -> DataFrame:
    """One row per element of each ``authors`` list; NULL or empty lists give none.

    Elements may be plain ids or structs with an ``author_id`` field.  A NULL
    id inside an element is kept; repeated elements give repeated rows.
    """
    element = books.schema["authors"].dataType
    if not isinstance(element, ArrayType):
        raise TypeError("books.authors must be an array")
    rows = books.select("book_id", F.explode("authors").alias("_a"))
    if isinstance(element.elementType, StructType):
        author = F.col("_a.author_id").cast("string")
    else:
        author = F.col("_a").cast("string")
    return rows.select("book_id", author.alias("author_id"))


def bridge_from_name(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct (book_id, author_id) where ``author_name`` equals an author's name.

    Equality is exact (case, spaces and Unicode form count); NULL matches
    nothing; namesakes all match.
    """
    named = books.select("book_id", F.col("author_name").alias("_name")).where(
        F.col("_name").isNotNull()
    )
    people = authors.select("author_id", F.col("name").alias("_name")).where(
        F.col("_name").isNotNull()
    )
    return named.join(people, "_name").select("book_id", "author_id").dropDuplicates()


def bridge_rule(books: DataFrame) -> str:
    """Name of the linking rule `author_bridge` applies to this books table."""
    for column in ("author_id", "authors", "author_name"):
        if column in books.columns:
            return column
    raise NoAuthorLinkError(
        "books has none of the columns author_id, authors, author_name"
    )


def author_bridge(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Build the bridge by the first link column present in ``books``."""
    rule = bridge_rule(books)
    if rule == "author_id":
        return bridge_from_id(books)
    if rule == "authors":
        return bridge_from_array(books)
    return bridge_from_name(books, authors)
