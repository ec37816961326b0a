"""Row filters, casts, defaults and deduplication.

Each operator takes column names as arguments and returns a new DataFrame
without running an action.  Filters are plain predicates, so Catalyst merges
them and pushes the NULL checks into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import parse_int_text, strip_spaces, text_length


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; empty strings pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_blank_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows whose key is NULL or empty after stripping U+0020."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.coalesce(strip_spaces(c), F.lit("")) != F.lit(""))
    return df.where(cond)


def drop_invalid(
    df: DataFrame, keys: Iterable[str], rating: str = "rating", lo: int = 1, hi: int = 5
) -> DataFrame:
    """Drop rows with a NULL or blank key, or a rating outside lo..hi.

    The rating column becomes an int by the integer-text rule.
    """
    return valid_range(drop_blank_keys(df, keys), rating, lo, hi)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip U+0020 from both ends of each named column."""
    return df.withColumns({c: strip_spaces(c) for c in cols})


def valid_range(df: DataFrame, col: str, lo: int = 1, hi: int = 5) -> DataFrame:
    """Parse ``col`` as integer text (NULL when malformed) and keep lo..hi."""
    parsed = parse_int_text(col)
    return df.withColumn(col, parsed).where(F.col(col).between(lo, hi))


def min_length(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """Keep non-NULL values of at least ``n`` code points."""
    return df.where(text_length(col) >= n)


def cast_int_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn integer-text columns into ints by the integer-text rule."""
    return df.withColumns({c: parse_int_text(c) for c in cols})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each named column; ints follow the integer-text rule (NULL when
    malformed), other types use Spark's ``try_cast``."""
    casts = {
        c: parse_int_text(c) if t == "int" else F.col(c).try_cast(t) for c, t in types.items()
    }
    return df.withColumns(casts)


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (not '') in each column with its default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def ascending_nulls_last(cols: Sequence[str | Column]) -> list[Column]:
    """Sort keys: names sort ascending with NULLs last (strings by code
    point); Columns are taken as the sort orders they already are."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the first in ``order_by``.

    Names in ``order_by`` sort ascending with NULLs last; pass Column sort
    orders (``F.col(c).desc()``) for other directions.

    Planned as a ``row_number() = 1`` filter, which Spark executes with a
    partial top-1 per key before the shuffle, so even a key repeated on a
    large share of the rows reaches the final task as one row per map task.
    Give an order that covers every column for a repeatable survivor.
    """
    w = Window.partitionBy(*keys).orderBy(*ascending_nulls_last(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
