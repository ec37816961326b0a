"""Distinct people over any range of days, from one stored sketch a day.

Sketches of days merge into the sketch of their range, in which a person counts
once.  The relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 14  # 2**14 registers


def daily_sketches(rows: DataFrame, day: str, person: str) -> DataFrame:
    """``day, people``: a sketch of the distinct persons of each day."""
    # A sketch ignores '', so every id gets a prefix.
    marked = F.concat(F.lit("="), F.col(person))
    return rows.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(marked, F.lit(PRECISION)).alias("people"))


def merged_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored daily sketches with those of new rows added; rows seen before change nothing."""
    return stored.unionByName(new).groupBy("day").agg(F.hll_union_agg("people").alias("people"))


def distinct_by_months(sketches: DataFrame) -> DataFrame:
    """``from_month, to_month, people`` for every pair of months that have sketches."""
    months = sketches.groupBy(F.trunc("day", "month").alias("to_month")).agg(F.hll_union_agg("people").alias("people")).checkpoint()
    starts = months.select(F.col("to_month").alias("from_month"))
    # Months of a calendar: a few hundred rows at most on either side.
    ranges = starts.join(months, F.col("from_month") <= F.col("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.withColumn("people", F.hll_union_agg("people").over(so_far))
    return merged.select("from_month", "to_month", F.hll_sketch_estimate("people").alias("people"))
