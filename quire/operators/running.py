"""Sums over everything earlier, without bringing a key's rows together.

A key, or the whole table, may hold a large share of the rows.  Its rows are therefore
summed by hour first; the sums of earlier hours are added to those within the row's
own hour, so a task holds one hour of one key at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000  # microseconds


def running_sums(rows: DataFrame, keys: Sequence[str], micros: str, values: Sequence[str], upto: bool = False) -> DataFrame:
    """Replace each of ``values`` by its sum over the rows of the same keys with an earlier time.

    With ``upto`` the sum includes rows of the same time, the row itself among them.
    ``micros`` is a time in microseconds and never NULL.
    """
    timed = rows.withColumn("_hour", F.floor(F.col(micros) / _HOUR))
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = timed.groupBy(*keys, "_hour").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = totals.select(*keys, "_hour", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy(*keys, "_hour").orderBy(micros).rangeBetween(Window.unboundedPreceding, 0 if upto else -1)
    summed = timed.withColumns({v: F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    joined = summed.join(before, [*keys, "_hour"])
    return joined.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*rows.columns)


def outranked_by(rows: DataFrame, row_id: str, group: str, micros: str, value: str) -> DataFrame:
    """``row_id, outranked_by``: rows of the same group that are earlier and have a larger value.

    NULL is the smallest value and equal to itself.  Rows without a time are left out.
    A value is larger than another if it has a 1 in the highest binary place in which they
    differ.  So for each place, rows are counted among those that agree in all higher
    places, and no pair of rows is ever formed.  A group needs only the places of its own
    largest value.
    """
    timed = rows.where(F.col(micros).isNotNull()).select(row_id, group, micros, F.col(value).cast("long").alias("value"))
    low = timed.agg(F.min("value")).first()[0] or 0
    numbered = timed.select(row_id, group, micros, F.coalesce(F.col("value") - F.lit(low) + 1, F.lit(0)).alias("number"))
    largest = numbered.groupBy(group).agg(F.max("number").alias("largest"))
    places = F.explode(F.sequence(F.lit(0), F.length(F.bin("largest")) - 1)).alias("place")
    split = numbered.join(largest, group).select(row_id, group, micros, "number", places)
    above = F.expr("shiftright(number, place + 1)")
    one = F.expr("shiftright(number, place) & 1")
    split = split.select(row_id, group, micros, "place", above.alias("above"), one.alias("one"), one.alias("larger"))
    summed = running_sums(split, [group, "place", "above"], micros, ["larger"])
    return summed.groupBy(row_id).agg(F.sum(F.when(F.col("one") == 0, F.col("larger")).otherwise(0)).alias("outranked_by"))
