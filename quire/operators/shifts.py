"""Lasting shifts in a book's ratings: the cheapest cut of its months into runs.

The search looks at monthly sums only, so a book costs the same however many
reviews it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_COST = 10.0
_SAME = 1e-6  # costs closer than this are equal


def cheapest_runs(months: list[tuple[int, int, int]], run_cost: float = RUN_COST) -> list[tuple[int, int]]:
    """First and last index of each run, for months given as number, sum and sum of squares.

    A run costs ``run_cost`` and the squared distances from its mean.  Of equally cheap cuts
    the one with fewer runs counts, then the one whose first run ends earliest, and so on.
    """
    size = len(months)
    best = [(0.0, 0, 0)] * (size + 1)  # from each month on: cost, runs, end of the first run
    for start in range(size - 1, -1, -1):
        n = s = q = 0
        found = (float("inf"), 0, start)
        for end in range(start, size):
            n, s, q = n + months[end][0], s + months[end][1], q + months[end][2]
            rest, runs, _ = best[end + 1]
            cost = q - s * s / n + run_cost + rest
            if cost < found[0] - _SAME or (cost < found[0] + _SAME and runs + 1 < found[1]):
                found = (cost, runs + 1, end)
        best[start] = found
    runs, start = [], 0
    while start < size:
        runs.append((start, best[start][2]))
        start = runs[-1][1] + 1
    return runs


def rating_runs(monthly: DataFrame, run_cost: float = RUN_COST) -> DataFrame:
    """``book_id, run_no, from_month, to_month, reviews, avg_rating`` from monthly sums.

    ``monthly`` has ``book_id, month_start, n, s, q``: the number of ratings, their sum
    and the sum of their squares, one row for each month with ratings.
    """
    month = F.struct("month_start", "n", "s", "q")
    books = monthly.groupBy("book_id").agg(F.array_sort(F.collect_list(month)).alias("months"))

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()}))
        for books in batches:
            runs = [cheapest_runs([(m["n"], m["s"], m["q"]) for m in months], run_cost) for months in books.to_pylist()]
            yield pa.array([[{"first": a, "last": b} for a, b in own] for own in runs], kind)

    runs = books.withColumn("runs", cut("months")).select("book_id", "months", F.posexplode("runs").alias("at", "run"))
    own = F.slice("months", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + 1)
    total = lambda name: F.aggregate("own", F.lit(0).cast("long"), lambda sum_, m: sum_ + m[name])
    return runs.withColumn("own", own).select(
        "book_id",
        (F.col("at") + 1).alias("run_no"),
        F.col("own")[0]["month_start"].alias("from_month"),
        F.element_at("own", -1)["month_start"].alias("to_month"),
        total("n").alias("reviews"),
        (total("s") / total("n")).alias("avg_rating"),
    )
