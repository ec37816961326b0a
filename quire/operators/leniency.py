"""Item quality and rater leniency, separated by penalised least squares.

Every rating is taken as mean + item + rater + noise.  The item and rater numbers
that minimise the squared noise plus ``penalty`` times all squared numbers solve a
linear system.  Raters are eliminated from it, and the rest is solved by conjugate
gradients: each step sends one number per item to its raters and back, so it costs
two joins on (item, rater) pairs, whatever the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _back_and_forth(pairs: DataFrame, penalty: float) -> DataFrame:
    """``item, back``: what the raters of each item pass on from ``sent`` values of pairs."""
    raters = pairs.groupBy("rater").agg((F.sum("sent") / (F.sum("n") + penalty)).alias("own"))
    return pairs.join(raters, "rater").groupBy("item").agg(F.sum(F.col("n") * F.col("own")).alias("back"))


def adjusted_means(ratings: DataFrame, penalty: float = 5.0, within: float = 0.0005, most_steps: int = 500) -> DataFrame:
    """``item, ratings, mean, adjusted`` from rows ``item, rater, rating``.

    ``adjusted`` is the overall mean plus the item's number, at most ``within`` off the
    exact solution: no error exceeds the length of the remaining residual divided by the
    penalty.  Fails if that takes more than ``most_steps`` steps.  An empty table gives
    an empty result.
    """
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    pairs = ratings.groupBy("item", "rater").agg(F.count("*").alias("n"), F.sum(F.col("rating") - mean).alias("above")).checkpoint()
    items = pairs.groupBy("item").agg(F.sum("n").alias("ratings"), F.sum("above").alias("above"))
    back = _back_and_forth(pairs.withColumn("sent", F.col("above")), penalty)
    left = F.col("above") - F.col("back")
    weight = F.col("ratings") + penalty
    # x: the solution so far, r: what it leaves, p: the direction to go next.
    state = items.join(back, "item").select(
        "item", "ratings", "above", weight.alias("w"), F.lit(0.0).alias("x"), left.alias("r"), (left / weight).alias("p")
    ).checkpoint()
    measures = [F.sum(F.col("r") * F.col("r") / F.col("w")), F.sum(F.col("r") * F.col("r"))]
    size, residual = state.agg(*measures).first()
    steps = 0
    while (residual or 0.0) > (within * penalty) ** 2:
        if steps == most_steps:
            raise RuntimeError(f"no solution within {within} after {steps} steps")
        sent = pairs.join(state.select("item", "p"), "item").withColumn("sent", F.col("n") * F.col("p"))
        turned = state.join(_back_and_forth(sent, penalty), "item")
        turned = turned.withColumn("q", F.col("w") * F.col("p") - F.col("back")).drop("back").checkpoint()
        length = size / turned.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = turned.withColumns({"x": F.col("x") + length * F.col("p"), "r": F.col("r") - length * F.col("q")}).drop("q")
        before, (size, residual) = size, state.agg(*measures).first()
        state = state.withColumn("p", F.col("r") / F.col("w") + size / before * F.col("p"))
        steps += 1
    return state.select(
        "item", "ratings", (mean + F.col("above") / F.col("ratings")).alias("mean"), (mean + F.col("x")).alias("adjusted")
    )
