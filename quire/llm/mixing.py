"""Mixing of sources to target weights by temperature.

With ``p`` a source's share of all tokens, its weight in the mixture is ``p``
to a power, normalised.  Power 1 keeps the natural shares, power 0 makes all
sources equal.  The power is found by bisection: the lowest that repeats no
source more often than allowed, or the one that gives the mixture a wanted
entropy.

The weights are then realised exactly, not by drawing at random.  Each source
gets a budget of tokens and goes through as many whole passes as fit, each
pass in its own random order, and one last pass that stops at the budget.

Everything is DataFrame expressions.  No source is ever brought together: the
place where its last pass stops comes from token sums over slices of the random
order, then from the rows of one slice.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096  # of a source's random order
BROADCAST_SOURCES = 100_000  # more sources than this are joined by a shuffle
_STEPS = 15  # powers tried at once, which halve the range four times
_PRECISION = 1e-6


def word_count(text: Column | str) -> Column:
    """Words between white space: the usual stand-in for tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _measures(sources: DataFrame, powers: list[float]) -> list[tuple[float, float, float]]:
    """For each power: its normaliser, the mixture's entropy, and a rare source's gain over a common one."""
    share = F.col("share")
    sums = [F.sum(F.pow(share, F.lit(t))) for t in powers] + [F.sum(F.pow(share, F.lit(t)) * F.log(share)) for t in powers]
    *both, least, most = sources.agg(*sums, F.min("share"), F.max("share")).first()
    zs, logs = both[: len(powers)], both[len(powers) :]
    return [(z, _entropy(z, t, l), (most / least) ** (1 - t)) for t, z, l in zip(powers, zs, logs)]


def _entropy(z: float, power: float, logs: float) -> float:
    return log(z) - power * logs / z


def find_power(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """Bisect the power in 0 to 1 for ``sources`` with their ``share`` of tokens.

    ``max_repeats`` bounds how many times as often the rarest source may be
    seen as the commonest; ``entropy`` is the wanted entropy of the weights in
    nats.  Both measures fall as the power rises.  Targets out of reach give
    the nearest end of the range.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    low, high = 0.0, 1.0
    while high - low > _PRECISION:
        width = (high - low) / (_STEPS + 1)
        powers = [low + width * n for n in range(_STEPS + 1)]
        found = _measures(sources, powers)
        above = [
            p for p, (_, h, gain) in zip(powers, found) if (gain > max_repeats if entropy is None else h > entropy)
        ]
        if not above:
            return low
        low, high = above[-1], above[-1] + width
    return high


def _plan(sized: DataFrame, max_repeats: float | None, entropy: float | None, budget: int | None) -> DataFrame:
    """``source, passes, rest, stretch``: whole passes, tokens of the last one, and passes in all."""
    total = sized.agg(F.sum("tokens")).first()[0] or 0
    sources = (
        sized.groupBy("source")
        .agg(F.sum("tokens").alias("size"))
        .where(F.col("size") > 0)
        .withColumn("share", F.col("size") / F.lit(float(max(total, 1))))
        .checkpoint()
    )
    if sources.isEmpty():
        return sources.selectExpr("source", "1L AS passes", "0D AS rest", "1D AS stretch")
    power = find_power(sources, max_repeats, entropy)
    z, largest = sources.agg(F.sum(F.pow("share", F.lit(power))), F.max("share")).first()
    seen = F.pow("share", F.lit(power - 1)) * F.lit(budget / total / z if budget is not None else largest ** (1 - power))
    stretch = F.when(F.abs(seen - F.round(seen)) < 1e-9, F.round(seen)).otherwise(seen)
    return sources.withColumn("stretch", stretch).select(
        "source",
        F.floor("stretch").alias("passes"),
        ((F.col("stretch") - F.floor("stretch")) * F.col("size")).alias("rest"),
        "stretch",
    )


def _order(key: Column, seed: int, turn: Column) -> Column:
    """A document's place in the random order of one pass, 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), turn), 11) / F.lit(float(2**53))


def _last_places(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``source, last``: the place up to which the last pass of each source goes."""
    placed = sized.join(plan.where("rest > 0"), "source").withColumn("place", _order(F.col("key"), seed, F.col("passes")))
    sliced = placed.withColumn("slice", F.floor(F.col("place") * SLICES))
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy("source", "slice")
        .agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
        .select("source", "slice", "before")
    )
    within = Window.partitionBy("source").orderBy("place")
    return (
        sliced.join(slices, ["source", "slice"])
        .withColumn("after", F.col("before") + F.sum("tokens").over(within))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("after") <= F.col("rest"), F.col("place"))).alias("last"),
            (F.min("slice") / SLICES).alias("begin"),
        )
        .select("source", F.coalesce("last", F.col("begin") - 2.0**-54).alias("last"))
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_repeats: float | None = None,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    pass_col: str = "pass",
    position_col: str = "position",
) -> DataFrame:
    """Repeat and cut sources so that their tokens follow the target weights.

    Returns the rows of ``docs``, each as often as its source is passed, with
    ``pass_col`` (from 0) and ``position_col``, a place in 0 to 1 by which to
    sort for an evenly mixed run.  ``budget`` is the number of tokens in all;
    without it the mixture is as large as it takes to hold every document.
    Tokens are counted as words.  Documents without any come once for each
    pass; a NULL source counts as ``''``; rows that repeat an id stay together.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.xxhash64(id_col).alias("key"),
    )
    sized = rows.select("source", "key", word_count(f"row.{text_col}").alias("tokens")).checkpoint()
    plan = _plan(sized, max_repeats, entropy, budget)
    plan = plan.join(_last_places(sized, plan, seed), "source", "left").checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    turns = F.sequence(F.lit(0).cast("long"), F.coalesce("passes", F.lit(0)))
    passed = (
        rows.join(plan, "source", "left")
        .select("*", F.explode(turns).alias("turn"))
        .withColumn("place", _order(F.col("key"), seed, F.col("turn")))
        .where(
            F.col("passes").isNull()
            | (F.col("turn") < F.col("passes"))
            | ((F.col("rest") > 0) & (F.col("last").isNull() | (F.col("place") <= F.col("last"))))
        )
    )
    position = (F.col("turn") + F.col("place")) / F.greatest(F.coalesce("stretch", F.lit(1.0)), F.lit(1e-9))
    return passed.select("row.*", F.col("turn").alias(pass_col), F.least(position, F.lit(1.0)).alias(position_col))
