"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, phrases into longer phrases, and so on.  Where
a phrase ends depends only on the few symbols around that place: deterministic
coin tossing turns neighbouring names into small labels that still differ, and
phrases begin at the local minima of the labels.  Equal substrings therefore
get the same phrases, and the same names, wherever they stand in a text, but
for a few phrases at their ends.

The fingerprint keeps the smallest phrase names of one level as a bottom-k
sample, so the likeness of two fingerprints estimates how many phrases the
texts share.  The level rises with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVEL = 3  # phrases of about 30 characters
SAMPLE = 64  # phrase names in a fingerprint, 8 hexadecimal digits each
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.zeros(1, np.int64)
_PLACES = np.arange(65_536)
_POWERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))  # by place in a phrase


def _mix(names: np.ndarray) -> np.ndarray:
    names = (names ^ names >> np.uint64(32)) * _ODD
    return names ^ names >> np.uint64(29)


def _toss(names: np.ndarray) -> np.ndarray:
    """Labels from the lowest bit in which each name differs from its left neighbour.

    Neighbours that differ keep different labels.  Labels of 64-bit names are
    below 128, and fit in a byte.
    """
    before = np.empty_like(names)
    before[0], before[1:] = ~names[0], names[:-1]
    differs = names ^ before
    lowest = differs & (~differs + names.dtype.type(1))
    return np.bitwise_count(lowest - names.dtype.type(1)) * np.uint8(2) + ((names & lowest) != 0)


def _lengths(starts: np.ndarray, total: int) -> np.ndarray:
    lengths = np.empty_like(starts)
    lengths[:-1], lengths[-1] = starts[1:], total
    return lengths - starts


def parse(names: np.ndarray) -> np.ndarray:
    """Names of the phrases that a sequence of names falls into.

    Takes code points or names from the level below.
    """
    same = names[1:] == names[:-1]
    if same.any():  # a run of one name is one symbol; code points have 21 bits
        starts = np.concatenate([_FIRST, np.flatnonzero(~same) + 1])
        lengths = _lengths(starts, len(names)).astype(names.dtype)
        names = names[starts] ^ (lengths - names.dtype.type(1)) << names.dtype.type(21)
    labels = _toss(_toss(_toss(names)))  # below 8
    minimum = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    starts = np.concatenate([_FIRST, np.flatnonzero(minimum) + 1])
    place = _PLACES[: len(names)] if len(names) <= len(_PLACES) else np.arange(len(names))
    place = place - np.repeat(starts, _lengths(starts, len(names)))
    return _mix(np.add.reduceat(names * _POWERS[place], starts))


def phrase_names(text: str, level: int = LEVEL) -> np.ndarray:
    """Names of the phrases of a text at one level of the hierarchy."""
    names = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    for _ in range(level if len(names) else 0):
        names = parse(names)
    return names


def _fingerprint(text: str) -> str:
    names = np.unique((phrase_names(text) >> np.uint64(32)).astype(np.uint32)).astype(">u4") if text else _FIRST[:0]
    return names[:SAMPLE].tobytes().hex()


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each whole text; NULL and empty texts have an empty one."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_fingerprint(value.as_py() or "") for value in texts], pa.string())

    return run(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common, 0 to 1.

    Two empty texts are alike, an empty and another one are not.
    """
    names = [F.regexp_extract_all(side, F.lit(".{8}"), F.lit(0)) for side in (a, b)]
    sample = F.slice(F.array_sort(F.array_union(*names)), 1, SAMPLE)
    common = F.size(F.array_intersect(sample, F.array_intersect(*names)))
    return F.when(F.size(sample) == 0, 1.0).otherwise(common / F.size(sample))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value of the row that follows by descending id.

    The first row follows the last.  Rows are dealt into ranges of ids, and the
    first row of each range is copied to the end of the range before it, so
    every range finds its neighbours alone.  Rows that repeat an id follow each
    other in the order of ``columns``; a NULL id comes last.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(
        F.struct(id_col, *columns).alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("key"),
    ).withColumn("place", F.col("key").cast("double"))
    cuts = keyed.select("place").approxQuantile("place", [n / parts for n in range(1, parts)], 1 / (4 * parts))
    cuts = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranged = Bucketizer(splits=cuts, inputCol="place", outputCol="range").transform(keyed)
    heads = ranged.groupBy("range").agg(F.max("key").alias("key")).orderBy(F.desc("range")).collect()  # one a range
    before = [heads[n - 1]["range"] for n in range(len(heads))]
    copies = docs.sparkSession.createDataFrame(
        [(head["key"], earlier) for head, earlier in zip(heads, before)], "key long, earlier double"
    )
    dealt = ranged.join(F.broadcast(copies), "key", "left").select(
        "row",
        "key",
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.col("range"), F.lit(False).alias("copy")),
                    F.struct(F.col("earlier").alias("range"), F.lit(True).alias("copy")),
                ),
                lambda place: place["range"].isNotNull(),
            )
        ).alias("at"),
    )
    order = Window.partitionBy("at.range").orderBy("at.copy", F.desc("key"), "row")
    following = dealt.withColumn("next", F.lead("row").over(order)).where(~F.col("at.copy"))
    return following.select("row.*", *[F.col(f"next.{name}").alias(f"next_{name}") for name in columns])
