"""Exact Jaccard similarity join of documents on their word n-grams.

Two documents are linked when their sets of word n-grams overlap by at least
the threshold.  The join is the prefix-filter kind: n-grams are ordered from
the rarest to the commonest, and two similar sets must share one of the first
``n - ceil(threshold * n) + 1`` n-grams of that order.  Candidates then pass a
length filter, a positional filter and a suffix filter (how many n-grams can
agree at all, slot by slot) before the one exact comparison each pair gets.

What keeps it small on a large corpus:

- Equal sets are one node.  Thousands of copies cost as much as one.
- Document frequencies are counted on packed arrays, one row for each batch of
  documents and range of hashes.  An n-gram that a single set has can match
  nothing, so only the others travel on, and a set whose other n-grams make up
  less than the threshold is done.  For most corpora that is nearly all.
- An n-gram that many sets of one batch share is marked common there and sorts
  last; its occurrences go back to their sets instead of meeting in one task.
- Groups of near copies are linked to one member first.  Only pairs that this
  leaves in different components are compared after that, so a group does not
  emit all its pairs and no component misses a link.

Hashes have 64 bits; two different n-grams or sets with one hash are taken for
equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quire.llm.words import shingle_hashes, utf8
from quire.operators.graph import connected_components

BATCH = 1_000_000  # n-grams packed at a time
COMMON = 64  # sets of one batch that make an n-gram common
SLOTS = 16  # of the suffix filter
_PACKED = "part long, grams binary, sets binary"
_SHARED = "set_key long, frequency long, gram long"


def _set_key(grams: np.ndarray) -> int:
    """One number for a set of hashes (signed, as Spark keeps it)."""
    return int(np.uint64(xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def _gram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for text in utf8(texts):
        yield shingle_hashes(text.lower().split(), width)


def document_sets(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``doc, n_shingles, set_key`` of every row; the key is NULL for an empty set."""

    @F.arrow_udf("struct<n_shingles: long, set_key: long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [(len(s), _set_key(s) if len(s) else None) for s in _gram_sets(texts, width)]
            sizes, keys = zip(*sets) if sets else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["n_shingles", "set_key"]
            )

    described = docs.select(F.col(id_col).alias("doc"), describe(text_col).alias("described"))
    return described.select("doc", "described.*")


def _pack(grams: np.ndarray, sets: np.ndarray, parts: int) -> pa.RecordBatch:
    """Occurrences sorted into hash ranges; common n-grams go to ranges of their sets.

    Ranges ``0..parts-1`` hold n-grams, ``parts..2*parts-1`` hold occurrences
    that return to their sets.  A set of 0 says that the n-gram is common.
    """
    order = np.argsort(grams)
    ordered = grams[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(np.r_[starts, len(grams)])
    common = np.empty(len(grams), bool)
    common[order] = np.repeat(sizes >= COMMON, sizes)
    marks = ordered[starts[sizes >= COMMON]]
    part = np.r_[grams[~common] % parts, marks % parts, parts + sets[common].view(np.uint64) % parts].astype(np.int64)
    all_grams = np.r_[grams[~common], marks, grams[common]]
    all_sets = np.r_[sets[~common], np.zeros(len(marks), np.int64), sets[common]]
    # The n-grams of a set stay together in each range, so that its key compresses away.
    order = np.argsort(part, kind="stable")
    part, all_grams, all_sets = part[order], all_grams[order], all_sets[order]
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    ends = np.r_[starts[1:], len(part)]
    return pa.record_batch(
        {
            "part": pa.array(part[starts], pa.int64()),
            "grams": pa.array([all_grams[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "sets": pa.array([all_sets[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        }
    )


def shared_grams(docs: DataFrame, text_col: str, width: int, parts: int) -> DataFrame:
    """``set_key, frequency, gram`` for the n-grams that two or more sets have.

    ``frequency`` is the number of sets, or the largest value for n-grams that
    are common in some batch.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0

        def flush() -> pa.RecordBatch:
            sets = np.repeat(np.fromiter(held, np.int64, len(held)), [len(s) for s in held.values()])
            return _pack(np.concatenate(list(held.values())), sets, parts)

        for batch in batches:
            for grams in _gram_sets(batch.column(0), width):
                if len(grams) and (key := _set_key(grams)) not in held:
                    held[key] = grams
                    size += len(grams)
                    if size >= BATCH:
                        yield flush()
                        held.clear()
                        size = 0
        if held:
            yield flush()

    def count(table: pa.Table) -> pa.Table:
        grams = np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint64)
        sets = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
        if table["part"][0].as_py() >= parts:
            frequency = np.full(len(grams), np.iinfo(np.int64).max)
        else:
            order = np.lexsort((sets, grams))
            grams, sets = grams[order], sets[order]
            new = np.r_[True, grams[1:] != grams[:-1]]
            once = new | np.r_[True, sets[1:] != sets[:-1]]  # a set may come from several batches
            grams, sets = grams[once], sets[once]
            starts = np.flatnonzero(new[once])
            sizes = np.diff(np.r_[starts, len(grams)])
            marked = np.logical_or.reduceat(sets == 0, starts)
            frequency = np.repeat(np.where(marked, np.iinfo(np.int64).max, sizes), sizes)
            keep = (frequency > 1) & (sets != 0)
            grams, sets, frequency = grams[keep], sets[keep], frequency[keep]
        return pa.table({"set_key": sets, "frequency": frequency, "gram": grams.view(np.int64)})

    return docs.select(text_col).mapInArrow(pack, _PACKED).groupBy("part").applyInArrow(count, _SHARED)


def _slot_counts(grams: Column | str) -> Column:
    """How many of the n-grams of each set fall into each of `SLOTS` slots."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            places = owners * SLOTS + lists.flatten().to_numpy(zero_copy_only=False) % SLOTS
            counts = np.bincount(places, minlength=len(lists) * SLOTS).astype(np.int32)
            yield pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * SLOTS, counts)

    return run(grams)


def _similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the threshold, each compared once."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("grams").alias(f"grams_{name}"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        pairs.select("a", "b")
        .distinct()
        .join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both))
        .select(F.col("a").alias("u"), F.col("b").alias("v"))
    )


def _may_be_similar(percent: int) -> Column:
    """Length, positional and suffix filter for prefix rows ``x`` and ``y`` of one n-gram."""
    n_x, n_y = F.col("x.n"), F.col("y.n")
    positional = F.least(n_x - F.col("x.position"), n_y - F.col("y.position"))
    slots = F.aggregate(F.zip_with("x.slots", "y.slots", lambda a, b: F.least(a, b)), F.lit(0), lambda total, each: total + each)
    reach = lambda overlap: (100 + percent) * overlap >= percent * (n_x + n_y)
    return (100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y)) & reach(positional) & reach(slots)


def similar_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by n-gram Jaccard similarity.

    Returns ``doc, n_shingles, component_id`` for every row: the size of its
    set of ``width``-word n-grams and the smallest id that links of at least
    ``percent`` / 100 reach from it.  ASCII letters compare without case.  A
    text of fewer words is one n-gram; NULL and blank texts have none and are
    linked with nothing.  Ids must be whole numbers; rows that repeat an id
    stay separate rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = document_sets(docs, id_col, text_col, width).checkpoint()
    sets = (
        rows.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc").alias("node"), F.first("n_shingles").alias("n"))
    )
    gathered = (
        shared_grams(docs, text_col, width, parts)
        .groupBy("set_key")
        .agg(F.array_sort(F.collect_set(F.struct("frequency", "gram"))).alias("shared"))
    )
    nodes = (
        gathered.join(sets, "set_key")
        .where(100 * F.size("shared") >= percent * F.col("n"))
        .select("node", "n", F.col("shared.gram").alias("grams"))
        .withColumn("slots", _slot_counts("grams"))
        .checkpoint()
    )
    needed = F.ceil(F.col("n") * percent / 100)
    alone = F.col("n") - F.size("grams")  # n-grams that no other set has come first in the order
    prefix = (
        nodes.select(
            "node", "n", "slots", alone.alias("alone"),
            F.posexplode(F.slice("grams", F.lit(1), F.greatest(F.col("n") - needed + 1 - alone, F.lit(0)).cast("int"))),
        )
        .select("node", "n", "slots", (F.col("alone") + F.col("pos")).alias("position"), F.col("col").alias("gram"))
        .checkpoint()
    )
    leaders = prefix.groupBy("gram").agg(F.min_by(F.struct("node", "n", "slots", "position"), "node").alias("y"))
    to_leader = (
        prefix.alias("x")
        .join(leaders, "gram")
        .where((F.col("x.node") != F.col("y.node")) & _may_be_similar(percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    links = _similar(to_leader, nodes, percent).checkpoint()
    labels = connected_components(nodes.select("node"), links).checkpoint()

    labelled = prefix.join(labels, "node")
    mixed = labelled.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    open_rows = labelled.join(mixed.select("gram"), "gram", "left_semi")
    across = (
        open_rows.alias("x")
        .join(open_rows.alias("y"), "gram")
        .where((F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & _may_be_similar(percent))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    more = _similar(across, nodes, percent)
    labels = connected_components(nodes.select("node"), links.unionByName(more))
    components = sets.join(labels, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(components, "set_key", "left").select(
        "doc", "n_shingles", F.coalesce("component_id", "doc").alias("component_id")
    )
