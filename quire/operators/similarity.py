"""Near-duplicate review texts by Jaccard similarity of word shingles.

A text's words are its lower-cased text split at runs of white space; its
shingles are the distinct sequences of three consecutive words.  Pairs are
found in three steps:

1. Texts with identical shingle sets are collapsed to one set, so the stock
   phrases shared by many reviews are compared once, not pairwise.
2. Candidate pairs of distinct sets come from parts.  Two sets with Jaccard
   index at least t differ in few shingles, say d.  Dealt over d + 1 parts by
   their hashes, they hold the same shingles in at least one part, so they
   share that part's sum of hashes.  This is exact: no pair at or above the
   threshold is missed.  A part holds many shingles, so other sets hardly ever
   share one, however common the single shingles are.  Those that do are told
   apart by 64 bits that flip once for each shingle of a set: sets that differ
   in d shingles differ in at most d bits.
3. Every candidate's exact Jaccard index is computed from the shingle sets
   themselves, and pairs at or above the threshold are kept.

Review pairs are then expanded from set pairs, and pairs of reviews sharing
one identical set get similarity 1.  That expansion is the output itself:
its size is the number of similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import whitespace_words
from quire.operators.joins import join_dimension

DEFAULT_THRESHOLD = 0.9
_EPS = 1e-9
RowsOf = Callable[[DataFrame], DataFrame]


def _shingles(text: Column | str, n: int = 3) -> Column:
    """The sorted distinct word n-grams of a text of at least ``n`` words.

    Words hold no white space, so n-grams joined by a space are unambiguous.
    """
    # Through an array of one element, the text is split once and not for every n-gram.
    grams = F.transform(
        F.array(whitespace_words(text)),
        lambda words: F.transform(
            F.sequence(F.lit(0), F.size(words) - n), lambda i: F.array_join(F.slice(words, i + 1, n), " ")
        ),
    )
    return F.sort_array(F.array_distinct(grams[0]))


def shingle_sets(df: DataFrame, id_col: str, text_col: str, n: int = 3) -> DataFrame:
    """``id_col, shingles``: the sorted distinct word n-grams of each text.

    Texts with fewer than ``n`` words have no shingles and are left out.
    """
    return df.where(F.size(whitespace_words(text_col)) >= n).select(id_col, _shingles(text_col, n).alias("shingles"))


def _numbers_of_parts(most: int) -> np.ndarray:
    """Every number up to ten, then steps of a tenth, so that long texts are dealt out few times."""
    numbers = [1]
    while numbers[-1] < most:
        numbers.append(max(numbers[-1] + 1, numbers[-1] * 11 // 10))
    return np.array(numbers)


def _part_sums(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn rows ``set_key, hashes`` into ``part, set_key, size, bits``, one row for each part of a set."""

    def parts_needed(size: np.ndarray) -> np.ndarray:
        """One more than the shingles in which a set and a similar one, at least as large, can differ."""
        return np.floor(size * (1 - threshold) / threshold + _EPS).astype(np.int64) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A set of n shingles reaches at most n / (n + 1) with a different one.
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            keys, lists = batch.filter(pa.array(sizes >= threshold * (sizes + 1) - _EPS)).columns
            if not len(keys):
                continue
            sizes = np.diff(lists.offsets.to_numpy())
            hashes = lists.flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            flips = np.uint64(1) << (hashes >> np.uint64(58))
            bits = np.bitwise_xor.reduceat(flips, np.r_[0, np.cumsum(sizes)[:-1]]).view(np.int64)
            # A set meets smaller ones in their number of parts, and larger ones in its own.
            needed = parts_needed(sizes)
            numbers = _numbers_of_parts(needed.max())
            low = np.searchsorted(numbers, parts_needed(np.ceil(sizes * threshold - _EPS)))
            high = np.searchsorted(numbers, needed)
            for step in range((high - low).max() + 1):
                dealt = np.where(low + step <= high, numbers[np.minimum(low + step, high)], 0)
                first = np.cumsum(dealt) - dealt
                inside = dealt[owner] > 0
                own, shingles = owner[inside], hashes[inside]
                sums = np.zeros(dealt.sum(), np.uint64)
                np.add.at(sums, first[own] + (shingles % dealt[own].astype(np.uint64)).astype(np.int64), shingles)
                sets = np.repeat(np.arange(len(sizes)), dealt)
                place = (dealt[sets] << 32) + np.arange(len(sets)) - first[sets]
                part = sums + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                columns = [part.view(np.int64), keys.take(pa.array(sets)), sizes[sets].astype(np.int32), bits[sets]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "set_key", "size", "bits"])

    return run


def _sketch(threshold: float) -> Callable[[Column], Column]:
    """``struct<size, bits, parts>`` of each list of shingle hashes, with the sums of all its parts in one list."""

    @F.arrow_udf("struct<size: int, bits: long, parts: array<long>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            place = pa.array(np.arange(len(hashes)))
            found = list(_part_sums(threshold)(iter([pa.RecordBatch.from_arrays([place, hashes], ["set_key", "hashes"])])))
            part, own, size, bits = ([batch.column(n).to_numpy() for batch in found] for n in range(4))
            sizes, flips, counts = np.zeros(len(hashes), np.int32), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
            parts = np.empty(0, np.int64)
            if found:
                own = np.concatenate(own)
                sizes[own], flips[own] = np.concatenate(size), np.concatenate(bits)
                counts = np.bincount(own, minlength=len(hashes))
                parts = np.concatenate(part)[np.argsort(own, kind="stable")]
            ends = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(parts))
            yield pa.StructArray.from_arrays([pa.array(sizes), pa.array(flips), lists], ["size", "bits", "parts"])

    return sketch


def _similar_sets(
    df: DataFrame, id_col: str, text_col: str, threshold: float, rows_of: RowsOf | None
) -> tuple[DataFrame, DataFrame]:
    """``set_key, _id`` of every text, and ``key_a, key_b, similarity`` of similar distinct sets."""

    def texts_in(rows: DataFrame) -> DataFrame:
        texts = rows.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
        return texts.where(F.size(whitespace_words("text")) >= 3)

    digest = F.substring(F.unhex(F.sha2(F.to_json("shingles"), 256)), 1, 16)
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    # Several joins read the sketches.  They are checkpointed to the shared checkpoint
    # folder without the texts, of which only the few that are compared are read again.
    keyed = (
        texts_in(df)
        .select("_id", _shingles("text").alias("shingles"))
        .select("_id", digest.alias("set_key"), _sketch(threshold)(hashes).alias("sketch"))
        .select("_id", "set_key", "sketch.*")
        .checkpoint()
    )
    members = keyed.select("set_key", "_id")

    # A short number stands for the set here; sets that share one are told apart by their texts.
    number = F.xxhash64("set_key").alias("number")
    parts = keyed.select(F.explode("parts").alias("part"), number, "size", "bits").repartition("part").dropDuplicates()
    reachable = F.least("x.size", "y.size") >= F.lit(threshold) * F.greatest("x.size", "y.size") - F.lit(_EPS)
    differing = (F.col("x.size") + F.col("y.size")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(_EPS)
    close = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= differing
    candidates = (
        parts.alias("x")
        .join(parts.alias("y"), "part")
        .where((F.col("x.number") < F.col("y.number")) & reachable & close)
        .select(F.col("x.number").alias("a"), F.col("y.number").alias("b"))
        .dropDuplicates()
        .checkpoint()
    )
    wanted = candidates.select(F.explode(F.array("a", "b")).alias("number")).distinct()
    numbered = members.select("_id", "set_key", number)
    ids = join_dimension(numbered, wanted, "number", "left_semi").groupBy("set_key").agg(F.min("_id").alias("_id"))
    ids = ids.select(F.col("_id").alias(id_col)).distinct()
    compared = rows_of(ids) if rows_of else join_dimension(df, ids, id_col, "left_semi")
    sets = (
        texts_in(compared)
        .select("text", _shingles("text").alias("shingles"))
        .select("text", digest.alias("set_key"))
        .groupBy("set_key")
        .agg(F.first("text").alias("text"))
        .select("set_key", number, "text")
        .checkpoint()
    )
    sa = sets.select(F.col("number").alias("a"), F.col("set_key").alias("key_a"), F.col("text").alias("text_a"))
    sb = sets.select(F.col("number").alias("b"), F.col("set_key").alias("key_b"), F.col("text").alias("text_b"))
    pairs = candidates.join(sa, "a").join(sb, "b")
    pairs = pairs.select("key_a", "key_b", _shingles("text_a").alias("sh_a"), _shingles("text_b").alias("sh_b"))
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size("sh_a") + F.size("sh_b") - inter
    scored = pairs.select("key_a", "key_b", (inter / union).alias("similarity")).where(F.col("similarity") >= F.lit(threshold))
    return members, scored


def _ordered_pairs(pairs: DataFrame, id_col: str) -> DataFrame:
    return pairs.select(
        F.least("id_x", "id_y").alias(f"{id_col}_a"),
        F.greatest("id_x", "id_y").alias(f"{id_col}_b"),
        "similarity",
    )


def near_duplicate_pairs(
    df: DataFrame,
    id_col: str = "review_id",
    text_col: str = "review_text",
    threshold: float = DEFAULT_THRESHOLD,
    rows_of: RowsOf | None = None,
) -> DataFrame:
    """Pairs ``(id_a < id_b)`` of texts whose shingle Jaccard index is at
    least ``threshold``, with the exact index as ``similarity``.

    Texts that are compared are read a second time.  ``rows_of`` gives the rows of ``df``
    with the ids of a table, where that is cheaper than to filter ``df``.

    Texts with equal shingles are all pairs of each other; `near_duplicate_links`
    lists them once.
    """
    members, scored = _similar_sets(df, id_col, text_col, threshold, rows_of)
    ma = members.select(F.col("set_key").alias("key_a"), F.col("_id").alias("id_x"))
    mb = members.select(F.col("set_key").alias("key_b"), F.col("_id").alias("id_y"))
    across = scored.join(ma, "key_a").join(mb, "key_b").select("id_x", "id_y", "similarity")
    within = (
        members.alias("p")
        .join(members.alias("q"), "set_key")
        .where(F.col("p._id") < F.col("q._id"))
        .select(F.col("p._id").alias("id_x"), F.col("q._id").alias("id_y"), F.lit(1.0).alias("similarity"))
    )
    return _ordered_pairs(across.unionByName(within), id_col)


def near_duplicate_links(
    df: DataFrame,
    id_col: str = "review_id",
    text_col: str = "review_text",
    threshold: float = DEFAULT_THRESHOLD,
    rows_of: RowsOf | None = None,
) -> DataFrame:
    """The pairs of `near_duplicate_pairs`, without those that follow from others.

    Of texts with equal shingles, each is linked to the one with the smallest
    id, and only that one is paired with other texts.  A phrase that k texts
    share gives at most k rows.
    """
    members, scored = _similar_sets(df, id_col, text_col, threshold, rows_of)
    first = members.groupBy("set_key").agg(F.min("_id").alias("first"))
    copies = members.join(first, "set_key").where(F.col("_id") != F.col("first"))
    within = copies.select(F.col("first").alias("id_x"), F.col("_id").alias("id_y"), F.lit(1.0).alias("similarity"))
    fa = first.select(F.col("set_key").alias("key_a"), F.col("first").alias("id_x"))
    fb = first.select(F.col("set_key").alias("key_b"), F.col("first").alias("id_y"))
    across = scored.join(fa, "key_a").join(fb, "key_b").select("id_x", "id_y", "similarity")
    return _ordered_pairs(across.unionByName(within), id_col)
