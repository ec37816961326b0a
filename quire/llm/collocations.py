"""Word collocations by relational mining of sorted occurrences.

Every text is cut into pieces and words.  The occurrences, sorted by piece and
position, are written as a table.  One length of phrase after the other is then
counted over the whole corpus: words, pairs, triples.  Before phrases grow, the
table is semi-joined with the frequent phrases of the present length and written
again, so only occurrences in which every shorter run is frequent are extended.  Since
the table is sorted, its merge join with itself on piece and next position takes one
pass.

Words and phrases are counted by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quire.llm.pooled import ASKED, SLICE, Numbers, answered, dealt, kept_in_place, pack, phrase_keys, pooled, unpack

BLOCK = 1_000_000  # words that a task gathers into rows
_HASH = 8  # bytes
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_LOWEST_PERCENT = 50  # a phrase goes if a longer one has this share of its occurrences


def occurrences(docs: DataFrame, text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The words of all texts in order, a block of texts of one language a row.

    Returns ``block, part`` (the language), ``words, hashes, codes`` and ``size``.  ``codes`` has the
    place of each word in ``words``, from 1, and 0 where a piece ends; ``size`` is the number of words.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, tuple[int, Numbers, list[np.ndarray]]] = {}
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for part, (block, numbers, codes) in parts.items():
                words, codes = list(numbers)[1:], np.concatenate(codes)
                hashes = np.array([0, *map(xxh3_64_intdigest, words)], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]),
                        pa.array([part]),
                        pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                        pa.array([pack(hashes)], pa.binary()),
                        pa.array([pack(codes)], pa.binary()),
                        pa.array([np.count_nonzero(codes)], pa.int64()),
                    ],
                    ["block", "part", "words", "hashes", "codes", "size"],
                )
            parts.clear()

        for batch in batches:
            for place, part, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2).cast(pa.binary())):
                data = text.as_py()
                if not data:
                    continue
                words = (data.translate(_BREAKS).replace(b".", b" . ") + b" .").lower().split()
                if part not in parts:
                    parts[part] = place, Numbers(b"."), []
                _, numbers, codes = parts[part]
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= BLOCK:
                    yield from rows()
                    size = 0
        yield from rows()

    part = F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("part")
    return docs.select(F.monotonically_increasing_id().alias("place"), part, F.col(text_col).alias("text")).mapInArrow(
        encode, "block long, part string, words array<string>, hashes binary, codes binary, size long"
    )


def _phrases(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where a phrase starts, the distinct phrases as rows of codes, and which one is at each place."""
    inside = codes != 0
    last = max(len(codes) - length + 1, 0)
    starts = np.flatnonzero(np.logical_and.reduce([inside[at : at + last] for at in range(length)]))
    which, first = codes[starts].astype(np.int64), starts
    width = int(codes.max(initial=0)) + 1
    for at in range(min(1, length - 1), length):
        key = which * width + codes[starts + at] if at else which
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
    return starts, codes[starts[first][:, None] + np.arange(length)] if len(starts) else codes[:0].reshape(0, length), which


def _keys(part: str, phrases: np.ndarray) -> np.ndarray:
    return phrase_keys(phrases, crc32(part.encode("utf-8", "replace")))


def phrase_question(table: DataFrame, length: int, slices: int) -> DataFrame:
    """Each block's distinct runs of ``length`` words within a piece, with their counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block, part, hashes, codes = (column[at].as_py() for column in batch.columns)
                _, phrases, which = _phrases(unpack(codes, np.int32), length)
                keys = _keys(part, unpack(hashes, np.uint64)[phrases])
                yield dealt(block, keys, np.bincount(which, minlength=len(keys)).astype(float)[:, None], slices)

    return table.select("block", "part", "hashes", "codes").mapInArrow(ask, ASKED)


def keep_frequent(table: DataFrame, length: int, least: int, slices: int) -> DataFrame:
    """The occurrences in which every run of ``length`` words is frequent, still sorted.

    ``table`` has the ``answers`` to `phrase_question`.  A stretch of frequent runs becomes a piece of its
    own.  Each frequent phrase also stands in one row of the whole table, in ``phrases`` (word hashes), with its
    count in ``counts`` and, if it is a single word, the word in ``words``.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                block, part, hashes, codes, answers = (column[0].as_py() for column in row.columns[:5])
                hashes, codes = unpack(hashes, np.uint64), unpack(codes, np.int32)
                starts, phrases, which = _phrases(codes, length)
                count, first = answered(answers, _keys(part, hashes[phrases]), slices, 2).T
                own = (count >= least) & (first > 0)
                starts = starts[(count >= least)[which]]
                # One word for each start; behind the last of a stretch, the rest of its run and an end.
                sizes = np.where(np.diff(starts, append=-1) == 1, 1, length + 1)
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                places = np.minimum(np.repeat(starts, sizes) + within, len(codes) - 1)
                kept = np.where(within == length, 0, codes[places]).astype(np.int32)
                words = row.column(5)[0].values.take(pa.array(phrases[own, 0] - 1)) if length == 1 else pa.array([], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]),
                        pa.array([part]),
                        pa.array([pack(hashes)], pa.binary()),
                        pa.array([pack(kept)], pa.binary()),
                        pa.array([hashes[phrases[own]].tobytes()], pa.binary()),
                        pa.array([count[own].astype(np.int64)], pa.list_(pa.int64())),
                        pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                    ],
                    ["block", "part", "hashes", "codes", "phrases", "counts", "words"],
                )

    columns = ["block", "part", "hashes", "codes", "answers", *(["words"] if length == 1 else [])]
    return table.select(columns).mapInArrow(
        keep, "block long, part string, hashes binary, codes binary, phrases binary, counts array<long>, words array<string>"
    )


def _frequent(table: DataFrame, length: int) -> DataFrame:
    """``part, phrase, n, word`` of the frequent phrases in a `keep_frequent` table."""
    phrase = F.substring("phrases", F.col("at") * length * _HASH + 1, F.lit(length * _HASH))
    rows = table.select("part", "phrases", "words", F.posexplode("counts").alias("at", "n"))
    return rows.select("part", phrase.alias("phrase"), "n", F.get("words", "at").alias("word"))


def _words_of(first: int, count: int) -> Column:
    """Some of a phrase's words."""
    return F.substring("phrase", first * _HASH + 1, count * _HASH)


def _scored(phrases: DataFrame, shorter: dict[int, DataFrame], length: int) -> DataFrame:
    """Add the cut with the lowest score: its parts' counts ``l`` and ``r``, and the ``score``."""
    exact = lambda name: F.col(name).cast("decimal(14,0)")
    cuts = []
    for k in range(1, length):
        left = shorter[k].select("part", F.col("phrase").alias("left"), F.col("n").alias("l"))
        right = shorter[length - k].select("part", F.col("phrase").alias("right"), F.col("n").alias("r"))
        cut = phrases.withColumns({"left": _words_of(0, k), "right": _words_of(k, length - k)})
        cut = cut.join(left, ["part", "left"]).join(right, ["part", "right"]).withColumns(
            {"top": F.lit(1_000_000).cast("decimal(7,0)") * (exact("n") * exact("n")), "bottom": exact("l") * exact("r")}
        )
        cuts.append(cut.select("part", "phrase", "n", F.expr("top div bottom").alias("score"), F.lit(k).alias("k"), "l", "r"))
    every = cuts[0]
    for cut in cuts[1:]:
        every = every.unionByName(cut)
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return every.groupBy("part", "phrase", "n").agg(lowest).select("part", "phrase", "n", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 3, least: int = 10, most: int = 2000
) -> DataFrame:
    """The ``most`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two, with
    ``l`` and ``r`` occurrences of the parts, where ``score``, a million times ``a * a / (l * r)``
    rounded down, is lowest.  Phrases with at least half of their occurrences inside
    one longer phrase are left out.  ``n`` counts all words of the language.  NULL and
    empty texts have no words; a NULL language counts as ``und``; a repeated row counts each time.
    """
    parts = docs.rdd.getNumPartitions()
    table = kept_in_place(occurrences(docs, text_col, group_col), parts)
    totals = table.groupBy("part").agg(F.sum("size").alias("total")).checkpoint()
    slices = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // SLICE
    frequent: dict[int, DataFrame] = {}
    for length in range(1, longest + 1):
        answers, _ = pooled(phrase_question(table, length, slices), slices, lambda sums, _: sums)
        asked = table.join(answers, "block", "left")
        table = kept_in_place(keep_frequent(asked, length, least, slices), parts)
        frequent[length] = _frequent(table, length).checkpoint()

    found = _scored(frequent[2], frequent, 2)
    for length in range(3, longest + 1):
        found = found.unionByName(_scored(frequent[length], frequent, length))
    inner = [
        frequent[length].select("part", _words_of(at, size).alias("phrase"), F.col("n").alias("longer"))
        for length in range(3, longest + 1)
        for size in range(2, length)
        for at in range(length - size + 1)
    ]
    for rows in inner[:1]:
        for more in inner[1:]:
            rows = rows.unionByName(more)
        found = found.join(rows.groupBy("part", "phrase").agg(F.max("longer").alias("longer")), ["part", "phrase"], "left")
        found = found.where(F.coalesce(100 * F.col("longer") < _LOWEST_PERCENT * F.col("n"), F.lit(True))).drop("longer")

    # Ties at the end stay until the words are known, which decide them.
    by_score = Window.partitionBy("part").orderBy(F.col("score").desc(), F.col("n").desc())
    best = found.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= most).drop("rank").checkpoint()
    places = F.sequence(F.lit(0), (F.octet_length("phrase") / _HASH - 1).cast("int"))
    spelled = (
        best.select("part", F.col("phrase").alias("whole"), F.explode(places).alias("at"))
        .withColumn("phrase", F.expr(f"substring(whole, at * {_HASH} + 1, {_HASH})"))
        .join(frequent[1].select("part", "phrase", "word"), ["part", "phrase"])
        .groupBy("part", F.col("whole").alias("phrase"))
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("words"))
    )
    order = Window.partitionBy("part").orderBy(F.col("score").desc(), F.col("n").desc(), "words")
    ranked = best.join(spelled, ["part", "phrase"]).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).join(totals, "part").select(
        F.col("part").alias("lang"), "rank", F.col("words").alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )
