"""A hierarchical Pitman-Yor language model over a whole corpus.

Every word has a restaurant for the words that follow it, and all of
these share one parent.  The words seen are customers; those who open a new table
send one customer to the parent, whose own new tables are served from a uniform
vocabulary with one place for unknown words.  How many tables a dish has is
drawn by Gibbs sampling given the parent, then the parent is seated by the tables it
was sent.  The probability of a word is linear in these numbers, so their mean over
the draws gives the average of the predicted probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quire.llm.pooled import ASKED, SLICE, Numbers, answered, dealt, kept_in_place, pack, phrase_keys, pooled, unpack

DISCOUNT = 0.75
STRENGTH = 1.0
LEAST_SEEN = 1  # occurrences of a word that has a restaurant of its own
DRAWS = 8  # so that means are multiples of an eighth, as exchanged
BLOCK = 1_000_000  # tokens coded together
_EXACT = 128  # customers up to which the number of tables is drawn from its exact distribution
_log_gamma = np.frompyfunc(lgamma, 1, 1)


@lru_cache(maxsize=1)
def _arrangements() -> np.ndarray:
    """Logarithm of the weight of all ways to seat n customers at t tables, at [n, t]."""
    table = np.full((_EXACT + 1, _EXACT + 1), -np.inf)
    table[0, 0] = 0
    tables = np.arange(_EXACT + 1)
    for n in range(_EXACT):
        with np.errstate(divide="ignore"):
            joined = table[n] + np.log(np.maximum(n - DISCOUNT * tables, 0))
        table[n + 1] = np.logaddexp(np.r_[-np.inf, table[n, :-1]], joined)
    return table


def _expected_tables(customers: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Tables of many customers of one dish, whose number hardly varies.

    It is the expectation in the restaurant whose strength makes a new table just
    as likely as ``weight`` does; that strength is found by bisection.
    """
    def tables(strength: np.ndarray) -> np.ndarray:
        top = _log_gamma(strength + 1) + _log_gamma(strength + DISCOUNT + customers)
        bottom = _log_gamma(strength + DISCOUNT) + _log_gamma(strength + customers)
        return (np.exp((top - bottom).astype(float)) - strength) / DISCOUNT

    low, high = np.full(len(weight), -DISCOUNT * (1 - 1e-9)), np.maximum(weight, 0) + 1e-9
    for _ in range(40):
        middle = (low + high) / 2
        less = middle + DISCOUNT * tables(middle) < weight
        low, high = np.where(less, middle, low), np.where(less, high, middle)
    return np.clip(tables(low), 1, customers)


def mean_tables(customers: np.ndarray, weight: np.ndarray, chance: np.random.Generator) -> np.ndarray:
    """Mean number of tables over `DRAWS` seatings of each dish's customers.

    ``weight`` is that of a new table, where one with n guests has ``n - DISCOUNT``.
    """
    mean = (customers > 0).astype(float)
    for count in np.unique(customers[(customers > 1) & (customers <= _EXACT)]).tolist():
        dishes = np.flatnonzero(customers == count)
        for at in range(0, len(dishes), 50_000):
            own = dishes[at : at + 50_000]
            odds = _arrangements()[count, 1 : count + 1] + np.log(weight[own])[:, None] * np.arange(1, count + 1)
            chances = np.cumsum(np.exp(odds - odds.max(1, keepdims=True)), 1)
            drawn = sum((chances < chance.random((len(own), 1)) * chances[:, -1:]).sum(1) + 1 for _ in range(DRAWS))
            mean[own] = drawn / DRAWS
    many = customers > _EXACT
    if many.any():
        mean[many] = np.round(8 * _expected_tables(customers[many], weight[many])) / 8
    return mean


def _coded(docs: DataFrame) -> DataFrame:
    """Blocks of texts: ``block, docs, learn, sizes, hashes, codes, tokens``; code 0 is the end of a text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, codes, rows, number, size = Numbers(b""), [], [], -1, 0

        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            docs, learn, number = zip(*rows)
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int64()]
            values = [number[0], docs, learn, list(map(len, codes)), pack(hashes), pack(np.concatenate(codes)), size]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names)

        names = ["block", "docs", "learn", "sizes", "hashes", "codes", "tokens"]
        for batch in batches:
            for doc, learn, place, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3).cast(pa.binary())):
                words = (text.as_py() or b"").lower().split() + [b""]
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                rows.append((doc, learn, place))
                size += len(words)
                if size >= BLOCK:
                    yield block()
                    numbers, codes, rows, size = Numbers(b""), [], [], 0
        if rows:
            yield block()

    return docs.withColumn("place", F.monotonically_increasing_id()).select("doc", "learn", "place", "text").mapInArrow(
        encode,
        "block long, docs array<long>, learn array<boolean>, sizes array<int>, hashes binary, codes binary, tokens long",
    )


class _Block:
    """One block with the answers that it has so far."""

    def __init__(self, row: dict, slices: int, least_seen: int):
        self.row, self.slices, self.least_seen = row, slices, least_seen
        self.hashes, self.codes = unpack(row["hashes"], np.uint64), unpack(row["codes"], np.int32)
        self.learned = np.repeat(np.array(row["learn"], bool), row["sizes"])
        self.seen = answered(row["seen"], self.hashes, slices, 3)[:, 0] if "seen" in row else None

    def word_question(self) -> pa.RecordBatch:
        counts = np.bincount(self.codes[self.learned], minlength=len(self.hashes)).astype(float)
        return dealt(self.row["block"], self.hashes, counts[:, None], self.slices)

    def find_pairs(self) -> None:
        """Distinct pairs of a known word and the next, and which one ends at each token (or -1)."""
        before = np.r_[np.int32(0), self.codes[:-1]]
        inside = self.seen[before] >= self.least_seen
        cells = before[inside].astype(np.int64) * len(self.hashes) + self.codes[inside]
        pairs, which = np.unique(cells, return_inverse=True)
        self.before, self.after = pairs // len(self.hashes), pairs % len(self.hashes)
        self.which = np.full(len(self.codes), -1)
        self.which[inside] = which
        self.counts = np.bincount(which[self.learned[inside]], minlength=len(pairs)).astype(float)
        self.keys = phrase_keys(np.stack([self.hashes[self.before], self.hashes[self.after]], 1))

    def pair_question(self, total: float) -> pa.RecordBatch:
        """Counts, and the weight of a new table as a power of two in eighths, the same in all blocks."""
        self.find_pairs()
        tables = STRENGTH + DISCOUNT * self.seen[self.before] ** DISCOUNT
        weight = np.maximum(tables * self.seen[self.after] / max(total, 1), 2.0**-60)
        return dealt(self.row["block"], self.keys, np.c_[self.counts, np.round(8 * np.log2(weight)), np.ones(len(weight))], self.slices)

    def tables_question(self) -> pa.RecordBatch:
        """Per word: customers that it has in the parent, and tables in its own restaurant."""
        self.find_pairs()
        count, tables, first = answered(self.row["pairs"], self.keys, self.slices, 3).T
        size = len(self.hashes)
        sent = np.bincount(self.after, first * (tables - count), size)
        own = np.bincount(self.before, first * tables, size)
        # The customers of words without a restaurant go to the parent; each block adds those it holds.
        direct = np.bincount(self.codes[self.learned], minlength=size)
        return dealt(self.row["block"], self.hashes, np.c_[direct + sent, own], self.slices)

    def scores(self, tokens: float, words: float, customers: float, tables: float) -> pa.RecordBatch:
        """Base and model score of every text."""
        self.find_pairs()
        own = answered(self.row["tables"], self.hashes, self.slices, 4)
        parent = np.maximum(own[:, 0] - DISCOUNT * own[:, 1], 0) + (STRENGTH + DISCOUNT * tables) / (words + 1)
        parent /= STRENGTH + customers
        chance = parent[self.codes]
        count, seated, _ = answered(self.row["pairs"], self.keys, self.slices, 3).T
        new = (STRENGTH + DISCOUNT * own[self.before, 2]) * parent[self.after]
        within = (count - DISCOUNT * seated + new) / (STRENGTH + self.seen[self.before])
        chance = np.where(self.which >= 0, within[self.which] if len(within) else 0, chance)
        base = np.log10((self.seen + 1) / (tokens + words + 1))[self.codes]
        starts = np.r_[0, np.cumsum(self.row["sizes"])[:-1]]
        add = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.record_batch(
            {
                "doc": pa.array(self.row["docs"], pa.int64()),
                "n_tokens": pa.array(self.row["sizes"], pa.int64()),
                "n_known": add((self.seen[self.codes] > 0).astype(np.int64)),
                "base_score": add(base),
                "score": add(np.log10(chance)),
            }
        )


def _each(blocks: DataFrame, given: tuple[int, int], make: Callable[[_Block], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield make(_Block(batch.slice(at, 1).to_pylist()[0], *given))

    return blocks.mapInArrow(run, schema)


def text_scores(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", least_seen: int = LEAST_SEEN
) -> DataFrame:
    """Score every text under a model learned from the rows where ``learn`` is true.

    Returns ``doc`` (the id), ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (a unigram model that adds one to each count) and ``score``, both as
    log10 probability of the whole text.  Tokens are lower-cased words and one end for each text.
    NULL and empty texts have the end only; repeated rows each count and are scored.  Without any text to
    learn from, every token has the same probability.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text")
    )
    blocks = kept_in_place(_coded(rows), rows.rdd.getNumPartitions())
    slices = 1 + (blocks.agg(F.sum("tokens")).first()[0] or 0) // SLICE
    given = slices, least_seen

    def counted(sums: np.ndarray, chance: np.random.Generator) -> np.ndarray:
        return np.c_[sums, sums > 0]

    def seated(sums: np.ndarray, chance: np.random.Generator) -> np.ndarray:
        weight = 2 ** (sums[:, 1] / sums[:, 2] / 8)
        return np.c_[sums[:, 0], mean_tables(sums[:, 0].astype(np.int64), weight, chance)]

    def seated_in_parent(sums: np.ndarray, chance: np.random.Generator) -> np.ndarray:
        customers = np.maximum(np.ceil(sums[:, 0] - 1e-6), 0).astype(np.int64)
        # With about one table a word, new tables weigh DISCOUNT times the words, and each word gets its equal share.
        return np.c_[sums[:, 0], mean_tables(customers, np.full(len(sums), DISCOUNT), chance), sums[:, 1]]

    seen, totals = pooled(_each(blocks, given, _Block.word_question, ASKED), slices, counted)
    tokens, words = totals[:2] if len(totals) else (0.0, 0.0)
    blocks = blocks.join(seen.withColumnRenamed("answers", "seen"), "block")
    pairs, _ = pooled(_each(blocks, given, lambda block: block.pair_question(tokens), ASKED), slices, seated)
    blocks = blocks.join(pairs.withColumnRenamed("answers", "pairs"), "block", "left")
    tables, totals = pooled(_each(blocks, given, _Block.tables_question, ASKED), slices, seated_in_parent)
    customers, opened = totals[:2] if len(totals) else (0.0, 0.0)
    blocks = blocks.join(tables.withColumnRenamed("answers", "tables"), "block")
    scored = _each(
        blocks,
        given,
        lambda block: block.scores(tokens, words, customers, opened),
        "doc long, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn("train_tokens", F.lit(int(tokens)).cast("long"))
