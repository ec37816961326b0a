"""Toxicity scores from the nearest labelled examples.

A text is scored by the labelled texts it is most like, by the cosine of their
TF-IDF vectors over all words of the examples.  Words and word beginnings that go
with the toxic label more often than chance allows weigh `TELLING` times as much,
since ordinary vocabulary would drown the few words that tell.  The vote of the
nearest examples, in which a near copy outweighs all others, is turned into a
probability by an isotonic fit on the examples themselves, each scored without
its own vote.

The search is exact.  Most terms are rare, and their short lists of examples are
added up.  The shares of the `FREQUENT` commonest terms stand in a matrix, which is
multiplied by many texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_EXAMPLES = 12_000  # labelled texts that the model is fitted on
MAX_CALIBRATION = 2_000  # examples scored to turn votes into probabilities
TELLING = 10.0  # weight of telling terms, as a multiple of that of others
MIN_TEXTS = 5  # examples that a telling term must occur in
MIN_SURPRISE = 5.0  # standard deviations of a telling term above the count expected by chance
NEIGHBOURS = 50
EVIDENCE = 5
MAX_REMEMBERED = 64  # texts whose vectors are held for one product
FREQUENT = 512  # terms kept in a matrix
_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST, _LONGEST = 4, 8  # word beginnings
_NONE = np.empty(0, np.int64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it can stand in a word."""
    found = np.zeros(0x110000, bool)
    for run in _WORD.finditer("".join(map(chr, range(len(found))))):
        found[run.start() : run.end()] = True
    return found


def _terms(text: str | None) -> np.ndarray:
    """Even hashes of the words of a text, then odd ones of their beginnings."""
    # The blank ends the last word.
    points = np.frombuffer(f"{(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _letters()[points]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    sizes = edges[1::2] - edges[::2]
    ends = np.cumsum(sizes)
    begins = ends - sizes
    place = np.arange(inside.sum()) - np.repeat(begins, sizes)
    # A word's hash is the sum of those of its characters and their places.
    mixed = (points[inside].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)) + np.uint64(1)) * _MIX
    for factor in _FACTORS:
        mixed = (mixed ^ mixed >> np.uint64(31)) * factor
    sums = np.r_[np.uint64(0), np.cumsum(mixed ^ mixed >> np.uint64(32))]
    terms = [(sums[ends] - sums[begins]) & ~np.uint64(1)]
    for size in range(_SHORTEST, _LONGEST + 1):
        own = begins[sizes >= size]
        terms.append((sums[own + size] - sums[own]) | np.uint64(1))
    return np.concatenate(terms).view(np.int64)


def _found_in(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of those hashes that stand among sorted terms."""
    places = np.searchsorted(terms, hashes)
    return places[terms.take(places, mode="clip") == hashes] if len(terms) else places[:0]


def term_counts(examples: DataFrame) -> DataFrame:
    """``term, texts, toxic`` over examples ``text, toxic``: texts with each term, and toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_terms(text)) for text in batch.column(0).to_pylist()]
            toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False) == 1, [len(terms) for terms in found])
            terms, place, texts = np.unique(np.concatenate([_NONE, *found]), return_inverse=True, return_counts=True)
            hits = np.bincount(place[toxic], minlength=len(terms))
            yield pa.record_batch({"term": terms, "texts": texts, "toxic": hits})

    counted = examples.select("text", "toxic").mapInArrow(count, "term long, texts long, toxic long")
    return counted.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))


@dataclass
class ExampleIndex:
    """Labelled examples in an inverted index.

    ``terms`` holds the sorted hashes of all terms and ``weights`` what each
    weighs.  The postings of a rare term are the places of the examples that have it
    and its share of their vectors.  ``column`` has the place of a frequent term in
    ``frequent``, which holds these shares for each example; else -1.
    """

    terms: np.ndarray
    weights: np.ndarray
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    labels: np.ndarray = field(default_factory=lambda: np.empty(0))
    begins: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    places: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    values: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    column: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    frequent: np.ndarray = field(default_factory=lambda: np.empty((0, 0), np.float32))
    votes: np.ndarray = field(default_factory=lambda: np.zeros(1))
    chances: np.ndarray = field(default_factory=lambda: np.zeros(1))
    base: float = 0.5

    def __post_init__(self) -> None:
        self._beginnings = np.flatnonzero(self.terms % 2)
        self._telling = self.terms[self._beginnings]

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights of a text, of length 1 unless it has no term."""
        hashes = _terms(text)
        # Few beginnings are terms, so they are looked up apart from the many words.
        words = hashes % 2 == 0
        found = [_found_in(self.terms, hashes[words]), self._beginnings[_found_in(self._telling, hashes[~words])]]
        terms, counts = np.unique(np.concatenate(found), return_counts=True)
        weights = (1 + np.log(counts)) * self.weights[terms]
        return terms, weights / max(np.sqrt(weights @ weights), 1e-12)

    def fill(self, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Index examples, given the length of each one's vector and all vectors in a row."""
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        without = labels[sizes == 0]
        self.base = float((without.sum() + share) / (len(without) + 1))
        places = np.repeat(np.arange(len(ids)), sizes)
        lengths = np.bincount(terms, minlength=len(self.terms))
        common = np.argsort(-lengths, kind="stable")[:FREQUENT]
        self.column = np.full(len(self.terms), -1)
        self.column[common] = np.arange(len(common))
        self.ids, self.labels = ids, labels
        self.frequent = np.zeros((len(ids), len(common)), np.float32)
        inside = self.column[terms] >= 0
        self.frequent[places[inside], self.column[terms[inside]]] = values[inside]
        by_term = np.argsort(terms[~inside], kind="stable")
        self.places = places[~inside][by_term].astype(np.int32)
        self.values = values[~inside][by_term]
        self.begins = np.r_[0, np.cumsum(np.where(self.column >= 0, 0, lengths))]
        ends = np.cumsum(sizes)
        tried = np.flatnonzero(sizes)
        tried = tried[:: max(1, -(-len(tried) // MAX_CALIBRATION))]
        if len(tried):
            own = [slice(ends[place] - sizes[place], ends[place]) for place in tried]
            found = self.all_nearest([(terms[part], values[part]) for part in own], ids[tried])
            votes = [self.vote(*nearest) for nearest in found]
            self.votes, self.chances = _isotonic(np.array(votes), labels[tried])

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples, best first, ties by id."""
        return next(self.all_nearest([(terms, weights)]))

    def all_nearest(
        self, vectors: Sequence[tuple[np.ndarray, np.ndarray]], but: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """`nearest` of each vector; ``but`` has the id of an example to leave out for each."""
        for first in range(0, len(vectors), MAX_REMEMBERED):
            part = vectors[first : first + MAX_REMEMBERED]
            asked = np.zeros((len(part), self.frequent.shape[1]), np.float32)
            for row, (terms, weights) in zip(asked, part):
                columns = self.column[terms]
                row[columns[columns >= 0]] = weights[columns >= 0]
            for n, similar in enumerate(asked @ self.frequent.T):
                rare = self._from_rare(*part[n])
                found = similar + rare
                if but is not None:
                    found[self.ids == but[first + n]] = 0
                least = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS] if len(found) > NEIGHBOURS else 0
                places = np.flatnonzero((found >= least - 1e-5) & (found > 0))
                # In double precision, a text's result does not depend on the texts beside it.
                exact = rare[places] + self.frequent[places] @ asked[n].astype(float)
                order = np.lexsort((self.ids[places], -exact))[:NEIGHBOURS]
                yield places[order], exact[order]

    def _from_rare(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the rare terms of a vector add to its similarity to each example."""
        rare = self.column[terms] < 0
        begins = self.begins[terms[rare]]
        sizes = self.begins[terms[rare] + 1] - begins
        at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.places[at], np.repeat(weights[rare], sizes) * self.values[at], len(self.ids))

    def vote(self, places: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic examples among the nearest; weights rise steeply towards equal texts."""
        weights = scores**2 / (1.05 - np.minimum(scores, 1) ** 2)
        return float((weights @ self.labels[places] + self.base) / (weights.sum() + 1))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability of the toxic label, and the examples that speak most for it."""
        return next(self.scores([text]))

    def scores(self, texts: Sequence[str | None]) -> Iterator[tuple[float, list[dict]]]:
        """`score` of each text."""
        for first in range(0, len(texts), MAX_REMEMBERED):
            vectors = [self.vector(text) for text in texts[first : first + MAX_REMEMBERED]]
            for (terms, _), (places, scores) in zip(vectors, self.all_nearest(vectors)):
                if not len(terms) or not len(self.ids):
                    yield self.base, []
                    continue
                evidence = [
                    {"example": int(self.ids[p]), "similarity": float(s), "toxic": int(self.labels[p])}
                    for p, s in zip(places[:EVIDENCE], scores)
                ]
                yield float(np.interp(self.vote(places, scores), self.votes, self.chances)), evidence


def _isotonic(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 as a rising function of the vote, by pooling neighbours that fall."""
    pools: list[list[float]] = []  # sum of labels, of votes, number
    for at in np.argsort(votes, kind="stable"):
        pools.append([labels[at], votes[at], 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][2] >= pools[-1][0] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    chances = [(hits + 0.5) / (n + 1) for hits, _, n in pools]
    return np.array([total / n for _, total, n in pools]), np.maximum.accumulate(chances)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ExampleIndex:
    """Fit the index on labelled texts.

    Takes at most `MAX_EXAMPLES` rows, chosen by a hash of the id, with all
    their terms.  Rows without a label are left out, equal texts count once,
    and a NULL text counts as empty.  Without any examples every score is one half.
    """
    usable = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")
    )
    chosen = usable.select("id").orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES)
    # Copies count once: else every word of a text copied often would look telling.
    examples = (
        usable.join(F.broadcast(chosen.distinct()), "id", "left_semi")
        .groupBy("text")
        .agg(F.min(F.struct("id", "toxic")).alias("first"))
        .select("first.*", "text")
        .checkpoint()
    )
    total, toxic = examples.agg(F.count("id"), F.sum("toxic")).first()
    share = (toxic or 0) / max(total, 1)
    expected = F.col("texts") * share
    surprise = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 1e-9)
    telling = (F.col("texts") >= MIN_TEXTS) & (surprise >= MIN_SURPRISE)
    weight = F.log((total + 1) / F.col("texts")) * F.when(telling, TELLING).otherwise(1.0)
    # Of word beginnings, which have odd numbers, only telling ones are terms.
    terms = term_counts(examples).where(telling | (F.pmod("term", F.lit(2)) == 0))
    known = terms.select("term", weight.alias("weight")).toArrow().sort_by("term")
    index = ExampleIndex(known["term"].to_numpy(), known["weight"].to_numpy())

    @F.arrow_udf("struct<terms: array<int>, weights: array<float>>")
    def vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [index.vector(value.as_py()) for value in texts]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([terms.astype(np.int32) for terms, _ in found], pa.list_(pa.int32())),
                    pa.array([weights.astype(np.float32) for _, weights in found], pa.list_(pa.float32())),
                ],
                ["terms", "weights"],
            )

    rows = examples.select("id", "toxic", vectors("text").alias("vector")).select("id", "toxic", "vector.*").toArrow().sort_by("id")
    index.fill(
        rows["id"].to_numpy(),
        rows["toxic"].to_numpy().astype(float),
        pc.list_value_length(rows["terms"]).to_numpy(),
        pc.list_flatten(rows["terms"]).to_numpy(),
        pc.list_flatten(rows["weights"]).to_numpy(),
    )
    return index


def toxicity(text: Column | str, index: ExampleIndex) -> Column:
    """``struct<score, evidence>`` of each whole text.

    ``score`` is the probability of the toxic label; ``evidence`` lists the
    nearest labelled examples.  Texts without any word of the examples, empty
    and NULL ones among them, get the base rate of such texts and no evidence.
    """
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.arrow_udf("struct<score: double, evidence: array<struct<example: long, similarity: double, toxic: int>>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"example": pa.int64(), "similarity": pa.float64(), "toxic": pa.int32()}))
        for texts in batches:
            found = list(shared.value.scores(texts.to_pylist()))
            yield pa.StructArray.from_arrays(
                [pa.array([score for score, _ in found], pa.float64()), pa.array([e for _, e in found], kind)],
                ["score", "evidence"],
            )

    return run(text)
