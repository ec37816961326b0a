"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text into tokens that cover its bytes without gaps.  Each
side is a sparse 0/1 matrix of tokens by bytes, held as compressed rows.  The
product of one with the transpose of the other, built row by row, has an entry
for every pair of tokens that share bytes: the overlap links.  Where tokens of
both sides end at the same byte a group ends; the product of the matrices of
tokens by groups links all tokens of one group.

Neither tokenizer joins characters across the start of a word, so texts are cut
there and the matrices are built for many new words at once; frequent words are
remembered (a bounded table in each Python worker).  How often two vocabulary
entries are linked is counted over the whole corpus first, then every text is
weighed by these counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.token_counts import _byte_names

MAX_WORDS = 200_000  # remembered by a worker
MAX_PAIRS = 8_000_000  # linked vocabulary entries that a task holds at once
TEXTS_AT_ONCE = 200
_WORDS_AT_ONCE = 100
_WHITE = "\t-\r \x85\xa0  -     　"  # Unicode White_Space
_FIRST = " a"  # a word that opens each run, since a tokenizer may treat the start of a text differently
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))]
        return Rows(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of the matrix product, in order.

    Gustavson's scheme: each entry of a row of ``a`` adds one row of ``b`` to the
    same row of the result.
    """
    sizes = np.diff(b.starts)[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = b.columns[np.repeat(b.starts[a.columns], sizes) + within]
    cells, values = np.unique(rows * b.width + columns, return_counts=True)
    return cells // max(b.width, 1), cells % max(b.width, 1), values


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many; tokens are given by their last byte's end."""
    size = int(a_ends[-1]) if len(a_ends) else 0
    a, b = (Rows(np.r_[0, ends], np.arange(size), size) for ends in (a_ends, b_ends))
    return product(a, b.transposed())


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token on both sides; groups end where both sides' tokens end."""
    ends = np.intersect1d(a_ends, b_ends)
    return np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)


def group_links(a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that lie in the same group."""
    width = int(a_groups[-1]) + 1 if len(a_groups) else 0
    a, b = (Rows(np.arange(len(groups) + 1), groups, width) for groups in (a_groups, b_groups))
    return product(a, b.transposed())[:2]


class Words(NamedTuple):
    """What is known of a run of words; a link is ``a_id * 2**32 + b_id``."""

    sizes: np.ndarray  # per word: tokens of a, tokens of b, groups, links
    links: np.ndarray
    groups: list[str]  # per word: ids of its groups, each after a semicolon


class Aligner:
    """Encodes words with a byte-level BPE tokenizer (a) and a SentencePiece model (b)."""

    def __init__(self, a_file: bytes, b_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        spec, names = json.loads(a_file), _byte_names()
        special = {token["content"] for token in spec["added_tokens"]}
        ids = {bytes(names[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [pair.replace(" ", "") if isinstance(pair, str) else "".join(pair) for pair in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][token] for token in merged]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or order != sorted(order):
            raise ValueError("the first file is not a byte-level BPE tokenizer with ids in the order of its merges")
        self._a = tiktoken.Encoding("own", pat_str=_SPLIT, mergeable_ranks=ids, special_tokens={})
        self._a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self._a_bytes[i] = token
        self._b = SentencePieceProcessor(model_proto=b_model)
        pieces = [self._b.id_to_piece(i).replace("▁", " ") for i in range(self._b.get_piece_size())]
        self._b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.encode() for i, piece in enumerate(pieces)
        ]
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in side]) for side in (self._a_bytes, self._b_bytes))
        most = max(len(self._a_bytes), len(self._b_bytes))
        self._names = np.array([f"{mark}{i}" for mark in ",|;" for i in range(most)], object).reshape(3, most)
        # White space that a piece holds behind another character doesn't start a word.
        glued = {c for piece in pieces for c in re.findall(rf"[^{_WHITE}]([{_WHITE}])", piece)}
        more = f"(?:[{''.join(map(re.escape, sorted(glued)))}][{_WHITE}]*[^{_WHITE}]*)*" if glued else ""
        self._word = re.compile(f"[{_WHITE}]*[^{_WHITE}]+{more}|[{_WHITE}]+")
        self._white_end = re.compile(rf"[{_WHITE}]\Z")

    def words(self, text: str) -> list[str]:
        """The words of a text behind an added space; their codes never depend on each other."""
        return self._word.findall(f" {text}")

    def _codes(self, words: list[str]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Runs of words with their ids; words that do not come back byte for byte stand alone without ids."""
        last = [word for word in words if self._white_end.search(word)]  # white space looks ahead
        apart = set(last)
        rest = [word for word in words if word not in apart] if apart else words
        runs = [[word] for word in last]
        runs += [rest[at : at + _WORDS_AT_ONCE] for at in range(0, len(rest), _WORDS_AT_ONCE)]
        while runs:
            texts = [_FIRST + "".join(run) for run in runs]
            b_codes = self._b.encode([text[1:] for text in texts], num_threads=1)
            again: list[list[str]] = []
            for run, text, b in zip(runs, texts, b_codes):
                a, data = self._a.encode_ordinary(text), text.encode("utf-8", "replace")
                same = all(b"".join([side[i] for i in ids]) == data for side, ids in ((self._a_bytes, a), (self._b_bytes, b)))
                if same:
                    yield run, a, b
                elif len(run) > 1:
                    again += [[word] for word in run]
                else:
                    yield run, [], []
            runs = again

    def learn(self, words: list[str]) -> tuple[list[str], Words]:
        """The given words in a new order, and what is known of them.

        Words that a tokenizer does not give back byte for byte have no tokens.
        """
        order, sizes, a_ids, b_ids = [], [], [], []
        for run, a, b in self._codes(words):
            order += [_FIRST, *run] if a else run
            sizes += [len(word.encode("utf-8", "replace")) for word in ([_FIRST, *run] if a else run)] if a else [0]
            a_ids.append(a)
            b_ids.append(b)
        ends = np.cumsum(sizes, dtype=np.int64)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        a_word, b_word = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_at, b_at, _ = overlap_links(a_ends, b_ends)
        a_group, b_group = token_groups(a_ends, b_ends)
        count = lambda places: np.bincount(places, minlength=len(order))
        group_word = a_word[np.r_[True, np.diff(a_group) > 0]] if len(a) else a_word
        table = np.stack([count(a_word), count(b_word), count(group_word), count(a_word[a_at])], 1)

        # All ids in the order of their groups, a before b, each behind its separator.
        group, side = np.r_[a_group, b_group], np.repeat([0, 1], [len(a), len(b)])
        by = np.lexsort((side, group))
        group, side = group[by], side[by]
        mark = np.where(np.diff(group, prepend=-1) > 0, 2, np.where(np.diff(side, prepend=0) > 0, 1, 0))
        names = self._names[mark, np.r_[a, b][by]].tolist()
        cuts = np.r_[0, np.cumsum(table[:, 0] + table[:, 1])].tolist()
        groups = ["".join(names[x:y]) for x, y in zip(cuts, cuts[1:])]
        return order, Words(table, a[a_at] * 2**32 + b[b_at], groups)


@lru_cache(maxsize=2)
def _loaded(a_file: bytes, b_model: bytes) -> Aligner:
    return Aligner(a_file, b_model)


class _Known:
    """Remembered words, numbered, with values for each that ``describe`` derives."""

    def __init__(self, aligner: Aligner, describe: Callable[[Words], np.ndarray]):
        self._aligner, self._describe = aligner, describe
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.parts: list[Words] = []
        self.values = np.empty((0, 0), np.int64)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts in a row, and where each text begins; texts without tokens have none."""
        found = [self._aligner.words(text) if text else [] for text in texts]
        numbers = self.numbers
        if new := [word for word in dict.fromkeys(chain.from_iterable(found)) if word not in numbers]:
            order, words = self._aligner.learn(new)
            numbers.update(zip(order, range(len(self.groups), len(self.groups) + len(order))))
            self.groups += words.groups
            self.parts.append(words)
            own = self._describe(words)
            self.values = np.concatenate([self.values, own]) if len(self.values) else own
        sizes = np.array([len(words) for words in found], np.int64)
        codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int64, int(sizes.sum()))
        text = np.repeat(np.arange(len(texts)), sizes)
        if len(codes):
            lossy = np.unique(text[self.values[codes, 0] == 0])
            if len(lossy):
                codes = codes[~np.isin(text, lossy)]
                sizes[lossy] = 0
        return codes, np.r_[0, np.cumsum(sizes)]


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def link_counts(texts: DataFrame, a_path: str, b_path: str, text_col: str = "text") -> DataFrame:
    """``a, b, links, best`` for every pair of vocabulary ids linked in the texts.

    ``links`` counts the pairs of token occurrences that share bytes; ``best`` tells
    whether no other ``a`` has more links with the same ``b``.
    """
    files = Path(a_path).read_bytes(), Path(b_path).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(_loaded(*files), lambda words: words.sizes)
        uses: list[np.ndarray] = []
        pairs, links = np.empty(0, np.int64), np.empty(0, np.int64)

        def gathered() -> tuple[np.ndarray, np.ndarray]:
            total = np.zeros(len(known.groups), np.int64)
            for part in uses:
                total[: len(part)] += part
            weights = np.repeat(total, known.values[:, 3]) if len(total) else total
            found, at = np.unique(np.concatenate([pairs, *[part.links for part in known.parts]]), return_inverse=True)
            sums = np.zeros(len(found), np.int64)
            np.add.at(sums, at, np.r_[links, weights])
            uses.clear()
            known.clear()
            return found[sums > 0], sums[sums > 0]

        def rows() -> pa.RecordBatch:
            return pa.record_batch({"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "links": links})

        for batch in _in_parts(batches):
            codes, _ = known.read(batch.column(0).to_pylist())
            uses.append(np.bincount(codes))
            if len(known.groups) > MAX_WORDS:
                pairs, links = gathered()
                if len(pairs) > MAX_PAIRS // 4:
                    yield rows()
                    pairs, links = pairs[:0], links[:0]
        pairs, links = gathered()
        yield rows()

    counted = texts.select(text_col).mapInArrow(count, "a long, b long, links long")
    total = counted.groupBy("a", "b").agg(F.sum("links").alias("links")).checkpoint()
    most = total.groupBy("b").agg(F.max("links").alias("most"))
    return total.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


SCHEMA = "doc long, text string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of every text, weighed by the links of the whole corpus.

    One row for each row of ``docs``: ``doc`` (its id), ``text``, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links to the entry that the corpus links most
    often with the same b entry), ``count_sum`` (corpus-wide links, summed over the
    text's links) and ``groups``, written as ``a1,a2|b1;a3|b2,b3``.

    A text that is NULL, empty, or not given back byte for byte by both tokenizers
    has no tokens: its numbers are 0 and ``groups`` is ``''``.

    The number of linked entries depends on the vocabularies and not on the corpus.
    If there are more than `MAX_PAIRS`, texts are read once for each such part.
    """
    files = Path(a_path).read_bytes(), Path(b_path).read_bytes()
    counts = link_counts(docs, a_path, b_path, text_col).checkpoint()
    parts = max(1, -(-counts.count() // MAX_PAIRS))

    def measured(table: pa.Table, first: bool):
        pair = (table["a"].to_numpy() << 32) + table["b"].to_numpy()
        order = np.argsort(pair)
        pair, links, best = pair[order], table["links"].to_numpy()[order], table["best"].to_numpy()[order]

        def describe(words: Words) -> np.ndarray:
            at = np.minimum(np.searchsorted(pair, words.links), max(len(pair) - 1, 0))
            here = pair[at] == words.links if len(pair) else np.zeros(len(words.links), bool)
            word = np.repeat(np.arange(len(words.sizes)), words.sizes[:, 3])
            sums = np.zeros((2, len(words.sizes)), np.int64)
            if len(pair):
                np.add.at(sums[0], word, here & best[at])
                np.add.at(sums[1], word, np.where(here, links[at], 0))
            return np.c_[words.sizes, sums.T]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _Known(_loaded(*files), describe)
            for batch in _in_parts(batches):
                if len(known.groups) > MAX_WORDS:
                    known.clear()
                codes, starts = known.read(batch.column(1).to_pylist())
                width = known.values.shape[1] if len(codes) else 6
                sums = np.zeros((len(codes) + 1, width), np.int64)
                if len(codes):
                    np.cumsum(known.values[codes], 0, out=sums[1:])
                own = sums[starts[1:]] - sums[starts[:-1]]
                names = [*map(known.groups.__getitem__, codes.tolist())] if first else []
                cuts = starts.tolist()
                groups = ["".join(names[x:y])[1:] for x, y in zip(cuts, cuts[1:])] if first else batch.column(8)
                before = [0, 0] if first else [batch.column(6).to_numpy(), batch.column(7).to_numpy()]
                columns = [*own.T[:4], own[:, 4] + before[0], own[:, 5] + before[1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *map(pa.array, columns), pa.array(groups, pa.string())],
                    ["doc", "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
                )

        return run

    found = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    for part in range(parts):
        own = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part) if parts > 1 else counts
        found = found.mapInArrow(measured(own.toArrow(), part == 0), SCHEMA)
        if parts > 1:
            found = found.checkpoint()
    return found
