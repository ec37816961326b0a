"""Token counts of texts by a compiled finite-state tokenizer.

A byte-level BPE tokenizer with word ends is compiled into a deterministic
transducer.  It reads the bytes of a word one by one; each transition carries
the change in the number of tokens, so a word's count is the sum along its
path and no token is ever built.  After each prefix of a word exactly one
token can be last, the one that fits behind the last token of the rest, so a
state needs to know only the last token and the count at those positions where
a longer token may still begin.  States and transitions are made when first
met.

Texts are cut into chunks at any place.  A chunk's state map says what it does
to the state it is entered in: up to its first white space the effect depends
on that state, after it only on the chunk.  Such maps compose associatively,
so the chunks of a text are counted independently and combined by a prefix
scan in a logarithmic number of rounds.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 65_536  # characters
MAX_REMEMBERED = 200_000  # words, pairs and transitions kept by a worker
_WHITE = r"\t-\r \x85\xa0  -     　"
_FIRST_WHITE = re.compile(f"[{_WHITE}]")
_LAST_WHITE = re.compile(f"(?s).*[{_WHITE}]")
_BEYOND = re.compile("[\U00010000-\U0010ffff]")


def _ranges(kind: str, last: int) -> str:
    """A regular expression class of all characters whose category starts with a letter."""
    found: list[list[int]] = []
    for code in range(last + 1):
        if unicodedata.category(chr(code))[0] == kind:
            if found and found[-1][1] == code - 1:
                found[-1][1] = code
            else:
                found.append([code, code])
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in found)


@lru_cache(maxsize=2)
def _word_pattern(last: int) -> re.Pattern[str]:
    """How the tokenizer cuts lower-cased text into words before merging."""
    letters, digits = _ranges("L", last), _ranges("N", last)
    return re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{letters}]+|[{digits}]|[^{_WHITE}{letters}{digits}]+")


class _State:
    """What the symbols read so far leave open.

    ``tail`` holds the symbols in which a later token may begin.  For each of
    its cuts, ``last`` has the token before the cut and ``count`` the number of
    tokens there, less the number at the end.  ``steps`` are the transitions.
    """

    __slots__ = ("tail", "last", "count", "steps")

    def __init__(self, tail: str, last: tuple[str, ...], count: tuple[int, ...]):
        self.tail, self.last, self.count = tail, last, count
        self.steps: dict[str, tuple[_State, int]] = {}


class Transducer:
    """Counts the tokens of single words; see the module's notes.

    Symbols are characters: a byte is the character of its value, the last
    byte of a word that of its value plus 256.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._tokens = {left + right for left, right in merges}
        self._starts = {token[:n] for token in self._tokens for n in range(1, len(token))}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._begin()

    def _begin(self) -> None:
        self._start = _State("", ("",), (0,))
        self._states = {("", ("",), (0,)): self._start}

    def _merged(self, text: str) -> list[str]:
        """The tokenizer's own procedure, for strings of one or two tokens."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, len(self._ranks)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self._ranks):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the symbols of both tokens gives the two again."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= MAX_REMEMBERED:
                self._pairs.clear()
            known = self._merged(left + right) == [token for token in (left, right) if token]
            self._pairs[left, right] = known
        return known

    def _step(self, state: _State, symbol: str) -> tuple[_State, int]:
        """The next state, and how many tokens more (or fewer) there are in it."""
        tail = state.tail + symbol
        cut = next(
            n for n, last in enumerate(state.last)
            if (n == len(state.tail) or tail[n:] in self._tokens) and self._fits(last, tail[n:])
        )
        change = state.count[cut] + 1
        last = (*state.last, tail[cut:])
        count = tuple(c - change for c in (*state.count, change))
        keep = next((n for n in range(len(tail)) if tail[n:] in self._starts), len(tail))
        key = tail[keep:], last[keep:], count[keep:]
        if key not in self._states:
            if len(self._states) >= MAX_REMEMBERED:
                self._begin()
            self._states[key] = _State(*key)
        return self._states[key], change

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        state, total = self._start, 0
        for symbol in word[:-1].decode("latin-1") + chr(word[-1] + 256):
            step = state.steps.get(symbol)
            if step is None:
                step = state.steps[symbol] = self._step(state, symbol)
            state, change = step
            total += change
        return total


class ChunkMap(NamedTuple):
    """The effect of a chunk: text before its first white space, tokens, text after its last.

    ``tail`` is None for a chunk without white space, which is all ``head``.
    """

    head: str
    count: int
    tail: str | None


def _byte_names() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    itself = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in itself]
    return {chr(b): b for b in itself} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the tokenizer of a ``tokenizers`` file gives them.

    Made for lower-casing BPE tokenizers with word ends; other files are
    refused.  Special tokens written in a text count as one token each.
    """

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the file is not a lower-casing BPE tokenizer with word ends")
        names, end = _byte_names(), model["end_of_word_suffix"]

        def symbols(token: str) -> str:
            plain = [names[c] for c in token.removesuffix(end)]
            return "".join(map(chr, plain[:-1])) + chr(plain[-1] + 256 * token.endswith(end))

        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self._transducer = Transducer([(symbols(a), symbols(b)) for a, b in merges])
        special = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self._special = re.compile("|".join(special)) if special else None
        self._words: dict[str, int] = {}

    def _plain_count(self, text: str) -> int:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        wide = not text.isascii() and _BEYOND.search(text)
        words, total = self._words, 0
        for word in _word_pattern(sys.maxunicode if wide else 0xFFFF).findall(text):
            count = words.get(word)
            if count is None:
                if len(words) >= MAX_REMEMBERED:
                    words.clear()
                count = words[word] = self._transducer.count(word.encode("utf-8", "replace"))
            total += count
        return total

    def _count(self, text: str) -> int:
        if self._special is None or "<" not in text:
            return self._plain_count(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._plain_count, parts))

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The state map of one chunk."""
        first = _FIRST_WHITE.search(chunk)
        if first is None:
            return ChunkMap(chunk, 0, None)
        last = _LAST_WHITE.match(chunk).end()
        return ChunkMap(chunk[: first.start()], self._count(chunk[first.start() : last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The state map of two neighbouring chunks; associative."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self._count(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """Tokens of a whole text, counted in chunks."""
        if len(text) <= chunk:
            return self._count(text)
        maps = [self.chunk_map(text[at : at + chunk]) for at in range(0, len(text), chunk)]
        while len(maps) > 1:  # neighbours in pairs: one round of the scan
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        return self._count(maps[0].head) + maps[0].count + self._count(maps[0].tail or "")


@lru_cache(maxsize=2)
def _loaded(tokenizer: bytes) -> TokenCounter:
    return TokenCounter(tokenizer)


def count_tokens(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text, without added special tokens.

    NULL and empty texts have none.  The tokenizer file is read on the driver
    and travels with the job.
    """
    tokenizer = Path(tokenizer_path).read_bytes()

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _loaded(tokenizer)
        for texts in batches:
            yield pa.array([counter.count(value.as_py() or "") for value in texts], pa.int64())

    return run(text)
