"""Language of each word in a text, by a linear-chain conditional random field.

Each word has features: itself (the lexicon), its first and last letters
(affixes) and its letter trigrams.  Their learned weights say how well the
word suits each language, and learned transitions say how likely a writer is
to change language from one word to the next.  Forward-backward turns both
into the probability of each language at each word, so a short foreign
quotation is told apart from a stray look-alike.  The language of a document
is the one with the largest share of its words.

The field is trained on texts with one known language each, strung together
in short passages so that it sees changes of language.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_TEXTS = 300  # training texts for each language
FEATURES = 2**16  # hashed feature weights for each language
PASSAGE = 24  # words before a training sequence changes to another text
LENGTH = 96  # words in a training sequence
ROUNDS = 4
WORDS_AT_ONCE = 400_000
MAX_REMEMBERED = 400_000  # words that a worker keeps weights of
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return [word for word in _WORD.findall((text or "").lower()) if word.isalpha() or any(map(str.isalpha, word))]


def _features(word: str) -> list[int]:
    marked = f"<{word}>"
    names = [f"={word}", *(f"^{word[:n]}" for n in (1, 2, 3)), *(f"${word[-n:]}" for n in (1, 2, 3))]
    names += [marked[n : n + 3] for n in range(len(marked) - 2)]
    return [crc32(name.encode("utf-8", "replace")) % FEATURES for name in names]


def forward_backward(
    suits: np.ndarray, starts: np.ndarray, lengths: np.ndarray, changes: np.ndarray
) -> np.ndarray:
    """Probability of each label at each place of several sequences.

    ``suits`` has one row of non-negative weights for each word, ``starts`` and
    ``lengths`` say where each sequence lies in it, longest first, and
    ``changes`` has the weight of each label after each other.
    """
    ahead = np.empty_like(suits)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    state = np.ones((len(lengths), suits.shape[1]), suits.dtype)
    for at, n in enumerate(active):
        rows = starts[:n] + at
        state = (state[:n] @ changes if at else state[:n]) * suits[rows]
        state /= state.sum(1, keepdims=True)
        ahead[rows] = state
    behind = np.ones((len(lengths), suits.shape[1]), suits.dtype)
    for at in range(len(active) - 1, -1, -1):
        n = active[at]
        rows = starts[:n] + at
        both = ahead[rows] * behind[:n]
        ahead[rows] = both / both.sum(1, keepdims=True)
        behind[:n] = (suits[rows] * behind[:n]) @ changes.T
        behind[:n] /= behind[:n].sum(1, keepdims=True)
    return ahead


@dataclass
class LanguageField:
    """A trained field: ``weights`` by feature and language, log weights of ``changes``."""

    languages: list[str]
    weights: np.ndarray
    changes: np.ndarray
    known: dict[str, bytes] = field(default_factory=dict)

    def _learn(self, known: dict[str, bytes], words: set[str]) -> None:
        """Add how well each word suits each language."""
        if len(known) + len(words) > MAX_REMEMBERED:
            known.clear()
        new = [word for word in words if word not in known]
        if new:
            lists = [_features(word) for word in new]
            begins = np.cumsum([0, *map(len, lists)])[:-1]
            scores = np.add.reduceat(self.weights[[f for own in lists for f in own]], begins)
            suits = np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0)).astype(np.float32)
            width = suits.itemsize * suits.shape[1]
            rows = suits.tobytes()
            known.update((word, rows[n * width : (n + 1) * width]) for n, word in enumerate(new))

    def label(self, texts: list[list[str]]) -> Iterator[tuple[int, np.ndarray]]:
        """Number of each text and its words' probabilities, texts in any order."""
        known, changes = self.known, np.exp(self.changes).astype(np.float32)
        order = sorted((n for n, words in enumerate(texts) if words and self.languages), key=lambda n: -len(texts[n]))
        while order:
            size = taken = 0
            while taken < len(order) and (not taken or size + len(texts[order[taken]]) <= WORDS_AT_ONCE):
                size += len(texts[order[taken]])
                taken += 1
            own, order = order[:taken], order[taken:]
            self._learn(known, set().union(*(texts[n] for n in own)))
            suits = np.frombuffer(b"".join([known[word] for n in own for word in texts[n]]), np.float32)
            lengths = np.array([len(texts[n]) for n in own])
            starts = np.cumsum(lengths) - lengths
            found = forward_backward(suits.reshape(-1, len(self.languages)), starts, lengths, changes)
            for n, start, length in zip(own, starts, lengths):
                yield n, found[start : start + length]


def train(texts: list[tuple[str, str]]) -> LanguageField:
    """Fit a field on ``(text, language)`` pairs by stochastic gradient ascent."""
    languages = sorted({language for _, language in texts})
    random = np.random.default_rng(0)
    passages = []
    for text, language in texts:
        words = words_of(text)
        label = languages.index(language)
        passages += [[(w, label) for w in words[at : at + PASSAGE]] for at in range(0, len(words), PASSAGE)]
    tokens = [token for n in random.permutation(len(passages)) for token in passages[n]]
    number: dict[str, int] = {}
    types = np.array([number.setdefault(word, len(number)) for word, _ in tokens], np.int64)
    truth = np.array([label for _, label in tokens], np.int64)
    lists = [_features(word) for word in number]
    sizes = np.array([len(features) for features in lists], np.int64)
    begins = np.cumsum(sizes) - sizes
    features = np.frombuffer(array("q", [f for own in lists for f in own]), np.int64) if lists else sizes

    weights = np.zeros((FEATURES, len(languages)))
    changes = np.zeros((len(languages), len(languages)))
    seen, seen_changes = np.full_like(weights, 1e-2), np.full_like(changes, 1.0)
    batch = LENGTH * 256
    for _ in range(ROUNDS):
        for first in range(0, len(types), batch):
            own, right = types[first : first + batch], truth[first : first + batch]
            lengths = np.full(-(-len(own) // LENGTH), LENGTH)
            lengths[-1] -= len(lengths) * LENGTH - len(own)
            starts = np.arange(len(lengths)) * LENGTH
            spread = np.repeat(begins[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own])
            used = features[spread + np.arange(len(spread))]
            ends = np.cumsum(sizes[own]) - sizes[own]
            scores = np.add.reduceat(weights[used], ends)
            suits = np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0))
            found = forward_backward(suits, starts, lengths, np.exp(changes))
            error = np.eye(len(languages))[right] - found
            slope = np.zeros_like(weights)
            each = np.repeat(error, sizes[own], axis=0)
            for label in range(len(languages)):
                slope[:, label] = np.bincount(used, each[:, label], FEATURES)
            slope -= 1e-3 * weights
            seen += slope**2
            weights += 0.3 * slope / np.sqrt(seen)
            inner = np.flatnonzero((np.arange(len(own)) + 1) % LENGTH)[: len(own) - 1]
            inner = inner[inner + 1 < len(own)]
            real = np.zeros_like(changes)
            np.add.at(real, (right[inner], right[inner + 1]), 1)
            joint = found[inner][:, :, None] * np.exp(changes) * (suits[inner + 1] * found[inner + 1])[:, None, :]
            joint /= joint.sum((1, 2), keepdims=True)
            slope = real - joint.sum(0)
            seen_changes += slope**2
            changes += 0.3 * slope / np.sqrt(seen_changes)
    return LanguageField(languages, weights.astype(np.float32), changes)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> LanguageField:
    """Train on labelled texts, at most `MAX_TEXTS` of each language, chosen by a hash of the id.

    Rows without text or language are left out.  Without any others no language is known,
    and every text is `UNKNOWN`.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).alias("text")
    )
    first = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select("id", "language").withColumn("n", F.row_number().over(first)).where(F.col("n") <= MAX_TEXTS)
    rows = usable.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").orderBy("id").collect()
    return train([(row["text"], row["language"]) for row in rows])


def language(text: Column | str, model: LanguageField) -> Column:
    """``struct<language, score>`` of each whole text.

    ``score`` is the mean probability of that language over the words.  Texts
    without a letter, NULL ones among them, are `UNKNOWN` with score 0.
    """

    @F.arrow_udf("struct<language: string, score: double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            for n, found in model.label([words_of(value.as_py()) for value in texts]):
                shares = found.mean(0, dtype=np.float64)
                names[n] = model.languages[shares.argmax()]
                scores[n] = min(1.0, float(shares.max()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return run(text)


def word_languages(text: Column | str, model: LanguageField) -> Column:
    """``array<struct<word, language, score>>``: each word of a text with its own language."""

    @F.arrow_udf("array<struct<word: string, language: string, score: double>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"word": pa.string(), "language": pa.string(), "score": pa.float64()}))
        for texts in batches:
            words = [words_of(value.as_py()) for value in texts]
            labelled: list[list[dict]] = [[] for _ in words]
            for n, found in model.label(words):
                labelled[n] = [
                    {"word": word, "language": model.languages[p.argmax()], "score": float(p.max())}
                    for word, p in zip(words[n], found)
                ]
            yield pa.array(labelled, kind)

    return run(text)
