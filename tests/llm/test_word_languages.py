"""Languages of words and documents, learned from small samples of made-up prose."""

from __future__ import annotations

import random

import numpy as np

from quire.llm.word_languages import UNKNOWN, fit, forward_backward, language, word_languages
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents

SYLLABLES = {
    "en": "the ing th wh ed er st ly ea ou".split(),
    "de": "sch ung keit ch ein ver der pf tz ge".split(),
    "es": "ción ado os que mente ra ll ñ as ez".split(),
}


def _text(name: str, seed: int, words: int) -> str:
    chance = random.Random(f"{name}{seed}")
    return " ".join("".join(chance.choices(SYLLABLES[name], k=chance.randint(1, 4))) for _ in range(words))


def _model(spark):
    rows = [(n, _text(name, n, 60), name) for name in SYLLABLES for n in range(40)] + [(999, None, "en"), (998, "x", None)]
    return fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_texts_and_code_switching(spark):
    model = _model(spark)
    rows = [(name, _text(name, 1000 + n, 30)) for name in SYLLABLES for n in range(30)]
    docs = spark.createDataFrame(rows, "lang string, text string").select("lang", language("text", model).alias("found"))
    right = [row["found"]["language"] == row["lang"] for row in docs.collect()]
    assert sum(right) >= 0.95 * len(right)

    mixed = f"{_text('en', 5000, 20)} {_text('es', 5001, 20)}"
    words = spark.createDataFrame([(mixed,)], "text string").select(word_languages("text", model)).first()[0]
    assert [word["word"] for word in words] == mixed.split()
    assert sum(word["language"] == ("en" if n < 20 else "es") for n, word in enumerate(words)) >= 38


def test_forward_backward_sums_over_all_labellings():
    random_weights = np.random.default_rng(1)
    suits, changes = random_weights.random((5, 2)) + 0.1, random_weights.random((2, 2)) + 0.1
    total = np.zeros((5, 2))
    for labels in np.ndindex(*[2] * 5):
        weight = np.prod([suits[n, label] for n, label in enumerate(labels)])
        weight *= np.prod([changes[a, b] for a, b in zip(labels, labels[1:])])
        total[np.arange(5), list(labels)] += weight
    found = forward_backward(suits, np.array([0]), np.array([5]), changes)
    assert np.allclose(found, total / total.sum(1, keepdims=True))


def test_odd_rows(spark):
    model = _model(spark)
    found = odd_documents(spark).select("text", language("text", model).alias("found")).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        lettered = any(c.isalpha() for c in row["text"] or "")
        assert (row["found"]["language"] == UNKNOWN) != lettered
        assert 0 <= row["found"]["score"] <= 1
    assert no_documents(spark).select(language("text", model)).count() == 0
