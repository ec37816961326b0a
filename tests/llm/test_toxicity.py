"""Nearest labelled examples; the insults are mild and made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from math import log, sqrt

import numpy as np

from quire.llm import toxicity
from quire.llm.toxicity import fit
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents


def _labelled(count: int, seed: int):
    chance = random.Random(seed)
    plain = [f"{a}{b}{c}" for a in "bdfgk" for b in ("ar", "el", "in", "or") for c in ("mo", "ta", "ne", "li")]
    rows = []
    for n in range(count):
        toxic = int(n % 5 == 0)
        words = chance.choices(plain, k=40)
        for _ in range(4 * toxic):
            words[chance.randrange(40)] = chance.choice(["numskull", "nincompoop", "blockhead", "dunderhead"])
        rows.append((n, " ".join(words), toxic))
    return rows


def _fitted(spark):
    return fit(spark.createDataFrame(_labelled(600, 1), "doc_id long, text string, toxic int"))


def test_held_out_texts(spark):
    model = _fitted(spark)
    held_out = _labelled(300, 2)
    scores = spark.createDataFrame(held_out, "doc_id long, text string, toxic int").select(
        "toxic", toxicity.toxicity("text", model).alias("found")
    )
    for row in scores.collect():
        assert (row["found"]["score"] >= 0.7) == bool(row["toxic"])
        assert row["found"]["evidence"][0]["toxic"] == row["toxic"]


def test_copy_of_a_toxic_example_without_telling_words(spark):
    examples = _labelled(600, 1)
    rare = " ".join(f"zu{a}{b}" for a in "bdfgk" for b in ("ar", "el", "in", "or"))
    model = fit(spark.createDataFrame([*examples, (1000, rare, 1)], "doc_id long, text string, toxic int"))
    score, evidence = model.score(rare)
    assert score >= 0.7 and evidence[0]["example"] == 1000 and evidence[0]["similarity"] > 0.999


def test_words_of_a_text_outlast_a_full_memory(monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_REMEMBERED", 3)
    terms = np.sort(np.array([toxicity._terms(word)[0] for word in ("one", "two", "six")], np.int64))
    index = toxicity.ExampleIndex(terms, np.ones(3))
    assert [len(index.vector(text)[0]) for text in ("one two", "two six ten", "one two six ten")] == [2, 2, 3]


def test_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "NEIGHBOURS", 5)
    monkeypatch.setattr(toxicity, "MIN_SURPRISE", -100.0)  # all words are terms
    examples = _labelled(200, 3)
    model = fit(spark.createDataFrame(examples, "doc_id long, text string, toxic int"))
    texts = {n: text for n, text, _ in examples}
    dense = np.zeros((len(model.ids), len(model.terms)))
    for place, doc in enumerate(model.ids.tolist()):
        terms, weights = model.vector(texts[doc])
        dense[place, terms] = weights
    for _, text, _ in _labelled(50, 4):
        terms, weights = model.vector(text)
        _, found = model.nearest(terms, weights)
        assert np.allclose(found, np.sort(dense[:, terms] @ weights)[::-1][:5])


def test_texts_scored_together_get_their_own_scores(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_REMEMBERED", 7)
    model = _fitted(spark)
    texts = [None, *(text for _, text, _ in _labelled(30, 2)), "", "unheard of"]
    together = list(model.scores(texts))
    assert len(together) == len(texts)
    for text, (score, evidence) in zip(texts, together):
        alone, examples = model.score(text)
        assert abs(score - alone) < 1e-12
        assert [e["example"] for e in evidence] == [e["example"] for e in examples]


def test_similarity_is_the_cosine_of_tf_idf(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TELLING", 1.0)
    monkeypatch.setattr(toxicity, "MIN_SURPRISE", 1e9)  # words only
    monkeypatch.setattr(toxicity, "FREQUENT", 20)
    examples = _labelled(300, 5)
    model = fit(spark.createDataFrame(examples, "doc_id long, text string, toxic int"))
    spread = Counter(word for _, text, _ in examples for word in set(text.split()))

    def vector(text):
        own = {w: (1 + log(n)) * log((len(examples) + 1) / spread[w]) for w, n in Counter(text.split()).items() if w in spread}
        length = sqrt(sum(v * v for v in own.values()))
        return {w: v / length for w, v in own.items()}

    vectors = {n: vector(text) for n, text, _ in examples}
    for _, text, _ in _labelled(40, 6):
        own = vector(text)
        cosine = {n: sum(v * own.get(w, 0) for w, v in other.items()) for n, other in vectors.items()}
        places, found = model.nearest(*model.vector(text))
        assert np.allclose(found, sorted(cosine.values(), reverse=True)[: len(found)], atol=1e-5) and len(found) == 50
        assert np.allclose([cosine[n] for n in model.ids[places].tolist()], found, atol=1e-5)


def test_odd_rows(spark):
    model = _fitted(spark)
    scores = odd_documents(spark).select(toxicity.toxicity("text", model).alias("found")).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= row["found"]["score"] < 0.5 for row in scores)
    assert no_documents(spark).select(toxicity.toxicity("text", model)).count() == 0


def test_no_examples_and_no_toxic_examples(spark):
    schema = "doc_id long, text string, toxic int"
    for rows in ([], [(1, None, None)], [(n, "plain words", 0) for n in range(20)]):
        assert 0 <= fit(spark.createDataFrame(rows, schema)).score("plain words")[0] <= 0.5
