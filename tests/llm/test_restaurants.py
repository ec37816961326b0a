"""The language model: counts against a plain count, seating against all arrangements, and held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import restaurants
from tests.llm.samples import no_documents, odd_documents


def _learn():
    return F.col("doc_id") % 3 != 0


def _arrangements(n: int):
    """All ways to seat n customers, as lists of table sizes."""
    if not n:
        yield []
        return
    for seated in _arrangements(n - 1):
        yield [*seated, 1]
        for at in range(len(seated)):
            yield [*seated[:at], seated[at] + 1, *seated[at + 1 :]]


@pytest.mark.parametrize("weight", [0.01, 0.5, 3.0, 40.0])
def test_tables_follow_the_weight_of_all_arrangements(weight):
    total = mean = 0.0
    for sizes in _arrangements(7):
        chance = weight ** len(sizes) * np.prod([i - restaurants.DISCOUNT for size in sizes for i in range(1, size)])
        total += chance
        mean += chance * len(sizes)
    rows = 20_000
    got = restaurants.mean_tables(np.full(rows, 7), np.full(rows, weight), np.random.default_rng(1))
    assert abs(got.mean() - mean / total) < 0.02


@pytest.mark.parametrize("weight", [0.02, 0.75, 5.0, 300.0])
def test_many_customers_continue_the_exact_numbers(weight):
    customers = np.full(4000, 128)
    exact = restaurants.mean_tables(customers, np.full(4000, weight), np.random.default_rng(1)).mean()
    assert restaurants._expected_tables(customers[:1], np.array([weight]))[0] == pytest.approx(exact, rel=0.12)


def _expected(rows):
    words = {n: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""] for n, text in rows}
    counts = Counter(w for n, own in words.items() if n % 3 for w in own)
    total = sum(counts.values())
    base = {n: sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own) for n, own in words.items()}
    return {n: (len(own), sum(w in counts for w in own), total, pytest.approx(base[n])) for n, own in words.items()}


def test_counts_and_base_score_on_odd_rows(spark):
    docs = odd_documents(spark).repartition(3)
    got = {r["doc"]: r for r in restaurants.text_scores(docs, _learn(), least_seen=1).collect()}
    want = _expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert {n: (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for n, r in got.items()} == want
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in got.values())
    assert restaurants.text_scores(no_documents(spark), _learn()).count() == 0
    unlearned = restaurants.text_scores(docs, F.lit(None).cast("boolean")).collect()
    assert all(r["train_tokens"] == 0 and r["score"] == pytest.approx(0) for r in unlearned)


def _followed_texts(count: int) -> list[tuple[int, str]]:
    """Made-up texts in which the next word depends on the last."""
    chance = random.Random(4)
    texts = []
    for n in range(count):
        at, words = chance.randrange(50), []
        for _ in range(60):
            at = (7 * at + chance.choice([1, 1, 1, 2, 3])) % 50
            words.append(f"w{at}")
        texts.append((n, " ".join(words)))
    return texts


def test_held_out_texts_are_better_predicted(spark):
    rows = _followed_texts(300)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc"]: r for r in restaurants.text_scores(docs, _learn(), least_seen=20).collect()}
    held = [got[n] for n, _ in rows if n % 3 == 0]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_rare_words_tell_what_follows(spark):
    """Made-up texts: each word stands in four of them, always before the same other one."""
    rows = [(n, f"a{n // 6} b{n // 6}") for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    held = [r for r in restaurants.text_scores(docs, _learn()).collect() if r["doc"] % 3 == 0]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)
