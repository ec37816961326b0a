"""Phrases that do not depend on where they stand, and fingerprints of edited texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quire.llm.phrase_fingerprints import fingerprint, likeness, phrase_names, with_next
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents


def _prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("aeioubcdfgmnrst", k=chance.randint(2, 9))) for _ in range(words))


def test_equal_substrings_share_inner_phrases_at_any_offset():
    common = _prose(1, 300)
    whole = set(phrase_names(common).tolist())
    for offset in range(12):
        moved = set(phrase_names(_prose(2, 50)[: 100 + offset] + common + _prose(3, 20)).tolist())
        assert len(whole - moved) <= 4


@pytest.mark.parametrize("text", ["a" * 10_000, "ab" * 5_000, "abc" * 3_000, "x", "xy"])
def test_repetitive_texts_have_phrases(text):
    assert 1 <= len(phrase_names(text)) <= len(text)


def test_likeness_follows_the_shared_part(spark):
    text, other = _prose(4, 800), _prose(5, 800)
    half = len(text) // 2
    rows = [(text, text), (text, text[:half] + other[:half]), (text, other), ("", ""), ("", text), (None, "")]
    prints = spark.createDataFrame(rows, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    same, edited, unlike, *empty = [row[0] for row in prints.select(likeness("a", "b")).collect()]
    assert same == 1 and 0.2 < edited < 0.5 and unlike < 0.05 and empty == [1, 0, 1]


def test_next_rows_across_ranges(spark):
    ids = random.Random(6).sample(range(10_000), 500)
    docs = spark.createDataFrame([(n, f"t{n}") for n in ids], "doc_id long, text string").repartition(5)
    order = sorted(ids, reverse=True)
    expected = {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    assert {row["doc_id"]: row["next_text"] for row in with_next(docs, "doc_id", ["text"]).collect()} == expected


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert docs.select(fingerprint("text").alias("f")).where(F.col("f").isNotNull()).count() == len(ODD_TEXTS)
    assert with_next(docs.union(docs), "doc_id", ["text"]).count() == 2 * len(ODD_TEXTS)
    assert with_next(docs.limit(1), "doc_id", ["text", "lang"]).count() == 1
    assert with_next(no_documents(spark), "doc_id", ["text"]).count() == 0
