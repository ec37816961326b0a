"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random

import pytest

from quire.llm import ngram_join
from quire.llm.ngram_join import similar_components
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents


def _brute_force(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        runs = range(max(1, len(words) - width + 1)) if words else []
        sets[doc] = {tuple(words[at : at + width]) for at in runs}
    group = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


def _found(docs, width: int, percent: int) -> dict[int, tuple[int, int]]:
    rows = similar_components(docs, width=width, percent=percent).collect()
    return {row["doc"]: (row["n_shingles"], row["component_id"]) for row in rows}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_edited_copies_and_shared_passages(spark, monkeypatch, width, percent):
    monkeypatch.setattr(ngram_join, "BATCH", 2000)  # several batches and common n-grams in small data
    monkeypatch.setattr(ngram_join, "COMMON", 8)
    chance = random.Random(width)
    vocabulary = [f"w{n}" for n in range(400)]
    passage = chance.choices(vocabulary, k=30)
    texts: dict[int, str | None] = {}
    for family in range(12):
        words = chance.choices(vocabulary, k=chance.randint(10, 120)) + passage * (family % 2)
        for _ in range(12):
            copy = list(words)
            for _ in range(chance.randint(0, 4)):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert _found(docs, width, percent) == _brute_force(texts, width, percent)


def test_odd_rows(spark):
    assert _found(odd_documents(spark), 4, 85) == _brute_force(dict(enumerate(ODD_TEXTS)), 4, 85)
    assert similar_components(no_documents(spark)).count() == 0


def test_repeated_rows_stay_separate_rows(spark):
    docs = odd_documents(spark)
    assert similar_components(docs.union(docs)).count() == 2 * len(ODD_TEXTS)
