"""Target weights, and the passes that realise them."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import pytest

from quire.llm.mixing import find_power, mix, word_count
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents

SIZES = {"big": 600, "middle": 150, "small": 50}


def _corpus(spark):
    rows = [(f"{source}{n}", source, "word " * (5 + n % 7)) for source, count in SIZES.items() for n in range(count)]
    return spark.createDataFrame(rows, "doc_id string, source string, text string")


def _tokens(rows) -> dict[str, int]:
    sums: dict[str, int] = defaultdict(int)
    for row in rows:
        sums[row["source"]] += len(row["text"].split())
    return sums


def test_repeat_limit_keeps_every_document(spark):
    docs = _corpus(spark)
    rows = mix(docs, max_repeats=3.0).collect()
    own, mixed = _tokens(docs.collect()), _tokens(rows)
    assert {row["doc_id"] for row in rows} == {row["doc_id"] for row in docs.collect()}
    assert mixed["big"] == own["big"]
    assert 2.95 * own["small"] <= mixed["small"] <= 3 * own["small"] + 1
    times = Counter(row["doc_id"] for row in rows)
    for source in SIZES:  # no document is seen twice more often than another of its source
        seen = [n for doc, n in times.items() if doc.startswith(source)]
        assert max(seen) - min(seen) <= 1


def test_entropy_and_budget(spark):
    docs = _corpus(spark)
    budget = 3000
    rows = mix(docs, entropy=1.0, budget=budget).collect()
    mixed = _tokens(rows)
    total = sum(mixed.values())
    assert budget - 3 * 12 <= total <= budget
    assert -sum(n / total * log(n / total) for n in mixed.values()) == pytest.approx(1.0, abs=0.01)
    first_half = _tokens([row for row in rows if row["position"] < 0.5])
    assert all(0.35 < first_half[source] / mixed[source] < 0.65 for source in SIZES)


def test_power_is_bisected(spark):
    shares = spark.createDataFrame([("a", 0.9), ("b", 0.1)], "source string, share double")
    power = find_power(shares, max_repeats=3.0)
    assert (0.9 / 0.1) ** (1 - power) == pytest.approx(3.0, rel=1e-4)
    assert find_power(shares, max_repeats=100.0) == 0.0
    assert find_power(shares, entropy=0.0) == pytest.approx(1.0, abs=1e-5)
    with pytest.raises(ValueError):
        find_power(shares)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert docs.select(word_count("text")).agg({"*": "count"}).first()[0] == len(ODD_TEXTS)
    rows = mix(docs, max_repeats=2.0).collect()
    assert {row["doc_id"] for row in rows} == set(range(len(ODD_TEXTS)))
    assert mix(no_documents(spark), max_repeats=2.0).count() == 0
    blank = docs.where("trim(text) = ''")
    assert mix(blank, max_repeats=2.0).count() == blank.count()
