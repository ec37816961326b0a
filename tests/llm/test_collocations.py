"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from quire.llm import collocations as mining
from tests.llm.samples import no_documents, odd_documents


def plainly(rows, longest=3, least=10, most=2000):
    """The same result by counting every phrase of every text."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    out = []
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in own.items() if len(phrase) > 1 and n >= least}
        inside: Counter = Counter()
        for phrase, n in frequent.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    part = phrase[at : at + size]
                    inside[part] = max(inside[part], n)
        found = []
        for phrase, a in frequent.items():
            if 100 * inside[phrase] >= 50 * a:
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for x, y, k in cuts)
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def _texts(count: int, seed: int) -> list[tuple]:
    """Made-up sentences over few words, so that many phrases repeat and tie."""
    chance = random.Random(seed)
    words = ["new", "York", "city", "the", "of", "a", "Été", "é", "x", "y", "z"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "\x0b", "?", "\xa0"]
    text = lambda: "".join(chance.choice(words) + chance.choice(marks) for _ in range(chance.randint(0, 60)))
    return [(n, text() if n % 9 else None, chance.choice(["en", "de", None]), "new york") for n in range(count)]


def test_equals_a_plain_count(spark, monkeypatch):
    rows = _texts(300, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(5)
    want = plainly([(lang, text) for _, text, lang, _ in rows])
    assert sorted(map(tuple, mining.collocations(docs).collect())) == want
    monkeypatch.setattr(mining, "BLOCK", 100)
    assert sorted(map(tuple, mining.collocations(docs).collect())) == want


def test_longer_phrases_and_short_lists(spark):
    rows = _texts(200, 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    got = mining.collocations(docs, longest=5, least=4, most=20)
    assert sorted(map(tuple, got.collect())) == plainly([(row[2], row[1]) for row in rows], 5, 4, 20)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    want = plainly([(row["lang"], row["text"]) for row in docs.collect()])
    assert sorted(map(tuple, mining.collocations(docs).collect())) == want
    assert mining.collocations(no_documents(spark)).count() == 0
