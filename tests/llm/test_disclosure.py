"""Personal data by its form, and terms that give it away.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quire.llm.disclosure import find_entities, personal_data, sanitise
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: list[int]) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        total += digit if place % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _plain(text: str) -> list[tuple[str, int, int]]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()]
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 14 <= len(digits) <= 19 and _luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_equal_the_plain_patterns():
    chance = random.Random(5)
    parts = ["a", "b@", "@", ".", "c.de", "-", "_", "%", " ", "1", "42", "255", "256", "1.2.3.4", "+1", "(555)", "é", "4111 1111 1111 1111", "0000"]
    for _ in range(20_000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 14)))
        assert find_entities(text) == _plain(text), text
    assert find_entities("a" * 200_000 + "1" * 200_000 + "@") == []


def _letters(people: int):
    """Each person writes from one address and signs with a nickname nobody else uses."""
    chance = random.Random(2)
    common = [f"{a}{b}" for a in ("wor", "tal", "min", "sef") for b in ("den", "lat", "rop", "kin")]
    rows = []
    for person in range(people):
        nickname = "nick" + "".join(chance.choices("abcdefgh", k=8))
        for _ in range(6):
            words = chance.choices(common, k=40)
            rows.append((len(rows), " ".join([*words, nickname, f"person{person}@example.com", *chance.choices(common, k=9)]), nickname))
    return rows


def test_nicknames_disclose_addresses_and_common_words_do_not(spark):
    rows = _letters(20)
    docs = spark.createDataFrame(rows, "doc_id long, text string, nickname string")
    found = docs.join(personal_data(docs), F.col("doc_id") == F.col("doc"))
    for row in found.withColumn("clean", sanitise("text", "spans", "terms")).collect():
        assert [row["text"][t["start"] : t["end"]] for t in row["terms"]] == [row["nickname"]]
        assert "[email]" in row["clean"] and row["nickname"] not in row["clean"] and "@" not in row["clean"]


def test_names_far_from_the_address_are_marked_everywhere(spark):
    rows = []
    for text, nickname in [(row[1], row[2]) for row in _letters(20)]:
        body, address = text.split(nickname)
        rows.append((len(rows), f"{nickname} {body} {nickname} {body} {address}", nickname))
    docs = spark.createDataFrame(rows, "doc_id long, text string, nickname string")
    for row in docs.join(personal_data(docs), F.col("doc_id") == F.col("doc")).collect():
        assert [row["text"][t["start"] : t["end"]] for t in row["terms"]] == [row["nickname"]] * 2


def test_copies_are_one_piece_of_evidence(spark):
    copies = [(n, "please write to our office manager at office@example.com today") for n in range(50)]
    others = [(100 + n, f"nothing personal here {n}") for n in range(50)]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string")
    assert all(not row["terms"] for row in personal_data(docs).collect())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = personal_data(docs.union(docs)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS) and not any(row["spans"] or row["terms"] for row in rows)
    assert personal_data(no_documents(spark)).count() == 0
    everywhere = spark.createDataFrame([(n, f"w{n}x reach me at me@example.com ok then") for n in range(5)], "doc_id long, text string")
    assert personal_data(everywhere).count() == 5
