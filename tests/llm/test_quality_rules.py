"""Counts within texts, and boilerplate lines across documents."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from quire.llm.quality_rules import SYMBOLS, line_verdicts, text_counts, without_lines
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents

REPEATS = "a b c a b c a b x\nsame line\n\nsame line\n \t\n \t\nsame line #*$%&|<>"


def _plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + n for at in range(len(words) - 2) for n in range(3) if windows[tuple(words[at : at + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(word.count(chr(c)) for word in words for c in SYMBOLS)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_counts(spark):
    texts = [*ODD_TEXTS, REPEATS, "a a a a", "a b c d a b c"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").select("text", text_counts("text").alias("c"))
    for row in docs.collect():
        assert tuple(row["c"]) == _plain_counts(row["text"]), (row["text"] or "")[:60]


def _site(pages: int, copies: int):
    """Pages with a menu and own lines, a page that is all menu, and copies of one article."""
    menu = "home  products ABOUT us\nread our cookie notice before you go on"
    rows = [(n, f"{menu}\nown words of page number {n} and some more of them here to read\nend {n}", "site") for n in range(pages)]
    rows += [(1000, menu.lower() + "\nonly this", "site"), (1001, menu, "elsewhere"), (1002, menu, None)]
    return rows + [(2000 + n, "an article that was copied\nword for word", "site") for n in range(copies)]


def test_menu_lines_are_removed_and_copies_are_no_menu(spark):
    docs = spark.createDataFrame(_site(30, 50), "doc_id long, text string, source string")
    verdicts = {row["doc"]: row for row in line_verdicts(docs, max_documents=20).collect()}
    assert set(verdicts) == {*range(30), 1000}
    assert [doc for doc, row in verdicts.items() if row["depleted"]] == [1000]
    joined = docs.join(line_verdicts(docs, max_documents=20), F.col("doc_id") == F.col("doc"))
    left = {row["doc_id"]: row["left"] for row in joined.select("doc_id", without_lines("text", "removed_lines").alias("left")).collect()}
    assert left[1000] == "only this"
    assert left[3] == "own words of page number 3 and some more of them here to read\nend 3"


def test_pages_that_are_mostly_boilerplate(spark):
    shared = "\n".join(" ".join(f"{name}{n}" for n in range(size)) for name, size in (("notice", 30), ("menu", 25), ("footer", 20)))
    docs = spark.createDataFrame([(n, f"{shared}\npage {n}", "site") for n in range(30)], "doc_id long, text string, source string")
    assert [row["depleted"] for row in line_verdicts(docs, max_documents=20).collect()] == [True] * 30


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert line_verdicts(docs.union(docs), max_documents=0).count() > 0
    assert line_verdicts(docs.union(docs)).count() == 0
    assert line_verdicts(no_documents(spark)).count() == 0
