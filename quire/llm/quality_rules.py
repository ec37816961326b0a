"""Quality rules for documents: counts within a text, and lines shared across documents.

Navigation bars, notices and other boilerplate show up as lines that many
documents of one host repeat.  Lines are normalised and hashed, each (host,
line) is counted over all documents, lines above a limit are removed, and a
document that loses most of its words with them is rejected.

Copies of one document must not condemn it, so documents that have exactly the
same set of lines count as one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.words import utf8

SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any 3-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, total = 0, 0  # words before `covered` are counted already
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def _text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    seen = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line and not line.isspace():
            seen.add(line)
    solid = text.translate(None, _BLANKS)
    return (
        len(words),
        len(solid.decode("utf-8", "replace")),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        repeated_lines,
        _repeated_words(words),
    )


def text_counts(text: Column | str) -> Column:
    """Counts within each text; a NULL text has no words.

    ``word_chars`` are the code points in words, ``n_symbols`` the characters
    in `SYMBOLS`, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in 3-word windows found twice or more.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in names)}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = list(zip(*map(_text_counts, utf8(texts)))) or [()] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run(text)


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, blanks around it or runs of blanks."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def _lines(docs: DataFrame, id_col: str, host_col: str, text_col: str) -> DataFrame:
    """One row per document and distinct line with a word: its hash and words, and a hash of all lines."""
    spaced = F.transform(F.split(text_col, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    worded = F.filter(spaced, lambda line: line != "")
    hashed = F.array_distinct(
        F.transform(
            worded,
            lambda line: F.struct(line_hash(line).alias("line"), F.size(F.split(line, " ")).alias("words")),
        )
    )
    found = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), hashed.alias("lines")
    ).withColumn("content", F.xxhash64(F.array_sort(F.array_distinct("lines.line"))))
    return found.select("doc", "host", "content", F.explode("lines").alias("own")).select("doc", "host", "own.line", "own.words", "content")


def frequent_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """Lines that more than ``max_documents`` different documents of a host share."""
    return (
        lines.groupBy("host", "line", "content")
        .agg(F.lit(1).alias("one"))
        .groupBy("host", "line")
        .agg(F.count("one").alias("n_documents"))
        .where(F.col("n_documents") > max_documents)
    )


def line_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    max_documents: int = 20,
    max_removed: float = 0.5,
) -> DataFrame:
    """What removing frequent lines leaves of each document.

    Returns one row per document with a frequent line: ``doc``,
    ``removed_lines`` (hashes, see `without_lines`), ``removed_share`` of its
    words and ``depleted`` (that share is above ``max_removed``).  Each
    distinct line counts once.  A NULL host is a host of its own; documents
    without text have no lines.  Rows that repeat an id share one verdict.
    """
    lines = _lines(docs, id_col, host_col, text_col)
    frequent = frequent_lines(lines, max_documents).withColumn("frequent", F.lit(True))
    marked = lines.join(frequent, ["host", "line"], "left")
    removed = F.when(F.col("frequent"), F.col("words"))
    return (
        marked.groupBy("doc")
        .agg(
            F.collect_set(F.when(F.col("frequent"), F.col("line"))).alias("removed_lines"),
            (F.sum(removed) / F.sum("words")).alias("removed_share"),
        )
        .where(F.col("removed_share").isNotNull())
        .withColumn("depleted", F.col("removed_share") > max_removed)
    )


def without_lines(text: Column | str, removed_lines: Column | str) -> Column:
    """The text without the lines whose hashes are listed."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(removed_lines, line_hash(line)))
    return F.array_join(kept, "\n")
