"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROSE = "the river ran past the old mill and the children threw flat stones across it until the evening bell rang out"
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "two words",
    PROSE,
    PROSE,
    PROSE.upper(),
    "long " * 30_000,
    "x" * 50_000,
    "été ñandú straße İ Σ ΑΣ 中文字 😀 é ▁ � <s> <|endoftext|>",
    "\x00\x1f\x85\xa0 odd\x0bblanks\x0c",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, doc string, node long"


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts with NULLs in other columns and columns named like those operators add."""
    rows = [
        (n, text, None if n % 3 else "en", None if n % 4 == 0 else f"s{n % 2}", None, 0.5, "own", -n)
        for n, text in enumerate(ODD_TEXTS)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
