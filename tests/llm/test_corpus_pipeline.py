"""The pipeline's stages on rows with missing and repeated ids.  All texts and addresses are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from quire.llm import quality_rules, word_languages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the old mill stood by the river and nobody had worked there since the winter in which the wheel froze"


def _docs(spark, texts):
    return spark.createDataFrame([(n, text, "en", "web", len(text or "")) for n, text in texts], SCHEMA)


def test_no_address_is_left_whatever_the_ids(spark):
    rows = [(None, f"{PROSE} ann@example.org"), (7, f"write to bob@example.org {PROSE}"), (7, f"{PROSE} once more"), (None, None)]
    found = [row["text"] for row in pipeline.remove_personal_data(spark, _docs(spark, rows), "").collect()]
    assert len(found) == 4 and not any("example.org" in (text or "") for text in found)
    assert f"{PROSE} once more" in found and None in found


def test_one_copy_of_each_text_stays_whatever_the_ids(spark):
    other = " ".join(reversed(PROSE.split()))
    rows = [(None, PROSE), (None, PROSE), (5, PROSE), (5, other), (5, other), (6, None), (6, "")]
    found = [row["text"] for row in pipeline.keep_one_of_each(spark, _docs(spark, rows), "").collect()]
    assert sorted(found, key=str) == sorted([PROSE, other, None, ""], key=str)


def test_all_stages(spark, data_root):
    lake = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{lake}/documents.parquet")
    kept = docs
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, kept, lake).checkpoint()
        assert kept.columns == docs.columns, name
    encoded = pipeline.encode(spark, kept, lake)
    assert encoded.count() == kept.count() > 0.5 * docs.count()


def test_texts_without_any_label_have_no_language(spark):
    docs = _docs(spark, [(1, PROSE), (2, None)]).withColumn("lang", F.lit(None).cast("string"))
    model = word_languages.fit(docs)
    assert {row[0]["language"] for row in docs.select(word_languages.language("text", model)).collect()} == {word_languages.UNKNOWN}


def test_tabs_and_carriage_returns_are_blanks(spark):
    lines = quality_rules._lines(_docs(spark, [(1, "ab cd\r\n\t\r\n ab\tcd \nx")]), "doc_id", "source", "text")
    assert sorted(row["words"] for row in lines.collect()) == [1, 2]
