"""Turn raw documents into encoded training text.

`STAGES` run in order, each on everything the one before it kept:

1. toxicity: documents that labelled toxic examples speak against are dropped
2. near duplicates: one document of each group of near copies stays
3. personal data: replaced by placeholders, with the terms that disclose it
4. mixing: small sources are repeated, so that their share of the text grows
5. encoding: texts become SentencePiece ids, with the text they decode to

Each stage takes ``(spark, docs, lake_dir)``.  All but the last return the
columns of documents.  `run` writes every stage's result as Parquet under the
cluster's shared checkpoint folder and reads it back, so a lost executor costs
a task and not the stages before.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import disclosure, jobs, mixing, ngram_join, pieces, toxicity

TOXIC = 0.7
SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
MOST_REPEATS = 1.5


def _in_small_batches(spark: SparkSession) -> None:
    """Send texts to Python a thousand at a time, so that long ones fit in a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column, out of the way of the names that operators add."""
    return docs.select(F.struct(*docs.columns).alias("row"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``row_no``: ids may be missing or repeated.

    The stages read written Parquet files, whose rows get the same numbers each time.
    """
    return _whole_rows(docs).select("row", F.monotonically_increasing_id().alias("row_no"), F.col("row.text").alias("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below `TOXIC`."""
    _in_small_batches(spark)
    model = jobs.toxicity_model(spark, lake_dir)
    scored = _whole_rows(docs).select("row", toxicity.toxicity("row.text", model).alias("found"))
    return scored.where(F.col("found.score") < TOXIC).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    _in_small_batches(spark)
    rows = _numbered(docs)
    groups = ngram_join.similar_components(rows, "row_no", width=SHINGLE_WORDS, percent=SIMILAR_PERCENT)
    others = groups.where("doc != component_id").select(F.col("doc").alias("row_no"))
    return rows.join(others, "row_no", "left_anti").select("row.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Texts with personal data and disclosing terms replaced."""
    _in_small_batches(spark)
    rows = _numbered(docs)
    found = disclosure.personal_data(rows, "row_no").where("size(spans) > 0")
    joined = rows.join(found, F.col("row_no") == F.col("doc"), "left")
    clean = disclosure.sanitise(F.coalesce("row.text", F.lit("")), "spans", "terms")
    text = F.when(F.col("doc").isNotNull(), clean).otherwise(F.col("row.text"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return joined.withColumn("clean", text).select(
        *[new[name].alias(name) if name in new else F.col(f"row.`{name}`") for name in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Every document, those of small sources up to `MOST_REPEATS` times as often."""
    columns = {"id_col": "row.doc_id", "source_col": "row.source", "text_col": "row.text"}
    return mixing.mix(_whole_rows(docs), **columns, max_repeats=MOST_REPEATS).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Piece ids of every text, and the text that they decode to."""
    _in_small_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", "source", "lang", pieces.encode_and_decode("text", path).alias("coded")).select(
        "doc_id", "source", "lang", "coded.ids", "coded.decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, lake_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
