"""Corpus jobs over a folder of tables: each takes ``(spark, lake_dir)``.

The operators in this package return real texts, spans and scores; the jobs
here run them over a whole table and add the digests used to compare results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    collocations,
    disclosure,
    mixing,
    ngram_join,
    phrase_fingerprints,
    pieces,
    quality_rules,
    restaurants,
    token_alignment,
    token_counts,
    toxicity,
    word_languages,
)


def _documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    return spark.read.parquet(f"{lake_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def piece_round_trips(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Piece ids and decoded text of every document, as counts and digests."""
    coded = _documents(spark, lake_dir).select(
        "doc_id", pieces.encode_and_decode("text", _tokenizer("piece_bpe_32k.model")).alias("coded")
    )
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(" ", F.col("coded.ids").cast("array<string>"))).alias("ids_sha256"),
        _digest(F.col("coded.decoded")).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counts within every document, and whether the quality rules keep it.

    A document fails by itself with fewer than 50 words or with more than half
    of its words in repeated 3-word windows; otherwise it is kept unless lines
    that many documents of its source share make up most of it.
    """
    docs = _documents(spark, lake_dir)
    counted = docs.select("doc_id", quality_rules.text_counts("text").alias("counts")).select("doc_id", "counts.*")
    verdicts = quality_rules.line_verdicts(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.join(verdicts, counted["doc_id"].eqNullSafe(verdicts["doc"]), "left").select(
        *counted.columns,
        failed.alias("base_failed"),
        (~failed & ~F.coalesce("depleted", F.lit(False))).alias("kept"),
        F.coalesce("removed_share", F.lit(0.0)).alias("removed_share"),
    )


def near_duplicate_components(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The group of every document under links of 4-word Jaccard similarity 0.85 or more."""
    found = ngram_join.similar_components(_documents(spark, lake_dir), width=4, percent=85)
    return found.withColumnRenamed("doc", "doc_id")


def token_counts_per_document(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    counted = _documents(spark, lake_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens("text", _tokenizer("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def held_out(remainders: int, kept_out: int) -> Column:
    """Whether a document's id falls in the part that models may not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % remainders == kept_out


def toxicity_model(spark: SparkSession, lake_dir: str) -> toxicity.ExampleIndex:
    """Toxicity examples from the labelled documents outside the held-out third."""
    labels = spark.read.parquet(f"{lake_dir}/labels.parquet").select("doc_id", "toxic").where("toxic IS NOT NULL")
    texts = _documents(spark, lake_dir).select("doc_id", "text")
    return toxicity.fit(texts.join(labels, "doc_id").where(~held_out(3, 1)))


def toxicity_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples behind it."""
    scored = _documents(spark, lake_dir).select(
        "doc_id", toxicity.toxicity("text", toxicity_model(spark, lake_dir)).alias("found")
    )
    return scored.select(
        "doc_id",
        held_out(3, 1).alias("held_out"),
        "found.score",
        F.when(F.col("found.score") >= 0.7, 1).otherwise(0).alias("predicted"),
        "found.evidence",
    )


def fingerprints_under_edits(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    The edit replaces the second half of a text by the beginning of the next
    document, by descending id.
    """
    docs = _documents(spark, lake_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.withColumn("fingerprint", phrase_fingerprints.fingerprint("text"))
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    rows = phrase_fingerprints.with_next(own, "doc_id", ["text", "fingerprint"]).select(
        "doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint"
    )
    both = rows.withColumn("edited_fingerprint", phrase_fingerprints.fingerprint("edited"))
    return both.select(
        "doc_id",
        "n_chars",
        _digest(F.col("edited")).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        phrase_fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        phrase_fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out quarter."""
    docs = _documents(spark, lake_dir)
    model = word_languages.fit(docs.where(~held_out(4, 2)))
    found = docs.select("doc_id", word_languages.language("text", model).alias("found"))
    return found.select(
        "doc_id",
        held_out(4, 2).alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def _places(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that disclose it."""
    found = disclosure.personal_data(_documents(spark, lake_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    ranks = {kind: n for n, kind in enumerate([*disclosure.KINDS, "term", "telling_term"])}
    rank = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])
    ordered = F.array_sort(
        F.transform(
            F.concat("spans", "terms"),
            lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    return found.select(
        F.col("doc").alias("doc_id"),
        *[count(kind) for kind in disclosure.KINDS],
        _digest(_places(F.col("spans"))).alias("base_sha256"),
        _places(ordered).alias("spans"),
    )


def source_mixture(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every pass of every document in a mixture that shows small sources up to four times as often."""
    docs = _documents(spark, lake_dir).select("doc_id", "source", "text")
    return mixing.mix(docs, max_repeats=4.0).select("doc_id", "source", "pass", "position")


def token_alignments(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer lie over each other in every document."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    found = token_alignment.align(_documents(spark, lake_dir), *files)
    digest = F.when(F.col("n_a") > 0, _digest(F.col("groups"))).otherwise("")
    return found.select(
        F.col("doc").alias("doc_id"),
        *["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"],
        digest.alias("groups_sha256"),
    )


def language_collocations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return collocations.collocations(_documents(spark, lake_dir), longest=3, least=10, most=2000)


def text_probabilities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learned outside the held-out seventh."""
    docs = _documents(spark, lake_dir)
    scored = restaurants.text_scores(docs, ~held_out(7, 2)).withColumnRenamed("doc", "doc_id")
    return scored.select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
