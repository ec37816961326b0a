"""Properties of the Gold tables: results do not depend on partitioning or
input order, review ids are unique, and per-book counts add up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quire.plans import inputs
from quire.plans.gold import build_features, curate
from quire.operators.bridge import author_bridge
from quire.plans.lake import read_source
from quire.plans.silver import clean_reviews

from .helpers import spark_rows


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = os.path.join(data_root, "odd")
    base = spark_rows(inputs.features_v1(spark, d))
    reviews = read_source(spark, d, "reviews").repartition(13).orderBy(F.rand(7))
    books, authors = read_source(spark, d, "books").repartition(5), read_source(spark, d, "authors")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = build_features(curate(clean_reviews(reviews), books, author_bridge(books, authors), authors))
        assert spark_rows(again) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_feature_review_ids_are_unique_and_counts_add_up(spark, data_root):
    f = inputs.features_v1(spark, os.path.join(data_root, "sf0.01"))
    total, distinct = f.agg(F.count(F.lit(1)), F.countDistinct("review_id")).first()
    assert total == distinct
    per_book = f.select("book_id", "num_reviews_per_book").distinct()
    assert per_book.groupBy("book_id").count().where("count > 1").count() == 0
    assert per_book.agg(F.sum("num_reviews_per_book")).first()[0] == total


def test_window_and_join_forms_of_book_stats_agree(spark, data_root):
    from quire.functions import word_count
    from quire.plans.gold import FEATURES_COLUMNS, clean_curated, with_book_stats

    clean = clean_curated(inputs.curated_reviews(spark, os.path.join(data_root, "sf0.01")))
    rows = clean.withColumn("review_length", word_count("review_text"))
    joined = with_book_stats(rows, "join").select(*FEATURES_COLUMNS)
    windowed = with_book_stats(rows, "window").select(*FEATURES_COLUMNS)
    assert spark_rows(joined) == spark_rows(windowed)
