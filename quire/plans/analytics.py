"""Analytic jobs over a lake folder: near-duplicate texts, co-author
networks, the rating-from-text model and book recommendations."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quire.operators import graph, learn, similarity
from quire.plans import inputs
from quire.plans.lake import lake_work_dir


def review_text_near_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs of clean reviews with nearly identical text, with their similarity."""
    reviews = partial(inputs.reviews_clean, spark, lake_dir)
    return similarity.near_duplicate_pairs(reviews(), rows_of=reviews)


def review_text_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Copied and lightly edited review texts, each copy linked once."""
    reviews = partial(inputs.reviews_clean, spark, lake_dir)
    return similarity.near_duplicate_links(reviews(), rows_of=reviews)


def coauthor_components(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Authors grouped into co-author networks linked through shared books."""
    return graph.coauthor_components(inputs.book_authors(spark, lake_dir))


def rating_from_text_model(
    spark: SparkSession, lake_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the rating model on the Gold reviews, save it, score held-out rows.

    Held-out rows are those whose review_id ends in '0' or '1'; the model
    never sees them in training.  Each run saves a new model version under
    ``model_dir`` for scoring later reviews.
    """
    features = inputs.features_v1(spark, lake_dir)
    train = features.where(~learn.is_held_out())
    held_out = features.where(learn.is_held_out())
    model = learn.train_rating_model(train)
    root = model_dir or lake_work_dir(spark, lake_dir, "models", "rating_from_text")
    model.write().save(f"{root}/{uuid.uuid4().hex[:12]}")
    return learn.predict_ratings(model, held_out)


def book_recommendations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ten unread books per reviewer from the ratings of similar readers."""
    return learn.recommend_books(inputs.reviews_clean(spark, lake_dir), k=10)
