"""Silver cleaning, curation, Gold cleaning and features against reference SQL."""

from __future__ import annotations

import os

import pytest

from quire.plans import inputs
from quire.plans.gold import CLEAN_CURATED_SCHEMA, CURATED_SCHEMA, FEATURES_SCHEMA, clean_curated
from quire.plans.reference_sql import reference_sql
from quire.plans.silver import REVIEWS_CLEAN_SCHEMA

from .conftest import duck_views
from .helpers import assert_same_rows, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


def _types(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reviews_clean_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = inputs.reviews_clean(spark, d)
    assert _types(got.schema) == _types(REVIEWS_CLEAN_SCHEMA)
    assert_same_rows(spark_rows(got), duck_rows(duck_views(d), reference_sql("reviews_clean")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_curated_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = inputs.curated_reviews(spark, d)
    assert _types(got.schema) == _types(CURATED_SCHEMA)
    assert_same_rows(spark_rows(got), duck_rows(duck_views(d), reference_sql("curated_reviews")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_curated_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = clean_curated(inputs.curated_reviews(spark, d))
    assert _types(got.schema) == _types(CLEAN_CURATED_SCHEMA)
    assert_same_rows(spark_rows(got), duck_rows(duck_views(d), reference_sql("clean_curated")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_features_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = inputs.features_v1(spark, d)
    assert _types(got.schema) == _types(FEATURES_SCHEMA)
    assert_same_rows(spark_rows(got), duck_rows(duck_views(d), reference_sql("features_v1")))
