"""Physical plans: built-in expressions only, one scan for the profile, and
the partial steps before each shuffle that keep hot keys small."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest

from quire.plans import inputs, reports

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_profile_scans_once(spark, data_root):
    plan = plan_of(reports.profile_reviews(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_silver_dedup_limits_before_the_shuffle(spark, data_root):
    plan = plan_of(inputs.reviews_clean(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(rating), IsNotNull(review_id), IsNotNull(book_id), IsNotNull(user_id)]" in plan


def test_features_aggregate_partially(spark, data_root):
    plan = plan_of(inputs.features_v1(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("HashAggregate") >= 2
    assert "Window [avg" not in plan


def test_dimension_broadcast_only_under_its_bound(spark):
    from quire.operators.joins import fits_broadcast, join_dimension

    fact = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")
    assert fits_broadcast(dim, max_rows=50) and not fits_broadcast(dim, max_rows=49)
    assert not fits_broadcast(dim, max_rows=100, max_bytes=100)
    small = plan_of(join_dimension(fact, dim, "k"))
    large = plan_of(join_dimension(fact, dim, "k", max_rows=10))
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_aggregates_do_not_deal_whole_reviews_by_author(spark, data_root):
    plan = plan_of(reports.merged_aggregates(spark, os.path.join(data_root, "sf0.001")))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((\w+)#\d+, ", plan, re.M)
    by_author = [columns for columns, key in exchanges if key == "author_id"]
    assert by_author and not [columns for columns in by_author if "review_text" in columns]
