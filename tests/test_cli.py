"""The command line runs the lake refresh and single jobs."""

from __future__ import annotations

import os

from quire.__main__ import find_job, main
from quire.plans import reports


def test_job_writes_its_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "rollup")
    assert main(["job", "book_review_rollup", "--lake", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == reports.book_review_rollup(spark, os.path.join(data_root, "sf0.001")).count()


def test_run_writes_every_table(spark, data_root, scratch_dir):
    assert main(["run", "--lake", os.path.join(data_root, "sf0.001"), "--out", scratch_dir]) == 0
    for table in ("silver/reviews_clean", "silver/book_authors", "gold/curated_reviews", "gold/features_v1"):
        assert spark.read.parquet(os.path.join(scratch_dir, table)).count() > 0


def test_unknown_job_names_the_known_ones():
    import pytest

    with pytest.raises(SystemExit) as stop:
        find_job("no_such_job")
    assert "book_review_rollup" in str(stop.value)
