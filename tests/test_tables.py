"""Table I/O: staged writes, failing rewrites, publishing, refusing self-overwrite."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quire.sources import tables
from quire.sources.tables import publish_table, read_table, rewrite_table, write_table


def test_write_table_replaces_and_reads_back(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = write_table(spark.range(5), path)
    assert first.count() == 5
    second = write_table(spark.range(7).withColumn("x", F.lit("a")), path)
    assert second.count() == 7 and second.columns == ["id", "x"]


def test_write_table_from_its_own_input_is_staged(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(3), path)
    out = write_table(read_table(spark, path).where("id > 0"), path)
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_failed_rewrite_leaves_input_intact(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(10), path)

    def failing(df):
        # Division by zero under ANSI mode fails the write part-way.
        return df.select((F.col("id") / F.lit(0)).cast("int").alias("id"))

    with pytest.raises(Exception):
        rewrite_table(spark, path, failing)
    spark.catalog.refreshByPath(path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == list(range(10))
    assert [p for p in os.listdir(scratch_dir) if ".staging-" in p] == []


def test_rewrite_replaces_in_place(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(10), path)
    out = rewrite_table(spark, path, lambda df: df.where("id % 2 = 0"))
    assert sorted(r.id for r in out.collect()) == [0, 2, 4, 6, 8]


def test_publish_is_rerunnable(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(4), path)
    publish_table(spark, path, "published_t")
    got = publish_table(spark, path, "published_t")
    assert got.count() == 4
    assert spark.catalog.tableExists("published_t")


def test_replaced_version_is_kept_beside_the_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(2), path)
    write_table(spark.range(5), path)
    kept = [p for p in os.listdir(scratch_dir) if p.startswith("t.replaced-")]
    assert len(kept) == 1
    assert spark.read.parquet(os.path.join(scratch_dir, kept[0])).count() == 2
    assert spark.read.parquet(path).count() == 5


def test_verify_table_rejects_wrong_schema_or_rows(spark, scratch_dir):
    from quire.sources.tables import TableCheckError, verify_table

    path = os.path.join(scratch_dir, "t")
    written = write_table(spark.range(3), path)
    assert verify_table(spark, path, written.schema, 3).count() == 3
    with pytest.raises(TableCheckError):
        verify_table(spark, path, written.schema, 4)
    with pytest.raises(TableCheckError):
        verify_table(spark, path, spark.range(1).withColumn("x", F.lit(1)).schema, 3)


@pytest.mark.parametrize("job", ["write", "rewrite"])
def test_stop_between_the_renames_is_made_good(spark, scratch_dir, monkeypatch, job):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(4), path)
    rename = tables._rename

    def stopped(session, src, dst):
        if ".staging-" in src:
            raise KeyboardInterrupt("stopped between the renames")
        rename(session, src, dst)

    # The process ends there: neither the swap nor its undoing goes on.
    monkeypatch.setattr(tables, "_rename", stopped)
    monkeypatch.setattr(tables, "_exists", lambda session, p: True if p == path else os.path.exists(p))
    with pytest.raises(KeyboardInterrupt):
        if job == "write":
            write_table(spark.range(9), path)
        else:
            rewrite_table(spark, path, lambda df: df.union(spark.range(5)))
    monkeypatch.undo()
    assert not os.path.exists(path)
    assert tables.path_exists(spark, path)
    assert read_table(spark, path).count() == 9


def test_failed_second_rename_puts_the_old_table_back(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(4), path)
    rename = tables._rename

    def failing(session, src, dst):
        if ".staging-" in src:
            raise OSError("no rename")
        rename(session, src, dst)

    monkeypatch.setattr(tables, "_rename", failing)
    with pytest.raises(OSError):
        write_table(spark.range(9), path)
    assert os.path.isdir(path) and spark.read.parquet(path).count() == 4


def test_replaced_partitions_may_empty_and_survive_a_stop(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "t")
    rows = spark.range(12).withColumn("part", (F.col("id") % 4).cast("int"))
    write_table(rows, path, partition_by=("part",))
    rename, moves = tables._rename, []

    def stopped(session, src, dst):
        if len(moves) == 3:
            raise KeyboardInterrupt("stopped after the third rename")
        moves.append(src)
        rename(session, src, dst)

    monkeypatch.setattr(tables, "_rename", stopped)
    new = spark.createDataFrame([(100, 1), (101, 3)], "id long, part int")
    with pytest.raises(KeyboardInterrupt):
        tables.replace_partitions(new, path, "part", [1, 2, 3])
    monkeypatch.undo()
    before = sorted(str(p) for p in Path(scratch_dir).rglob("*"))
    found = lambda: {(row["id"], row["part"]) for row in read_table(spark, path).collect()}
    assert found() == {(0, 0), (4, 0), (8, 0), (100, 1), (101, 3)}
    assert sorted(str(p) for p in Path(scratch_dir).rglob("*")) == before, "reading moves nothing"
    tables.finish_swap(spark, path)
    assert found() == {(0, 0), (4, 0), (8, 0), (100, 1), (101, 3)}
    assert [name for name in os.listdir(scratch_dir) if ".staging-" in name] == []
