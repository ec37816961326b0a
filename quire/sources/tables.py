"""Reading, writing, verifying and publishing lake tables.

Writes never overwrite a table in place.  The new version is written to a
staging folder beside the target; only after that write succeeds is the
current version renamed aside and the staging folder renamed into place.  A
job that stops at any point therefore leaves either the old complete table or
the new complete one: if it stops between the two renames, reads take the new
copy from where it stands, and the next write finishes the swap.  Reads never
move files, so they cannot disturb a running write; a table has one writer at a
time.  The displaced version is kept beside the table as
``<table>.replaced-<run id>``: this library never deletes data it did not
create in the same run, so retention of old versions is the operator's call.

On HDFS and local disks a rename is atomic.  On object stores a rename is a
copy, so the swap is not atomic there; the staged copy still means the input
is never read while it is being written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"


class TableCheckError(RuntimeError):
    """A written table does not read back with the expected schema or rows."""


def read_table(spark: SparkSession, path: str, format: str = DEFAULT_FORMAT) -> DataFrame:
    """Scan a table directory, taking the schema from the files.

    A swap that stopped half way is read as if it were complete.
    """
    reader = spark.read.format(format)
    runs = _open_swaps(spark, path)
    if not runs:
        return reader.load(path)
    table = path.rstrip("/")
    staging = f"{table}.staging-{runs[-1]}"
    if not _exists(spark, table):
        return reader.load(staging)
    # Partitions that still wait to be moved in stand for those of the table.
    waiting = _names(spark, f"{staging}/*=*")
    settled = [name for name in _names(spark, f"{table}/*=*") if name not in waiting]
    schema = reader.load(f"{table}.replaced-{runs[-1]}" if not settled else table).schema
    parts = [
        spark.read.format(format).schema(schema).option("basePath", base).load([f"{base}/{name}" for name in names])
        for base, names in ((table, settled), (staging, waiting))
        if names
    ]
    return reduce(DataFrame.unionByName, parts)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that need somewhere to write intermediate or output tables, and were
    not given a location, use this.  The checkpoint directory is the shared
    folder the cluster names in ``spark.checkpoint.dir``.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return "/".join([root.rstrip("/"), "quire", *parts])


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a table or file is there, also as the new copy of a stopped swap.

    With wildcards, true when anything matches.
    """
    if "*" in path:
        return bool(_names(spark, path))
    return _exists(spark, path) or bool(_open_swaps(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    fs, hpath, _ = _hadoop(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s, jvm = _hadoop(spark, src)
    if not fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created earlier in the same run."""
    _delete_own(spark, path)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the current call."""
    fs, hpath, _ = _hadoop(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _same_schema(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [
        (f.name, f.dataType.simpleString()) for f in b.fields
    ]


def verify_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rows: int | None = None,
    format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Read a written table back and check its schema and row count.

    Column names and types must match in order; nullability is not compared,
    since file formats may relax it.  Returns the table read back.
    """
    spark.catalog.refreshByPath(path)
    back = read_table(spark, path, format)
    if not _same_schema(back.schema, schema):
        raise TableCheckError(
            f"{path}: schema {back.schema.simpleString()} != {schema.simpleString()}"
        )
    if rows is not None:
        found = back.count()
        if found != rows:
            raise TableCheckError(f"{path}: {found} rows read back, {rows} written")
    return back


def write_table(
    df: DataFrame,
    path: str,
    format: str = DEFAULT_FORMAT,
    verify: bool = True,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    The rows are counted while they are written (no second pass over the
    input), staged beside the target and swapped into place only after the
    write is complete, so ``df`` may itself read the table it replaces.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{run}"
    seen = Observation(f"write_{run}")
    expected = StructType(
        [f for f in df.schema.fields if f.name not in partition_by]
        + [f for f in df.schema.fields if f.name in partition_by]
    )
    try:
        # Group rows by partition value so each writes few files; adaptive
        # execution splits a partition value that holds too many rows.  Rows are
        # counted behind that shuffle, where a rerun of lost tasks counts none twice.
        out = df.hint("rebalance", *partition_by) if partition_by else df
        out = out.observe(seen, F.count(F.lit(1)).alias("rows"))
        writer = out.write.format(format)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.mode("errorifexists").save(staging)
        written = int(seen.get["rows"])
        if verify:
            verify_table(spark, staging, expected, written, format)
    except BaseException:
        _delete_own(spark, staging)
        raise
    _swap_in(spark, staging, path, run)
    spark.catalog.refreshByPath(path)
    if verify:
        return verify_table(spark, path, expected, written, format)
    return read_table(spark, path, format)


def _swap_in(spark: SparkSession, staging: str, path: str, run: str) -> None:
    finish_swap(spark, path)
    old = f"{path.rstrip('/')}.replaced-{run}"
    moved = _exists(spark, path)
    if moved:
        _rename(spark, path, old)
    try:
        _rename(spark, staging, path)
    except BaseException:
        if moved and not _exists(spark, path):
            _rename(spark, old, path)
        raise


def _names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match a path pattern."""
    fs, hpath, _ = _hadoop(spark, pattern)
    return sorted(status.getPath().getName() for status in fs.globStatus(hpath) or [])


def _open_swaps(spark: SparkSession, path: str) -> list[str]:
    """Runs that moved a table or partitions aside but not yet all new ones in."""
    table = path.rstrip("/")
    runs = [name.rpartition(".replaced-")[2] for name in _names(spark, f"{table}.replaced-*")]
    return [run for run in runs if _exists(spark, f"{table}.staging-{run}")]


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete a swap that stopped half way.

    A table is moved aside only after its successor was verified.  So when
    ``<table>.replaced-<run>`` and ``<table>.staging-<run>`` stand side by side,
    the staged data is complete: it takes the table's place if that is empty,
    and otherwise replaces the partitions it holds (see `replace_partitions`).
    """
    table = path.rstrip("/")
    for run in _open_swaps(spark, table):
        if _exists(spark, table):
            _move_partitions(spark, table, run)
        else:
            _rename(spark, f"{table}.staging-{run}", table)


def _move_partitions(spark: SparkSession, path: str, run: str) -> None:
    staging, old = f"{path.rstrip('/')}.staging-{run}", f"{path.rstrip('/')}.replaced-{run}"
    aside = _names(spark, f"{old}/*=*")
    for part in _names(spark, f"{staging}/*=*"):
        if part not in aside and _exists(spark, f"{path}/{part}"):
            _rename(spark, f"{path}/{part}", f"{old}/{part}")
        _rename(spark, f"{staging}/{part}", f"{path}/{part}")
    _delete_own(spark, staging)
    spark.catalog.refreshByPath(path)


def replace_partitions(df: DataFrame, path: str, column: str, values: list[int]) -> DataFrame:
    """Replace whole partitions of a partitioned Parquet table.

    ``df`` holds all rows that the partitions ``column`` = ``values`` shall
    have; those it has no rows for end up empty, and others stay untouched.
    The new partitions are staged, checked and then moved in one by one.  A stop
    on the way is made good by the next write of the table; reads see all new partitions.
    """
    spark = df.sparkSession
    finish_swap(spark, path)
    run = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{run}"
    seen = Observation(f"partitions_{run}")
    try:
        counted = df.hint("rebalance", column).observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.partitionBy(column).parquet(staging)
        found = spark.read.schema(df.schema).parquet(staging).count()
        if found != int(seen.get["rows"]):
            raise TableCheckError(f"{staging}: {found} rows read back, {seen.get['rows']} written")
        for value in values:
            fs, part, _ = _hadoop(spark, f"{staging}/{column}={value}")
            fs.mkdirs(part)
    except BaseException:
        _delete_own(spark, staging)
        raise
    fs, old, _ = _hadoop(spark, f"{path.rstrip('/')}.replaced-{run}")
    fs.mkdirs(old)  # from here on the staged partitions count
    _move_partitions(spark, path, run)
    return read_table(spark, path)


def rewrite_table(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame],
    format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Replace a table with a transformed version of itself.

    The output is staged apart from the input and fully written before the
    input is touched, so the job never reads rows it is writing.  If anything
    fails before the swap, the input stays readable and unchanged.
    """
    source = read_table(spark, path, format)
    out = transform(source)
    run = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{run}"
    seen = Observation(f"rewrite_{run}")
    try:
        out.observe(seen, F.count(F.lit(1)).alias("rows")).write.format(format).mode(
            "errorifexists"
        ).save(staging)
        written = int(seen.get["rows"])
        verify_table(spark, staging, out.schema, written, format)
    except BaseException:
        _delete_own(spark, staging)
        raise
    _swap_in(spark, staging, path, run)
    return verify_table(spark, path, out.schema, written, format)


def publish_table(
    spark: SparkSession,
    path: str,
    name: str,
    format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Publish a written table under a catalog name and serve it to SQL.

    An existing table of that name is dropped first, so reruns succeed and
    leave one definition.  The catalog entry points at the written files
    rather than copying them.  Returns ``SELECT * FROM name``.
    """
    finish_swap(spark, path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=format)
    spark.catalog.refreshTable(name)
    if not spark.catalog.tableExists(name):
        raise TableCheckError(f"{name} is not listed in the catalog after publishing")
    return spark.sql(f"SELECT * FROM {name}")
