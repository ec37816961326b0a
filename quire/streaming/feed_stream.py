"""Structured Streaming jobs over the Bronze review feed.

The feed is read as a stream of raw lines.  The ingest query writes the
accepted, first-delivered rows to a Silver stream table (a Parquet file sink,
exactly-once through its commit log) and malformed lines to a quarantine
table.  Enrichment reads that Silver table as a stream in turn.  Per-book
statistics and windowed counts keep their running state in Spark's state
store and emit per-batch results into batch-numbered partitions, so a batch
replayed after a restart overwrites its own output instead of adding to it.

Every query checkpoints its progress, so stopping and restarting at any point
resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import date_start_instant, parse_review_time, utc_date
from quire.operators.bridge import author_bridge
from quire.operators.clean import keep_first
from quire.operators.joins import join_dimension
from quire.operators.versions import incoming_versions
from quire.plans.gold import CURATED_COLUMNS, book_links
from quire.plans.lake import lake_work_dir, read_source, table_path
from quire.plans.silver import clean_reviews
from quire.streaming import state_functions
from quire.sources.feed import (
    FEED_LINES_SCHEMA,
    FEED_ROWS_SCHEMA,
    accepted_rows,
    classify_lines,
    quarantined_lines,
)
from quire.sources.tables import is_file, path_exists, read_table, write_table

LATENESS_LIMIT = "2 days"
LINE_GROUPS = 512  # groups in which a batch's lines are compared


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of lines.

    ``path`` is a folder of feed files, or a single feed file (streamed from
    its folder through a file-name filter).  Files are taken oldest first.
    """
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def silver_rows_stream(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The Silver feed table written by the ingest query, read as a stream."""
    return spark.readStream.schema(FEED_ROWS_SCHEMA).parquet(silver_dir)


# Ingest: drop redelivered lines, keep the first delivery.


def first_delivered_rows(lines: DataFrame) -> DataFrame:
    """Accepted rows of a line stream, each line text's first delivery only.

    Within a batch the lowest seq_no of a line stays; lines of earlier batches are
    known by their SHA-256, which is all that the state holds of them.  The feed is
    read in seq_no order, so the first delivery is the lowest seq_no whatever the gap
    between deliveries.  Lines are parsed once they are dealt to groups, since one task
    may have read them all from one large file.
    """
    keyed = lines.select("seq_no", "received_at", "line", F.unhex(F.sha2("line", 256)).alias("_line_key"))
    firsts = keyed.groupBy(F.pmod(F.xxhash64("_line_key"), F.lit(LINE_GROUPS))).applyInArrow(
        state_functions.first_deliveries, keyed.schema
    )
    accepted = accepted_rows(classify_lines(firsts), keep=("_line_key",))
    return accepted.dropDuplicates(["_line_key"]).select(*state_functions.FEED_ROW_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines of a line stream, with the reason; dealt to many tasks before parsing."""
    return quarantined_lines(classify_lines(lines.repartition("seq_no")))


def start_ingest(
    spark: SparkSession,
    feed_path: str,
    silver_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the ingest queries (accepted rows, quarantine); return them."""
    lines = feed_stream(spark, feed_path, max_files_per_trigger)
    rows = first_delivered_rows(lines)
    bad = rejected_lines(lines)

    def sink(df: DataFrame, out: str, name: str):
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(out)

    return [sink(rows, silver_dir, "rows"), sink(bad, quarantine_dir, "quarantine")]


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _stream_dirs(spark: SparkSession, lake_dir: str) -> dict[str, str]:
    root = lake_work_dir(spark, lake_dir, "stream")
    return {
        "silver": f"{root}/silver/review_feed_rows",
        "quarantine": f"{root}/silver/review_feed_quarantine",
        "checkpoints": f"{root}/checkpoints",
        "enriched": f"{root}/gold/enriched_reviews",
        "book_stats": f"{root}/gold/book_stats_versions",
        "window_counts": f"{root}/gold/window_counts",
        "snapshot": f"{root}/silver/reviews_clean_snapshot",
    }


def stream_ingest_review_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest the lake's feed as a stream up to the data available now.

    Rerunning resumes from the saved progress: nothing is lost or written
    twice.  Returns the Silver stream table read back.
    """
    d = _stream_dirs(spark, lake_dir)
    _await(
        start_ingest(
            spark, table_path(lake_dir, "review_feed"), d["silver"], d["quarantine"], d["checkpoints"]
        )
    )
    return spark.read.schema(FEED_ROWS_SCHEMA).parquet(d["silver"])


# Enrichment: join arriving reviews to the current books and authors.


def enrich(rows: DataFrame, books: DataFrame, authors: DataFrame) -> DataFrame:
    """Arriving rows passing the Silver filters, joined as in curation.

    One row per books row and bridge row of the review's book; unknown
    authors give NULL author_id and name.  n_votes becomes decimal text.
    """
    versions = incoming_versions(rows)
    links = book_links(books, author_bridge(books, authors), authors)
    joined = join_dimension(versions, links, "book_id", "inner")
    return joined.select("seq_no", *CURATED_COLUMNS)


def start_enrich(
    spark: SparkSession,
    silver_dir: str,
    read_catalog: Callable[[], tuple[DataFrame, DataFrame]],
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the enrichment query from the Silver stream table.

    ``read_catalog`` gives the books and authors; it is called for every
    batch, so a catalog that was replaced meanwhile takes effect at once.
    """
    write = _write_batch_partition(out_dir)

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        write(enrich(batch, *read_catalog()), batch_id)

    writer = (
        silver_rows_stream(spark, silver_dir)
        .writeStream.foreachBatch(enrich_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/enrich")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_enrich_feed_reviews(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest, then enrich the arriving reviews with books and authors."""
    d = _stream_dirs(spark, lake_dir)
    stream_ingest_review_feed(spark, lake_dir)

    def read_catalog() -> tuple[DataFrame, DataFrame]:
        return read_source(spark, lake_dir, "books"), read_source(spark, lake_dir, "authors")

    _await([start_enrich(spark, d["silver"], read_catalog, d["enriched"], d["checkpoints"])])
    return spark.read.parquet(d["enriched"]).select("seq_no", *CURATED_COLUMNS)


# Per-book statistics kept current as versions arrive.


def current_versions(snapshot: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Stream of each review's current book and rating, whenever a version arrives.

    ``snapshot`` (clean reviews, as a stream) supplies each review's first
    version; ``feed_lines`` supplies incoming versions, the latest winning.
    The state per review is its current version only.
    """
    none = F.lit(None).cast("long")
    snap = snapshot.select("review_id", "book_id", "rating", F.struct(F.lit(0), none, none).alias("version"))
    inc = incoming_versions(accepted_rows(classify_lines(feed_lines))).select(
        "review_id", "book_id", "rating", F.struct(F.lit(1), F.unix_micros("_vts"), "seq_no").alias("version")
    )
    latest = F.max_by(F.struct("book_id", "rating"), "version").alias("latest")
    return snap.union(inc).groupBy("review_id").agg(latest).select("review_id", "latest.*")


def _write_batch_partition(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_dir)
        )

    return write


def start_book_stats(
    spark: SparkSession,
    snapshot_dir: str,
    feed_path: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the per-book statistics query; changed reviews go to batch partitions."""
    snapshot = spark.readStream.schema(read_table(spark, snapshot_dir).schema).parquet(snapshot_dir)
    versions = current_versions(snapshot, feed_stream(spark, feed_path, max_files_per_trigger))
    writer = (
        versions.writeStream.foreachBatch(_write_batch_partition(out_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/book_stats")
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def book_stats_from_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-book average rating and review count, from each review's last batch."""
    latest = keep_first(spark.read.parquet(out_dir), ["review_id"], [F.col("batch_id").desc()])
    return latest.groupBy("book_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("num_reviews")
    )


def streaming_book_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-book average rating and review count, kept current from the feed."""
    d = _stream_dirs(spark, lake_dir)
    if not path_exists(spark, d["snapshot"]):
        write_table(clean_reviews(read_source(spark, lake_dir, "reviews")), d["snapshot"])
    _await(
        [
            start_book_stats(
                spark, d["snapshot"], table_path(lake_dir, "review_feed"), d["book_stats"], d["checkpoints"]
            )
        ]
    )
    return book_stats_from_versions(spark, d["book_stats"])


# Daily event-time windows with a lateness limit on arrival.


def window_arrival_counts(rows: DataFrame, lateness: str = LATENESS_LIMIT) -> DataFrame:
    """Running counts per (event day, arrival day) of a feed-row stream.

    The event day is the UTC day of date_updated; the arrival day that of
    received_at.  Whether a line is on time depends only on those two days
    (it must arrive before the event day's end plus the lateness limit), so
    grouping by both keeps the result exact while the watermark on arrival
    time lets Spark drop the state of closed arrival days.
    """
    vts = parse_review_time("date_updated")
    dated = rows.withColumn("_vts", vts).where(F.col("_vts").isNotNull())
    return (
        dated.withWatermark("received_at", lateness)
        .groupBy(
            utc_date("_vts").alias("event_day"),
            F.window("received_at", "1 day").alias("arrival"),
        )
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("event_day", F.col("arrival.start").alias("arrival_start"), "lines")
    )


def start_window_counts(
    spark: SparkSession,
    silver_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the windowed-count query from the Silver stream table."""
    counts = window_arrival_counts(silver_rows_stream(spark, silver_dir))
    writer = (
        counts.writeStream.foreachBatch(_write_batch_partition(out_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/window_counts")
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def window_counts_from_updates(
    spark: SparkSession, out_dir: str, lateness_days: int = 2
) -> DataFrame:
    """Per UTC event day: on-time lines and late lines, from the updates."""
    updates = spark.read.parquet(out_dir)
    latest = keep_first(updates, ["event_day", "arrival_start"], [F.col("batch_id").desc()])
    window_start = date_start_instant("event_day")
    window_end = date_start_instant(F.date_add("event_day", 1))
    deadline = date_start_instant(F.date_add("event_day", 1 + lateness_days))
    on_time = F.col("arrival_start") < deadline
    return latest.groupBy("event_day").agg(
        F.sum(F.when(on_time, F.col("lines")).otherwise(0)).cast("long").alias("reviews"),
        F.sum(F.when(on_time, 0).otherwise(F.col("lines"))).cast("long").alias("late_lines"),
    ).select(
        window_start.alias("window_start"),
        window_end.alias("window_end"),
        "reviews",
        "late_lines",
    )


def windowed_feed_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest, then count arriving reviews per event day with a lateness limit."""
    d = _stream_dirs(spark, lake_dir)
    stream_ingest_review_feed(spark, lake_dir)
    _await([start_window_counts(spark, d["silver"], d["window_counts"], d["checkpoints"])])
    return window_counts_from_updates(spark, d["window_counts"])
