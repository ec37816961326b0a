"""Streams on how readers review: early changes of reviews, and reviewing sessions.

Both read the Silver stream table that the feed ingest writes, so redelivered
lines are already gone, and both resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quire.functions import parse_review_time
from quire.plans.lake import lake_work_dir
from quire.sources.tables import path_exists, read_table, write_table
from quire.streaming import state_functions
from quire.streaming.feed_stream import silver_rows_stream, stream_ingest_review_feed

EDITS_SCHEMA = "review_id string, first_seq_no long, seq_no long, first_rating int, rating int"
SESSIONS_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, lines long, books long"
# A window takes lines up to and including its gap; sessions end at 30 minutes exactly.
SESSION_GAP = "29 minutes 59 seconds 999999 microseconds"
# Arrival times rise with seq_no; the delay only covers files that are read out of order.
ARRIVAL_DELAY = "1 day"


def _silver_dir(spark: SparkSession, lake_dir: str) -> str:
    return f"{lake_work_dir(spark, lake_dir, 'stream')}/silver/review_feed_rows"


def _until_now(writer):
    return writer.trigger(availableNow=True).start()


def start_early_edits(spark: SparkSession, silver_dir: str, out_dir: str, checkpoint_dir: str):
    """Start the query that writes changes within a week of a review's first delivery."""
    lines = silver_rows_stream(spark, silver_dir).where("review_id IS NOT NULL").withWatermark("received_at", ARRIVAL_DELAY)
    keyed = lines.select("review_id", "seq_no", "rating", "received_at", F.unix_micros("received_at").alias("micros"))
    edits = keyed.groupBy("review_id").applyInPandasWithState(
        state_functions.early_edits,
        outputStructType=EDITS_SCHEMA,
        stateStructType="first_seq long, first_at long, first_rating int",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    return _until_now(edits.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", out_dir))


def early_review_edits(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reviews of the lake's feed that were changed within a week of their first delivery."""
    stream_ingest_review_feed(spark, lake_dir)
    root = lake_work_dir(spark, lake_dir, "stream")
    out = f"{root}/gold/early_review_edits"
    start_early_edits(spark, _silver_dir(spark, lake_dir), out, f"{root}/checkpoints/early_edits").awaitTermination()
    return spark.read.schema(EDITS_SCHEMA).parquet(out)


def sessions(lines: DataFrame) -> DataFrame:
    """Sessions of a stream (or table) of feed rows: reviews of one user with gaps under 30 minutes.

    There is no watermark: a line counts however late it comes, and may extend a session or
    join two, so the state keeps one row for each session.
    """
    timed = lines.where("user_id IS NOT NULL").withColumn("at", parse_review_time("date_updated")).where("at IS NOT NULL")
    grouped = timed.groupBy("user_id", F.session_window("at", SESSION_GAP)).agg(
        F.min("at").alias("session_start"),
        F.max("at").alias("session_end"),
        F.count("*").alias("lines"),
        F.size(F.collect_set("book_id")).cast("long").alias("books"),
    )
    return grouped.select("user_id", "session_start", "session_end", "lines", "books")


def start_sessions(spark: SparkSession, silver_dir: str, out: str, checkpoint_dir: str):
    """Start the query that keeps the table of sessions at ``out`` right as lines arrive.

    Each batch replaces the table in one swap, which corrects sessions that a late line changed.
    """

    def replace(table: DataFrame, _: int) -> None:
        write_table(table, out)

    found = sessions(silver_rows_stream(spark, silver_dir))
    return _until_now(found.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint_dir))


def reviewing_sessions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each reviewer's arriving reviews in sessions, kept right as late lines come."""
    stream_ingest_review_feed(spark, lake_dir)
    root = lake_work_dir(spark, lake_dir, "stream")
    out = f"{root}/gold/reviewing_sessions"
    start_sessions(spark, _silver_dir(spark, lake_dir), out, f"{root}/checkpoints/sessions").awaitTermination()
    if not path_exists(spark, out):  # no line has come yet
        return spark.createDataFrame([], SESSIONS_SCHEMA)
    return read_table(spark, out)
