"""Loading a growing folder of raw Bronze JSON files into Silver.

Structured Streaming's file source remembers which files were loaded, so each
file is taken once, however often the job runs or stops.  Every batch writes
its own partition, which a repeated batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.feed import LINE_COLUMNS, accepted_rows, classify_lines, number_lines, quarantined_lines


def load_json_files(spark: SparkSession, folder: str, silver: str, quarantine: str, progress: str) -> DataFrame:
    """Load the files of ``folder`` that were not loaded before; return all Silver rows.

    Accepted rows go to ``silver`` under ``file_name`` and ``line_no``, their
    order of arrival; rejected lines go to ``quarantine`` with the reason.
    ``progress`` keeps the list of loaded files.
    """

    def write(rows: DataFrame, path: str, batch_id: int) -> None:
        numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    def load(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(number_lines(batch))
        write(quarantined_lines(classified).drop("seq_no"), quarantine, batch_id)
        write(accepted_rows(classified, keep=("file_name", "line_no")).drop("seq_no", "received_at"), silver, batch_id)

    files = spark.readStream.option("lineSep", "\n").text(folder).selectExpr(*LINE_COLUMNS)
    query = files.writeStream.foreachBatch(load).option("checkpointLocation", progress).trigger(availableNow=True)
    query.start().awaitTermination()
    return spark.read.parquet(silver).drop("batch_id")
