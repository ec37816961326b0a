"""Spark SQL settings the lake's jobs are planned for.

- Broadcast joins are never chosen from size *estimates*: the static
  threshold is off.  Adaptive execution still turns a shuffle join into a
  broadcast join when the measured size of a finished shuffle stage is small,
  and `quire.operators.joins.join_dimension` broadcasts a dimension only after
  a bounded check has proven it small.
- Adaptive execution coalesces small shuffle partitions and splits skewed
  ones (a book or reviewer can hold a large share of all rows).
- Streaming state lives in RocksDB on the executors' local disks (checkpointed
  to the shared checkpoint folder) rather than in executor memory: the feed
  ingest remembers every distinct line it has seen.  Each batch uploads only
  its changes (changelog checkpointing), not a full snapshot.
- Timestamps are rendered in UTC; date logic never depends on it, but
  results read the same everywhere.

All settings are runtime SQL settings, so they can be applied to a running
session.  Partition sizes are left to the cluster: set
``spark.sql.adaptive.coalescePartitions.initialPartitionNum`` and
``spark.sql.files.maxPartitionBytes`` for the data at hand.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Apply `RECOMMENDED_CONF` to a session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark
