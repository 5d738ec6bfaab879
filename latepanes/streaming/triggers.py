"""Starting streaming queries with their trigger and state partition count."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


def start_query(
    writer: DataStreamWriter,
    available_now: bool,
    every: str,
    spark: SparkSession | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a query; with ``partitions``, its shuffle and state partitions.

    A streaming query copies the session settings when it starts and keeps
    its state partition count in the checkpoint, so the setting is applied
    only around the start and the session is left as it was.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    if spark is None or partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
