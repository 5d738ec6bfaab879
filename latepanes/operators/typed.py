"""Typed payments: parsed UTC times, window bounds and arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latepanes.functions.timestamps import delay_seconds, floor_to_window, micros_to_timestamp, window_end_micros
from latepanes.operators.validate import valid_records
from latepanes.policy import check_window_seconds


def with_window(df: DataFrame, window_seconds: int, event_us: str = "event_us") -> DataFrame:
    """Add ``window_start_us`` and ``window_end_us``: the epoch-aligned window
    of ``event_us``, half open, so an event exactly on a bound opens the next
    window."""
    check_window_seconds(window_seconds)
    start = floor_to_window(F.col(event_us), window_seconds)
    return df.withColumn("window_start_us", start).withColumn(
        "window_end_us", window_end_micros("window_start_us", window_seconds)
    )


def typed_records(raw: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Valid records with ``event_us``, ``arrival_us``, window bounds (epoch
    microseconds) and ``delay_seconds``; every input column is kept."""
    check_window_seconds(window_seconds)
    return with_window(valid_records(raw), window_seconds).withColumn(
        "delay_seconds", delay_seconds("arrival_us", "event_us")
    )


def typed_table(raw: DataFrame, window_seconds: int = 60) -> DataFrame:
    """The typed payments table: timestamps instead of text and microseconds."""
    return typed_records(raw, window_seconds).select(
        "seq",
        "event_id",
        "merchant_id",
        micros_to_timestamp("event_us").alias("event_time"),
        micros_to_timestamp("arrival_us").alias("arrival_time"),
        "amount",
        "status",
        micros_to_timestamp("window_start_us").alias("window_start"),
        micros_to_timestamp("window_end_us").alias("window_end"),
        "delay_seconds",
    )
