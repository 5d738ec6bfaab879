"""Window totals: sums of accepted amounts per merchant and window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latepanes.functions.timestamps import format_bound


def window_totals(rows: DataFrame, window_seconds: int, amount: str = "amount") -> DataFrame:
    """One row per merchant and window present in ``rows``; ``total`` is the sum
    of amounts, nulls adding nothing (0 when all are null).

    Groups on the start only and derives the end, to keep the shuffle key small.
    """
    return (
        rows.groupBy("merchant_id", "window_start_us")
        .agg(F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias("total"))
        .withColumn("window_end_us", F.col("window_start_us") + F.lit(window_seconds * 1_000_000))
    )


def format_totals(totals: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Totals with bounds as ``YYYY-MM-DDTHH:MM:SS+00:00`` text."""
    return totals.select(
        *(extra or []),
        "merchant_id",
        format_bound("window_start_us").alias("window_start"),
        format_bound("window_end_us").alias("window_end"),
        "total",
    )


def sort_totals(totals: DataFrame) -> DataFrame:
    """Conventional order: merchant, then window start (apply last)."""
    return totals.orderBy("merchant_id", "window_start")
