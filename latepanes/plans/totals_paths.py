"""Plain confirmed totals: the dataflow path with no dedup and no lateness test.

Keeps records with a merchant and a valid event time whose status is exactly
CONFIRMED (the status filter comes first and reaches the Parquet scan), puts
each in its epoch-aligned window and sums every one, resends and repeated
records included.  The same code serves batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.functions.timestamps import epoch_micros, parse_utc
from latepanes.operators.totals import format_totals, window_totals
from latepanes.operators.typed import with_window
from latepanes.plans import common
from latepanes.plans.sql_common import bound_sql, parse_utc_sql
from latepanes.policy import check_window_seconds


def confirmed_windowed(raw: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Confirmed records with a merchant and a valid event time, windowed."""
    check_window_seconds(window_seconds)
    kept = raw.where((F.col("status") == "CONFIRMED") & F.col("merchant_id").isNotNull())
    timed = kept.select("merchant_id", "amount", epoch_micros(parse_utc("event_time")).alias("event_us"))
    return with_window(timed.where(F.col("event_us").isNotNull()), window_seconds)


def plain_totals(raw: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Formatted plain totals of a raw payment log (batch or stream)."""
    return format_totals(window_totals(confirmed_windowed(raw, window_seconds), window_seconds))


def windowed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain confirmed totals per merchant and one-minute window."""
    return plain_totals(common.payments(spark, data_dir), 60)


WINDOWED_TOTALS_SQL = f"""
WITH p AS (
  SELECT merchant_id, amount, {parse_utc_sql('event_time')} AS event_us
  FROM payments WHERE merchant_id IS NOT NULL AND status = 'CONFIRMED'
),
w AS (SELECT *, event_us - (((event_us % 60000000) + 60000000) % 60000000) AS ws FROM p WHERE event_us IS NOT NULL)
SELECT merchant_id, {bound_sql('ws')} AS window_start, {bound_sql('ws + 60000000')} AS window_end,
  CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
FROM w GROUP BY merchant_id, ws"""
