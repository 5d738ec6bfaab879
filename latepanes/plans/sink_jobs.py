"""Jobs over the results sink: the idempotent and append-only views of the
delivery log, its attempt log, and retry diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.functions.keys import idempotency_key
from latepanes.plans import common
from latepanes.plans.flagship import PAYMENT_TOTALS_SQL, payment_totals
from latepanes.session import new_scratch_dir
from latepanes.sinks.deliveries import (
    PANE_KEY,
    append_view,
    attempt_log,
    keyed,
    max_attempt_per_pane,
    newest_per_key,
    stored_changes,
)
from latepanes.sinks.upsert import UpsertSink


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed(common.result_deliveries(spark, data_dir))


def sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The idempotent sink: one row per key, holding the newest delivered pane."""
    return newest_per_key(_keyed(spark, data_dir))


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only sink: one row per accepted delivery."""
    return append_view(_keyed(spark, data_dir))


def sink_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every write attempt with its attempt number and operation."""
    return attempt_log(_keyed(spark, data_dir))


def sink_as_of_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The idempotent sink as it stood after producer batch ``batch_id``.

    Without a batch id, the middle of the delivered batch range is used.
    """
    deliveries = _keyed(spark, data_dir)
    if batch_id is None:
        lo, hi = deliveries.agg(F.min("batch_id"), F.max("batch_id")).first()
        batch_id = 0 if lo is None else (lo + hi) // 2
    return newest_per_key(deliveries.where(F.col("batch_id") <= F.lit(batch_id)))


def sink_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a stored total.  Panes hold the whole total so far, so a
    ledger that adds up must add these changes and not the panes."""
    return stored_changes(_keyed(spark, data_dir))


def conflicting_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panes whose retried deliveries disagree on the total."""
    return (
        _keyed(spark, data_dir)
        .groupBy(*PANE_KEY)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("total").alias("distinct_totals"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
        .where(F.col("distinct_totals") >= 2)
    )


def retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sink key: deliveries, batches, panes, deepest retry and time spread."""
    d = _keyed(spark, data_dir)
    per_key = d.groupBy("idempotency_key").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("batch_id", "pane_index").alias("panes"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )
    attempts = max_attempt_per_pane(d).groupBy("idempotency_key").agg(F.max("max_attempt").alias("max_attempt"))
    return per_key.join(attempts, "idempotency_key").select(
        "idempotency_key", "deliveries", "batches", "panes", "max_attempt", "first_delivered", "last_delivered"
    )


def retry_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, how much an append-only sink overstates the idempotent one."""
    d = _keyed(spark, data_dir)
    up = newest_per_key(d).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("upsert_rows"), F.coalesce(F.sum("total"), F.lit(0)).alias("upsert_total")
    )
    ap = d.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("append_rows"), F.coalesce(F.sum("total"), F.lit(0)).alias("append_total")
    )
    return up.join(ap, "merchant_id").select(
        "merchant_id", "upsert_rows", F.col("upsert_total").cast("long"), "append_rows",
        F.col("append_total").cast("long"), (F.col("append_rows") - F.col("upsert_rows")).alias("extra_rows"),
    )


def publish_totals(spark: SparkSession, data_dir: str, attempts: int = 2) -> DataFrame:
    """Write the flagship totals to the idempotent sink ``attempts`` times (a
    retried publish) and return the sink: still one row per merchant and window."""
    if attempts <= 0:
        raise ValueError("attempts must be greater than zero")
    totals = payment_totals(spark, data_dir).withColumn("idempotency_key", idempotency_key())
    sink = UpsertSink(spark, new_scratch_dir(spark, "published-totals"))
    for _ in range(attempts):
        sink.publish(totals, batch_id=0)
    return sink.read().select("idempotency_key", "merchant_id", "window_start", "window_end", "total")


# Reference SQL (DuckDB).

_KEYED = """
WITH d AS (SELECT *, merchant_id || '|' || window_start AS idempotency_key
           FROM result_deliveries WHERE merchant_id IS NOT NULL)"""

_NEWEST = _KEYED + """,
n AS (SELECT *, row_number() OVER (PARTITION BY idempotency_key
        ORDER BY batch_id DESC, pane_index DESC, delivered_at DESC, total DESC NULLS LAST) AS rn FROM d)"""

SINK_UPSERT_SQL = _NEWEST + """
SELECT idempotency_key, merchant_id, window_start, window_end, total, batch_id, pane_index, pane_timing
FROM n WHERE rn = 1"""

# Every instant's stored row is looked up among all deliveries up to then.
SINK_CHANGE_FEED_SQL = _KEYED + """,
i AS (SELECT DISTINCT idempotency_key, delivered_at AS changed_at FROM d),
s AS (SELECT i.idempotency_key, changed_at, total,
        row_number() OVER (PARTITION BY i.idempotency_key, changed_at
          ORDER BY batch_id DESC, pane_index DESC, delivered_at DESC, total DESC NULLS LAST) AS rn
      FROM i JOIN d ON d.idempotency_key = i.idempotency_key AND d.delivered_at <= i.changed_at),
c AS (SELECT *, lag(total) OVER k AS previous_total, row_number() OVER k AS n FROM s WHERE rn = 1
      WINDOW k AS (PARTITION BY idempotency_key ORDER BY changed_at))
SELECT idempotency_key, changed_at, previous_total, total, coalesce(total, 0) - coalesce(previous_total, 0) AS change
FROM c WHERE n = 1 OR total IS DISTINCT FROM previous_total"""

SINK_APPEND_SQL = _KEYED + """
SELECT idempotency_key, merchant_id, window_start, window_end, total, batch_id, pane_index, pane_timing, delivered_at
FROM d"""

SINK_ATTEMPT_LOG_SQL = _KEYED + """
SELECT idempotency_key, batch_id, pane_index, total, delivered_at,
  CAST(rank() OVER (PARTITION BY idempotency_key, batch_id, pane_index ORDER BY delivered_at) AS INT) AS attempt,
  'UPSERT' AS operation
FROM d"""

CONFLICTING_RETRIES_SQL = _KEYED + """
SELECT idempotency_key, batch_id, pane_index, count(*) AS deliveries, count(DISTINCT total) AS distinct_totals,
  min(total) AS min_total, max(total) AS max_total
FROM d GROUP BY 1, 2, 3 HAVING count(DISTINCT total) >= 2"""

RETRY_SUMMARY_SQL = _KEYED + """,
a AS (SELECT *, rank() OVER (PARTITION BY idempotency_key, batch_id, pane_index ORDER BY delivered_at) AS attempt FROM d)
SELECT idempotency_key, count(*) AS deliveries, count(DISTINCT batch_id) AS batches,
  count(DISTINCT (batch_id, pane_index)) AS panes, CAST(max(attempt) AS INT) AS max_attempt,
  min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM a GROUP BY idempotency_key"""

RETRY_INFLATION_SQL = _NEWEST + """,
u AS (SELECT merchant_id, count(*) AS upsert_rows, coalesce(sum(total), 0) AS upsert_total FROM n WHERE rn = 1 GROUP BY 1),
ap AS (SELECT merchant_id, count(*) AS append_rows, coalesce(sum(total), 0) AS append_total FROM d GROUP BY 1)
SELECT u.merchant_id, upsert_rows, CAST(upsert_total AS BIGINT) AS upsert_total, append_rows,
  CAST(append_total AS BIGINT) AS append_total, append_rows - upsert_rows AS extra_rows
FROM u JOIN ap USING (merchant_id)"""

PUBLISH_TOTALS_SQL = "SELECT merchant_id || '|' || window_start AS idempotency_key, * FROM (" + PAYMENT_TOTALS_SQL + ")"
