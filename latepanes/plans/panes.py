"""Pane reports: the accumulating pane history of each merchant and minute,
replayed in batch from the arrival log.

Panes count window-accepted records: dedup on merchant, id and window in seq
order (as the streaming job keeps state), lateness judged on each record's
own arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.functions.timestamps import format_bound
from latepanes.operators import panes as pane_ops
from latepanes.operators.classify import first_classified
from latepanes.operators.typed import typed_records
from latepanes.plans import common
from latepanes.plans.flagship import totals_window_dedup
from latepanes.plans.sql_common import bound_sql, classified_cte
from latepanes.policy import WINDOW_SCOPE, WindowPolicy
from latepanes.session import new_scratch_dir

PANE_POLICY = WindowPolicy(dedup_scope=WINDOW_SCOPE)


def window_accepted(spark: SparkSession, data_dir: str, policy: WindowPolicy = PANE_POLICY) -> DataFrame:
    """The window-accepted records, staged once as a narrow table in the
    shared scratch folder: every pane kind reads them, and the staged table
    also cuts the lineage back to the raw log."""
    typed = typed_records(common.payments(spark, data_dir), policy.window_seconds)
    accepted = first_classified(typed, policy).where("accepted").select(
        "merchant_id", "window_start_us", "window_end_us", "arrival_us", "amount", "seq"
    )
    staged = new_scratch_dir(spark, "window-accepted")
    accepted.write.mode("overwrite").parquet(staged)
    return spark.read.parquet(staged)


def _bounds() -> list[F.Column]:
    return [
        "merchant_id",
        format_bound("window_start_us").alias("window_start"),
        format_bound("window_end_us").alias("window_end"),
    ]


def panes_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The on-time pane per merchant and minute: what was known at window close."""
    p = pane_ops.on_time_panes(window_accepted(spark, data_dir))
    return p.select(*_bounds(), F.lit(pane_ops.ON_TIME).alias("pane_timing"), "total")


def panes_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """One late pane per accepted record that arrived after its window closed."""
    p = pane_ops.late_panes(window_accepted(spark, data_dir))
    return p.select("seq", *_bounds(), F.lit(pane_ops.LATE).alias("pane_timing"), "total")


def panes_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional panes on ten-second ticks of arrival time before the window closes."""
    p = pane_ops.early_panes(window_accepted(spark, data_dir), PANE_POLICY.early_delay_seconds)
    return p.select(
        *_bounds(), format_bound("tick_end_us").alias("tick_end"), F.lit(pane_ops.EARLY).alias("pane_timing"), "total"
    )


def pane_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early, on-time and late panes per merchant and minute, numbered in order."""
    p = pane_ops.pane_history(window_accepted(spark, data_dir), PANE_POLICY.early_delay_seconds)
    return p.select(*_bounds(), "pane_index", "pane_timing", "total")


def pane_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose last pane differs from the batch total (empty when the
    pane replay and the totals agree)."""
    last = (
        pane_history(spark, data_dir)
        .groupBy("merchant_id", "window_start")
        .agg(F.max_by("total", "pane_index").alias("last_pane_total"))
    )
    totals = totals_window_dedup(spark, data_dir).select(
        "merchant_id", "window_start", F.col("total").alias("window_total")
    )
    joined = last.join(totals, ["merchant_id", "window_start"], "full_outer")
    return joined.where(~F.col("last_pane_total").eqNullSafe(F.col("window_total")))


# Reference SQL (DuckDB).

_ACCEPTED = "WITH " + classified_cte(dedup="window") + """,
acc AS (SELECT merchant_id, ws, we, arrival_us, coalesce(amount, 0) AS amount, seq FROM classified WHERE accepted)"""

_ON_TIME = """
SELECT merchant_id, ws, we, 'ON_TIME' AS pane_timing, CAST(sum(amount) AS BIGINT) AS total,
  1 AS phase, 0 AS o1, 0 AS o2
FROM acc WHERE arrival_us < we GROUP BY merchant_id, ws, we"""

_LATE = """
SELECT a.merchant_id, a.ws, a.we, 'LATE' AS pane_timing,
  CAST((SELECT coalesce(sum(b.amount), 0) FROM acc b WHERE b.merchant_id = a.merchant_id AND b.ws = a.ws
     AND (b.arrival_us < b.we OR (b.arrival_us, b.seq) <= (a.arrival_us, a.seq))) AS BIGINT) AS total,
  2 AS phase, a.arrival_us AS o1, a.seq AS o2, a.seq AS seq
FROM acc a WHERE a.arrival_us >= a.we"""

_EARLY = """
SELECT t.merchant_id, t.ws, t.we, 'EARLY' AS pane_timing,
  CAST((SELECT sum(b.amount) FROM acc b WHERE b.merchant_id = t.merchant_id AND b.ws = t.ws
     AND b.arrival_us < t.tick) AS BIGINT) AS total,
  0 AS phase, t.tick AS o1, 0 AS o2
FROM (SELECT DISTINCT merchant_id, ws, we,
        arrival_us - (((arrival_us % 10000000) + 10000000) % 10000000) + 10000000 AS tick
      FROM acc) t
WHERE t.tick < t.we"""

PANES_ON_TIME_SQL = _ACCEPTED + f"""
SELECT merchant_id, {bound_sql('ws')} AS window_start, {bound_sql('we')} AS window_end, pane_timing, total
FROM ({_ON_TIME})"""

PANES_LATE_SQL = _ACCEPTED + f"""
SELECT seq, merchant_id, {bound_sql('ws')} AS window_start, {bound_sql('we')} AS window_end, pane_timing, total
FROM ({_LATE})"""

PANES_EARLY_SQL = _ACCEPTED + f"""
SELECT merchant_id, {bound_sql('ws')} AS window_start, {bound_sql('we')} AS window_end,
  {bound_sql('o1')} AS tick_end, pane_timing, total
FROM ({_EARLY})"""

PANE_HISTORY_SQL = _ACCEPTED + f""",
allp AS (
  SELECT merchant_id, ws, we, pane_timing, total, phase, o1, o2 FROM ({_EARLY})
  UNION ALL SELECT merchant_id, ws, we, pane_timing, total, phase, o1, o2 FROM ({_ON_TIME})
  UNION ALL SELECT merchant_id, ws, we, pane_timing, total, phase, o1, o2 FROM ({_LATE})
)
SELECT merchant_id, {bound_sql('ws')} AS window_start, {bound_sql('we')} AS window_end,
  CAST(row_number() OVER (PARTITION BY merchant_id, ws ORDER BY phase, o1, o2) - 1 AS INT) AS pane_index,
  pane_timing, total
FROM allp"""
