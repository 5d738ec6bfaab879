"""Deduplicated tables and profiles of repeated payment ids.

Identity is the merchant and the id together, compared as exact text; the
first record is the one with the smallest ``seq``.  Most reports here are
aggregations over (merchant, id) groups, so they combine map-side and a huge
group of copies does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latepanes.functions.timestamps import floor_to_window, format_bound, micros_to_timestamp
from latepanes.operators.classify import dedup_keys, is_confirmed, too_late
from latepanes.operators.dedup import first_full_records, first_records
from latepanes.operators.typed import typed_records
from latepanes.plans import common
from latepanes.plans.flagship import audited_records
from latepanes.plans.sql_common import bound_sql, classified_cte, valid_cte
from latepanes.policy import WINDOW_SCOPE, WindowPolicy
from latepanes.schema import PAYMENT_COLUMNS

STREAM_POLICY = WindowPolicy(dedup_scope=WINDOW_SCOPE)
ID_KEYS = ["merchant_id", "event_id"]


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_records(common.payments(spark, data_dir), 60)


def dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log: the first record of every id within each merchant."""
    firsts = first_full_records(_typed(spark, data_dir), ID_KEYS, ["seq"], PAYMENT_COLUMNS)
    return firsts.select(*PAYMENT_COLUMNS)


def dedup_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first record of every id per merchant and one-minute window, as
    the stateful stream step keeps it."""
    keys = [*ID_KEYS, "window_start_us"]
    firsts = first_full_records(_typed(spark, data_dir), keys, ["seq"], [*PAYMENT_COLUMNS, "window_start_us"])
    return firsts.select(*PAYMENT_COLUMNS, format_bound("window_start_us").alias("window_start"))


def dedup_state_timeline(spark: SparkSession, data_dir: str, policy: WindowPolicy = STREAM_POLICY) -> DataFrame:
    """Per minute, the ids that enter and leave the state of stream dedup, and
    those held at its end.

    An id is held within its merchant and window from the arrival of its first
    record until the lateness horizon.
    """
    typed = typed_records(common.payments(spark, data_dir), policy.window_seconds)
    entries = first_records(typed.where(~too_late(policy)), dedup_keys(policy), ["seq"], ["arrival_us"])
    expiry = F.col("window_start_us") + F.lit(policy.window_micros + policy.lateness_micros)
    change = lambda at, entered: F.struct(
        floor_to_window(at, 60).alias("at"), F.lit(entered).alias("entered"), F.lit(1 - entered).alias("expired")
    )
    changes = entries.select(F.inline(F.array(change(F.col("arrival_us"), 1), change(expiry, 0))))
    per_minute = changes.groupBy("at").agg(F.sum("entered").alias("entered"), F.sum("expired").alias("expired"))
    # One row per minute, however many payments it has.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.sum(F.col("entered") - F.col("expired")).over(so_far)
    return per_minute.select(micros_to_timestamp("at").alias("minute"), "entered", "expired", held.alias("held"))


def dedup_scope_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that merchant-scoped dedup drops but window-scoped dedup keeps:
    ids resent into another window.

    The first record of each (merchant, id, window) group is such a record
    exactly when it is not the first of its (merchant, id) group, so two
    aggregations and a join of their (small) results suffice.
    """
    typed = _typed(spark, data_dir)
    per_id = typed.groupBy(*ID_KEYS).agg(
        F.min("seq").alias("id_first_seq"),
        F.min_by("window_start_us", "seq").alias("first_window_us"),
    )
    per_window = typed.groupBy(*ID_KEYS, "window_start_us").agg(F.min("seq").alias("seq"))
    return (
        per_window.join(per_id, ID_KEYS)
        .where(F.col("seq") > F.col("id_first_seq"))
        .select(
            "seq",
            "event_id",
            "merchant_id",
            format_bound("window_start_us").alias("window_start"),
            format_bound("first_window_us").alias("first_window_start"),
        )
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids seen more than once per merchant: copies, distinct records and how
    far the copies disagree.

    Repeated ids are found first with a plain count (combined map-side), and
    the exact distinct counts, which expand each row once per counted column,
    run only over the records of those ids.
    """
    typed = _typed(spark, data_dir)
    repeated = typed.groupBy(*ID_KEYS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select(*ID_KEYS)
    return (
        typed.join(repeated, ID_KEYS, "left_semi")
        .groupBy(*ID_KEYS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("seq").alias("records"),
            F.count_distinct("amount").alias("amounts"),
            (
                F.count_distinct("status") + F.max(F.col("status").isNull().cast("int"))
            ).cast("long").alias("statuses"),
            F.count_distinct("window_start_us").alias("windows"),
            F.min("seq").alias("first_seq"),
            F.min_by("status", "seq").alias("first_status"),
        )
        .where(F.col("copies") >= 2)
    )


def shared_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used by more than one merchant (kept apart by dedup)."""
    typed = _typed(spark, data_dir)
    return (
        typed.groupBy("event_id")
        .agg(F.count_distinct("merchant_id").alias("merchants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("merchants") >= 2)
    )


def dedup_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, records dedup dropped and the confirmed amount it kept
    from being counted twice."""
    audit = audited_records(spark, data_dir).where("duplicate")
    confirmed = is_confirmed()
    return audit.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("duplicates"),
        F.count(F.when(confirmed, True)).alias("confirmed_duplicates"),
        F.coalesce(F.sum(F.when(confirmed, F.col("amount"))), F.lit(0)).cast("long").alias("blocked_amount"),
    )


def status_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose first record was not confirmed but a later one was;
    the rules never count them."""
    typed = _typed(spark, data_dir)
    confirmed = is_confirmed()
    confirmed_seq = F.when(confirmed, F.col("seq"))
    return (
        typed.groupBy(*ID_KEYS)
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("status", "seq").alias("first_status"),
            F.min_by(confirmed, "seq").alias("_first_confirmed"),
            F.min(confirmed_seq).alias("confirmed_seq"),
            F.min_by("amount", confirmed_seq).alias("confirmed_amount"),
        )
        .where(~F.col("_first_confirmed") & F.col("confirmed_seq").isNotNull())
        .drop("_first_confirmed")
    )


# Reference SQL (DuckDB).

_VALID_W = "WITH " + valid_cte() + """,
v AS (SELECT *, event_us - (((event_us % 60000000) + 60000000) % 60000000) AS ws FROM valid)"""

DEDUP_PAYMENTS_SQL = _VALID_W + """
SELECT seq, event_id, merchant_id, event_time, arrival_time, amount, status FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id, event_id ORDER BY seq) AS rn FROM v
) WHERE rn = 1"""

DEDUP_IN_WINDOW_SQL = _VALID_W + f"""
SELECT seq, event_id, merchant_id, event_time, arrival_time, amount, status, {bound_sql('ws')} AS window_start FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id, event_id, ws ORDER BY seq) AS rn FROM v
) WHERE rn = 1"""

DEDUP_SCOPE_DIFF_SQL = _VALID_W + f""",
r AS (SELECT DISTINCT seq, event_id, merchant_id, ws FROM v),
f AS (SELECT *,
  min(seq) OVER (PARTITION BY merchant_id, event_id) AS id_first,
  min(seq) OVER (PARTITION BY merchant_id, event_id, ws) AS win_first,
  first(ws ORDER BY seq) OVER (PARTITION BY merchant_id, event_id) AS first_ws
  FROM r)
SELECT seq, event_id, merchant_id, {bound_sql('ws')} AS window_start, {bound_sql('first_ws')} AS first_window_start
FROM f WHERE seq > id_first AND seq = win_first"""

DUPLICATE_GROUPS_SQL = _VALID_W + """
SELECT merchant_id, event_id, count(*) AS copies, count(DISTINCT seq) AS records,
  count(DISTINCT amount) AS amounts,
  count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses,
  count(DISTINCT ws) AS windows, min(seq) AS first_seq, list(status ORDER BY seq)[1] AS first_status
FROM v GROUP BY merchant_id, event_id HAVING count(*) >= 2"""

DEDUP_STATE_TIMELINE_SQL = "WITH " + classified_cte() + """,
entry AS (
  SELECT merchant_id, event_id, we, arg_min(arrival_us, seq) AS arrival_us
  FROM classified WHERE NOT too_late GROUP BY merchant_id, event_id, we
),
change AS (
  SELECT date_trunc('minute', make_timestamp(arrival_us)) AS minute, 1 AS entered, 0 AS expired FROM entry
  UNION ALL SELECT make_timestamp(we + 120000000), 0, 1 FROM entry
)
SELECT minute, sum(entered) AS entered, sum(expired) AS expired,
  sum(sum(entered) - sum(expired)) OVER (ORDER BY minute) AS held
FROM change GROUP BY minute"""

SHARED_EVENT_IDS_SQL = "WITH " + valid_cte() + """
SELECT event_id, count(DISTINCT merchant_id) AS merchants, count(*) AS rows
FROM valid GROUP BY event_id HAVING count(DISTINCT merchant_id) >= 2"""

DEDUP_SAVINGS_SQL = "WITH " + classified_cte() + """
SELECT merchant_id, count(*) AS duplicates,
  count(*) FILTER (WHERE status = 'CONFIRMED') AS confirmed_duplicates,
  coalesce(sum(amount) FILTER (WHERE status = 'CONFIRMED'), 0) AS blocked_amount
FROM classified WHERE duplicate GROUP BY merchant_id"""

STATUS_UPGRADES_SQL = _VALID_W + """,
g AS (
  SELECT merchant_id, event_id, min(seq) AS first_seq, list(status ORDER BY seq)[1] AS first_status,
    min(seq) FILTER (WHERE status = 'CONFIRMED') AS confirmed_seq
  FROM v GROUP BY merchant_id, event_id
)
SELECT g.merchant_id, g.event_id, g.first_seq, g.first_status, g.confirmed_seq,
  (SELECT any_value(amount) FROM v WHERE v.merchant_id = g.merchant_id AND v.event_id = g.event_id
     AND v.seq = g.confirmed_seq) AS confirmed_amount
FROM g
WHERE g.confirmed_seq IS NOT NULL AND g.first_status IS DISTINCT FROM 'CONFIRMED'"""
