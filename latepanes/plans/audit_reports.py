"""Reports over the audit: rejected records, outcome counts, feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.functions.timestamps import format_bound
from latepanes.operators.classify import first_classified, is_confirmed
from latepanes.operators.typed import typed_records
from latepanes.plans import common
from latepanes.plans.flagship import audited_records, payment_totals, totals_window_dedup
from latepanes.plans.sql_common import bound_sql, classified_cte, totals_sql
from latepanes.plans.totals_paths import WINDOWED_TOTALS_SQL, windowed_totals
from latepanes.policy import DEFAULT_POLICY
from latepanes.schema import PAYMENT_COLUMNS


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, True))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record the audit did not accept, with its fields as read and the reason."""
    audit = audited_records(spark, data_dir)
    return audit.where(F.col("reason") != "accepted").select(*PAYMENT_COLUMNS, "reason")


def window_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and minute, audit outcomes next to the total."""
    audit = audited_records(spark, data_dir)
    r = F.col("reason")
    return audit.groupBy("merchant_id", "window_start_us").agg(
        _count_if(r == "accepted").alias("accepted"),
        _count_if(F.col("revision")).alias("revisions"),
        _count_if(r == "duplicate").alias("duplicates"),
        _count_if(r == "too_late").alias("too_late"),
        _count_if(r == "not_confirmed").alias("not_confirmed"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("amount"))), F.lit(0)).cast("long").alias("total"),
    ).select(
        "merchant_id", format_bound("window_start_us").alias("window_start"),
        "accepted", "revisions", "duplicates", "too_late", "not_confirmed", "total",
    )


def merchant_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, audit outcomes and the accepted amount.

    Dedup keys lie within one merchant, so a merchant's duplicates are its
    records minus its first records; the rest are counted over first records.
    Both sides are aggregates, no record-level join.
    """
    typed = typed_records(common.payments(spark, data_dir), DEFAULT_POLICY.window_seconds)
    rows = typed.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_rows"))
    r = F.col("reason")
    firsts = first_classified(typed, DEFAULT_POLICY).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("_firsts"),
        _count_if(r == "accepted").alias("accepted"),
        _count_if(r == "too_late").alias("too_late"),
        _count_if(r == "not_confirmed").alias("not_confirmed"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("amount"))), F.lit(0)).cast("long").alias("accepted_amount"),
    )
    return rows.join(firsts, "merchant_id").select(
        "merchant_id", "accepted", (F.col("_rows") - F.col("_firsts")).alias("duplicates"),
        "too_late", "not_confirmed", "accepted_amount",
    )


def hourly_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit outcomes per UTC hour of event time."""
    audit = audited_records(spark, data_dir)
    hour_us = F.col("event_us") - F.pmod(F.col("event_us"), F.lit(3_600_000_000))
    return audit.groupBy(F.timestamp_micros(hour_us).alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("events")
    )


def distinct_ids_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct payment ids per merchant and UTC day (HyperLogLog++,
    merged map-side), for sizing dedup state."""
    typed = typed_records(common.payments(spark, data_dir), 60)
    return typed.groupBy("merchant_id", F.to_date(F.timestamp_micros("event_us")).alias("day")).agg(
        F.approx_count_distinct("event_id", rsd).alias("approx_ids")
    )


def merchant_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship minute totals rolled up per merchant and UTC day."""
    acc = first_classified(
        typed_records(common.payments(spark, data_dir), DEFAULT_POLICY.window_seconds), DEFAULT_POLICY
    ).where("accepted")
    minute = acc.groupBy("merchant_id", "window_start_us").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total")
    )
    return minute.groupBy("merchant_id", F.to_date(F.timestamp_micros("window_start_us")).alias("day")).agg(
        F.sum("total").cast("long").alias("total"), F.count(F.lit(1)).alias("windows")
    )


def status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status spellings and how often each occurs; only exact CONFIRMED counts."""
    raw = common.payments(spark, data_dir)
    return raw.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).withColumn("confirmed", is_confirmed())


def merchant_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids that differ only by case or surrounding white space."""
    raw = common.payments(spark, data_dir).where(F.col("merchant_id").isNotNull())
    normalized = F.lower(F.regexp_replace("merchant_id", r"(?U)^\s+|\s+$", ""))
    texts = raw.groupBy(normalized.alias("normalized"), "merchant_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        texts.groupBy("normalized")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            F.array_sort(F.collect_list("merchant_id")).alias("variant_list"),
        )
        .where(F.col("variants") >= 2)
    )


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audited, plain and window-dedup totals side by side per merchant and
    minute, flagging keys where they disagree (nulls included)."""
    keys = ["merchant_id", "window_start"]
    a = payment_totals(spark, data_dir).select(*keys, F.col("total").alias("audited_total"))
    p = windowed_totals(spark, data_dir).select(*keys, F.col("total").alias("plain_total"))
    w = totals_window_dedup(spark, data_dir).select(*keys, F.col("total").alias("window_dedup_total"))
    joined = a.join(p, keys, "full_outer").join(w, keys, "full_outer")
    same = F.col("audited_total").eqNullSafe(F.col("plain_total")) & F.col("plain_total").eqNullSafe(
        F.col("window_dedup_total")
    )
    return joined.select(*keys, "audited_total", "plain_total", "window_dedup_total", (~same).alias("differs"))


# Reference SQL (DuckDB).

REJECTED_EVENTS_SQL = "WITH " + classified_cte() + """
SELECT seq, event_id, merchant_id, event_time, arrival_time, amount, status, reason
FROM classified WHERE reason <> 'accepted'"""

WINDOW_REASON_COUNTS_SQL = "WITH " + classified_cte() + f"""
SELECT merchant_id, {bound_sql('ws')} AS window_start,
  count(*) FILTER (WHERE reason = 'accepted') AS accepted, count(*) FILTER (WHERE revision) AS revisions,
  count(*) FILTER (WHERE reason = 'duplicate') AS duplicates, count(*) FILTER (WHERE reason = 'too_late') AS too_late,
  count(*) FILTER (WHERE reason = 'not_confirmed') AS not_confirmed,
  CAST(coalesce(sum(amount) FILTER (WHERE accepted), 0) AS BIGINT) AS total
FROM classified GROUP BY merchant_id, ws"""

MERCHANT_REASON_COUNTS_SQL = "WITH " + classified_cte() + """
SELECT merchant_id,
  count(*) FILTER (WHERE reason = 'accepted') AS accepted, count(*) FILTER (WHERE reason = 'duplicate') AS duplicates,
  count(*) FILTER (WHERE reason = 'too_late') AS too_late, count(*) FILTER (WHERE reason = 'not_confirmed') AS not_confirmed,
  CAST(coalesce(sum(amount) FILTER (WHERE accepted), 0) AS BIGINT) AS accepted_amount
FROM classified GROUP BY merchant_id"""

HOURLY_AUDIT_COUNTS_SQL = "WITH " + classified_cte() + """
SELECT make_timestamp(event_us - (((event_us % 3600000000) + 3600000000) % 3600000000)) AS hour_start,
  reason, count(*) AS events
FROM classified GROUP BY 1, 2"""

MERCHANT_DAILY_TOTALS_SQL = "WITH t AS (" + totals_sql() + """)
SELECT merchant_id, CAST(CAST(window_start AS TIMESTAMPTZ) AS DATE) AS day, CAST(sum(total) AS BIGINT) AS total,
  count(*) AS windows
FROM t GROUP BY 1, 2"""

STATUS_PROFILE_SQL = """
SELECT status, count(*) AS rows, status IS NOT DISTINCT FROM 'CONFIRMED' AS confirmed
FROM payments GROUP BY status"""

MERCHANT_ID_VARIANTS_SQL = r"""
WITH t AS (
  SELECT lower(regexp_replace(merchant_id, '^\s+|\s+$', '', 'g')) AS normalized, merchant_id, count(*) AS n
  FROM payments WHERE merchant_id IS NOT NULL GROUP BY 1, 2
)
SELECT normalized, count(*) AS variants, sum(n) AS rows, list_sort(list(merchant_id)) AS variant_list
FROM t GROUP BY normalized HAVING count(*) >= 2"""

PATH_RECONCILIATION_SQL = (
    "WITH a AS (" + totals_sql() + "),\np AS (" + WINDOWED_TOTALS_SQL + "),\nw AS ("
    + totals_sql(dedup="window") + """)
SELECT coalesce(a.merchant_id, p.merchant_id, w.merchant_id) AS merchant_id,
  coalesce(a.window_start, p.window_start, w.window_start) AS window_start,
  a.total AS audited_total, p.total AS plain_total, w.total AS window_dedup_total,
  NOT (a.total IS NOT DISTINCT FROM p.total AND p.total IS NOT DISTINCT FROM w.total) AS differs
FROM a FULL OUTER JOIN p ON a.merchant_id = p.merchant_id AND a.window_start = p.window_start
FULL OUTER JOIN w ON coalesce(a.merchant_id, p.merchant_id) = w.merchant_id
  AND coalesce(a.window_start, p.window_start) = w.window_start"""
)
