"""The flagship job: audited confirmed totals per merchant and window.

One classification of the payment log feeds both results: the totals (one row
per merchant and window with an accepted record) and the event audit (one row
per valid record with its flags and reason).  Invalid records go to
quarantine.  ``run_flagship`` writes all three tables; the functions below
return each result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.operators.classify import accepted_records, classify
from latepanes.operators.totals import format_totals, window_totals
from latepanes.operators.typed import typed_records, typed_table
from latepanes.operators.validate import quarantined
from latepanes.plans import common
from latepanes.plans.sql_common import classified_cte, totals_sql, valid_cte
from latepanes.policy import DEFAULT_POLICY, WINDOW_SCOPE, WindowPolicy
from latepanes.sources.tables import POSITION

AUDIT_COLUMNS = [
    "seq",
    "event_id",
    "merchant_id",
    "delay_seconds",
    "duplicate",
    "too_late",
    "accepted",
    "revision",
    "reason",
]


def audited_records(spark: SparkSession, data_dir: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every valid payment record, typed and classified (internal columns kept)."""
    raw = common.payments(spark, data_dir, with_position=True)
    return classify(typed_records(raw, policy.window_seconds), policy, position=POSITION)


def totals_for_policy(raw: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Formatted totals of a raw payment log under ``policy``."""
    accepted = accepted_records(typed_records(raw, policy.window_seconds), policy)
    return format_totals(window_totals(accepted, policy.window_seconds))


def payment_totals(spark: SparkSession, data_dir: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Confirmed total per merchant and minute, each payment counted once and
    records past the lateness horizon ignored."""
    return totals_for_policy(common.payments(spark, data_dir), policy)


def totals_lateness_180(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship totals with three minutes of allowed lateness."""
    return payment_totals(spark, data_dir, WindowPolicy(allowed_lateness_seconds=180))


def totals_no_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship totals with resent payments counted again."""
    return payment_totals(spark, data_dir, WindowPolicy(deduplicate=False))


def totals_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship totals with an id unique per merchant and window, the
    batch equal of the streaming job."""
    return payment_totals(spark, data_dir, WindowPolicy(dedup_scope=WINDOW_SCOPE))


def event_audit(spark: SparkSession, data_dir: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per valid record: delay, flags and the reason it was counted or not."""
    return audited_records(spark, data_dir, policy).select(*AUDIT_COLUMNS)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows per reason."""
    return audited_records(spark, data_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("events"))


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: each invalid record with the first problem found."""
    return quarantined(common.payments(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per problem."""
    return validate_payments(spark, data_dir).groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with parsed UTC times, window bounds and delay."""
    return typed_table(common.payments(spark, data_dir), DEFAULT_POLICY.window_seconds)


def run_flagship(
    spark: SparkSession,
    payments_path: str,
    out_dir: str,
    policy: WindowPolicy = DEFAULT_POLICY,
) -> dict[str, str]:
    """Write quarantine, event audit and totals under ``out_dir``.

    The audit is written first and the totals are summed from the written
    audit, so both come from one classification and the totals job restarts
    from a stored table instead of recomputing the dedup.
    """
    from latepanes.session import use_utc
    from latepanes.sources.tables import read_payments

    use_utc(spark)
    raw = read_payments(spark, payments_path, with_position=True)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("quarantine", "event_audit", "totals")}
    quarantined(raw).write.mode("overwrite").parquet(paths["quarantine"])
    audit = classify(typed_records(raw, policy.window_seconds), policy, position=POSITION)
    audit.select(*AUDIT_COLUMNS, "window_start_us", "window_end_us", "amount").write.mode("overwrite").parquet(
        paths["event_audit"]
    )
    stored = spark.read.parquet(paths["event_audit"]).where("accepted")
    format_totals(window_totals(stored, policy.window_seconds)).write.mode("overwrite").parquet(paths["totals"])
    return paths


# Reference SQL (DuckDB, tables as views by name).

PAYMENT_TOTALS_SQL = totals_sql()
TOTALS_LATENESS_180_SQL = totals_sql(lateness_seconds=180)
TOTALS_NO_DEDUP_SQL = totals_sql(dedup="none")
TOTALS_WINDOW_DEDUP_SQL = totals_sql(dedup="window")

EVENT_AUDIT_SQL = "WITH " + classified_cte() + """
SELECT seq, event_id, merchant_id, delay_seconds, duplicate, too_late, accepted, revision, reason
FROM classified"""

AUDIT_SUMMARY_SQL = "WITH " + classified_cte() + """
SELECT reason, count(*) AS events FROM classified GROUP BY reason"""

VALIDATE_PAYMENTS_SQL = "WITH " + valid_cte() + """
SELECT seq, event_id, merchant_id, event_time, arrival_time, problem
FROM checked WHERE problem IS NOT NULL"""

QUARANTINE_SUMMARY_SQL = "WITH " + valid_cte() + """
SELECT problem, count(*) AS rows FROM checked WHERE problem IS NOT NULL GROUP BY problem"""

TYPED_PAYMENTS_SQL = "WITH " + valid_cte() + f""",
w AS (SELECT *, event_us - (((event_us % 60000000) + 60000000) % 60000000) AS ws FROM valid)
SELECT seq, event_id, merchant_id, make_timestamp(event_us) AS event_time,
       make_timestamp(arrival_us) AS arrival_time, amount, status,
       make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       (arrival_us - event_us) / 1000000.0 AS delay_seconds
FROM w"""

