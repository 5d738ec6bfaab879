"""Lateness reports: how late records arrive and what the horizon costs.

Reports that only concern non-duplicate records (accepted, too late,
revisions) use each id's first record, found by aggregation; they never need
to flag every copy.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from latepanes.functions.timestamps import format_bound
from latepanes.operators.classify import first_classified
from latepanes.operators.dedup import first_records
from latepanes.operators.panes import count_panes
from latepanes.operators.totals import format_totals, window_totals
from latepanes.operators.typed import typed_records, with_window
from latepanes.operators.validate import valid_records
from latepanes.session import new_scratch_dir
from latepanes.plans import common
from latepanes.plans.sql_common import bound_sql, classified_cte, valid_cte
from latepanes.policy import DEFAULT_POLICY, MERCHANT_SCOPE, WindowPolicy
from latepanes.schema import WINDOW_TOTAL

log = logging.getLogger(__name__)


def _firsts(spark: SparkSession, data_dir: str, policy: WindowPolicy = DEFAULT_POLICY, extra=()) -> DataFrame:
    typed = typed_records(common.payments(spark, data_dir), policy.window_seconds)
    return first_classified(typed, policy, extra=extra)


# -- window policies -----------------------------------------------------------

def policy_problems(policies: DataFrame) -> DataFrame:
    """Policies that cannot run, with the reason; the sweep skips them."""
    return policies.select(
        "policy_id",
        F.when(F.col("window_seconds") <= 0, F.lit("window_seconds must be greater than zero"))
        .when(F.col("allowed_lateness_seconds") < 0, F.lit("allowed_lateness_seconds must not be negative"))
        .alias("problem"),
    ).where(F.col("problem").isNotNull())


def policy_from_row(row) -> WindowPolicy:
    scope = "window" if row["dedup_scope"] == "window" else "merchant"
    return WindowPolicy(
        window_seconds=int(row["window_seconds"]),
        allowed_lateness_seconds=int(row["allowed_lateness_seconds"]),
        deduplicate=bool(row["deduplicate"]),
        dedup_scope=scope,
        early_delay_seconds=None,
    )


def accepted_by_policy(spark: SparkSession, data_dir: str) -> list[tuple[Row, DataFrame]]:
    """Each valid row of the policy table, with the records its policy accepts.

    The policy table is a small configuration table (one row per named
    policy); it is read on the driver and each valid policy becomes one
    plan over the payment log.  Invalid policies are logged and
    skipped without failing the run.
    """
    policies = common.policies(spark, data_dir)
    for bad in policy_problems(policies).collect():
        log.warning("skipping policy %s: %s", bad["policy_id"], bad["problem"])
    valid = policies.where((F.col("window_seconds") > 0) & (F.col("allowed_lateness_seconds") >= 0))
    # Validate and parse the log once into a narrow table in the shared scratch
    # folder.  The first record of an id within its merchant is the same for all
    # windows and latenesses, so these are found once too; policies of that
    # scope then only window and sum them.
    narrow = valid_records(common.payments(spark, data_dir)).select(
        "seq", "merchant_id", "event_id", "event_us", "arrival_us", "amount", "status"
    )
    staged = new_scratch_dir(spark, "sweep-input")
    narrow.write.mode("overwrite").option("compression", "zstd").parquet(staged)
    parsed = spark.read.parquet(staged)
    first_path = new_scratch_dir(spark, "sweep-firsts")
    found = first_records(parsed, ["merchant_id", "event_id"], ["seq"], ["event_us", "arrival_us", "amount", "status"])
    found.write.option("compression", "zstd").parquet(first_path)
    firsts = spark.read.parquet(first_path)
    accepted = []
    for row in valid.orderBy("policy_id").collect():
        policy = policy_from_row(row)
        source = parsed
        if policy.deduplicate and policy.dedup_scope == MERCHANT_SCOPE:
            source, policy = firsts, replace(policy, deduplicate=False)
        typed = with_window(source, policy.window_seconds)
        accepted.append((row, first_classified(typed, policy).where("accepted")))
    return accepted


def _side_by_side(spark: SparkSession, results: list[tuple[Row, DataFrame]], columns: str) -> DataFrame:
    """One table of the policies' results, each row with its policy_id."""
    named = [df.select(F.lit(row["policy_id"]).alias("policy_id"), "*") for row, df in results]
    return reduce(DataFrame.unionByName, named) if named else spark.createDataFrame([], f"policy_id string, {columns}")


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audited totals under every valid window policy, side by side."""
    totals = [
        (row, format_totals(window_totals(accepted, row["window_seconds"])))
        for row, accepted in accepted_by_policy(spark, data_dir)
    ]
    return _side_by_side(spark, totals, WINDOW_TOTAL.toDDL())


def policy_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each valid window policy costs and gives: the panes it writes, and how
    much of the confirmed money is known when windows close."""
    counts = [
        (row, count_panes(accepted, row["early_delay_seconds"] if (row["early_delay_seconds"] or 0) > 0 else None))
        for row, accepted in accepted_by_policy(spark, data_dir)
    ]
    return _side_by_side(
        spark,
        counts,
        "windows long, early_panes long, on_time_panes long, late_panes long, "
        "on_time_amount decimal(38,0), final_amount decimal(38,0)",
    )


# -- lateness per merchant -----------------------------------------------------

def lateness_for_target(spark: SparkSession, data_dir: str, target: float = 0.99) -> DataFrame:
    """Per merchant, the smallest whole-second lateness that would accept at
    least ``target`` of its first confirmed records.

    Exact, and skew-proof: records are first counted per (merchant, needed
    seconds), map-side combined, and the cumulative count runs over those
    distinct values only, never over a merchant's records.
    """
    firsts = _firsts(spark, data_dir).where("confirmed")
    need = F.greatest(F.ceil((F.col("arrival_us") - F.col("window_end_us")) / F.lit(1_000_000.0)), F.lit(0))
    hist = firsts.groupBy("merchant_id", need.cast("long").alias("need")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("merchant_id").orderBy("need").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumns(
        {"covered": F.sum("n").over(w), "events": F.sum("n").over(Window.partitionBy("merchant_id"))}
    )
    reached = cum.where(F.col("covered") >= F.ceil(F.col("events") * F.lit(target)))
    return reached.groupBy("merchant_id").agg(
        F.first("events").alias("events"),
        F.min_by("need", "need").alias("lateness_seconds"),
        F.min_by("covered", "need").alias("covered"),
    ).select("merchant_id", F.col("events").cast("long"), "lateness_seconds", F.col("covered").cast("long"))


def too_late_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and UTC day, confirmed amount lost past the horizon."""
    late = _firsts(spark, data_dir).where(F.col("too_late") & F.col("confirmed"))
    return late.groupBy(
        "merchant_id", F.to_date(F.timestamp_micros("window_start_us")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("late_events"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("late_amount"),
    )


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payments that arrived after their window closed."""
    rev = _firsts(spark, data_dir).where("revision")
    return rev.select(
        "seq",
        "event_id",
        "merchant_id",
        format_bound("window_start_us").alias("window_start"),
        ((F.col("arrival_us") - F.col("event_us")) / F.lit(1_000_000.0)).alias("delay_seconds"),
        "amount",
    )


def clock_skew_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived before they happened: producer clock skew."""
    typed = typed_records(common.payments(spark, data_dir), 60)
    return typed.where(F.col("arrival_us") < F.col("event_us")).select(
        "seq", "event_id", "merchant_id", "delay_seconds"
    )


def merchant_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: delay range and mean, too-late records and revisions.

    ``too_late`` depends only on a record's own times, so it is counted over
    all records; revisions need the dedup and come from first records.  Both
    sides are per-merchant aggregates, so the join is small.
    """
    policy = DEFAULT_POLICY
    typed = typed_records(common.payments(spark, data_dir), policy.window_seconds)
    late = F.col("arrival_us") > F.col("window_end_us") + F.lit(policy.lateness_micros)
    per_row = typed.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("delay_seconds").alias("min_delay"),
        F.max("delay_seconds").alias("max_delay"),
        F.avg("delay_seconds").alias("mean_delay"),
        F.count(F.when(late, True)).alias("too_late"),
    )
    revisions = (
        first_classified(typed, policy)
        .groupBy("merchant_id")
        .agg(F.count(F.when(F.col("revision"), True)).alias("revisions"))
    )
    return per_row.join(revisions, "merchant_id", "left").select(
        "merchant_id", "rows", "min_delay", "max_delay", "mean_delay", "too_late",
        F.coalesce("revisions", F.lit(0)).cast("long").alias("revisions"),
    )


def delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 arrival delay per merchant.

    ``percentile_approx`` keeps a mergeable sketch per merchant, combined
    map-side, with rank error at most ``1/accuracy`` of the merchant's rows.
    """
    typed = typed_records(common.payments(spark, data_dir), 60)
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    return typed.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "merchant_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and minute, how much late accepted payments changed the total."""
    acc = _firsts(spark, data_dir).where("accepted")
    on_time = F.col("arrival_us") < F.col("window_end_us")
    return (
        acc.groupBy("merchant_id", "window_start_us")
        .agg(
            F.coalesce(F.sum(F.when(on_time, F.col("amount"))), F.lit(0)).cast("long").alias("on_time_total"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("final_total"),
            F.count(F.when(F.col("revision"), True)).alias("revisions"),
        )
        .select(
            "merchant_id",
            format_bound("window_start_us").alias("window_start"),
            "on_time_total",
            "final_total",
            (F.col("final_total") - F.col("on_time_total")).alias("late_delta"),
            "revisions",
        )
    )


# Reference SQL (DuckDB).

_SWEEP = "WITH " + valid_cte() + """,
pol AS (
  SELECT policy_id, CAST(window_seconds AS BIGINT) * 1000000 AS w,
         CAST(allowed_lateness_seconds AS BIGINT) * 1000000 AS lat, deduplicate,
         CASE WHEN early_delay_seconds > 0 THEN CAST(early_delay_seconds AS BIGINT) * 1000000 END AS e,
         coalesce(dedup_scope, '') = 'window' AS by_window
  FROM policies WHERE window_seconds > 0 AND allowed_lateness_seconds >= 0
),
pw AS (
  SELECT pol.*, valid.*, event_us - (((event_us % w) + w) % w) AS ws
  FROM valid, pol
),
pf AS (
  SELECT *, CASE WHEN NOT deduplicate THEN FALSE
                 ELSE row_number() OVER (PARTITION BY policy_id, merchant_id, event_id,
                                         CASE WHEN by_window THEN ws END ORDER BY seq) > 1 END AS duplicate
  FROM pw
),
acc AS (
  SELECT * FROM pf WHERE NOT duplicate AND arrival_us <= ws + w + lat AND status IS NOT DISTINCT FROM 'CONFIRMED'
)"""

LATENESS_SWEEP_SQL = _SWEEP + f"""
SELECT policy_id, merchant_id, {bound_sql('ws')} AS window_start, {bound_sql('ws + w')} AS window_end,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
FROM acc GROUP BY policy_id, merchant_id, ws, w"""

POLICY_TRADEOFFS_SQL = _SWEEP + """,
t AS (SELECT *, arrival_us < ws + w AS in_time, arrival_us - (((arrival_us % e) + e) % e) + e AS tick FROM acc)
SELECT pol.policy_id, count(DISTINCT (merchant_id, ws)) FILTER (WHERE merchant_id IS NOT NULL) AS windows,
  count(DISTINCT (merchant_id, ws, tick)) FILTER (WHERE tick < ws + t.w) AS early_panes,
  count(DISTINCT (merchant_id, ws)) FILTER (WHERE in_time) AS on_time_panes,
  count(*) FILTER (WHERE NOT in_time) AS late_panes,
  CAST(coalesce(sum(amount) FILTER (WHERE in_time), 0) AS DECIMAL(38,0)) AS on_time_amount,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,0)) AS final_amount
FROM pol LEFT JOIN t USING (policy_id) GROUP BY pol.policy_id"""

LATENESS_FOR_TARGET_SQL = "WITH " + classified_cte() + """,
f AS (SELECT merchant_id, greatest(CAST(ceil((arrival_us - we) / 1000000.0) AS BIGINT), 0) AS need
      FROM classified WHERE NOT duplicate AND status = 'CONFIRMED'),
r AS (SELECT merchant_id, need, row_number() OVER (PARTITION BY merchant_id ORDER BY need) AS rn,
             count(*) OVER (PARTITION BY merchant_id) AS events FROM f),
l AS (SELECT merchant_id, events, need AS lateness_seconds FROM r WHERE rn = CAST(ceil(0.99 * events) AS BIGINT))
SELECT l.merchant_id, l.events, l.lateness_seconds,
  (SELECT count(*) FROM f WHERE f.merchant_id = l.merchant_id AND f.need <= l.lateness_seconds) AS covered
FROM l"""

TOO_LATE_AMOUNTS_SQL = "WITH " + classified_cte() + """
SELECT merchant_id, CAST(make_timestamp(ws) AS DATE) AS day, count(*) AS late_events,
  coalesce(sum(amount), 0) AS late_amount
FROM classified WHERE reason = 'too_late' AND status = 'CONFIRMED'
GROUP BY merchant_id, CAST(make_timestamp(ws) AS DATE)"""

LATE_REVISIONS_SQL = "WITH " + classified_cte() + f"""
SELECT seq, event_id, merchant_id, {bound_sql('ws')} AS window_start, delay_seconds, amount
FROM classified WHERE revision"""

CLOCK_SKEW_EVENTS_SQL = "WITH " + valid_cte() + """
SELECT seq, event_id, merchant_id, (arrival_us - event_us) / 1000000.0 AS delay_seconds
FROM valid WHERE arrival_us < event_us"""

MERCHANT_LATENESS_PROFILE_SQL = "WITH " + classified_cte() + """
SELECT merchant_id, count(*) AS rows, min(delay_seconds) AS min_delay, max(delay_seconds) AS max_delay,
  avg(delay_seconds) AS mean_delay, count(*) FILTER (WHERE too_late) AS too_late,
  count(*) FILTER (WHERE revision) AS revisions
FROM classified GROUP BY merchant_id"""

REVISION_IMPACT_SQL = "WITH " + classified_cte() + f"""
SELECT merchant_id, {bound_sql('ws')} AS window_start,
  CAST(coalesce(sum(amount) FILTER (WHERE arrival_us < we), 0) AS BIGINT) AS on_time_total,
  CAST(coalesce(sum(amount), 0) AS BIGINT) AS final_total,
  CAST(coalesce(sum(amount), 0) - coalesce(sum(amount) FILTER (WHERE arrival_us < we), 0) AS BIGINT) AS late_delta,
  count(*) FILTER (WHERE revision) AS revisions
FROM classified WHERE accepted GROUP BY merchant_id, ws"""
