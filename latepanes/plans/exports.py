"""Tables for hand-over: a sorted export of the totals, totals over both payment
feeds, and a run that builds every payment table with a manifest to check it by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latepanes.functions.timestamps import format_bound
from latepanes.operators.classify import first_classified
from latepanes.operators.totals import sort_totals
from latepanes.operators.typed import typed_records
from latepanes.operators.validate import quarantined
from latepanes.plans import audit_reports, common, dedup_reports, flagship, jsonl_jobs, totals_paths
from latepanes.plans.sql_common import totals_sql
from latepanes.policy import DEFAULT_POLICY, WindowPolicy
from latepanes.session import new_scratch_dir
from latepanes.sources.jsonl import malformed_lines, parsed_payments

# -- sorted export -------------------------------------------------------------


def export_sorted(totals: DataFrame, out_dir: str) -> DataFrame:
    """Write totals by merchant, then window start, and read them back with
    ``position``, their place in the whole export from 1.

    The sort is by ranges, so each task writes one stretch of the order and the
    files, taken by name, continue each other.  A row's place is its place in
    its file after all rows of earlier files.
    """
    sort_totals(totals).write.mode("overwrite").parquet(out_dir)
    stored = totals.sparkSession.read.schema(totals.schema).parquet(out_dir)
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row for each file.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    position = (F.col("_start") + F.col("_row") + 1).alias("position")
    return rows.join(F.broadcast(starts), "_file").select(position, *totals.columns)


def ordered_totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship totals as a sorted export."""
    return export_sorted(flagship.payment_totals(spark, data_dir), new_scratch_dir(spark, "ordered-totals"))


# -- both feeds ----------------------------------------------------------------

JOINT_ORDER = ("feed", "seq", "file_name", "line_no")
LOG_FEED, FILE_FEED = 0, 1


def joint_payments(log: DataFrame, file_payments: DataFrame) -> DataFrame:
    """Both feeds as one input: the log first, then the files' payments."""
    fields = ("event_id", "merchant_id", "event_time", "arrival_time", "amount", "status")
    no_line = [F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no")]
    return log.select(F.lit(LOG_FEED).alias("feed"), "seq", *no_line, *fields).unionByName(
        file_payments.select(F.lit(FILE_FEED).alias("feed"), F.lit(0).cast("long").alias("seq"), "file_name", "line_no", *fields)
    )


def joint_totals(joint: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Accepted amounts per merchant and window, by feed and together.  A payment
    that both feeds carry counts once, for the log."""
    accepted = first_classified(typed_records(joint, policy.window_seconds), policy, order=JOINT_ORDER).where("accepted")
    total_of = lambda feed: F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col("amount"))), F.lit(0)).cast("long")
    sums = accepted.groupBy("merchant_id", "window_start_us", "window_end_us").agg(
        total_of(LOG_FEED).alias("log_total"), total_of(FILE_FEED).alias("file_total")
    )
    return sums.select(
        "merchant_id",
        format_bound("window_start_us").alias("window_start"),
        format_bound("window_end_us").alias("window_end"),
        "log_total",
        "file_total",
        (F.col("log_total") + F.col("file_total")).alias("total"),
    )


def run_both_feeds(log: DataFrame, lines: DataFrame, out_dir: str, policy: WindowPolicy = DEFAULT_POLICY) -> dict[str, str]:
    """Write malformed lines, invalid payments of either feed, and the totals."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("malformed_lines", "quarantine", "totals")}
    joint = joint_payments(log, parsed_payments(lines))
    problems = [*JOINT_ORDER, "event_id", "merchant_id", "event_time", "arrival_time", "problem"]
    malformed_lines(lines).write.mode("overwrite").parquet(paths["malformed_lines"])
    quarantined(joint, problems).write.mode("overwrite").parquet(paths["quarantine"])
    joint_totals(joint, policy).write.mode("overwrite").parquet(paths["totals"])
    return paths


def both_feeds_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed totals over the log and the landed lines."""
    log, lines = common.payments(spark, data_dir), common.payment_lines(spark, data_dir)
    return spark.read.parquet(run_both_feeds(log, lines, new_scratch_dir(spark, "both-feeds"))["totals"])


# -- all tables in one run -----------------------------------------------------


def table_summary(table: DataFrame, name: str) -> DataFrame:
    """One manifest row: rows, merchants and the sum of amounts, null for a
    table without any."""
    amounts = [F.col(c).cast("decimal(38,0)") for c in ("amount", "total") if c in table.columns]
    amount = F.coalesce(F.sum(amounts[0]), F.lit(0)) if amounts else F.lit(None)
    return table.agg(
        F.count("*").alias("rows"), F.count_distinct("merchant_id").alias("merchants"), amount.cast("decimal(38,0)").alias("amount")
    ).select(F.lit(name).alias("table_name"), "*")


def build_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write all payment tables under ``out_dir``, replacing those of an earlier
    run, and return the manifest, taken from the tables as written.  Malformed
    lines go to a table of their own."""
    jobs = {
        "validate_payments": flagship.validate_payments,
        "typed_payments": flagship.typed_payments,
        "dedup_payments": dedup_reports.dedup_payments,
        "event_audit": flagship.event_audit,
        "rejected_events": audit_reports.rejected_events,
        "payment_totals": flagship.payment_totals,
        "windowed_totals": totals_paths.windowed_totals,
        "ingest_payment_lines": jsonl_jobs.ingest_payment_lines,
    }
    out = out_dir.rstrip("/")
    malformed_lines(common.payment_lines(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/malformed_lines")
    manifest = None
    for name, job in jobs.items():
        job(spark, data_dir).write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/{name}")
        row = table_summary(spark.read.parquet(f"{out}/{name}"), name)
        manifest = row if manifest is None else manifest.union(row)
    return manifest


def build_payment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of a run that builds every payment table."""
    return build_tables(spark, data_dir, new_scratch_dir(spark, "payment-tables"))


# Reference SQL (DuckDB, tables as views by name).

ORDERED_TOTALS_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY merchant_id, window_start) AS position, *
FROM ({totals_sql()})"""
