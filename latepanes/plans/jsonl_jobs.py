"""Jobs over landed JSON-lines payment files.

Lines become typed payments (``sources.jsonl``); the payments then follow the
same validity and audit rules as the payment log, with input order given by
file name, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latepanes.functions.timestamps import format_bound
from latepanes.operators.classify import classify, first_classified, is_confirmed, too_late
from latepanes.operators.dedup import first_records
from latepanes.operators.totals import format_totals, window_totals
from latepanes.operators.typed import typed_records
from latepanes.operators.validate import quarantined
from latepanes.plans import common
from latepanes.policy import DEFAULT_POLICY, WindowPolicy
from latepanes.session import use_utc
from latepanes.sources.jsonl import BLANK, MALFORMED, PARSED, malformed_lines, parse_lines, parsed_payments, read_landed_files

LINE_ORDER = ("file_name", "line_no")


def ingest_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed payments table from landed lines (blank lines skipped,
    malformed ones left for quarantine)."""
    return parsed_payments(common.payment_lines(spark, data_dir))


def line_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, and how many were blank, malformed or parsed."""
    parsed = parse_lines(common.payment_lines(spark, data_dir))
    o = F.col("outcome")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(o == BLANK, True)).alias("blank"),
        F.count(F.when(o == MALFORMED, True)).alias("malformed"),
        F.count(F.when(o == PARSED, True)).alias("parsed"),
    )


def jsonl_totals(lines: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    typed = typed_records(parsed_payments(lines), policy.window_seconds)
    accepted = first_classified(typed, policy, order=LINE_ORDER).where("accepted")
    return format_totals(window_totals(accepted, policy.window_seconds))


def jsonl_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited confirmed totals per merchant and minute, from landed lines."""
    return jsonl_totals(common.payment_lines(spark, data_dir))


def withdrawal_effect(lines: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """For each file, the totals that change if it is withdrawn: file_name,
    merchant_id, window_start, total, total_without (null where none exists).

    A payment counts by its first record.  Only withdrawing that record's file
    matters to it, and then its first record in another file takes over.  So one
    pass finds the first two files of each payment, and no total is computed anew.
    """
    typed = typed_records(parsed_payments(lines), policy.window_seconds)
    counted = is_confirmed() & ~too_late(policy)
    payment = ["merchant_id", "event_id"]
    per_file = first_records(
        typed.withColumn("counted", counted), [*payment, "file_name"], ["line_no"], ["window_start_us", "amount", "counted"]
    )
    so_far = Window.partitionBy(*payment).orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Spark keeps two rows of each payment per task before it shuffles them.
    first_two = per_file.withColumns({"place": F.row_number().over(so_far), "first_file": F.min("file_name").over(so_far)})
    first_two = first_two.where("place <= 2").where("counted")

    def summed(place: int, name: str) -> list[F.Column]:
        here = F.col("place") == place
        return [F.coalesce(F.sum(F.when(here, F.col("amount"))), F.lit(0)).alias(name), F.count_if(here).alias(f"{name}_n")]

    changes = first_two.groupBy("first_file", "merchant_id", "window_start_us").agg(*summed(1, "lost"), *summed(2, "gained"))
    window = Window.partitionBy("merchant_id", "window_start_us")
    changes = changes.withColumns({"all": F.sum("lost").over(window), "all_n": F.sum("lost_n").over(window)})
    total = F.when(F.col("all_n") > 0, F.col("all"))
    without = F.when(F.expr("all_n - lost_n + gained_n") > 0, F.expr("all - lost + gained"))
    return changes.where(~total.eqNullSafe(without)).select(
        F.col("first_file").alias("file_name"),
        "merchant_id",
        format_bound("window_start_us").alias("window_start"),
        total.alias("total"),
        without.alias("total_without"),
    )


def file_withdrawal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which totals would change without each landed file."""
    return withdrawal_effect(common.payment_lines(spark, data_dir))


def landed_folder_totals(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """From a folder of JSON-lines files to audited confirmed totals, with all
    tables of ``run_jsonl_job`` written under ``out_dir``."""
    use_utc(spark)
    paths = run_jsonl_job(spark, read_landed_files(spark, folder), out_dir)
    return spark.read.parquet(paths["totals"])


def run_jsonl_job(spark: SparkSession, lines: DataFrame, out_dir: str, policy: WindowPolicy = DEFAULT_POLICY) -> dict:
    """Write malformed lines, invalid payments, the event audit and the totals."""
    out = out_dir.rstrip("/")
    paths = {n: f"{out}/{n}" for n in ("malformed_lines", "quarantine", "event_audit", "totals")}
    malformed_lines(lines).write.mode("overwrite").parquet(paths["malformed_lines"])
    payments = parsed_payments(lines)
    quarantined(payments, ["file_name", "line_no", "event_id", "merchant_id", "event_time", "arrival_time", "problem"]).write.mode(
        "overwrite"
    ).parquet(paths["quarantine"])
    audit = classify(typed_records(payments, policy.window_seconds), policy, order=LINE_ORDER)
    audit.drop("event_us", "arrival_us").write.mode("overwrite").parquet(paths["event_audit"])
    stored = spark.read.parquet(paths["event_audit"]).where("accepted")
    format_totals(window_totals(stored, policy.window_seconds)).write.mode("overwrite").parquet(paths["totals"])
    return paths
