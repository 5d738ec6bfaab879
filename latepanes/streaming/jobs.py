"""Streaming jobs over landed payments, restartable from checkpoints.

``PaymentStreamJob`` is one query: each micro-batch of landed records goes into
the job's ledger (``streaming.ledger``), which fills the quarantine, the audit,
the totals and, if asked for, the panes from the same records.  The checkpoint
holds which files were read; a stopped job resumes with the batch that it had
not finished, and that batch replaces what it had written.

``available_now=True`` processes what has landed and stops; otherwise a job runs
on and takes up what lands meanwhile, every ten seconds by default.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latepanes import schema
from latepanes.functions.timestamps import format_bound
from latepanes.operators.classify import accepted_records
from latepanes.operators.totals import window_totals
from latepanes.operators.typed import typed_records
from latepanes.plans.totals_paths import confirmed_windowed
from latepanes.policy import DEFAULT_POLICY, WindowPolicy
from latepanes.sinks.timed import TimedTable
from latepanes.sources.jsonl import MALFORMED, PARSED
from latepanes.streaming.ingest import landed_lines_stream, parsed_batch
from latepanes.streaming.ledger import PART_SECONDS, STREAM_POLICY, WINDOW, PaymentLedger, totals_columns
from latepanes.streaming.source import payment_stream
from latepanes.streaming.triggers import default_state_partitions, start_query

EVERY = "10 seconds"


def start_batches(
    rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, every: str = EVERY
) -> StreamingQuery:
    """Hand each micro-batch of ``rows`` to ``write`` with its number."""
    spark = rows.sparkSession
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer, available_now, every, spark, default_state_partitions(spark))


class PaymentStreamJob:
    """The streaming payment job rooted at one folder; ``options`` are the ledger's."""

    def __init__(self, spark: SparkSession, root: str, policy: WindowPolicy = STREAM_POLICY, every: str = EVERY, **options) -> None:
        self.spark, self.root, self.every = spark, root.rstrip("/"), every
        self.ledger = PaymentLedger(spark, f"{self.root}/ledger", policy, **options)

    def start(self, landing_dir: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
        """Read landed Parquet files of payment records, in the order they landed."""
        payments = payment_stream(self.spark, landing_dir, files_per_batch)
        return start_batches(payments, self.ledger.take, f"{self.root}/_checkpoint", available_now, self.every)

    def start_inbox(self, landing_dir: str, available_now: bool = False, files_per_batch: int = 1000) -> StreamingQuery:
        """Read landed JSON-lines files; lines that are no payment go to ``malformed``.

        Files that land together are taken in the order of their names.
        """
        malformed = f"{self.root}/malformed"

        def take(lines: DataFrame, batch_id: int) -> None:
            parsed = parsed_batch(lines, landing_dir, f"{self.root}/parsed/batch={batch_id}")
            bad = parsed.where(F.col("outcome") == MALFORMED).select("file_name", "line_no", "line", "problem")
            bad.write.mode("overwrite").parquet(f"{malformed}/batch={batch_id}")
            payments = parsed.where(F.col("outcome") == PARSED).withColumnsRenamed({"file_name": "source", "line_no": "seq"})
            self.ledger.take(payments.drop("line", "outcome", "problem"), batch_id)

        lines = landed_lines_stream(self.spark, landing_dir, files_per_batch)
        return start_batches(lines, take, f"{self.root}/_checkpoint", available_now, self.every)

    def load_history(self, history: DataFrame) -> None:
        """Total the past in one batch run, before the stream first starts.  The
        stream then knows the payments it held."""
        self.ledger.take(history, -1)

    def correct_totals(self, payments: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
        """Nightly correction: the stream knows a repeated payment only within its
        window, so one resent into another minute counts twice until the totals of
        the whole log (``payments``, all that the stream has read) replace its own.
        Returns the corrections (see the ledger)."""
        accepted = accepted_records(typed_records(payments, policy.window_seconds), policy)
        return self.ledger.correct_totals(window_totals(accepted, policy.window_seconds))


def run(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def sums() -> list[Column]:
    """What a total is made of; null amounts add nothing."""
    return [F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total"), F.count("*").alias("payments")]


class StreamTotals:
    """Totals per merchant and window, and the number of payments in each, that a
    stream adds to or replaces."""

    def __init__(self, spark: SparkSession, path: str, window_seconds: int = 60) -> None:
        self.window_seconds = window_seconds
        self.table = TimedTable(spark, path, "merchant_id string, window_start_us long, total long, payments long", WINDOW)

    def write(self, totals: DataFrame, batch_id: int, add: bool) -> None:
        """Write the totals of a micro-batch; with ``add`` onto those before it."""
        part = F.floor(F.col("window_start_us") / (PART_SECONDS * 1_000_000))
        totals = totals.select(*WINDOW, "total", "payments", part.alias("part")).persist()
        parts = [row.part for row in totals.select("part").distinct().collect()]
        raised = totals
        if add:
            before = self.table.read(parts, batch_id).select(*WINDOW, F.struct("total", "payments").alias("before"))
            raise_by = {name: F.col(name) + F.coalesce(f"before.{name}", F.lit(0)) for name in ("total", "payments")}
            raised = totals.join(before, WINDOW, "left").withColumns(raise_by)
        self.table.write(raised, batch_id, parts)
        totals.unpersist()

    def read(self) -> DataFrame:
        end = F.col("window_start_us") + self.window_seconds * 1_000_000
        return self.table.read().withColumn("window_end_us", end).select(*totals_columns(), "payments")


def start_plain_totals(
    spark: SparkSession, landing_dir: str, root: str, window_seconds: int = 60, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Plain confirmed totals on the stream: no dedup and no lateness test, so a
    window never closes.  Each micro-batch adds its sums to ``root``/totals, and
    the stream itself holds no state."""
    totals = StreamTotals(spark, f"{root}/totals", window_seconds)
    records = confirmed_windowed(payment_stream(spark, landing_dir, files_per_batch), window_seconds)
    write = lambda batch, batch_id: totals.write(batch.groupBy(*WINDOW).agg(*sums()), batch_id, add=True)
    return start_batches(records, write, f"{root}/_checkpoint", available_now)


def start_watermark_totals(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    policy: WindowPolicy = STREAM_POLICY,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Confirmed totals in which Spark's event-time watermark, held back by the
    allowed lateness, drops late records (instead of each record's own arrival
    time deciding).  ``dropped_payments`` accounts for them."""
    typed = typed_records(payment_stream(spark, landing_dir, files_per_batch), policy.window_seconds)
    summed = (
        typed.where(F.col("status") == "CONFIRMED")
        .withColumn("event_ts", F.timestamp_micros("event_us"))
        .withWatermark("event_ts", f"{policy.allowed_lateness_seconds} seconds")
        .groupBy("merchant_id", F.window("event_ts", f"{policy.window_seconds} seconds").alias("w"))
        .agg(*sums())
        .select("merchant_id", F.unix_micros(F.col("w.start")).alias("window_start_us"), "total", "payments")
    )
    totals = StreamTotals(spark, f"{root}/totals", policy.window_seconds)
    writer = (
        summed.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: totals.write(batch, batch_id, add=False))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    return start_query(writer, available_now, EVERY, spark, default_state_partitions(spark))


def dropped_payments(spark: SparkSession, landing_dir: str, root: str, policy: WindowPolicy = STREAM_POLICY) -> DataFrame:
    """(merchant_id, window_start, landed, counted, dropped) of each window from which
    ``start_watermark_totals`` dropped payments; those that landed are either
    counted or dropped."""
    landed = typed_records(spark.read.schema(schema.PAYMENTS).parquet(landing_dir), policy.window_seconds)
    per_window = landed.where(F.col("status") == "CONFIRMED").groupBy(*WINDOW).agg(F.count("*").alias("landed"))
    start = format_bound("window_start_us").alias("window_start")
    counted = StreamTotals(spark, f"{root}/totals", policy.window_seconds).read()
    joined = per_window.select("merchant_id", start, "landed").join(
        counted.select("merchant_id", "window_start", F.col("payments").alias("counted")), ["merchant_id", "window_start"], "left"
    )
    joined = joined.withColumn("counted", F.coalesce("counted", F.lit(0)))
    return joined.withColumn("dropped", F.col("landed") - F.col("counted")).where("dropped > 0")
