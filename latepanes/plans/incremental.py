"""Keep the flagship totals current by processing the log in runs.

Each run covers the next consecutive range of ``seq``.  State lives in a
folder:

* ``seen/run=<k>/bucket=<b>``: the (merchant_id, event_id) pairs first seen
  in run k, bucketed by key hash;
* ``totals/day=<d>``: the stored totals, partitioned by UTC day of the
  window, with the run that last merged each day;
* ``begun`` and ``progress``: one row per run with its last ``seq``, written
  before anything else and after everything else, so a run that died is
  finished over the same rows.

A run drops rows at or below the stored last ``seq`` (rerunning a finished
run changes nothing), classifies the rest exactly like the flagship job,
drops keys seen in earlier runs, adds its accepted amounts into the touched
days of the stored totals, and records its new keys and progress.  A day
already merged by this run (a retry after a crash) is not merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.operators.classify import first_classified
from latepanes.operators.totals import format_totals
from latepanes.operators.typed import typed_records
from latepanes.plans import common
from latepanes.policy import DEFAULT_POLICY, WindowPolicy
from latepanes.session import new_scratch_dir, path_exists

SEEN_BUCKETS = 64


SEEN = "merchant_id string, event_id string, run int, bucket int"
TOTALS = "merchant_id string, window_start_us long, total long, last_run int, day date"
DELTAS = "merchant_id string, window_start_us long, delta long, day date"
PROGRESS = "run int, last_seq long"


class IncrementalTotals:
    def __init__(self, spark: SparkSession, path: str, policy: WindowPolicy = DEFAULT_POLICY) -> None:
        if policy.dedup_scope != "merchant" or not policy.deduplicate:
            raise ValueError("incremental totals keep merchant-scoped dedup state")
        self.spark = spark
        self.path = path.rstrip("/")
        self.policy = policy

    def _p(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _table(self, name: str, schema: str) -> DataFrame:
        """A stored table, empty while nothing has been written to it."""
        if not path_exists(self.spark, self._p(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._p(name))

    def _newest(self, name: str) -> tuple[int, int | None]:
        """The newest run in a progress table, and its last seq."""
        row = self._table(name, PROGRESS).orderBy(F.desc("run")).first()
        return (row.run, row.last_seq) if row else (-1, None)

    def last_seq(self) -> int | None:
        return self._newest("progress")[1]

    def stored_totals(self) -> DataFrame:
        return self._table("totals", TOTALS)

    def process(self, rows: DataFrame) -> int:
        """Process one run of raw payment rows; returns the run number, or -1
        when every row was already processed.

        A run that began but did not end is finished first, over exactly the
        range of ``seq`` that it began with; rows beyond it make a run of
        their own.
        """
        done, last = self._newest("progress")
        begun, run_last = self._newest("begun")
        if last is not None:
            rows = rows.where(F.col("seq") > last)
        if begun > done:
            self._run(rows.where(F.col("seq") <= run_last), begun, run_last)
            return max(begun, self.process(rows.where(F.col("seq") > run_last)))
        run_last = rows.agg(F.max("seq")).first()[0]
        if run_last is None:
            return -1
        self._note("begun", done + 1, run_last)
        self._run(rows, done + 1, run_last)
        return done + 1

    def _note(self, name: str, run: int, last_seq: int) -> None:
        self.spark.createDataFrame([(run, int(last_seq))], PROGRESS).write.mode("append").parquet(self._p(name))

    def _run(self, rows: DataFrame, run: int, run_last: int) -> None:
        policy = self.policy
        bucket = F.pmod(F.xxhash64("merchant_id", "event_id"), F.lit(SEEN_BUCKETS)).cast("int")
        firsts = first_classified(typed_records(rows, policy.window_seconds), policy).withColumn("bucket", bucket)
        seen = self._table("seen", SEEN).where(F.col("run") < run).drop("run")
        firsts = firsts.join(seen, ["merchant_id", "event_id", "bucket"], "left_anti")
        # Store this run's first records once (a retry overwrites its own
        # folder); their keys and amounts both come from there.
        staged = f"{self._p('staging')}/first-{run}"
        firsts.write.mode("overwrite").parquet(staged)
        firsts = self.spark.read.schema(firsts.schema).parquet(staged)
        firsts.select("merchant_id", "event_id", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self._p('seen')}/run={run}"
        )
        accepted = firsts.where("accepted")
        run_totals = accepted.groupBy("merchant_id", "window_start_us").agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("delta")
        ).withColumn("day", F.to_date(F.timestamp_micros("window_start_us")))

        self._merge(run_totals, run)
        self._note("progress", run, run_last)

    def _merge(self, run_totals: DataFrame, run: int) -> None:
        spark = self.spark
        staged_path = f"{self._p('staging')}/run={run}"
        run_totals.write.mode("overwrite").parquet(staged_path)
        delta = spark.read.schema(DELTAS).parquet(staged_path)
        current = self.stored_totals().join(delta.select("day").distinct(), "day", "left_semi")
        # Days this run already merged (a retried run) are left as they are.
        done = current.where(F.col("last_run") >= run).select("day").distinct()
        delta = delta.join(done, "day", "left_anti")
        current = current.join(done, "day", "left_anti")
        merged = current.select("merchant_id", "window_start_us", "day", "total").join(
            delta.select("merchant_id", "window_start_us", "day", "delta"), ["merchant_id", "window_start_us", "day"], "full_outer"
        ).select(
            "merchant_id",
            "window_start_us",
            (F.coalesce("total", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("long").alias("total"),
            F.lit(run).alias("last_run"),
            "day",
        )
        merged_path = f"{self._p('staging')}/merged-{run}"
        merged.write.mode("overwrite").parquet(merged_path)
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            spark.read.schema(merged.schema).parquet(merged_path).write.mode("overwrite").partitionBy("day").parquet(self._p("totals"))
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    def totals(self) -> DataFrame:
        """The stored totals in the flagship format."""
        stored = self.stored_totals().where(F.col("total").isNotNull())
        return format_totals(
            stored.withColumn("window_end_us", F.col("window_start_us") + F.lit(self.policy.window_micros))
        )


def split_runs(rows: DataFrame, runs: int) -> list[DataFrame]:
    """Split a log into ``runs`` consecutive seq ranges of equal width."""
    lo, hi = rows.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // runs))
    return [
        rows.where((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width)) for i in range(runs)
    ]


def incremental_totals_merge(spark: SparkSession, data_dir: str, runs: int = 4) -> DataFrame:
    """The flagship totals built run by run and merged into a stored table;
    equal to the totals over the whole log whatever the split."""
    raw = common.payments(spark, data_dir)
    job = IncrementalTotals(spark, new_scratch_dir(spark, "incremental-totals"))
    for part in split_runs(raw, runs):
        job.process(part)
    return job.totals()
