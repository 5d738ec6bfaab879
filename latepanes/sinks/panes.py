"""Delivery of panes to an idempotent and an append-only sink, with a log.

Every pane is written to both sinks ``attempts`` times, as a sender does that
never learns whether its first request arrived.  The idempotent sink keeps the
last pane of each key; the append-only sink gains a row at every attempt.  Each
attempt is logged before it is made.  A micro-batch that is taken again replaces
its own folders in the log and in both sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.functions.keys import idempotency_key
from latepanes.functions.timestamps import format_bound
from latepanes.sinks.deliveries import UPSERT
from latepanes.sinks.timed import FEW_PARTS, TimedTable

POST = "POST"
ROW = "idempotency_key string, merchant_id string, window_start string, window_end string, pane_index int, pane_timing string, total long"
LOGGED = ["idempotency_key", "pane_index", "pane_timing", "total", "operation", "attempt"]


class PaneSinks:
    def __init__(self, spark: SparkSession, path: str, attempts: int = 2) -> None:
        if attempts <= 0:
            raise ValueError("attempts must be greater than zero")
        self.spark, self.path, self.attempts = spark, path.rstrip("/"), attempts
        self.upserted = TimedTable(spark, f"{self.path}/upserted", ROW, ["idempotency_key"])

    def deliver(self, panes: DataFrame, batch_id: int) -> None:
        """Write the panes of a micro-batch (``part`` and window bounds in microseconds)."""
        start, end = format_bound("window_start_us"), format_bound("window_end_us")
        key = idempotency_key("merchant_id", start).alias("idempotency_key")
        columns = [key, "merchant_id", start.alias("window_start"), end.alias("window_end"), "pane_index", "pane_timing", "total"]
        rows = panes.select(*columns, "part")
        parts = [row.part for row in rows.select("part").distinct().collect()]
        names = [c for c in rows.columns if c not in ("idempotency_key", "part")]
        # Kept for all attempts, so that it is computed once.
        last = rows.groupBy("idempotency_key", "part").agg(F.max_by(F.struct(*names), "pane_index").alias("last")).persist()
        operations = F.explode(F.array(F.lit(UPSERT), F.lit(POST))).alias("operation")
        write = lambda rows, name: rows.drop("part").write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path}/{name}")
        for attempt in range(1, self.attempts + 1):
            folder = f"batch={batch_id}/attempt={attempt}"
            write(rows.select("*", operations), f"log/{folder}")
            self.upserted.write(last.select("idempotency_key", "last.*", "part"), batch_id, parts, gather=len(parts) > FEW_PARTS)
            write(rows, f"appended/{folder}")
        last.unpersist()

    def log(self) -> DataFrame:
        """One row for each pane, sink and attempt."""
        return self.spark.read.parquet(f"{self.path}/log").select(*LOGGED)

    def appended(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/appended")
