"""A Parquet results sink that stays correct under retries and replays.

Plain Parquet has no MERGE, so the sink is a log of published batches:

* ``publish(df, batch_id)`` writes every attempt into a folder of its own and
  then a commit marker that names the folder.  Readers follow the markers, so
  a half-written attempt is never visible and never disturbs an earlier one.
* ``read()`` takes, per key, the row of the newest committed version (by the
  version columns), so an old batch replayed later cannot undo a newer row.
* ``compact()`` writes the newest rows of the committed log as a snapshot
  tagged with the last batch it covers; later reads combine the newest
  snapshot with the batches committed after it, so reading stays bounded by
  the batches since the last compaction.

Every publish can also be logged in an append-only attempt log, written
before the data, with the attempt number taken from earlier log entries of
the same batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.functions.keys import require_key_fields
from latepanes.session import path_exists

COMMITS = "batch_id long, attempt int, folder string"
SNAPSHOTS = "upto long, folder string"


class UpsertSink:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "idempotency_key",
        version: Sequence[str] = ("_batch_id",),
        key_fields: Sequence[str] = ("merchant_id", "window_start"),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version = list(version)
        self.key_fields = tuple(key_fields)

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def attempts_path(self) -> str:
        return f"{self.path}/attempts"

    def _table(self, name: str, schema: str) -> DataFrame:
        """A small table of the sink; empty while nothing has been written to it."""
        path = f"{self.path}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _mark(self, name: str, schema: str, row: tuple) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.path}/{name}")

    def committed_batches(self) -> DataFrame:
        return self._table("commits", COMMITS).select("batch_id").distinct()

    def has_committed(self, batch_id: int) -> bool:
        return not self.committed_batches().where(F.col("batch_id") == batch_id).isEmpty()

    def next_attempt(self, batch_id: int) -> int:
        log = self._table("attempts", "_batch_id long, attempt int")
        return (log.where(F.col("_batch_id") == batch_id).agg(F.max("attempt")).first()[0] or 0) + 1

    def publish(self, df: DataFrame, batch_id: int, operation: str = "UPSERT") -> None:
        """Write one batch atomically and idempotently (see module doc)."""
        require_key_fields(df, self.key_fields)
        attempt = self.next_attempt(batch_id)
        # Kept for both writes, so that it is computed once.
        rows = df.withColumn("_batch_id", F.lit(batch_id).cast("long")).persist()
        rows.withColumns({"attempt": F.lit(attempt), "operation": F.lit(operation)}).write.mode("append").parquet(
            self.attempts_path
        )
        folder = f"batch={batch_id}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.data_path}/{folder}")
        self._mark("commits", COMMITS, (batch_id, attempt, folder))
        rows.unpersist()

    def _newest_snapshot(self) -> tuple[int, str] | None:
        row = self._table("snapshots", SNAPSHOTS).orderBy(F.desc("upto"), F.desc("folder")).first()
        return (row.upto, row.folder) if row else None

    def compact(self) -> int | None:
        """Write the current newest rows as a snapshot; returns the last batch
        it covers (None when nothing is committed)."""
        upto = self.committed_batches().agg(F.max("batch_id")).first()[0]
        if upto is None:
            return None
        folder = f"upto={upto}-{uuid.uuid4().hex}"
        self.read().write.parquet(f"{self.data_path}/{folder}")
        self._mark("snapshots", SNAPSHOTS, (upto, folder))
        return upto

    def read(self) -> DataFrame | None:
        """Newest committed row per key; None while nothing is committed.

        The markers after the newest snapshot are read first; compaction keeps
        their number small.
        """
        snapshot = self._newest_snapshot()
        commits = self._table("commits", COMMITS)
        if snapshot:
            commits = commits.where(F.col("batch_id") > snapshot[0])
        newest = commits.groupBy("batch_id").agg(F.max_by("folder", "attempt").alias("folder")).collect()
        folders = [row.folder for row in newest] + ([snapshot[1]] if snapshot else [])
        if not folders:
            return None
        committed = self.spark.read.parquet(*[f"{self.data_path}/{f}" for f in folders])
        cols = committed.columns
        version = F.struct(*[F.col(c) for c in self.version], *[F.col(c) for c in cols if c not in self.version])
        return (
            committed.groupBy(self.key)
            .agg(F.max(version).alias("_v"))
            .select(self.key, *[F.col(f"_v.{c}").alias(c) for c in cols if c != self.key])
        )

    def attempts(self) -> DataFrame:
        return self.spark.read.parquet(self.attempts_path)
