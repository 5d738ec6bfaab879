"""Operators over a log of deliveries to the results sink.

A delivery is one write request for a window result (a pane): merchant,
window bounds, total, producer ``batch_id``, ``pane_index``, ``pane_timing``
and ``delivered_at``.  The sink is keyed by ``merchant_id|window_start`` as
delivered text.  The idempotent view keeps, per key, the newest delivery by
(batch_id, pane_index, delivered_at), remaining ties to the largest total
with null lowest; newest never means largest, and a replayed old batch never
wins over a newer one.  All of it is aggregation, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latepanes.functions.keys import idempotency_key

UPSERT = "UPSERT"
SINK_COLUMNS = ["idempotency_key", "merchant_id", "window_start", "window_end", "total", "batch_id", "pane_index", "pane_timing"]
PANE_KEY = ["idempotency_key", "batch_id", "pane_index"]


def keyed(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a merchant, with the sink key added; a delivery without
    a merchant has no key and is rejected."""
    return deliveries.where(F.col("merchant_id").isNotNull()).withColumn(
        "idempotency_key", idempotency_key("merchant_id", "window_start")
    )


def rejected(deliveries: DataFrame) -> DataFrame:
    """Deliveries refused because a key field is null."""
    return deliveries.where(F.col("merchant_id").isNull() | F.col("window_start").isNull())


def newest_per_key(keyed_deliveries: DataFrame) -> DataFrame:
    """The idempotent sink: one row per key, the newest delivery's whole row."""
    version = F.struct(
        "batch_id", "pane_index", "delivered_at", "total", "merchant_id", "window_start", "window_end", "pane_timing"
    )
    return (
        keyed_deliveries.groupBy("idempotency_key")
        .agg(F.max(version).alias("_v"))
        .select("idempotency_key", *[F.col(f"_v.{c}").alias(c) for c in SINK_COLUMNS[1:]])
    )


def stored_changes(keyed_deliveries: DataFrame) -> DataFrame:
    """When the idempotent sink's total of a key changed, and by how much:
    idempotency_key, changed_at, previous_total, total, change.

    Deliveries of the same instant act together.  The stored row only ever moves
    to a newer delivery, so it is a running maximum: over a key's hours first, then
    over the instants of one hour, so a key's deliveries never meet in one task.
    """
    newest = F.max(F.struct("batch_id", "pane_index", "delivered_at", "total")).alias("newest")
    hour = F.date_trunc("hour", F.col("delivered_at")).alias("hour")
    instants = keyed_deliveries.groupBy("idempotency_key", "delivered_at", hour).agg(newest)
    earlier = (Window.unboundedPreceding, -1)
    by_hour = Window.partitionBy("idempotency_key").orderBy("hour").rowsBetween(*earlier)
    hours = instants.groupBy("idempotency_key", "hour").agg(F.max("newest").alias("newest")).select(
        "idempotency_key", "hour", F.max("newest").over(by_hour).alias("hours_before")
    )
    in_hour = Window.partitionBy("idempotency_key", "hour").orderBy("delivered_at").rowsBetween(*earlier)
    states = (
        instants.join(hours, ["idempotency_key", "hour"])
        .withColumn("before", F.greatest("hours_before", F.max("newest").over(in_hour)))
        .withColumn("after", F.greatest("before", "newest"))
    )
    previous, total, zero = F.col("before.total"), F.col("after.total"), F.lit(0)
    return states.where(F.col("before").isNull() | ~previous.eqNullSafe(total)).select(
        "idempotency_key",
        F.col("delivered_at").alias("changed_at"),
        previous.alias("previous_total"),
        total.alias("total"),
        (F.coalesce(total, zero) - F.coalesce(previous, zero)).alias("change"),
    )


def append_view(keyed_deliveries: DataFrame) -> DataFrame:
    """The append-only sink: every delivery is a row, retries included."""
    return keyed_deliveries.select(*SINK_COLUMNS, "delivered_at")


def attempt_log(keyed_deliveries: DataFrame) -> DataFrame:
    """One row per delivery with its attempt number within its pane:
    1 + deliveries of the same pane delivered strictly earlier.

    Counted without ranking a pane's deliveries in one task: deliveries are
    counted per (pane, time) and per (pane, second), combined map-side; a
    running count over a pane's seconds gives each second its offset, the
    times within one second are ranked on their own, and the attempt number
    is joined back to the deliveries by (pane, time).
    """
    second = F.date_trunc("second", F.col("delivered_at"))
    per_time = keyed_deliveries.groupBy(*PANE_KEY, "delivered_at").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_s", second
    )
    per_second = per_time.groupBy(*PANE_KEY, "_s").agg(F.sum("_n").alias("_sn"))
    before_second = Window.partitionBy(*PANE_KEY).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_second.withColumn("_offset", F.coalesce(F.sum("_sn").over(before_second), F.lit(0)))
    before_time = Window.partitionBy(*PANE_KEY, "_s").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    attempts = per_time.join(offsets, [*PANE_KEY, "_s"]).select(
        *PANE_KEY,
        "delivered_at",
        (F.col("_offset") + F.coalesce(F.sum("_n").over(before_time), F.lit(0)) + 1).cast("int").alias("attempt"),
    )
    return keyed_deliveries.join(attempts, [*PANE_KEY, "delivered_at"]).select(
        *PANE_KEY, "total", "delivered_at", "attempt", F.lit(UPSERT).alias("operation")
    )


def max_attempt_per_pane(keyed_deliveries: DataFrame) -> DataFrame:
    """Largest attempt number per pane, by aggregation only: the deliveries
    not made at the pane's last delivery time, plus one."""
    per_time = keyed_deliveries.groupBy(*PANE_KEY, "delivered_at").agg(F.count(F.lit(1)).alias("n"))
    return per_time.groupBy(*PANE_KEY).agg(
        (F.sum("n") - F.max_by("n", "delivered_at") + 1).cast("int").alias("max_attempt")
    )
