"""Accumulating panes, replayed in batch from the arrival log.

Input: accepted records with ``merchant_id``, ``window_start_us``,
``window_end_us``, ``arrival_us``, ``amount`` and ``seq``.  Per merchant and
window:

* early panes: on ticks ending at multiples of E seconds before the window
  ends, one pane per tick in which some record arrived; each carries the sum
  of everything that arrived before the tick's end;
* the on-time pane: the sum of records that arrived before the window ended,
  if there are any;
* late panes: one per record that arrived at or after the window's end, in
  arrival order (ties by seq), each carrying the running total so far.

Panes accumulate: every pane holds the full total so far, never a delta.
Early panes are first summed per tick (map-side combined), so their running
sum runs over a few ticks per window, not over records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARLY = "EARLY"
ON_TIME = "ON_TIME"
LATE = "LATE"

WINDOW_KEY = ["merchant_id", "window_start_us"]


def _nz(c) -> F.Column:
    return F.coalesce(c, F.lit(0))


def on_time_panes(accepted: DataFrame) -> DataFrame:
    """merchant_id, window bounds, total: sums of records before the window end."""
    on_time = accepted.where(F.col("arrival_us") < F.col("window_end_us"))
    # Grouped by the key alone, so that a join by it needs no other shuffle.
    return on_time.groupBy(*WINDOW_KEY).agg(
        F.min("window_end_us").alias("window_end_us"), _nz(F.sum("amount")).cast("long").alias("total")
    )


def late_panes(accepted: DataFrame, bucket_micros: int = 1_000, earlier: DataFrame | None = None) -> DataFrame:
    """One pane per late record: merchant_id, window bounds, seq, arrival_us,
    late_rank (1-based), pane_index and the accumulated total.

    ``earlier`` holds, per merchant and window, the ``total`` and number of
    ``panes`` before the late ones; by default those of the on-time pane.

    The running sum is a two-level prefix sum, so a window with very many
    late records is not ranked in one task: records are first summed per
    arrival bucket (``bucket_micros``, combined map-side); a running sum over
    a window's buckets gives each bucket its offset (a window has at most
    ``L / bucket`` buckets, however many records it holds); records are then
    ranked only within their bucket.
    """
    late = accepted.where(F.col("arrival_us") >= F.col("window_end_us")).withColumn(
        "_b", F.col("arrival_us") - F.pmod(F.col("arrival_us"), F.lit(bucket_micros))
    )
    if earlier is None:
        earlier = on_time_panes(accepted).withColumn("panes", F.lit(1))
    earlier = earlier.select(*WINDOW_KEY, F.col("total").alias("_earlier"), F.col("panes").alias("_panes"))
    buckets = late.groupBy(*WINDOW_KEY, "_b").agg(
        F.sum(_nz(F.col("amount"))).alias("_bsum"), F.count(F.lit(1)).alias("_bn")
    )
    before = Window.partitionBy(*WINDOW_KEY).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.join(earlier, WINDOW_KEY, "left").select(
        *WINDOW_KEY,
        "_b",
        (_nz(F.col("_earlier")) + _nz(F.sum("_bsum").over(before))).alias("_sum_before"),
        _nz(F.sum("_bn").over(before)).alias("_n_before"),
        _nz(F.col("_panes")).alias("_panes"),
    )
    within = Window.partitionBy(*WINDOW_KEY, "_b").orderBy("arrival_us", "seq")
    ranked = late.join(offsets, [*WINDOW_KEY, "_b"]).withColumns(
        {
            "late_rank": F.col("_n_before") + F.row_number().over(within),
            "total": (
                F.col("_sum_before")
                + F.sum(_nz(F.col("amount"))).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            ).cast("long"),
        }
    )
    pane_index = (F.col("_panes") + F.col("late_rank") - 1).alias("pane_index")
    return ranked.select(*WINDOW_KEY, "window_end_us", "seq", "arrival_us", "late_rank", pane_index, "total")


def tick_end(early_delay_seconds: int) -> F.Column:
    """The end of the tick in which a record arrived."""
    e = F.lit(early_delay_seconds * 1_000_000)
    return F.col("arrival_us") - F.pmod(F.col("arrival_us"), e) + e


def early_panes(accepted: DataFrame, early_delay_seconds: int = 10) -> DataFrame:
    """One pane per tick end t < window end with an arrival in [t - E, t):
    merchant_id, window bounds, tick_end_us, total (arrivals before t)."""
    before = accepted.where(F.col("arrival_us") < F.col("window_end_us"))
    ticks = before.groupBy(*WINDOW_KEY, "window_end_us", tick_end(early_delay_seconds).alias("tick_end_us")).agg(
        _nz(F.sum("amount")).alias("tick_sum")
    )
    order = Window.partitionBy(*WINDOW_KEY).orderBy("tick_end_us").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Arrivals are all before the window end, so every tick ends at or before
    # it; the tick ending exactly at the window end is not an early pane.
    with_total = ticks.withColumn("total", F.sum("tick_sum").over(order).cast("long"))
    return with_total.where(F.col("tick_end_us") < F.col("window_end_us")).drop("tick_sum")


def count_panes(accepted: DataFrame, early_delay_seconds: int | None = 10) -> DataFrame:
    """One row: windows, early_panes, on_time_panes, late_panes, and the amounts
    on_time_amount and final_amount.

    Panes are counted without their running totals, so two sums do: one per tick
    of a window, and one per window.
    """
    in_time = F.col("arrival_us") < F.col("window_end_us")
    tick = tick_end(early_delay_seconds) if early_delay_seconds else F.lit(None).cast("long")
    early = in_time & F.coalesce(tick < F.col("window_end_us"), F.lit(False))
    money = F.sum(F.col("amount").cast("decimal(38,0)"))
    ticks = accepted.groupBy(*WINDOW_KEY, in_time.alias("in_time"), F.when(early, tick).alias("early_tick")).agg(
        F.count("*").alias("records"), money.alias("amount")
    )
    windows = ticks.groupBy(*WINDOW_KEY).agg(
        F.count("early_tick").alias("early"),
        F.bool_or("in_time").cast("long").alias("on_time"),
        F.sum(F.when(~F.col("in_time"), F.col("records"))).alias("late"),
        F.sum(F.when(F.col("in_time"), F.col("amount"))).alias("known"),
        F.sum("amount").alias("final"),
    )
    sums = {"early_panes": "early", "on_time_panes": "on_time", "late_panes": "late"}
    amounts = {"on_time_amount": "known", "final_amount": "final"}
    return windows.agg(
        F.count("*").alias("windows"),
        *[_nz(F.sum(column)).alias(name) for name, column in sums.items()],
        *[_nz(F.sum(column)).cast("decimal(38,0)").alias(name) for name, column in amounts.items()],
    )


def pane_history(accepted: DataFrame, early_delay_seconds: int | None = 10) -> DataFrame:
    """All panes per merchant and window in order, numbered from 0:
    merchant_id, window bounds, pane_index, pane_timing, total.

    Pane numbers are computed, not ranked over a window's panes: early panes
    are ranked among their ticks (a few per window), the on-time pane follows
    them, and a late pane's number is its late rank after those.  A window with
    early panes always has an on-time pane.
    """
    on_time = on_time_panes(accepted)
    if early_delay_seconds is None:
        early = None
        on_time = on_time.withColumn("pane_index", F.lit(0))
    else:
        by_tick = Window.partitionBy(*WINDOW_KEY).orderBy("tick_end_us")
        early = early_panes(accepted, early_delay_seconds).withColumn("pane_index", F.row_number().over(by_tick) - 1)
        n_early = early.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("_n_early"))
        on_time = on_time.join(n_early, WINDOW_KEY, "left").withColumn("pane_index", _nz(F.col("_n_early")))
    late = late_panes(accepted, earlier=on_time.withColumn("panes", F.col("pane_index") + 1))

    def labelled(panes: DataFrame, timing: str) -> DataFrame:
        index = F.col("pane_index").cast("int").alias("pane_index")
        return panes.select(*WINDOW_KEY, "window_end_us", index, F.lit(timing).alias("pane_timing"), "total")

    panes = labelled(on_time, ON_TIME).unionByName(labelled(late, LATE))
    return panes if early is None else labelled(early, EARLY).unionByName(panes)
