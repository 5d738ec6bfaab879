"""Classification of payment records: the audit rules.

Taking records in input order, per policy:

* duplicate: an earlier record has the same dedup key (merchant and id, plus
  the window for window scope), whatever its status, times or amount;
* too_late: arrival time is strictly after ``window_end + L``;
* accepted: neither, and status is exactly ``CONFIRMED``;
* revision: accepted and arrival time at or after ``window_end``;
* reason: the first of duplicate, too_late, not_confirmed, accepted.

Dedup runs before the status test, so a rejected first copy uses up the id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latepanes.operators.dedup import first_records, mark_duplicates
from latepanes.policy import WINDOW_SCOPE, WindowPolicy

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
TOO_LATE = "too_late"
NOT_CONFIRMED = "not_confirmed"
REASONS = (ACCEPTED, DUPLICATE, TOO_LATE, NOT_CONFIRMED)

CONFIRMED = "CONFIRMED"

SEQ_ORDER = ("seq",)


def is_confirmed(status: str = "status") -> Column:
    """Status is exactly CONFIRMED; any other text, null included, is not."""
    return F.col(status).eqNullSafe(F.lit(CONFIRMED))


def dedup_keys(policy: WindowPolicy) -> list[str]:
    keys = ["merchant_id", "event_id"]
    if policy.dedup_scope == WINDOW_SCOPE:
        keys.append("window_start_us")
    return keys


def too_late(policy: WindowPolicy) -> Column:
    return F.col("arrival_us") > F.col("window_end_us") + F.lit(policy.lateness_micros)


def classify(
    typed: DataFrame,
    policy: WindowPolicy,
    order: Sequence[str] = SEQ_ORDER,
    position: str | None = None,
) -> DataFrame:
    """Every typed record with ``duplicate``, ``too_late``, ``accepted``,
    ``revision`` and ``reason`` (one output row per input row)."""
    if policy.deduplicate:
        flagged = mark_duplicates(typed, dedup_keys(policy), order, position)
    else:
        flagged = typed.withColumn("duplicate", F.lit(False))
    if position and position in flagged.columns:
        flagged = flagged.drop(position)
    late = too_late(policy)
    confirmed = is_confirmed()
    accepted = ~F.col("duplicate") & ~late & confirmed
    return flagged.withColumns(
        {
            "too_late": late,
            "accepted": accepted,
            "revision": accepted & (F.col("arrival_us") >= F.col("window_end_us")),
            "reason": F.when(F.col("duplicate"), F.lit(DUPLICATE))
            .when(late, F.lit(TOO_LATE))
            .when(~confirmed, F.lit(NOT_CONFIRMED))
            .otherwise(F.lit(ACCEPTED)),
        }
    )


def first_classified(
    typed: DataFrame,
    policy: WindowPolicy,
    order: Sequence[str] = SEQ_ORDER,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The non-duplicate records, classified, without flagging every row.

    A non-duplicate record is the first of its key, so it is enough to
    aggregate each key's first record (map-side combined, skew-proof) and
    classify that one.  Columns: merchant_id, event_id, window bounds,
    event_us, arrival_us, amount, confirmed, the order columns, ``extra``,
    too_late, accepted, revision and reason.
    """
    values = ["event_us", "arrival_us", "amount", "window_start_us", *extra, *order]
    base = typed.withColumn("confirmed", is_confirmed())
    if policy.deduplicate:
        keys = dedup_keys(policy)
        vals = [v for v in values if v not in keys] + ["confirmed"]
        firsts = first_records(base, keys, order, vals).withColumn(
            "window_end_us", F.col("window_start_us") + F.lit(policy.window_micros)
        )
    else:
        firsts = base
    late = too_late(policy)
    accepted = F.col("confirmed") & ~late
    return firsts.select(
        "merchant_id",
        "event_id",
        "window_start_us",
        "window_end_us",
        "event_us",
        "arrival_us",
        "amount",
        "confirmed",
        *[c for c in (*extra, *order) if c not in ("merchant_id", "event_id")],
    ).withColumns(
        {
            "too_late": late,
            "accepted": accepted,
            "revision": accepted & (F.col("arrival_us") >= F.col("window_end_us")),
            "reason": F.when(late, F.lit(TOO_LATE))
            .when(~F.col("confirmed"), F.lit(NOT_CONFIRMED))
            .otherwise(F.lit(ACCEPTED)),
        }
    )


def accepted_records(
    typed: DataFrame,
    policy: WindowPolicy,
    order: Sequence[str] = SEQ_ORDER,
) -> DataFrame:
    """Only the accepted records (see ``first_classified``)."""
    return first_classified(typed, policy, order).where("accepted")
