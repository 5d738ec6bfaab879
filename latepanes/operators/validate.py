"""Record validation: which payment records are usable, and why not.

A record is valid when it has an event id and a merchant id and both its
times are valid UTC text (see ``functions.timestamps``).  Status and amount
are never checked here.  Invalid records go to quarantine with the first
failing check; valid records pass on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latepanes.functions.timestamps import epoch_micros, parse_utc

MISSING_EVENT_ID = "missing_event_id"
MISSING_MERCHANT_ID = "missing_merchant_id"
BAD_EVENT_TIME = "bad_event_time"
BAD_ARRIVAL_TIME = "bad_arrival_time"
PROBLEMS = (MISSING_EVENT_ID, MISSING_MERCHANT_ID, BAD_EVENT_TIME, BAD_ARRIVAL_TIME)

QUARANTINE_COLUMNS = ["seq", "event_id", "merchant_id", "event_time", "arrival_time", "problem"]


def problem(event_us: Column | str = "event_us", arrival_us: Column | str = "arrival_us") -> Column:
    """First failing check, or null for a valid record (needs parsed times)."""
    ev = F.col(event_us) if isinstance(event_us, str) else event_us
    ar = F.col(arrival_us) if isinstance(arrival_us, str) else arrival_us
    return (
        F.when(F.col("event_id").isNull(), F.lit(MISSING_EVENT_ID))
        .when(F.col("merchant_id").isNull(), F.lit(MISSING_MERCHANT_ID))
        .when(ev.isNull(), F.lit(BAD_EVENT_TIME))
        .when(ar.isNull(), F.lit(BAD_ARRIVAL_TIME))
    )


def with_checks(raw: DataFrame) -> DataFrame:
    """Add ``event_us`` and ``arrival_us`` (epoch microseconds, null when the
    text is invalid) and ``problem``.

    The parsed times come out of a one-row generator: a filter on them then
    stays above it instead of being rewritten onto the raw text, so each time
    is parsed once per record rather than once in the filter and again in the
    projection (the whole step stays in one code-generated stage).
    """
    parsed = F.inline(
        F.array(
            F.struct(
                epoch_micros(parse_utc("event_time")).alias("event_us"),
                epoch_micros(parse_utc("arrival_time")).alias("arrival_us"),
            )
        )
    )
    return raw.select("*", parsed).withColumn("problem", problem())


def quarantined(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Invalid records, each with its first problem."""
    cols = keep or [c for c in QUARANTINE_COLUMNS if c in raw.columns or c == "problem"]
    return with_checks(raw).where(F.col("problem").isNotNull()).select(*cols)


def valid_records(raw: DataFrame) -> DataFrame:
    """Valid records unchanged, plus their parsed times in epoch microseconds."""
    return with_checks(raw).where(F.col("problem").isNull()).drop("problem")
