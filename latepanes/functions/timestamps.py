"""Column functions for UTC time text, epoch-aligned windows and delays.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen.  Instants are handled as epoch microseconds (``unix_micros``) so that
window arithmetic is exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: date, 'T' or one space, hh:mm, optional :ss, optional
# 1-6 fraction digits after the seconds, and a capital Z with nothing after.
UTC_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?Z\z"

# Length of the minute-only form YYYY-MM-DDTHH:MMZ, which gets ':00' added
# before the cast.
_MINUTE_FORM_LENGTH = 17

# Window bounds and ticks are printed like 2026-03-02T10:15:00+00:00.
BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """The instant a UTC time text names, or null when the text is invalid.

    The pattern fixes the shape; Spark's string-to-timestamp cast then checks
    the calendar (no 30 February, hour 24 or second 60) and reads the Z as
    UTC whatever the session time zone.
    """
    t = _col(text)
    padded = F.when(
        F.length(t) == _MINUTE_FORM_LENGTH, F.concat(F.substring(t, 1, _MINUTE_FORM_LENGTH - 1), F.lit(":00Z"))
    ).otherwise(t)
    return F.when(t.rlike(UTC_TEXT_PATTERN), padded.try_cast("timestamp"))


def text_form(text: Column | str) -> Column:
    """How a valid UTC time text is written: its length, negative with a space
    before the time.  ``utc_text`` gives the same text back from the instant."""
    t = _col(text)
    return F.when(F.substring(t, 11, 1) == "T", F.length(t)).otherwise(-F.length(t))


def utc_text(micros: Column | str, form: Column | str) -> Column:
    """The time text of an instant in a given form (UTC session)."""
    m, f = _col(micros), _col(form)
    fraction = F.pmod(m, F.lit(MICROS_PER_SECOND))
    seconds = F.timestamp_micros(m - fraction).cast("string")
    between = F.when(f > 0, F.lit("T")).otherwise(F.lit(" "))
    full = F.concat(
        F.substring(seconds, 1, 10), between, F.substring(seconds, 12, 8), F.lit("."), F.lpad(fraction.cast("string"), 6, "0")
    )
    return F.concat(full.substr(F.lit(1), F.abs(f) - 1), F.lit("Z"))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def floor_to_window(micros: Column | str, window_seconds: int) -> Column:
    """Start (epoch microseconds) of the epoch-aligned window holding ``micros``."""
    m = _col(micros)
    size = F.lit(window_seconds * MICROS_PER_SECOND)
    return m - F.pmod(m, size)


def window_end_micros(start_micros: Column | str, window_seconds: int) -> Column:
    return _col(start_micros) + F.lit(window_seconds * MICROS_PER_SECOND)


def micros_to_timestamp(micros: Column | str) -> Column:
    return F.timestamp_micros(_col(micros))


def format_bound(micros: Column | str) -> Column:
    """Epoch microseconds as ``YYYY-MM-DDTHH:MM:SS+00:00`` (UTC session)."""
    return F.date_format(F.timestamp_micros(_col(micros)), BOUND_FORMAT)


def delay_seconds(arrival_micros: Column | str, event_micros: Column | str) -> Column:
    """Arrival minus event time in seconds; fractional and possibly negative."""
    return (_col(arrival_micros) - _col(event_micros)) / F.lit(float(MICROS_PER_SECOND))
