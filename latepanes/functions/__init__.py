"""Column functions: UTC time text, windows, delays and sink keys."""

from latepanes.functions.keys import idempotency_key, require_key_fields
from latepanes.functions.timestamps import (
    BOUND_FORMAT,
    UTC_TEXT_PATTERN,
    delay_seconds,
    epoch_micros,
    floor_to_window,
    format_bound,
    micros_to_timestamp,
    parse_utc,
    window_end_micros,
)

__all__ = [
    "BOUND_FORMAT",
    "UTC_TEXT_PATTERN",
    "delay_seconds",
    "epoch_micros",
    "floor_to_window",
    "format_bound",
    "idempotency_key",
    "micros_to_timestamp",
    "parse_utc",
    "require_key_fields",
    "window_end_micros",
]
