"""The sink's idempotency key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_FIELDS = ("merchant_id", "window_start")


def idempotency_key(merchant_id: Column | str = "merchant_id", window_start: Column | str = "window_start") -> Column:
    """``merchant_id|window_start`` with no escaping.

    ``concat`` (not ``concat_ws``) so a null field gives a null key instead of
    silently dropping the field.
    """
    m = F.col(merchant_id) if isinstance(merchant_id, str) else merchant_id
    w = F.col(window_start) if isinstance(window_start, str) else window_start
    return F.concat(m, F.lit("|"), w)


def require_key_fields(df: DataFrame, fields: tuple[str, ...] = KEY_FIELDS) -> None:
    """Raise before any write when the key columns are missing."""
    missing = sorted(set(fields) - set(df.columns))
    if missing:
        raise ValueError(f"missing key fields: {', '.join(missing)}")
