"""Building blocks of the DuckDB reference SQL that tests compare jobs with.

Each query's reference SQL is a constant beside the query's code; these are
the shared common table expressions it is assembled from.  The SQL states the
rules directly (row_number for "first in seq order"), which is a different
route from the Spark jobs, so agreement is evidence.
"""

from __future__ import annotations

_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?Z"


def parse_utc_sql(c: str) -> str:
    """Epoch microseconds of valid UTC text ``c``, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '{_TIME_RE}') "
        f"AND CAST(substr({c}, 12, 2) AS INT) < 24 AND CAST(substr({c}, 15, 2) AS INT) < 60 "
        f"AND (length({c}) = 17 OR CAST(substr({c}, 18, 2) AS INT) < 60) "
        f"THEN epoch_us(try_cast(substr({c}, 1, 10) || ' ' || substr({c}, 12, 5) || "
        f"CASE WHEN length({c}) = 17 THEN ':00' ELSE substr({c}, 17, length({c}) - 17) END AS TIMESTAMP)) END"
    )


def bound_sql(us: str) -> str:
    return f"strftime(make_timestamp({us}), '%Y-%m-%dT%H:%M:%S+00:00')"


def valid_cte(source: str = "payments") -> str:
    """CTEs ``parsed`` (every row with event_us, arrival_us, problem) and
    ``valid`` (rows without a problem)."""
    return f"""
parsed AS (
  SELECT s.*,
    {parse_utc_sql('s.event_time')} AS event_us,
    {parse_utc_sql('s.arrival_time')} AS arrival_us
  FROM {source} s
),
checked AS (
  SELECT *,
    CASE WHEN event_id IS NULL THEN 'missing_event_id'
         WHEN merchant_id IS NULL THEN 'missing_merchant_id'
         WHEN event_us IS NULL THEN 'bad_event_time'
         WHEN arrival_us IS NULL THEN 'bad_arrival_time' END AS problem
  FROM parsed
),
valid AS (SELECT * FROM checked WHERE problem IS NULL)"""


def classified_cte(window_seconds: int = 60, lateness_seconds: int = 120, dedup: str = "merchant",
                   source: str = "payments", order: str = "seq") -> str:
    """``valid`` plus ``classified``: each valid row with ws, we (window bounds
    in microseconds), delay_seconds, duplicate, too_late, accepted, revision,
    reason.  ``dedup`` is 'merchant', 'window' or 'none'."""
    w = window_seconds * 1_000_000
    lat = lateness_seconds * 1_000_000
    if dedup == "none":
        dup = "FALSE"
    else:
        part = "merchant_id, event_id" + (", ws" if dedup == "window" else "")
        dup = f"row_number() OVER (PARTITION BY {part} ORDER BY {order}) > 1"
    return valid_cte(source) + f""",
windowed AS (
  SELECT *, event_us - (((event_us % {w}) + {w}) % {w}) AS ws
  FROM valid
),
flagged AS (
  SELECT *, ws + {w} AS we,
    (arrival_us - event_us) / 1000000.0 AS delay_seconds,
    {dup} AS duplicate,
    arrival_us > ws + {w} + {lat} AS too_late
  FROM windowed
),
classified AS (
  SELECT *,
    (NOT duplicate AND NOT too_late AND status IS NOT DISTINCT FROM 'CONFIRMED') AS accepted,
    (NOT duplicate AND NOT too_late AND status IS NOT DISTINCT FROM 'CONFIRMED' AND arrival_us >= we) AS revision,
    CASE WHEN duplicate THEN 'duplicate' WHEN too_late THEN 'too_late'
         WHEN status IS DISTINCT FROM 'CONFIRMED' THEN 'not_confirmed' ELSE 'accepted' END AS reason
  FROM flagged
)"""


def totals_sql(window_seconds: int = 60, lateness_seconds: int = 120, dedup: str = "merchant",
               source: str = "payments", order: str = "seq") -> str:
    return "WITH " + classified_cte(window_seconds, lateness_seconds, dedup, source, order) + f"""
SELECT merchant_id, {bound_sql('ws')} AS window_start, {bound_sql('we')} AS window_end,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
FROM classified WHERE accepted
GROUP BY merchant_id, ws, we"""
