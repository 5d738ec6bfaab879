from datetime import datetime, timedelta, timezone

import pytest
from latepanes.functions.timestamps import epoch_micros, floor_to_window, format_bound, parse_utc

VALID = {
    "2026-03-02T10:15Z": "2026-03-02 10:15:00",
    "2026-03-02T10:15:07Z": "2026-03-02 10:15:07",
    "2026-03-02 10:15:07Z": "2026-03-02 10:15:07",
    "2026-03-02T10:15:07.5Z": "2026-03-02 10:15:07.5",
    "2026-03-02T10:15:07.123456Z": "2026-03-02 10:15:07.123456",
    "2024-02-29T23:59:59Z": "2024-02-29 23:59:59",
}
INVALID = [
    None, "", "2026-03-02T10:15:07+00:00", "2026-03-02T10:15:07", "2026-03-02T10:15:07z",
    " 2026-03-02T10:15:07Z", "2026-03-02T10:15:07Z ", "2026-02-30T10:15:00Z", "2026-03-02T24:00:00Z",
    "2026-03-02T23:60:00Z", "2026-03-02T23:59:60Z", "2026-03-02T10:15:07.1234567Z", "2026-3-2T10:15:07Z",
    "1772500000", "03/03/2026 10:15:00", "2026-03-02T10:15:07Z\n", "2026-03-02T10:15.5Z", "2026-03-02  10:15:07Z",
]


def _micros(text):
    t = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def test_valid_texts_parse_to_utc_instants(spark):
    df = spark.createDataFrame([(k,) for k in VALID], "s string")
    got = {r.s: r.t for r in df.select("s", epoch_micros(parse_utc("s")).alias("t")).collect()}
    for text, expected in VALID.items():
        assert got[text] == _micros(expected), text


def test_invalid_texts_give_null(spark):
    df = spark.createDataFrame([(k,) for k in INVALID], "s string")
    got = df.select("s", parse_utc("s").alias("t")).collect()
    assert all(r.t is None for r in got), [r.s for r in got if r.t is not None]


@pytest.mark.parametrize(
    "text, start",
    [
        ("2026-07-24T13:00:42Z", "2026-07-24T13:00:00+00:00"),
        ("2026-07-24T13:01:00Z", "2026-07-24T13:01:00+00:00"),  # a bound opens the next window
        ("2026-07-24T13:00:59.999999Z", "2026-07-24T13:00:00+00:00"),
        ("1969-12-31T23:59:30Z", "1969-12-31T23:59:00+00:00"),  # floors before the epoch too
    ],
)
def test_window_floor(spark, text, start):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(format_bound(floor_to_window(epoch_micros(parse_utc("s")), 60)).alias("w")).first()
    assert row.w == start
