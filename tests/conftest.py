import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

from latepanes import schema
from latepanes.sources.tables import add_row_position

BASE = datetime(2026, 7, 24, 13, 0, 0, tzinfo=timezone.utc)


def at(seconds: float) -> str:
    """UTC text for BASE + seconds, with a Z."""
    t = BASE + timedelta(seconds=seconds)
    text = t.strftime("%Y-%m-%dT%H:%M:%S")
    if t.microsecond:
        text += f".{t.microsecond:06d}"
    return text + "Z"


def bound(seconds: int) -> str:
    return (BASE + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S+00:00")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[4]")
        .appName("latepanes-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def payments_df(spark, rows):
    """Raw payment rows: (seq, event_id, merchant_id, event_time, arrival_time, amount, status)."""
    return add_row_position(spark.createDataFrame(rows, schema.PAYMENTS))


# Nine sample payments (seconds after 13:00 UTC).
NINE = [
    (1, "p-001", "m-azul", 5, 6, 120000, "CONFIRMED"),
    (2, "p-002", "m-verde", 18, 20, 80000, "CONFIRMED"),
    (3, "p-003", "m-azul", 72, 74, 55000, "PENDING"),
    (4, "p-004", "m-azul", 42, 95, 50000, "CONFIRMED"),
    (5, "p-002", "m-verde", 18, 101, 80000, "CONFIRMED"),
    (6, "p-005", "m-verde", 104, 106, 90000, "CONFIRMED"),
    (7, "p-006", "m-azul", 122, 123, 200000, "CONFIRMED"),
    (8, "p-007", "m-verde", 51, 220, 30000, "CONFIRMED"),
    (9, "p-008", "m-azul", 147, 150, 75000, "REJECTED"),
]


def timed_rows(rows):
    return [(s, e, m, at(ev), at(ar), a, st) for s, e, m, ev, ar, a, st in rows]


@pytest.fixture
def nine(spark):
    return payments_df(spark, timed_rows(NINE))
