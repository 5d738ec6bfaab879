from datetime import datetime

import pytest
from pyspark.sql import functions as F

from latepanes.functions.keys import idempotency_key
from latepanes.schema import RESULT_DELIVERIES
from latepanes.session import new_scratch_dir
from latepanes.sinks.deliveries import append_view, attempt_log, keyed, newest_per_key
from latepanes.sinks.upsert import UpsertSink

W0 = "2026-07-24T13:00:00+00:00"
W1 = "2026-07-24T13:01:00+00:00"


def test_upsert_twice_leaves_one_row_with_two_attempts(spark):
    result = spark.createDataFrame([("m-a", W0, W1, 30)], "merchant_id string, window_start string, window_end string, total long")
    result = result.withColumn("idempotency_key", idempotency_key())
    sink = UpsertSink(spark, new_scratch_dir(spark, "sink-test"))
    sink.publish(result, batch_id=0)
    sink.publish(result, batch_id=0)
    rows = sink.read().collect()
    assert len(rows) == 1 and rows[0].idempotency_key == "m-a|2026-07-24T13:00:00+00:00" and rows[0].total == 30
    attempts = sorted((r.attempt, r.operation) for r in sink.attempts().collect())
    assert attempts == [(1, "UPSERT"), (2, "UPSERT")]


def test_newer_batch_wins_and_replay_does_not_undo(spark):
    def batch(total):
        return spark.createDataFrame([("m-a", W0, W1, total)], "merchant_id string, window_start string, window_end string, total long").withColumn(
            "idempotency_key", idempotency_key()
        )
    sink = UpsertSink(spark, new_scratch_dir(spark, "sink-test"))
    sink.publish(batch(60), batch_id=1)
    sink.publish(batch(30), batch_id=2)  # a smaller, newer total replaces the larger one
    assert sink.read().first().total == 30
    sink.publish(batch(60), batch_id=1)  # an old batch replayed later
    assert sink.read().first().total == 30


def t(second):
    return datetime(2026, 7, 24, 13, 2, second)


def test_delivery_views(spark):
    rows = [
        (1, "m-a", W0, W1, 10, 0, "ON_TIME", t(1)),
        (1, "m-a", W0, W1, 11, 0, "ON_TIME", t(5)),  # retry with another total
        (1, "m-a", W0, W1, 11, 0, "ON_TIME", t(5)),  # same time: same attempt number
        (3, "m-a", W0, W1, 25, 1, "LATE", t(9)),
        (2, "m-a", W0, W1, 99, 0, "ON_TIME", t(20)),  # an older batch delivered later
        (1, None, W0, W1, 5, 0, "ON_TIME", t(1)),  # no merchant: rejected
        (1, "m-a", "2026-07-24T13:00:00Z", W1, 7, 0, "ON_TIME", t(1)),  # Z makes another key
    ]
    d = keyed(spark.createDataFrame(rows, RESULT_DELIVERIES))
    up = {r.idempotency_key: (r.total, r.batch_id) for r in newest_per_key(d).collect()}
    assert up == {"m-a|" + W0: (25, 3), "m-a|2026-07-24T13:00:00Z": (7, 1)}
    assert append_view(d).count() == 6
    attempts = sorted((r.batch_id, r.attempt) for r in attempt_log(d).where(F.col("idempotency_key") == "m-a|" + W0).collect())
    assert attempts == [(1, 1), (1, 2), (1, 2), (2, 1), (3, 1)]


def test_compaction_keeps_newest_rows(spark):
    def batch(key, total):
        return spark.createDataFrame([(key, W0, W1, total)], "merchant_id string, window_start string, window_end string, total long").withColumn(
            "idempotency_key", idempotency_key()
        )
    sink = UpsertSink(spark, new_scratch_dir(spark, "sink-test"))
    sink.publish(batch("m-a", 10), batch_id=1)
    sink.publish(batch("m-b", 20), batch_id=2)
    assert sink.compact() == 2
    sink.publish(batch("m-a", 15), batch_id=3)
    sink.publish(batch("m-b", 99), batch_id=1)  # an old batch replayed after compaction
    got = {r.merchant_id: r.total for r in sink.read().collect()}
    assert got == {"m-a": 15, "m-b": 20}


def test_interrupted_publish_leaves_the_first_one_readable(spark):
    rows = [("m-a", W0, W1, 10)]
    schema = "merchant_id string, window_start string, window_end string, total long"
    sink = UpsertSink(spark, new_scratch_dir(spark, "sink-test"))
    sink.publish(spark.createDataFrame(rows, schema).withColumn("idempotency_key", idempotency_key()), batch_id=1)
    fails = spark.createDataFrame(rows, schema).withColumn("idempotency_key", idempotency_key()).withColumn(
        "total", F.raise_error(F.lit("made up: the job dies while writing")).cast("long")
    )
    with pytest.raises(Exception, match="made up"):
        sink.publish(fails, batch_id=1)
    assert [row.total for row in sink.read().collect()] == [10]
