"""The streaming job against the batch jobs: restarts, late copies, level cost."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import at, bound, payments_df, timed_rows
from latepanes import schema
from latepanes.functions.timestamps import format_bound
from latepanes.operators import panes as pane_ops
from latepanes.operators.classify import first_classified
from latepanes.operators.typed import typed_records
from latepanes.plans.flagship import totals_for_policy
from latepanes.plans.totals_paths import plain_totals
from latepanes.session import scratch_root
from latepanes.streaming import jobs

POLICY = jobs.STREAM_POLICY
PANE = ["merchant_id", "window_start_us", "pane_index", "pane_timing", "total"]


def made_up():
    """A log in arrival order, as the ingestion log is written."""
    events = []
    for minute in range(8):
        for i in range(6):
            ev = minute * 60 + i * 9
            arr = ev + (1 if i % 3 else 75)  # every third arrives after its window closed
            events.append((f"p{minute}-{i}", f"m{i % 2}", ev, arr, 10 + i, "CONFIRMED" if i != 4 else "PENDING"))
        events.append((f"p{minute}-0", "m0", minute * 60, minute * 60 + 130, 99, "CONFIRMED"))  # a resend
        events.append((f"p{minute}-late", "m1", minute * 60 + 1, minute * 60 + 300, 7, "CONFIRMED"))  # too late
    events.sort(key=lambda e: e[3])
    rows = [(n + 1, *e) for n, e in enumerate(events)]
    rows.append(rows[5])  # a record delivered twice
    return sorted(timed_rows(rows), key=lambda r: r[0])


def land(spark, rows, folder):
    spark.createDataFrame(rows, schema.PAYMENTS).coalesce(1).write.mode("append").parquet(folder)


def new_root(spark):
    return f"{scratch_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"


def totals_of(ledger):
    return {(r.merchant_id, r.window_start): r.total for r in ledger.window_totals().collect()}


def batch_totals(spark, rows):
    return {(r.merchant_id, r.window_start): r.total for r in totals_for_policy(payments_df(spark, rows), POLICY).collect()}


def sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def batch_panes(spark, rows):
    accepted = first_classified(typed_records(payments_df(spark, rows), 60), POLICY).where("accepted")
    return sorted_rows(pane_ops.pane_history(accepted, early_delay_seconds=None), *PANE)


def test_all_tables_equal_batch_after_a_restart(spark):
    invalid = (10_000, "bad", "m0", "2026-07-24T13:00:05+00:00", at(6), 5, "CONFIRMED")
    rows, root = [*made_up(), invalid], new_root(spark)
    for part in (rows[:30], rows[30:]):
        land(spark, part, f"{root}/landing")
        job = jobs.PaymentStreamJob(spark, root, keep_panes=True, keep_appended=True)
        jobs.run(job.start(f"{root}/landing"))
    ledger = job.ledger
    ledger.finish()
    assert totals_of(ledger) == batch_totals(spark, rows)
    assert ledger.records.read().count() == len(rows) - 1
    assert [r.problem for r in ledger.quarantine().collect()] == ["bad_event_time"]
    assert sorted_rows(ledger.panes.read(), *PANE) == batch_panes(spark, rows)
    logged = ["idempotency_key", "total"]
    assert sorted_rows(ledger.attempts(), *logged) == sorted_rows(spark.read.parquet(ledger.path("appended")), *logged)


@pytest.mark.parametrize("cut", [1, 33])
def test_history_hands_its_payments_to_the_stream(spark, cut):
    rows, root = made_up(), new_root(spark)
    job = jobs.PaymentStreamJob(spark, root)
    job.load_history(payments_df(spark, rows[:cut]))
    for part in (rows[cut : cut + 9], rows[cut + 9 :]):
        land(spark, part, f"{root}/landing")
        jobs.run(jobs.PaymentStreamJob(spark, root).start(f"{root}/landing"))
    assert totals_of(job.ledger) == batch_totals(spark, rows)
    history = {(r.merchant_id, r.window_start): r.total for r in job.ledger.window_totals(before=0).collect()}
    assert history == batch_totals(spark, rows[:cut])


def test_plain_totals_over_several_runs_equal_batch_and_hold_no_state(spark):
    rows, root = made_up(), new_root(spark)
    for part in (rows[:20], rows[20:21], rows[21:]):
        land(spark, part, f"{root}/landing")
        query = jobs.start_plain_totals(spark, f"{root}/landing", root)
        jobs.run(query)
        assert not query.lastProgress["stateOperators"]
    columns = ["merchant_id", "window_start", "window_end", "total"]
    assert sorted_rows(jobs.StreamTotals(spark, f"{root}/totals").read(), *columns) == sorted_rows(plain_totals(payments_df(spark, rows)), *columns)


def test_plain_totals_take_files_that_landed_together_in_one_batch(spark):
    rows, root = made_up(), new_root(spark)
    for start in range(0, len(rows), 20):
        land(spark, rows[start : start + 20], f"{root}/landing")
    query = jobs.start_plain_totals(spark, f"{root}/landing", root, files_per_batch=10)
    jobs.run(query)
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]


def shuffles(df):
    """The shuffles of a plan that joins without broadcasting, each counted once."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    previous = df.sparkSession.conf.get(threshold)
    df.sparkSession.conf.set(threshold, "-1")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.set(threshold, previous)
    return plan.count("Exchange hashpartitioning")


def test_on_time_panes_are_joined_by_window_without_another_shuffle(spark):
    accepted = first_classified(typed_records(payments_df(spark, made_up()), 60), POLICY).where("accepted")
    panes = pane_ops.on_time_panes(accepted)
    other = panes.select("merchant_id", "window_start_us", F.col("total").alias("other"))
    assert shuffles(panes.join(other, ["merchant_id", "window_start_us"])) == 2 * shuffles(panes)


def test_payments_behind_the_watermark_are_accounted_for(spark):
    root = new_root(spark)
    batches = [[(0, "a", 1), (1, "b", 2000)], [(2, "c", 2001)], [(3, "d", 5), (4, "e", 2002), (5, "f", 8)], [(6, "g", 9), (7, "h", 2100)]]
    for batch in batches:
        land(spark, timed_rows([(seq, event, "m", second, second, 1, "CONFIRMED") for seq, event, second in batch]), f"{root}/landing")
        jobs.run(jobs.start_watermark_totals(spark, f"{root}/landing", root))
    dropped = jobs.dropped_payments(spark, f"{root}/landing", root).collect()
    assert [(r.landed, r.counted, r.dropped) for r in dropped] == [(4, 1, 3)]
    counted = jobs.StreamTotals(spark, f"{root}/totals").read().agg(F.sum("payments")).first()[0]
    assert counted + 3 == sum(map(len, batches))


def test_inbox_files_count_in_the_order_of_their_names_whatever_they_are_called(spark, tmp_path):
    line = lambda event, status, amount: (
        f'{{"event_id": "{event}", "merchant_id": "m", "event_time": "{at(1)}", "arrival_time": "{at(2)}", "status": "{status}", "amount": {amount}}}'
    )
    inbox = tmp_path / "in box"
    inbox.mkdir()
    # The second file was written first, but its name comes last.
    (inbox / "b é+1.jsonl").write_text(line("x", "CONFIRMED", 5) + "\n\n" + line("y", "CONFIRMED", 7) + "\r\nnot json\n")
    (inbox / "a.jsonl").write_text(line("x", "PENDING", 5))
    job = jobs.PaymentStreamJob(spark, new_root(spark))
    query = job.start_inbox(str(inbox))
    query.processAllAvailable()
    (inbox / "c.jsonl").write_text(line("z", "CONFIRMED", 100) + "\n" + line("y", "CONFIRMED", 7) + "\n")
    query.processAllAvailable()
    query.stop()
    assert list(totals_of(job.ledger).values()) == [107]
    assert sorted_rows(job.ledger.records.read(), "source", "seq", "reason") == [
        ("a.jsonl", 1, "not_confirmed"), ("b é+1.jsonl", 1, "duplicate"), ("b é+1.jsonl", 3, "accepted"),
        ("c.jsonl", 1, "accepted"), ("c.jsonl", 2, "duplicate"),
    ]
    malformed = spark.read.parquet(f"{job.root}/malformed").collect()
    assert [(r.file_name, r.line_no, r.line) for r in malformed] == [("b é+1.jsonl", 4, "not json")]


def test_corrected_totals_stand_until_new_payments_raise_them(spark):
    # p1 is resent into the next minute, p2 into one that has nothing else.
    first = timed_rows([
        (1, "p1", "m", 5, 6, 10, "CONFIRMED"), (2, "p1", "m", 65, 66, 10, "CONFIRMED"), (3, "p3", "m", 70, 71, 5, "CONFIRMED"),
        (4, "p2", "m", 8, 9, 7, "CONFIRMED"), (5, "p2", "m", 125, 126, 7, "CONFIRMED"),
    ])
    more = timed_rows([(6, "p4", "m", 80, 81, 1, "CONFIRMED"), (7, "p5", "m", 130, 131, 2, "CONFIRMED")])
    job = jobs.PaymentStreamJob(spark, new_root(spark))
    job.ledger.take(payments_df(spark, first), 0)
    log = payments_df(spark, first)
    fixed = sorted_rows(job.correct_totals(log), "stream_total", "corrected_total")
    assert sorted(fixed, key=str) == [(15, 5), (7, None)]
    corrected = {("m", bound(0)): 17, ("m", bound(60)): 5}
    assert totals_of(job.ledger) == corrected
    assert job.correct_totals(log).isEmpty()
    job.ledger.take(payments_df(spark, first), 0)  # the batch from before is taken again
    assert totals_of(job.ledger) == corrected
    job.ledger.take(payments_df(spark, more), 1)
    assert totals_of(job.ledger) == {("m", bound(0)): 17, ("m", bound(60)): 6, ("m", bound(120)): 2}
    assert job.correct_totals(payments_df(spark, [*first, *more])).isEmpty()
