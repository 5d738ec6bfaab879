"""Incremental totals for awkward splits and after a crash."""

import pytest

from conftest import at, payments_df
from latepanes.plans.flagship import totals_for_policy
from latepanes.plans.incremental import IncrementalTotals
from latepanes.policy import DEFAULT_POLICY
from latepanes.session import new_scratch_dir


def payment(seq, event_id, amount, status="CONFIRMED"):
    return (seq, event_id, "m", at(5), at(6), amount, status)


FIRST_REJECTED = [payment(1, "a", 1, "REJECTED")]
RESENT = [payment(2, "b", 10), payment(3, "b", 10)]
ONLY_RESENT = [payment(4, "b", 10), payment(5, "a", 1)]
LAST = [payment(6, "c", 5)]


def same_as_whole(spark, job, rows):
    whole = totals_for_policy(payments_df(spark, rows), DEFAULT_POLICY)
    return sorted(map(tuple, job.totals().collect())) == sorted(map(tuple, whole.collect()))


def test_runs_without_anything_new_or_accepted(spark):
    job, rows = IncrementalTotals(spark, new_scratch_dir(spark, "incremental-test")), []
    for part in (FIRST_REJECTED, RESENT, ONLY_RESENT, LAST):
        rows += part
        assert job.process(payments_df(spark, part)) >= 0
        assert same_as_whole(spark, job, rows)


@pytest.mark.parametrize("step", ["_merge", "_note"])
def test_retry_with_more_rows_after_a_crash(spark, monkeypatch, step):
    job = IncrementalTotals(spark, new_scratch_dir(spark, "incremental-test"))
    done = getattr(IncrementalTotals, step)

    def dies(self, *args):
        # Made up for the test: the process ends after the merge, or before it is noted.
        if step == "_merge":
            done(self, *args)
            raise RuntimeError("crash")
        if args[0] == "progress":
            raise RuntimeError("crash")
        done(self, *args)

    monkeypatch.setattr(IncrementalTotals, step, dies)
    with pytest.raises(RuntimeError):
        job.process(payments_df(spark, RESENT))
    monkeypatch.undo()
    job.process(payments_df(spark, RESENT + ONLY_RESENT + LAST))
    assert same_as_whole(spark, job, RESENT + ONLY_RESENT + LAST)
