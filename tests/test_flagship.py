import pytest
from pyspark.sql import functions as F

from conftest import at, bound, payments_df, timed_rows
from latepanes.operators.classify import classify
from latepanes.operators.typed import typed_records
from latepanes.plans.flagship import AUDIT_COLUMNS, totals_for_policy
from latepanes.plans.totals_paths import plain_totals
from latepanes.policy import WindowPolicy
from latepanes.sources.tables import POSITION


def totals(df, **kw):
    return {(r.merchant_id, r.window_start): r.total for r in totals_for_policy(df, WindowPolicy(**kw)).collect()}


def audit(df, **kw):
    p = WindowPolicy(**kw)
    return {r.seq: r for r in classify(typed_records(df, p.window_seconds), p, position=POSITION).collect()}


def table(azul0, azul2, verde0, verde1):
    return {
        ("m-azul", bound(0)): azul0,
        ("m-azul", bound(120)): azul2,
        ("m-verde", bound(0)): verde0,
        ("m-verde", bound(60)): verde1,
    }


@pytest.mark.parametrize(
    "kw, expected",
    [
        ({}, table(170000, 200000, 80000, 90000)),
        ({"allowed_lateness_seconds": 180}, table(170000, 200000, 110000, 90000)),
        ({"allowed_lateness_seconds": 160}, table(170000, 200000, 110000, 90000)),
        ({"allowed_lateness_seconds": 159}, table(170000, 200000, 80000, 90000)),
        ({"allowed_lateness_seconds": 0}, table(120000, 200000, 80000, 90000)),
        ({"deduplicate": False}, table(170000, 200000, 160000, 90000)),
    ],
)
def test_nine_payments_totals(nine, kw, expected):
    assert totals(nine, **kw) == expected


def test_plain_path_on_nine_payments(nine):
    got = {(r.merchant_id, r.window_start): r.total for r in plain_totals(nine).collect()}
    assert got == table(170000, 200000, 190000, 90000)


def test_nine_payments_audit(nine):
    a = audit(nine)
    reasons = {s: a[s].reason for s in a}
    assert reasons == {
        1: "accepted", 2: "accepted", 3: "not_confirmed", 4: "accepted", 5: "duplicate",
        6: "accepted", 7: "accepted", 8: "too_late", 9: "not_confirmed",
    }
    assert [s for s in a if a[s].revision] == [4]
    assert a[4].delay_seconds == 53.0 and a[8].delay_seconds == 169.0
    with_180 = audit(nine, allowed_lateness_seconds=180)
    assert with_180[8].accepted and with_180[8].revision


def test_audit_has_one_row_per_valid_input_and_totals_match(nine):
    p = WindowPolicy()
    rows = classify(typed_records(nine, 60), p, position=POSITION)
    assert rows.count() == 9
    accepted_sum = rows.where("accepted").agg(F.sum("amount")).first()[0]
    assert accepted_sum == sum(totals(nine).values())
    assert set(rows.select(*AUDIT_COLUMNS).columns) == set(AUDIT_COLUMNS)


def test_shared_id_across_merchants(spark):
    df = payments_df(spark, timed_rows([(1, "shared", "m-a", 5, 6, 10, "CONFIRMED"), (2, "shared", "m-b", 10, 11, 20, "CONFIRMED")]))
    assert totals(df) == {("m-a", bound(0)): 10, ("m-b", bound(0)): 20}


def test_boundaries(spark):
    rows = [
        (1, "a", "m", 0, 60, 1, "CONFIRMED"),  # arrives at window end: accepted revision
        (2, "b", "m", 0, 180, 2, "CONFIRMED"),  # exactly at the deadline: accepted
        (3, "c", "m", 0, 180.000001, 4, "CONFIRMED"),  # one microsecond past: too late
        (4, "d", "m", 30, 10, 8, "CONFIRMED"),  # arrives before the event: negative delay
        (5, "e", "m", 60, 61, 16, "CONFIRMED"),  # event on a bound: next window
    ]
    df = payments_df(spark, timed_rows(rows))
    a = audit(df)
    assert a[1].accepted and a[1].revision
    assert a[2].accepted and a[2].revision
    assert a[3].reason == "too_late"
    assert a[4].accepted and a[4].delay_seconds == -20.0 and not a[4].revision
    assert totals(df) == {("m", bound(0)): 11, ("m", bound(60)): 16}


def test_dedup_before_status_and_independent_flags(spark):
    rows = [
        (1, "x", "m", 0, 1, 5, "PENDING"),
        (2, "x", "m", 0, 2, 5, "CONFIRMED"),  # a rejected first copy still uses up the id
        (3, "y", "m", 0, 1, 7, "CONFIRMED"),
        (4, "y", "m", 0, 500, 7, "CONFIRMED"),  # duplicate and too late: reason duplicate
        (5, "z", "m", 0, 500, 9, "REJECTED"),  # rejected past the deadline: too late
        (6, "w", "m", 0, 1, 3, "confirmed"),  # case counts
        (7, "v", "m", 0, 1, 3, None),  # null status is not confirmed
    ]
    df = payments_df(spark, timed_rows(rows))
    a = audit(df)
    assert (a[1].reason, a[2].reason) == ("not_confirmed", "duplicate")
    assert a[4].duplicate and a[4].too_late and a[4].reason == "duplicate"
    assert a[5].reason == "too_late"
    assert a[6].reason == "not_confirmed" and a[7].reason == "not_confirmed"
    assert totals(df) == {("m", bound(0)): 7}


def test_one_id_in_two_windows_by_scope(spark):
    rows = [(1, "x", "m", 5, 6, 10, "CONFIRMED"), (2, "x", "m", 65, 66, 20, "CONFIRMED")]
    df = payments_df(spark, timed_rows(rows))
    assert totals(df) == {("m", bound(0)): 10}
    assert totals(df, dedup_scope="window") == {("m", bound(0)): 10, ("m", bound(60)): 20}


def test_repeated_record_gives_one_original(spark):
    # A record delivered twice under one seq: one original and one duplicate.
    row = (1, "x", "m", at(5), at(6), 10, "CONFIRMED")
    df = payments_df(spark, [row, row, (2, "y", "m", at(7), at(8), 1, "CONFIRMED")])
    a = classify(typed_records(df, 60), WindowPolicy(), position=POSITION).where(F.col("seq") == 1).collect()
    assert sorted(r.reason for r in a) == ["accepted", "duplicate"]
    assert totals(df) == {("m", bound(0)): 11}


def test_null_amounts_add_nothing(spark):
    rows = [(1, "a", "m", 5, 6, None, "CONFIRMED"), (2, "b", "m2", 5, 6, None, "CONFIRMED"), (3, "c", "m2", 7, 8, 4, "CONFIRMED")]
    df = payments_df(spark, timed_rows(rows))
    assert totals(df) == {("m", bound(0)): 0, ("m2", bound(0)): 4}


def test_invalid_rows_are_skipped_and_empty_input(spark):
    rows = [
        (1, None, "m", at(5), at(6), 1, "CONFIRMED"),
        (2, "b", None, at(5), at(6), 1, "CONFIRMED"),
        (3, "c", "m", "2026-07-24T13:00:05+00:00", at(6), 1, "CONFIRMED"),
        (4, "d", "m", at(5), "2026-02-30T13:00:05Z", 1, "CONFIRMED"),
        (5, "e", "m", at(5), at(6), 2, "CONFIRMED"),
    ]
    df = payments_df(spark, rows)
    assert totals(df) == {("m", bound(0)): 2}
    assert totals(df.limit(0)) == {}


def test_argument_checks():
    with pytest.raises(ValueError):
        WindowPolicy(window_seconds=0)
    with pytest.raises(ValueError):
        WindowPolicy(allowed_lateness_seconds=-5)
    WindowPolicy(allowed_lateness_seconds=0)
    with pytest.raises(ValueError):
        WindowPolicy(dedup_scope="global")
