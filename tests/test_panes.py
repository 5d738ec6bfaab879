from conftest import bound, payments_df, timed_rows
from latepanes.operators import panes
from latepanes.operators import panes as panes_mod
from latepanes.operators.classify import first_classified
from latepanes.operators.typed import typed_records
from latepanes.policy import WindowPolicy


def _accepted(spark, rows):
    p = WindowPolicy(dedup_scope="window")
    return first_classified(typed_records(payments_df(spark, timed_rows(rows)), 60), p).where("accepted")


def test_on_time_then_late_pane(spark):
    # 10 and 20 arrive in time; 30 arrives after the window closed.
    acc = _accepted(spark, [(1, "a", "m-a", 5, 6, 10, "CONFIRMED"), (2, "b", "m-a", 20, 21, 20, "CONFIRMED"), (3, "c", "m-a", 40, 70, 30, "CONFIRMED")])
    hist = panes.pane_history(acc, early_delay_seconds=None).orderBy("pane_index").collect()
    assert [(r.pane_index, r.pane_timing, r.total) for r in hist] == [(0, "ON_TIME", 30), (1, "LATE", 60)]


def test_early_panes_accumulate_per_tick(spark):
    acc = _accepted(spark, [(1, "a", "m", 5, 6, 10, "CONFIRMED"), (2, "b", "m", 7, 8, 1, "CONFIRMED"), (3, "c", "m", 20, 31, 20, "CONFIRMED"), (4, "d", "m", 50, 61, 5, "CONFIRMED"), (5, "e", "m", 30, 65, 7, "CONFIRMED")])
    early = sorted((r.tick_end_us, r.total) for r in panes.early_panes(acc, 10).collect())
    assert [t for _, t in early] == [11, 31]
    hist = panes.pane_history(acc, 10).orderBy("pane_index").collect()
    assert [(r.pane_timing, r.total) for r in hist] == [("EARLY", 11), ("EARLY", 31), ("ON_TIME", 31), ("LATE", 36), ("LATE", 43)]
    assert hist[-1].total == 43
    assert all(r.window_start_us == hist[0].window_start_us for r in hist)
    assert bound(0).startswith("2026-07-24T13:00:00")


def test_late_pane_buckets_do_not_change_results(spark):
    rows = [(1, "a", "m", 5, 6, 10, "CONFIRMED")]
    # Many late records, several sharing an arrival instant (ties by seq).
    for n in range(2, 30):
        rows.append((n, f"x{n}", "m", 10, 60 + (n % 7) * 0.0005 + (n // 7), n, "CONFIRMED"))
    acc = _accepted(spark, rows)
    def panes(b):
        return sorted((r.seq, r.late_rank, r.total) for r in panes_mod.late_panes(acc, bucket_micros=b).collect())
    assert panes(1) == panes(1_000) == panes(10**9)
    hist = [r.total for r in panes_mod.pane_history(acc, None).orderBy("pane_index").collect()]
    assert hist == sorted(hist) and hist[-1] == 10 + sum(range(2, 30))
