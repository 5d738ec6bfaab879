"""Queries without reference SQL, checked against brute force or their laws
on the smallest tables."""

import math
import os

import duckdb
from pyspark.sql import functions as F

from latepanes.plans import audit_reports, flagship, incremental, lateness_reports, sink_jobs
from latepanes.plans.sql_common import valid_cte
from latepanes.session import new_scratch_dir


def _folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_incremental_merge_equals_whole_table_for_any_split(spark, data_root):
    folder = _folder(data_root)
    expected = sorted(map(tuple, flagship.payment_totals(spark, folder).collect()))
    raw = flagship.common.payments(spark, folder)
    job = incremental.IncrementalTotals(spark, new_scratch_dir(spark, "incremental-test"))
    runs = incremental.split_runs(raw, 3)
    job.process(runs[0])
    job.process(runs[0])  # rerunning a finished run changes nothing
    job.process(runs[1])
    job.process(raw)  # everything again: only the unseen tail is new
    assert sorted(map(tuple, job.totals().collect())) == expected


def test_distinct_ids_within_five_percent(spark, data_root):
    folder = _folder(data_root)
    got = {(r.merchant_id, r.day): r.approx_ids for r in audit_reports.distinct_ids_approx(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payments AS SELECT * FROM '{folder}/payments.parquet'")
    exact = con.execute(
        "WITH " + valid_cte() + " SELECT merchant_id, CAST(make_timestamp(event_us) AS DATE), count(DISTINCT event_id) "
        "FROM valid GROUP BY 1, 2"
    ).fetchall()
    assert len(exact) == len(got)
    for m, day, n in exact:
        approx = got[(m, day)]
        assert abs(approx - n) <= (5 if n < 100 else 0.05 * n), (m, day, n, approx)


def test_delay_quantiles_are_delays_of_the_right_rank(spark, data_root):
    folder = _folder(data_root)
    got = {r.merchant_id: r for r in lateness_reports.delay_quantiles(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payments AS SELECT * FROM '{folder}/payments.parquet'")
    rows = con.execute("WITH " + valid_cte() + " SELECT merchant_id, (arrival_us - event_us) / 1000000.0 FROM valid").fetchall()
    delays = {}
    for m, d in rows:
        delays.setdefault(m, []).append(d)
    assert set(delays) == set(got)
    for m, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[m].rows == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            exact_rank = next(i + 1 for i, d in enumerate(ds) if i + 1 >= q * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack, (m, q)


def test_sink_as_of_last_batch_equals_sink(spark, data_root):
    folder = _folder(data_root)
    last = flagship.common.result_deliveries(spark, folder).agg(F.max("batch_id")).first()[0]
    as_of = sorted(map(tuple, sink_jobs.sink_as_of_batch(spark, folder, last).collect()))
    assert as_of == sorted(map(tuple, sink_jobs.sink_upsert(spark, folder).collect()))
    earlier = sink_jobs.sink_as_of_batch(spark, folder, last // 2)
    assert earlier.where(F.col("batch_id") > last // 2).count() == 0


def test_publish_totals_has_one_row_per_total(spark, data_root):
    folder = _folder(data_root)
    assert sink_jobs.publish_totals(spark, folder, attempts=3).count() == flagship.payment_totals(spark, folder).count()
