"""Each batch job against its reference SQL in DuckDB, on the smallest tables
and on the small tables with nulls, repeated rows and repeated keys."""

import math
import os

import duckdb
import pandas as pd
import pytest

from latepanes.plans import audit_reports, dedup_reports, exports, flagship, lateness_reports, panes, sink_jobs, skew_reports, totals_paths

CASES = [
    (flagship, "payment_totals"), (flagship, "event_audit"), (flagship, "audit_summary"),
    (flagship, "validate_payments"), (flagship, "quarantine_summary"), (flagship, "typed_payments"),
    (flagship, "totals_lateness_180"), (flagship, "totals_no_dedup"), (flagship, "totals_window_dedup"),
    (totals_paths, "windowed_totals"),
    (dedup_reports, "dedup_payments"), (dedup_reports, "dedup_in_window"), (dedup_reports, "dedup_scope_diff"),
    (dedup_reports, "duplicate_groups"), (dedup_reports, "shared_event_ids"), (dedup_reports, "dedup_savings"),
    (dedup_reports, "status_upgrades"), (dedup_reports, "dedup_state_timeline"), (exports, "ordered_totals_export"),
    (lateness_reports, "lateness_sweep"), (lateness_reports, "lateness_for_target"),
    (lateness_reports, "too_late_amounts"), (lateness_reports, "late_revisions"),
    (lateness_reports, "clock_skew_events"), (lateness_reports, "merchant_lateness_profile"),
    (lateness_reports, "revision_impact"), (lateness_reports, "policy_tradeoffs"),
    (audit_reports, "rejected_events"), (audit_reports, "window_reason_counts"),
    (audit_reports, "merchant_reason_counts"), (audit_reports, "hourly_audit_counts"),
    (audit_reports, "merchant_daily_totals"), (audit_reports, "status_profile"), (skew_reports, "hot_key_profile"),
    (audit_reports, "merchant_id_variants"), (audit_reports, "path_reconciliation"),
    (panes, "panes_on_time"), (panes, "panes_late"), (panes, "panes_early"), (panes, "pane_history"),
    (sink_jobs, "sink_upsert"), (sink_jobs, "sink_append"), (sink_jobs, "sink_attempt_log"),
    (sink_jobs, "conflicting_retries"), (sink_jobs, "retry_summary"), (sink_jobs, "retry_inflation"),
    (sink_jobs, "sink_change_feed"),
]
TABLES = ["payments", "payment_lines", "result_deliveries", "policies"]


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "NULL"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else v
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return str(ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts)
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str(list(v))
    return str(v)


def _sort_key(row):
    return tuple(f"{c:.3f}" if isinstance(c, float) else c for c in row)


def _norm(df):
    df = df.astype(object)
    for c in df.columns:
        df[c] = df[c].map(_cell)
    return sorted(map(tuple, df.values.tolist()), key=_sort_key)


def _same(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if not (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("module, name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, tables, module, name):
    folder, con = tables
    got = getattr(module, name)(spark, folder).toPandas()
    exp = con.execute(getattr(module, name.upper() + "_SQL")).df()[list(got.columns)]
    assert _same(_norm(got), _norm(exp))
