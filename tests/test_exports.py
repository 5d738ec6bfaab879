"""Totals over both feeds, landed folders and the run that builds all tables."""

import json

from conftest import at, bound, payments_df

from latepanes import schema
from latepanes.plans import exports, jsonl_jobs


def line(event_id, merchant, event, arrival, amount, status="CONFIRMED"):
    return json.dumps(
        {"event_id": event_id, "merchant_id": merchant, "event_time": at(event), "arrival_time": at(arrival), "amount": amount, "status": status}
    )


def test_a_payment_in_both_feeds_counts_for_the_log(spark, tmp_path):
    log = payments_df(spark, [(1, "a", "m", at(1), at(2), 10, "CONFIRMED"), (2, "b", "m", at(3), at(4), 5, "PENDING")])
    texts = [line("a", "m", 1, 2, 100), line("b", "m", 3, 4, 200), line("c", "m", 5, 6, 7), line("c", "n", 65, 66, 9), "{", ""]
    lines = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts, 1)], schema.PAYMENT_LINES)
    paths = exports.run_both_feeds(log, lines, str(tmp_path))
    rows = spark.read.parquet(paths["totals"]).collect()
    assert sorted(map(tuple, rows)) == [("m", bound(0), bound(60), 10, 7, 17), ("n", bound(60), bound(120), 0, 9, 9)]
    assert spark.read.parquet(paths["malformed_lines"]).count() == 1


def test_a_folder_of_files_gives_totals_wherever_it_is_cut(spark, tmp_path):
    texts = [line("a", "m", 1, 2, 10), "", line("a", "m", 1, 2, 99), "null", line("b", "m", 2, 500, 3), line("d", "m", 61, 62, 4)]
    expected = [("m", bound(0), bound(60), 10), ("m", bound(60), bound(120), 4)]
    for cut in (0, 2, 6):
        folder = tmp_path / f"landing{cut}" / "day"
        folder.mkdir(parents=True)
        for name, part in (("1.jsonl", texts[:cut]), ("2.jsonl", texts[cut:])):
            (folder / name).write_text("".join(text + "\n" for text in part))
        out = tmp_path / f"out{cut}"
        rows = jsonl_jobs.landed_folder_totals(spark, str(folder.parent), str(out)).collect()
        assert sorted(map(tuple, rows)) == expected
        assert spark.read.parquet(f"{out}/event_audit").count() == 4


def test_a_rerun_replaces_the_payment_tables(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    manifests = [sorted(map(tuple, exports.build_tables(spark, folder, str(tmp_path)).collect())) for _ in range(2)]
    assert manifests[0] == manifests[1] and len(manifests[0]) == 8
    rows = {name: n for name, n, *_ in manifests[0]}
    assert rows["validate_payments"] + rows["typed_payments"] == spark.read.parquet(f"{folder}/payments.parquet").count()
    assert rows["event_audit"] == rows["typed_payments"]
    assert {name for name, _, _, amount in manifests[0] if amount is None} == {"validate_payments", "event_audit"}
