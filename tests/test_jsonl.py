import pytest
from pyspark.sql import functions as F

from conftest import at, bound
from latepanes.functions.timestamps import format_bound
from latepanes.operators.typed import typed_records
from latepanes.plans import common, jsonl_jobs
from latepanes.sources import jsonl
from latepanes.sources.jsonl import parse_lines, read_landed_files


def test_line_rules(spark):
    lines = [
        ("f", 1, '{"event_id": "a", "merchant_id": "m", "event_time": "t", "arrival_time": "u", "amount": 12, "status": "CONFIRMED"}'),
        ("f", 2, "   "),
        ("f", 3, ""),
        ("f", 4, '{"event_id": "b", "amount": "12,50"}'),
        ("f", 5, '{"event_id": "c", "amount": "-40"}'),
        ("f", 6, '{"event_id": "d", "amount": 42655.9}'),
        ("f", 7, '{"event_id": "e", "amount": -2.7}'),
        ("f", 8, '{"event_id": "f"}}'),
        ("f", 9, '[{"event_id": "g"}]'),
        ("f", 10, "null"),
        ("f", 11, '{"event_id": "h", "event_time": 1772500000}'),
        ("f", 12, '{"status": "CONFIRMED", "event_id": "i", "amount": null, "meta": {"x": 1}, "note": "\\u652f"}'),
        ("f", 13, '{"event_id": "j", "amount": true}'),
        ("f", 14, '{"event_id": "k"}] [{"x": 1}'),
        ("f", 15, '{"event_id": "l", "amount": "7"}'),
        ("f", 15, '{"event_id": "l", "amount": "7"}'),  # the same line listed twice
        ("f", 16, '{"event_id": " m ", "merchant_id": "é"}'),
        ("f", 17, '{"event_id": "n", "amount": 1e3}'),
        ("f", 18, '{"event_id": "o"'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in parse_lines(df).collect()}
    assert len(got) == 18
    outcome = {n: r.outcome for n, r in got.items()}
    assert outcome == {
        1: "parsed", 2: "blank", 3: "blank", 4: "malformed", 5: "parsed", 6: "parsed", 7: "parsed",
        8: "malformed", 9: "malformed", 10: "malformed", 11: "malformed", 12: "parsed", 13: "malformed",
        14: "malformed", 15: "parsed", 16: "parsed", 17: "parsed", 18: "malformed",
    }
    assert got[1].amount == 12 and got[5].amount == -40 and got[6].amount == 42655 and got[7].amount == -2
    assert got[12].amount is None and got[12].status == "CONFIRMED" and got[15].amount == 7
    assert got[16].event_id == " m " and got[16].merchant_id == "é" and got[17].amount == 1000


def test_a_large_file_is_read_by_many_tasks_with_exact_line_numbers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one small.jsonl").write_text("first\r\n\nthird")
    (tmp_path / "in" / "large.jsonl").write_text("".join(f"line {i} {'x' * (i % 90)}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    lines = read_landed_files(spark, str(tmp_path))
    found = lines.withColumn("task", F.spark_partition_id()).collect()
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).rdd.getNumPartitions() > 5
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    large = sorted((r.line_no, r.line.split(" ")[1]) for r in found if r.file_name == "in/large.jsonl")
    assert large == [(i, str(i)) for i in range(1, 5001)]
    assert sorted((r.line_no, r.line) for r in found if r.file_name == "in/one small.jsonl") == [(1, "first"), (2, ""), (3, "third")]


def without_each_file(records):
    """(file, merchant, window, total, total_without) by counting again without each
    file; records are (file, line, merchant, id, window, counts, amount)."""

    def totals(rows):
        seen, sums = set(), {}
        for _, _, merchant, event, window, counts, amount in sorted(rows, key=lambda r: r[:2]):
            if (merchant, event) not in seen and counts:
                sums[merchant, window] = sums.get((merchant, window), 0) + (amount or 0)
            seen.add((merchant, event))
        return sums

    before, changed = totals(records), []
    for file in {r[0] for r in records}:
        after = totals([r for r in records if r[0] != file])
        changed += [(file, *w, before.get(w), after.get(w)) for w in before.keys() | after.keys() if before.get(w) != after.get(w)]
    return sorted(changed, key=str)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_withdrawn_files_change_totals_as_a_recount_does(spark, data_root, tables):
    lines = common.payment_lines(spark, f"{data_root}/{tables}")
    typed = typed_records(jsonl.parsed_payments(lines), 60).withColumn("window", format_bound("window_start_us"))
    counts = (F.col("arrival_us") <= F.col("window_end_us") + 120_000_000) & F.col("status").eqNullSafe("CONFIRMED")
    records = typed.select("file_name", "line_no", "merchant_id", "event_id", "window", counts, "amount").collect()
    got = jsonl_jobs.withdrawal_effect(lines).collect()
    assert sorted(map(tuple, got), key=str) == without_each_file([tuple(r) for r in records])


def test_a_withdrawn_first_record_hands_over_to_the_next_file(spark):
    def line(event, second, amount, status="CONFIRMED"):
        return (
            f'{{"event_id": "{event}", "merchant_id": "m", "event_time": "{at(second)}", '
            f'"arrival_time": "{at(second + 1)}", "amount": {amount}, "status": "{status}"}}'
        )

    lines = [
        ("a", 1, line("moved", 5, 10)), ("a", 2, line("moved", 5, 99)), ("a", 3, line("kept", 6, 1)),
        ("b", 1, line("moved", 65, 20)), ("b", 2, line("pending", 5, 7, "PENDING")), ("b", 3, ""), ("b", 4, "{"),
        ("c", 1, line("moved", 125, 30)), ("c", 2, line("pending", 5, 7)), ("c", 3, line("free", 185, 0)),
    ]
    got = jsonl_jobs.withdrawal_effect(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", "m", bound(0), 11, None),
        ("a", "m", bound(60), None, 20),
        ("b", "m", bound(0), 11, 18),
        ("c", "m", bound(180), 0, None),
    ]
