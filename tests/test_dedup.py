from pyspark.sql import functions as F

from conftest import at, payments_df
from latepanes.operators.dedup import first_full_records, mark_duplicates
from latepanes.operators.typed import typed_records
from latepanes.sources.tables import POSITION


def _rows():
    rows = []
    seq = 0
    # One very hot id (many copies, including repeated records) and many cold ones.
    for i in range(40):
        seq += 1
        rows.append((seq, "hot", "m", at(i), at(i + 1), i, "CONFIRMED"))
        if i % 7 == 0:
            rows.append((seq, "hot", "m", at(i), at(i + 1), i, "CONFIRMED"))
    for i in range(30):
        seq += 1
        rows.append((seq, f"id{i % 12}", f"m{i % 3}", at(i), at(i + 2), i, "PENDING" if i % 4 else "CONFIRMED"))
    return rows


def test_salted_ranking_matches_plain_ranking(spark):
    typed = typed_records(payments_df(spark, _rows()), 60)
    keys, order = ["merchant_id", "event_id"], ["seq"]
    plain = mark_duplicates(typed, keys, order, POSITION, salts=1)
    split = mark_duplicates(typed, keys, order, POSITION)
    coarse = mark_duplicates(typed, keys, order, POSITION, salts=3)
    def summary(df):
        return sorted(df.groupBy("seq", "duplicate").count().collect())
    assert summary(plain) == summary(split) == summary(coarse)
    # Exactly one original per key; everything else is a duplicate.
    originals = plain.where(~F.col("duplicate")).groupBy("merchant_id", "event_id").count()
    assert originals.where("count != 1").count() == 0
    assert originals.count() == typed.select("merchant_id", "event_id").distinct().count()


def test_first_full_records_keeps_smallest_seq(spark):
    typed = typed_records(payments_df(spark, _rows()), 60)
    firsts = {(r.merchant_id, r.event_id): r.seq for r in first_full_records(typed, ["merchant_id", "event_id"], ["seq"], ["seq", "status"]).collect()}
    expected = {}
    for r in _rows():
        k = (r[2], r[1])
        expected[k] = min(expected.get(k, r[0]), r[0])
    assert firsts == expected
