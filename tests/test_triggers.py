"""A stream keeps its own state partition count; the session setting is left as it was."""

import json
import os

from latepanes.streaming.triggers import start_query


def test_stream_state_partitions_are_its_own(spark, tmp_path):
    landing = tmp_path / "landing"
    spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v long").write.parquet(str(landing))
    before = spark.conf.get("spark.sql.shuffle.partitions")

    counts = spark.readStream.schema("k string, v long").parquet(str(landing)).groupBy("k").count()
    checkpoint = tmp_path / "checkpoint"
    writer = (
        counts.writeStream.outputMode("complete")
        .format("memory")
        .queryName("key_counts")
        .option("checkpointLocation", str(checkpoint))
    )
    query = start_query(writer, True, "10 seconds", spark, 3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    query.awaitTermination()

    assert {(r.k, r["count"]) for r in spark.table("key_counts").collect()} == {("a", 2), ("b", 1)}
    with open(os.path.join(checkpoint, "offsets", "0")) as f:
        metadata = json.loads(f.read().splitlines()[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"
    partitions = sorted(name for name in os.listdir(checkpoint / "state" / "0") if name.isdigit())
    assert partitions == ["0", "1", "2"]
