"""Groups of payments so large that work done by group piles up in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.functions.timestamps import format_bound
from latepanes.operators.typed import typed_records
from latepanes.plans import common
from latepanes.plans.sql_common import valid_cte
from latepanes.policy import DEFAULT_POLICY

#: A group is hot from this many times the mean size of its kind.
HOT_FACTOR = 10


def hot_key_profile(spark: SparkSession, data_dir: str, factor: int = HOT_FACTOR) -> DataFrame:
    """Hot payment ids, merchants and merchant-minutes among valid records.

    The three groupings share one aggregation: records are counted per id and
    window first, and the larger groups are summed from those counts.
    """
    typed = typed_records(common.payments(spark, data_dir), DEFAULT_POLICY.window_seconds)
    groups = (
        typed.groupingSets(
            [["merchant_id", "event_id"], ["merchant_id"], ["merchant_id", "window_start_us"]],
            "merchant_id",
            "event_id",
            "window_start_us",
        )
        .agg(F.count("*").alias("rows"), F.grouping("event_id").alias("_no_id"), F.grouping("window_start_us").alias("_no_window"))
        .withColumn("kind", F.when(F.col("_no_id") == 0, "payment").when(F.col("_no_window") == 0, "window").otherwise("merchant"))
    )
    sizes = groups.groupBy("kind").agg(F.count("*").alias("_groups"), F.sum("rows").alias("_all"))
    relative = F.col("rows") * F.col("_groups")
    return groups.join(F.broadcast(sizes), "kind").where(relative >= factor * F.col("_all")).select(
        "kind",
        "merchant_id",
        "event_id",
        format_bound("window_start_us").alias("window_start"),
        "rows",
        (relative / F.col("_all")).alias("skew"),
    )


HOT_KEY_PROFILE_SQL = "WITH " + valid_cte() + f""", grouped AS (
  SELECT 'payment' AS kind, merchant_id, event_id, NULL AS start_us, count(*) AS n FROM valid GROUP BY merchant_id, event_id
  UNION ALL SELECT 'merchant', merchant_id, NULL, NULL, count(*) FROM valid GROUP BY merchant_id
  UNION ALL SELECT 'window', merchant_id, NULL, event_us - event_us % 60000000 AS start_us, count(*)
  FROM valid GROUP BY merchant_id, start_us
), sized AS (SELECT *, count(*) OVER (PARTITION BY kind) AS groups, sum(n) OVER (PARTITION BY kind) AS total FROM grouped)
SELECT kind, merchant_id, event_id, strftime(make_timestamp(start_us), '%Y-%m-%dT%H:%M:%S+00:00') AS window_start,
  n AS rows, n * groups / total AS skew
FROM sized WHERE n * groups >= {HOT_FACTOR} * total"""
