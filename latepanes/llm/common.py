"""Steps that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latepanes import session


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so
    that a lost executor costs a read and not the work before it."""
    session.scratch_root(df.sparkSession)
    return df.checkpoint()


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 bytes, one at a time; null is empty."""
    for text in texts.cast(pa.binary()):
        yield text.as_py() or b""


def remainder_of_id(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; a null id counts as ''."""
    return (F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % divisor).cast("int")


def running_total(df: DataFrame, within: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before this one in its group.

    With a value of 1 this numbers the rows of each group from 0 without gaps.
    A group may hold most of the table: its rows are spread over hash buckets,
    a small table of bucket sums gives each bucket its start, and only rows of
    one bucket are sorted together.  The order is that of the buckets, then of
    ``order``; ``within`` must not be null and ``df`` must not change between
    reads.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))).withColumn("_value", value)
    # Said outright, as rows that are dealt by group already would stay so.
    dealt = dealt.repartition(*within, "_bucket")
    earlier = (Window.unboundedPreceding, -1)
    zero = F.lit(0)
    starts = (
        dealt.groupBy(*within, "_bucket")
        .agg(F.sum("_value").alias("_sum"))
        .withColumn("_start", F.sum("_sum").over(Window.partitionBy(*within).orderBy("_bucket").rowsBetween(*earlier)))
        .select(*within, "_bucket", F.coalesce("_start", zero).alias("_start"))
    )
    inside = Window.partitionBy(*within, "_bucket").orderBy(*order).rowsBetween(*earlier)
    return (
        dealt.join(starts, [*within, "_bucket"])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), zero))
        .drop("_bucket", "_value", "_start")
    )
