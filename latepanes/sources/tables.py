"""Readers for the Parquet tables the jobs consume, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latepanes import schema

# Column holding a row's physical position, used only to tell apart records
# that are delivered twice and equal in every column.
POSITION = "_pos"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    return spark.read.schema(declared).parquet(path)


def read_payments(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """The payment log with its declared schema.

    With ``with_position`` a ``_pos`` column holds the row's place in its file
    (hash of the file path, row index).  It is stable however often the scan
    is repeated, so a job may read the log several times and still agree on
    which of two identical copies came first.
    """
    df = read_table(spark, path, schema.PAYMENTS)
    if with_position:
        df = df.select(
            *schema.PAYMENT_COLUMNS,
            F.struct(
                F.xxhash64(F.col("_metadata.file_path")).alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ).alias(POSITION),
        )
    return df


def add_row_position(df: DataFrame) -> DataFrame:
    """Position column for data that is not a file scan (for example rows built
    in memory).  ``monotonically_increasing_id`` is deterministic only over an
    unshuffled, deterministic input, which is the only place to call this."""
    return df.withColumn(
        POSITION, F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("row"))
    )


def read_payment_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema.PAYMENT_LINES)


def read_result_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema.RESULT_DELIVERIES)


def read_policies(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema.POLICIES)
