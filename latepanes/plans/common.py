"""Shared loading steps for the jobs: the tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latepanes.session import use_utc
from latepanes.sources.tables import (
    read_payment_lines,
    read_payments,
    read_policies,
    read_result_deliveries,
    table_path,
)


def payments(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    use_utc(spark)
    return read_payments(spark, table_path(data_dir, "payments"), with_position=with_position)


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_payment_lines(spark, table_path(data_dir, "payment_lines"))


def result_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_result_deliveries(spark, table_path(data_dir, "result_deliveries"))


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_policies(spark, table_path(data_dir, "policies"))
