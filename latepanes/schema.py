"""Declared schemas of the tables the jobs read and write.

Sources never infer a schema: each reader passes one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("arrival_time", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]

PAYMENT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RESULT_DELIVERIES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("pane_index", T.IntegerType()),
        T.StructField("pane_timing", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

POLICIES = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("window_seconds", T.IntegerType()),
        T.StructField("allowed_lateness_seconds", T.IntegerType()),
        T.StructField("early_delay_seconds", T.IntegerType()),
        T.StructField("deduplicate", T.BooleanType()),
        T.StructField("dedup_scope", T.StringType()),
    ]
)

# Fields of one JSON-lines payment record after parsing (times stay text).
LINE_PAYMENT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("arrival_time", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

WINDOW_TOTAL = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("total", T.LongType()),
    ]
)
