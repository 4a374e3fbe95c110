"""Schemas of the shop's tables, for readers that cannot infer them (streams)."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACTIVITY = StructType(
    [
        StructField("log_id", LongType()),
        StructField("user_id", LongType()),
        StructField("activity_type", StringType()),
        StructField("product_id", LongType()),
        StructField("activity_ts", TimestampNTZType()),
        StructField("received_ts", TimestampNTZType()),
    ]
)

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("user_id", LongType()),
        StructField("category", StringType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("revenue", StringType()),
        StructField("transaction_ts", StringType()),
    ]
)

RAW_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)
