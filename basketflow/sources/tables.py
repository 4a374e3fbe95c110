"""Reads the shop's Parquet tables from a data folder.

Each table is one Parquet file or folder named ``<table>.parquet`` under the
folder given by the caller. Reads are lazy, so Spark prunes columns and
pushes filters into the scan of whatever the analysis uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACTIVITY = "shop_activity"
TRANSACTIONS = "shop_transactions"
PRODUCTS = "shop_products"
RAW_LINES = "raw_lines"


def table_path(data_dir: str, name: str) -> str:
    """Path of ``<name>.parquet`` in the data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily reads one of the shop's Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log: log_id, user_id, activity_type, product_id, activity_ts, received_ts."""
    return read_table(spark, data_dir, ACTIVITY)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction export: amounts and times are text exactly as exported."""
    return read_table(spark, data_dir, TRANSACTIONS)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog file as rows, with each row's line number in the file."""
    return read_table(spark, data_dir, PRODUCTS)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical line of the landing-folder CSV files, with file and line number."""
    return read_table(spark, data_dir, RAW_LINES)
