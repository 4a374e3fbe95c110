"""Streaming sources: folders that receive the shop's rows as Parquet files.

Each new file in a feed folder is a chunk of rows in arrival order (activity
in ``received_ts`` order, transactions in export order, landing lines one
landing file per feed file). The file source records in its checkpoint which
files it has read, so after a restart every file is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.parsing import ntz_micros
from basketflow.sources import schemas

EPOCH = "1970-01-01 00:00:00"


def _read(spark: SparkSession, schema, feed_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def activity_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of activity rows from a feed folder."""
    return _read(spark, schemas.ACTIVITY, feed_dir, max_files_per_trigger)


def transaction_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of exported transaction rows from a feed folder."""
    return _read(spark, schemas.TRANSACTIONS, feed_dir, max_files_per_trigger)


def landing_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landing lines (raw_lines rows) from a feed folder."""
    return _read(spark, schemas.RAW_LINES, feed_dir, max_files_per_trigger)


def as_instant(ntz: Column) -> Column:
    """A zone-less timestamp as the instant with the same wall clock in UTC.

    Watermarks need an instant; reading the wall clock as UTC keeps every
    window and gap independent of the session time zone.
    """
    return F.timestamp_micros(ntz_micros(ntz))


def as_wall_clock(instant: Column) -> Column:
    """The inverse of ``as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(EPOCH).cast("timestamp_ntz"))
