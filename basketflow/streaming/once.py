"""Results that are written once, when nothing that still arrives can change them.

Each micro-batch adds its rows to those that the batches before it left open.
What can no longer change goes to ``final/batch=<id>``; the rest is left open in
``open/batch=<id>`` for the next batch. A batch that is tried again, also after
a restart, reads the same open rows and replaces its own two folders, so no
result is lost or written twice. The open rows cover only the last hours, and
their folders are removed two batches later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import remove_folder

#: Column with the newest arrival (microseconds) among the rows that a row stands for.
NEWEST = "newest_arrival"


def writer(
    output_dir: str, prepare: Callable[[DataFrame], DataFrame], close: Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function.

    ``prepare`` turns a micro-batch into rows that can be left open, with the
    column ``newest_arrival``. ``close`` takes all open rows and the newest
    arrival so far and returns the final results and the rows to leave open.
    """
    made: dict[int, str] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch)
        if batch_id > 0:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{output_dir}/open/batch={batch_id - 1}"))
        rows = rows.persist()
        try:
            newest = rows.agg(F.max(NEWEST)).first()[0]
            final, left = close(rows.where(~_clock(rows)), newest if newest is not None else 0)
            # One more row keeps the time, also while nothing is open.
            clock = spark.range(1).select(F.lit(newest).cast("long").alias(NEWEST))
            left.unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(f"{output_dir}/open/batch={batch_id}")
            final.write.mode("overwrite").parquet(f"{output_dir}/final/batch={batch_id}")
        finally:
            rows.unpersist()
        made[batch_id] = f"{output_dir}/open/batch={batch_id}"
        if old := made.pop(batch_id - 2, None):
            remove_folder(spark, old)

    return write


def _clock(rows: DataFrame) -> F.Column:
    """True for the row that only keeps the time: all its other columns are null."""
    return F.coalesce(*(F.col(c).cast("string") for c in rows.columns if c != NEWEST)).isNull()


def final_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """All results written so far."""
    return spark.read.parquet(f"{output_dir}/final").drop("batch")


def open_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows that the last batch left open."""
    rows = spark.read.parquet(f"{output_dir}/open")
    last = rows.agg(F.max("batch")).first()[0]
    rows = rows.where(F.col("batch") == last).drop("batch")
    return rows.where(~_clock(rows))
