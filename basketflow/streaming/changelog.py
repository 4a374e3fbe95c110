"""An idempotent changelog sink for aggregations kept current in update mode.

Every micro-batch writes the rows it changed into its own ``batch=<id>``
folder, replacing that folder if a failed batch is retried, so a batch is
never counted twice. The current value of a key is its row from the highest
batch id. ``compact`` rewrites a changelog as one folder holding only the
current rows, to keep reads cheap on long-running streams.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(output_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own ``batch=<id>`` folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={batch_id}"))

    return write


def current_rows(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key over all batches written so far."""
    log = spark.read.parquet(output_dir)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*values), "batch").alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, output_dir: str, keys: Sequence[str], target_dir: str) -> str:
    """Writes the current rows as a single batch folder under ``target_dir``."""
    last = spark.read.parquet(output_dir).agg(F.max("batch")).first()[0]
    current_rows(spark, output_dir, keys).write.mode("errorifexists").parquet(
        os.path.join(target_dir, f"batch={last}")
    )
    return target_dir
