"""Cheap answers for very large logs: sketches, approximate quantiles, samples.

* Distinct users use HyperLogLog++ (``approx_count_distinct``): each task
  keeps a fixed-size register array per group, merged in the shuffle.
* Quantiles use ``percentile_approx``: a bounded-size digest per group.
* The engagement sample keeps a row when a hash of its values falls in the
  lowest 1% of the hash range, so every run keeps the same rows whatever the
  partitioning, with no shuffle at all before the final small aggregation.
* Heavy users are looked for in the hash buckets that hold enough rows, and
  only users in those few buckets are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.parsing import day_of, money
from basketflow.operators.catalog import current_categories

# Relative standard deviation of the HyperLogLog++ estimates (1%).
DISTINCT_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
SAMPLE_BUCKETS = 10000
# Hash buckets of user ids in the search for heavy users.
USER_BUCKETS = 65536


def approx_distinct_users_per_category(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated distinct users per current catalog category."""
    cats = current_categories(products).where(F.col("category").isNotNull())
    rows = activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).join(cats, "product_id")
    return rows.groupBy("category").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("users")
    )


def approx_daily_active_users(activity: DataFrame) -> DataFrame:
    """Estimated distinct active users per day."""
    return (
        activity.where(F.col("user_id").isNotNull())
        .groupBy(day_of("activity_ts").alias("day"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("active_users"))
    )


def approx_heavy_users(activity: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all rows with a user, found in bounded memory.

    1. Rows are counted per hash bucket of the user id, at most ``USER_BUCKETS``
       groups in any task. A heavy user's bucket holds at least the share, so
       none can be missed, and there are at most ``1 / share`` such buckets.
    2. Only users in those buckets are counted one by one.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS))
    rows = activity.where(F.col("user_id").isNotNull()).select("user_id", bucket.alias("bucket"))
    total = rows.select(F.count(F.lit(1))).scalar()
    full = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= total * F.lit(share)).select("bucket")
    counts = (
        rows.join(F.broadcast(full), "bucket", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("interactions"))
    )
    return counts.where(F.col("interactions") >= total * F.lit(share))


def approx_revenue_quantiles(transactions: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale revenue per sale category."""
    values = transactions.select("category", money("revenue").cast("double").alias("v")).where(
        F.col("category").isNotNull() & F.col("v").isNotNull()
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("category").agg(q.alias("q")).select(
        "category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def sample_mask(df: DataFrame, fraction: float) -> F.Column:
    """True for a reproducible ``fraction`` of rows, chosen by a hash of all values."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SAMPLE_BUCKETS))
    return h < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def sampled_engagement_estimate(activity: DataFrame, products: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Per category, interactions estimated from a reproducible 1% sample of rows."""
    sample = activity.where(F.col("product_id").isNotNull() & sample_mask(activity, fraction))
    cats = current_categories(products).where(F.col("category").isNotNull())
    scale = int(round(1 / fraction))
    return (
        sample.join(cats, "product_id")
        .groupBy("category")
        .agg((F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("interactions"))
    )
