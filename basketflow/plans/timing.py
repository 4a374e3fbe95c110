"""When people buy and browse: hour-of-day histograms and their peaks.

Histograms are ``groupBy(category, hour)`` counts; partial aggregation leaves
at most 24 rows per category per task, so even a category holding most of
the sales never forms a hot partition. Peaks are an aggregation over the
histogram (the max of a (count, -hour) struct), not a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.parsing import hour_of, iso_weekday, lenient_hour, micros_between, ntz_seconds, strict_timestamp
from basketflow.operators.catalog import current_categories
from basketflow.operators.ranking import argmax_per_group
from basketflow.plans import sqltext


def transaction_hours(transactions: DataFrame) -> DataFrame:
    """(transaction_id, hour) for every row whose time text is valid, repeats kept."""
    return (
        transactions.select("transaction_id", lenient_hour("transaction_ts").alias("hour"))
        .where(F.col("hour").isNotNull())
    )


def hourly_purchase_counts(transactions: DataFrame) -> DataFrame:
    """Transactions per (category as written, hour of day) over all dates."""
    return (
        transactions.select("category", lenient_hour("transaction_ts").alias("hour"))
        .where(F.col("category").isNotNull() & F.col("hour").isNotNull())
        .groupBy("category", "hour")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def peak_hours(histogram: DataFrame) -> DataFrame:
    """Per category, the hour with the most purchases; the earliest hour on ties."""
    return argmax_per_group(histogram, ["category"], "purchases", "hour", "purchases", "peak_hour")


def peak_purchase_hour(transactions: DataFrame) -> DataFrame:
    """Per category, the hour of day with the most transactions over all dates, and that number."""
    return peak_hours(hourly_purchase_counts(transactions)).select("category", "peak_hour", "purchases")


def weekday_hour_purchases(transactions: DataFrame) -> DataFrame:
    """Transactions per category, ISO weekday and hour, for real dates and times only."""
    ts = strict_timestamp("transaction_ts")
    return (
        transactions.select("category", ts.alias("ts"))
        .where(F.col("category").isNotNull() & F.col("ts").isNotNull())
        .groupBy("category", iso_weekday("ts").alias("weekday"), hour_of("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def hourly_activity_profile(activity: DataFrame) -> DataFrame:
    """Rows and distinct users per (hour of day, activity type as written)."""
    return activity.groupBy(hour_of("activity_ts").alias("hour"), "activity_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users")
    )


def category_peak_activity_hour(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog category, the hour of day with most interactions (earliest on ties).

    Activity is first counted per (product, hour), which shrinks the fact
    table to at most 24 rows per product before the catalog lookup.
    """
    per_product = (
        activity.where(F.col("product_id").isNotNull())
        .groupBy("product_id", hour_of("activity_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cats = current_categories(products).where(F.col("category").isNotNull())
    histogram = (
        per_product.join(cats, "product_id")
        .groupBy("category", "hour")
        .agg(F.sum("n").alias("interactions"))
    )
    return argmax_per_group(histogram, ["category"], "interactions", "hour", "interactions", "peak_hour").select(
        "category", "peak_hour", F.col("interactions").cast("bigint")
    )


TRANSACTION_HOURS_SQL = f"""
SELECT transaction_id, {sqltext.lenient_hour('transaction_ts')} AS hour
FROM shop_transactions WHERE {sqltext.lenient_hour('transaction_ts')} IS NOT NULL
"""

HOURLY_PURCHASE_COUNTS_SQL = f"""
SELECT category, h AS hour, count(*) AS purchases
FROM (SELECT category, {sqltext.lenient_hour('transaction_ts')} AS h FROM shop_transactions)
WHERE category IS NOT NULL AND h IS NOT NULL GROUP BY category, h
"""

PEAK_PURCHASE_HOUR_SQL = f"""
SELECT category, hour AS peak_hour, purchases FROM ({HOURLY_PURCHASE_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY category ORDER BY purchases DESC, hour) = 1
"""

WEEKDAY_HOUR_PURCHASES_SQL = f"""
SELECT category, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS purchases
FROM (SELECT category, {sqltext.strict_ts('transaction_ts')} AS ts FROM shop_transactions)
WHERE category IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT CAST(hour(activity_ts) AS INTEGER) AS hour, activity_type, count(*) AS rows,
       count(DISTINCT user_id) AS users
FROM shop_activity GROUP BY ALL
"""

CATEGORY_PEAK_ACTIVITY_HOUR_SQL = f"""
SELECT category, hour AS peak_hour, interactions FROM (
  SELECT c.category, CAST(hour(a.activity_ts) AS INTEGER) AS hour, count(*) AS interactions
  FROM shop_activity a JOIN {sqltext.CURRENT_CATALOG} c ON a.product_id = c.product_id
  WHERE c.category IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY interactions DESC, hour) = 1
"""


def repeat_purchase_interval(transactions: DataFrame, slot_seconds: int = 60, accuracy: int = 10000) -> DataFrame:
    """Per sale category, how many days pass between a user's consecutive purchases in it.

    Purchases are distinct transactions with a category and a real time.
    Consecutive gaps come from two places: inside a (user, category, minute)
    slot (a window over that slot's purchases) and between a slot and the
    previous non-empty slot (a window over one summary row per slot). No
    window ever holds a user's whole purchase history, so a user with a large
    share of the sales is spread over many tasks. Quantiles use
    ``percentile_approx`` (a bounded digest per category).
    """
    keys = ["user_id", "category"]
    sales = (
        transactions.select("transaction_id", *keys, strict_timestamp("transaction_ts").alias("ts"))
        .where(F.col("category").isNotNull() & F.col("ts").isNotNull())
        .dropDuplicates(["transaction_id"])
        .withColumn("_slot", F.floor(ntz_seconds("ts") / F.lit(slot_seconds)).cast("bigint"))
    )
    in_slot = Window.partitionBy(*keys, "_slot").orderBy("ts")
    inner = (
        sales.withColumn("_prev", F.lag("ts").over(in_slot))
        .where(F.col("_prev").isNotNull())
        .select("category", micros_between("_prev", "ts").alias("us"))
    )
    slots = sales.groupBy(*keys, "_slot").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    by_key = Window.partitionBy(*keys).orderBy("_slot")
    across = (
        slots.withColumn("_prev", F.lag("_last").over(by_key))
        .where(F.col("_prev").isNotNull())
        .select("category", micros_between("_prev", "_first").alias("us"))
    )
    gaps = inner.unionByName(across).select("category", (F.col("us") / F.lit(86_400_000_000)).alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    per_gap = gaps.groupBy("category").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
    repeaters = (
        sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("category").agg(F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
        .where(F.col("repeat_buyers") > 0)
    )
    return repeaters.join(per_gap, "category").select(
        "category",
        "repeat_buyers",
        "gaps",
        F.col("q")[0].alias("median_gap_days"),
        F.col("q")[1].alias("p90_gap_days"),
    )
