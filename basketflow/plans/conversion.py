"""Conversion per category: transactions over activity rows, and revenue.

Both fact tables are aggregated per product before they meet, then joined
with a full outer join on product id. Joining the raw tables would multiply
rows; joining the per-product aggregates keeps one row per product on each
side, and both sides arrive hash-partitioned on product id, so the join
reuses the aggregation's shuffle. A product's category comes from its sales
(the greatest category written on its kept transactions), never from the
catalog; products that never sold fall into the empty category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.parsing import MONEY_SUM_TYPE, money
from basketflow.plans import sqltext


def tagged_events_union(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Both fact tables stacked into one row set, tagged by origin, duplicates kept."""
    null = F.lit(None)
    a = activity.select(
        F.lit("activity").alias("kind"),
        F.col("log_id").alias("source_id"),
        "user_id",
        "product_id",
        "activity_type",
        null.cast("string").alias("category"),
        null.cast("int").alias("quantity"),
        null.cast("string").alias("revenue"),
        F.col("activity_ts").alias("event_time"),
    )
    t = transactions.select(
        F.lit("transaction").alias("kind"),
        F.col("transaction_id").alias("source_id"),
        "user_id",
        "product_id",
        null.cast("string").alias("activity_type"),
        "category",
        "quantity",
        "revenue",
        null.cast("timestamp_ntz").alias("event_time"),
    )
    return a.unionByName(t)


def kept_sales(transactions: DataFrame) -> DataFrame:
    """Transactions with a product and a plain-decimal revenue, as (product_id, category, amount)."""
    return (
        transactions.select("product_id", "category", money("revenue").alias("amount"))
        .where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
    )


def funnel_by_product(activity_products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product: activity rows, sales, revenue and the category its sales assign.

    ``activity_products`` has one ``product_id`` per activity row;
    ``sales`` has ``product_id``, ``category`` and ``amount`` per kept sale.
    Works for any key type, so the landing-file job reuses it with text ids.
    """
    interactions = activity_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("interactions"))
    # Counting per (product, category) first keeps the heavy aggregation a hash
    # aggregation (a string max would force a sort of every sale); the string
    # max then runs over one row per product and category.
    sold = (
        sales.groupBy("product_id", "category")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
        .groupBy("product_id")
        .agg(
            F.sum("n").alias("purchases"),
            F.sum("amount").alias("revenue"),
            F.max("category").alias("category"),
        )
    )
    return interactions.join(sold, "product_id", "full").select(
        "product_id",
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
    )


def product_funnel_counts(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per product seen in either table: interactions, kept sales, revenue, sale category."""
    activity_products = activity.select("product_id").where(F.col("product_id").isNotNull())
    return funnel_by_product(activity_products, kept_sales(transactions))


def conversion_by_category(funnel: DataFrame) -> DataFrame:
    """Sums per-product funnels to categories and divides sales by activity rows."""
    totals = funnel.groupBy("category").agg(
        F.sum("interactions").cast("bigint").alias("interactions"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("total_revenue"),
    )
    rate = F.coalesce(
        F.try_divide(F.col("purchases").cast("double"), F.col("interactions").cast("double")),
        F.lit(0.0),
    )
    return totals.select(
        "category", "interactions", "purchases", rate.alias("conversion_rate"), "total_revenue"
    )


def category_conversion(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per category: activity rows, kept transactions, their ratio and total revenue."""
    return conversion_by_category(product_funnel_counts(activity, transactions))


_KEPT = f"""(SELECT product_id, category, {sqltext.money('revenue')} AS amount
  FROM shop_transactions WHERE product_id IS NOT NULL AND {sqltext.money('revenue')} IS NOT NULL)"""

PRODUCT_FUNNEL_COUNTS_SQL = f"""
WITH a AS (SELECT product_id, count(*) AS interactions FROM shop_activity
           WHERE product_id IS NOT NULL GROUP BY product_id),
     t AS (SELECT product_id, count(*) AS purchases, sum(amount) AS revenue,
                  max(category) AS category FROM {_KEPT} GROUP BY product_id)
SELECT coalesce(a.product_id, t.product_id) AS product_id,
       coalesce(t.category, '') AS category,
       coalesce(a.interactions, 0) AS interactions,
       coalesce(t.purchases, 0) AS purchases,
       coalesce(t.revenue, 0) AS revenue
FROM a FULL OUTER JOIN t ON a.product_id = t.product_id
"""

CATEGORY_CONVERSION_SQL = f"""
WITH p AS ({PRODUCT_FUNNEL_COUNTS_SQL})
SELECT category, sum(interactions)::BIGINT AS interactions, sum(purchases)::BIGINT AS purchases,
       CASE WHEN sum(interactions) = 0 THEN 0.0
            ELSE sum(purchases)::DOUBLE / sum(interactions)::DOUBLE END AS conversion_rate,
       sum(revenue) AS total_revenue
FROM p GROUP BY category
"""

TAGGED_EVENTS_UNION_SQL = """
SELECT 'activity' AS kind, log_id AS source_id, user_id, product_id, activity_type,
       NULL::VARCHAR AS category, NULL::INTEGER AS quantity, NULL::VARCHAR AS revenue,
       activity_ts AS event_time
FROM shop_activity
UNION ALL
SELECT 'transaction', transaction_id, user_id, product_id, NULL::VARCHAR, category,
       quantity, revenue, NULL::TIMESTAMP
FROM shop_transactions
"""
