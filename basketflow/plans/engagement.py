"""Who uses the shop most: interaction counts and engagement rankings.

Counting is a ``groupBy(user_id)`` with partial aggregation, so a crawler
account holding a large share of the log costs one partial row per task, not
a hot partition. Rankings run on the per-user counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.ranking import top_k


def user_interaction_counts(activity: DataFrame) -> DataFrame:
    """Rows per non-null user, any activity type, repeated rows included."""
    return (
        activity.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("interactions"))
    )


def top_engaged_users(activity: DataFrame, k: int = 10) -> DataFrame:
    """The k most active users; ties go to the smaller user id."""
    counts = user_interaction_counts(activity)
    return top_k(counts, [F.desc("interactions"), F.asc("user_id")], k)


def engagement_levels(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest distinct count values, each with the smallest user holding it."""
    levels = counts.groupBy("interactions").agg(F.min("user_id").alias("user_id"))
    return top_k(levels, [F.desc("interactions")], k, rank_col=None).select("user_id", "interactions")


def top_engagement_levels(activity: DataFrame, k: int = 10) -> DataFrame:
    """The engagement job's ranking: one user per distinct count, ten largest counts."""
    return engagement_levels(user_interaction_counts(activity), k)


def user_funnel_stages(activity: DataFrame) -> DataFrame:
    """Per user: browse, add-to-cart and purchase rows and the furthest stage reached."""
    t = F.col("activity_type")
    counts = (
        activity.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(t == "Browse").alias("browse"),
            F.count_if(t == "AddToCart").alias("add_to_cart"),
            F.count_if(t == "Purchase").alias("purchase"),
        )
    )
    stage = (
        F.when(F.col("purchase") > 0, "purchase")
        .when(F.col("add_to_cart") > 0, "cart")
        .when(F.col("browse") > 0, "browse")
        .otherwise("none")
    )
    return counts.withColumn("stage", stage)


USER_INTERACTION_COUNTS_SQL = """
SELECT user_id, count(*) AS interactions
FROM shop_activity WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_ENGAGED_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY interactions DESC, user_id) AS INTEGER) AS rank,
       user_id, interactions
FROM (SELECT user_id, count(*) AS interactions FROM shop_activity
      WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY interactions DESC, user_id LIMIT 10
"""

TOP_ENGAGEMENT_LEVELS_SQL = """
SELECT min(user_id) AS user_id, interactions
FROM (SELECT user_id, count(*) AS interactions FROM shop_activity
      WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY interactions ORDER BY interactions DESC LIMIT 10
"""

USER_FUNNEL_STAGES_SQL = """
SELECT user_id, browse, add_to_cart, purchase,
  CASE WHEN purchase > 0 THEN 'purchase' WHEN add_to_cart > 0 THEN 'cart'
       WHEN browse > 0 THEN 'browse' ELSE 'none' END AS stage
FROM (SELECT user_id,
        count(*) FILTER (WHERE activity_type = 'Browse') AS browse,
        count(*) FILTER (WHERE activity_type = 'AddToCart') AS add_to_cart,
        count(*) FILTER (WHERE activity_type = 'Purchase') AS purchase
      FROM shop_activity WHERE user_id IS NOT NULL GROUP BY user_id)
"""
