"""The activity log: duplicates, sessions, active users, funnels, late rows.

Most analyses here attach the current catalog category to activity rows.
The catalog has one row per product after ``current_catalog``; Spark
broadcasts it when its size estimate is under the broadcast threshold and
falls back to a shuffle join otherwise, so a large catalog still works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.parsing import day_of, hour_of, micros_between, week_start
from basketflow.operators.catalog import current_categories
from basketflow.operators.ranking import top_k_per_group
from basketflow.operators.sessions import sessions
from basketflow.plans import sqltext

KNOWN_TYPES = ["Browse", "AddToCart", "Purchase"]
HOUR_US = 3_600_000_000


def activity_duplicates(activity: DataFrame) -> DataFrame:
    """Log ids delivered more than once, with the number of copies."""
    return (
        activity.groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedupe_activity(activity: DataFrame) -> DataFrame:
    """Each logged event once; copies are identical, so any copy may stay."""
    return activity.distinct()


def activity_sessions(activity: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user, split by more than ``gap_seconds`` of inactivity."""
    events = activity.where(F.col("user_id").isNotNull())
    return sessions(events, gap_seconds=gap_seconds).select(
        "user_id", "session_start", "session_end", "events", "products"
    )


def weekly_active_users(activity: DataFrame) -> DataFrame:
    """Distinct active and purchasing users per week (weeks start on Monday).

    One row per (week, user) first, then two plain counts, instead of two
    distinct counts that would send every row through an Expand twice. Rows
    without a user stay in the first step, so their weeks appear too.
    """
    known = F.col("user_id").isNotNull()
    per_user = activity.groupBy(week_start("activity_ts").alias("week_start"), "user_id").agg(
        F.max(F.coalesce(F.col("activity_type") == "Purchase", F.lit(False))).alias("bought")
    )
    return per_user.groupBy("week_start").agg(
        F.count("user_id").alias("active_users"), F.count_if(known & F.col("bought")).alias("buyers")
    )


def new_users_per_day(activity: DataFrame) -> DataFrame:
    """Users seen for the first time, per day."""
    first = (
        activity.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("activity_ts").alias("first_ts"))
    )
    return first.groupBy(day_of("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))


def late_activity_report(activity: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per activity day: rows, rows arriving more than an hour late, and the worst delay."""
    delay = micros_between("activity_ts", "received_ts")
    return (
        activity.select(day_of("activity_ts").alias("day"), delay.alias("delay_us"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_us") > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
            F.max("delay_us").alias("max_us"),
        )
        .select("day", "rows", "late_rows", F.floor(F.col("max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))
    )


def activity_type_audit(activity: DataFrame) -> DataFrame:
    """Rows and users per activity type value as written, flagging unknown values."""
    return activity.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users")
    ).withColumn("known", F.coalesce(F.col("activity_type").isin(KNOWN_TYPES), F.lit(False)))


def _with_category(activity: DataFrame, products: DataFrame, how: str) -> DataFrame:
    return activity.join(current_categories(products), "product_id", how)


def category_activity_funnel(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog category (null for unknown products): funnel counts and users."""
    t = F.col("activity_type")
    return _with_category(activity, products, "left").groupBy("category").agg(
        F.count_if(t == "Browse").alias("browse"),
        F.count_if(t == "AddToCart").alias("add_to_cart"),
        F.count_if(t == "Purchase").alias("purchase"),
        F.count_if(~F.coalesce(t.isin(KNOWN_TYPES), F.lit(False))).alias("other_types"),
        F.countDistinct("user_id").alias("users"),
    )


def cart_abandonment(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: user-product pairs carted, and those never purchased."""
    t = F.col("activity_type")
    pairs = (
        activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.max(t == "AddToCart").alias("carted"), F.max(t == "Purchase").alias("bought"))
        .where(F.col("carted"))
    )
    return (
        pairs.join(current_categories(products), "product_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("carted_pairs"),
            F.count_if(~F.coalesce(F.col("bought"), F.lit(False))).alias("abandoned_pairs"),
        )
        .withColumn("abandonment_rate", F.col("abandoned_pairs").cast("double") / F.col("carted_pairs"))
    )


def top_viewed_products(activity: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per catalog category, the k most browsed products."""
    views = (
        activity.where((F.col("activity_type") == "Browse") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    cats = current_categories(products).where(F.col("category").isNotNull())
    ranked = top_k_per_group(views.join(cats, "product_id"), ["category"], [F.desc("views"), F.asc("product_id")], k)
    return ranked.select("category", "rank", "product_id", "views")


def user_category_affinity(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Per user, the category they interact with most and its share of their rows."""
    cats = current_categories(products).where(F.col("category").isNotNull())
    per_pair = (
        activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(cats, "product_id")
        .groupBy("user_id", "category")
        .agg(F.sum("n").alias("n"))
    )
    w = Window.partitionBy("user_id")
    ranked = per_pair.withColumn("total", F.sum("n").over(w)).withColumn(
        "r", F.row_number().over(w.orderBy(F.desc("n"), F.asc("category")))
    )
    return ranked.where(F.col("r") == 1).select(
        "user_id",
        F.col("category").alias("top_category"),
        F.col("n").cast("bigint").alias("top_rows"),
        (F.col("n") / F.col("total")).cast("double").alias("share"),
    )


ACTIVITY_DUPLICATES_SQL = """
SELECT log_id, count(*) AS copies FROM shop_activity GROUP BY log_id HAVING count(*) > 1
"""

DEDUPE_ACTIVITY_SQL = """
SELECT DISTINCT log_id, user_id, activity_type, product_id, activity_ts, received_ts FROM shop_activity
"""

ACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_activity WHERE user_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(activity_ts) OVER w IS NULL
                            OR activity_ts - lag(activity_ts) OVER w > INTERVAL 30 MINUTE
                          THEN 1 ELSE 0 END AS s
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY activity_ts)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY activity_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(activity_ts) AS session_start, max(activity_ts) AS session_end,
       count(*) AS events, count(DISTINCT product_id) AS products
FROM n GROUP BY user_id, sid
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', activity_ts) AS DATE) AS week_start,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN activity_type = 'Purchase' THEN user_id END) AS buyers
FROM shop_activity GROUP BY ALL
"""

NEW_USERS_PER_DAY_SQL = """
SELECT CAST(f AS DATE) AS day, count(*) AS new_users
FROM (SELECT user_id, min(activity_ts) AS f FROM shop_activity WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY ALL
"""

LATE_ACTIVITY_REPORT_SQL = """
SELECT CAST(activity_ts AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE received_ts - activity_ts > INTERVAL 1 HOUR) AS late_rows,
       CAST(floor(max(epoch_us(received_ts) - epoch_us(activity_ts)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM shop_activity GROUP BY ALL
"""

ACTIVITY_TYPE_AUDIT_SQL = """
SELECT activity_type, count(*) AS rows, count(DISTINCT user_id) AS users,
       coalesce(activity_type IN ('Browse', 'AddToCart', 'Purchase'), false) AS known
FROM shop_activity GROUP BY activity_type
"""

CATEGORY_ACTIVITY_FUNNEL_SQL = f"""
SELECT c.category,
  count(*) FILTER (WHERE a.activity_type = 'Browse') AS browse,
  count(*) FILTER (WHERE a.activity_type = 'AddToCart') AS add_to_cart,
  count(*) FILTER (WHERE a.activity_type = 'Purchase') AS purchase,
  count(*) FILTER (WHERE NOT coalesce(a.activity_type IN ('Browse', 'AddToCart', 'Purchase'), false)) AS other_types,
  count(DISTINCT a.user_id) AS users
FROM shop_activity a LEFT JOIN {sqltext.CURRENT_CATALOG} c ON a.product_id = c.product_id
GROUP BY c.category
"""

CART_ABANDONMENT_SQL = f"""
WITH p AS (SELECT user_id, product_id, bool_or(activity_type = 'AddToCart') AS carted,
                  bool_or(activity_type = 'Purchase') AS bought
           FROM shop_activity WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT c.category, count(*) AS carted_pairs,
       count(*) FILTER (WHERE NOT coalesce(p.bought, false)) AS abandoned_pairs,
       (count(*) FILTER (WHERE NOT coalesce(p.bought, false)))::DOUBLE / count(*) AS abandonment_rate
FROM p LEFT JOIN {sqltext.CURRENT_CATALOG} c ON p.product_id = c.product_id
WHERE p.carted GROUP BY c.category
"""

TOP_VIEWED_PRODUCTS_SQL = f"""
SELECT category, rank, product_id, views FROM (
  SELECT c.category, CAST(row_number() OVER (PARTITION BY c.category ORDER BY count(*) DESC, a.product_id) AS INTEGER) AS rank,
         a.product_id, count(*) AS views
  FROM shop_activity a JOIN {sqltext.CURRENT_CATALOG} c ON a.product_id = c.product_id
  WHERE a.activity_type = 'Browse' AND c.category IS NOT NULL
  GROUP BY c.category, a.product_id)
WHERE rank <= 5
"""

USER_CATEGORY_AFFINITY_SQL = f"""
WITH uc AS (SELECT a.user_id, c.category, count(*) AS n
            FROM shop_activity a JOIN {sqltext.CURRENT_CATALOG} c ON a.product_id = c.product_id
            WHERE a.user_id IS NOT NULL AND c.category IS NOT NULL GROUP BY ALL)
SELECT user_id, category AS top_category, n AS top_rows,
       n::DOUBLE / sum(n) OVER (PARTITION BY user_id) AS share
FROM uc
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category) = 1
"""


def write_deduplicated_activity(activity: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Writes the activity log with each event once, as Parquet."""
    dedupe_activity(activity).write.mode(mode).parquet(path)
    return path


def user_retention_cohorts(activity: DataFrame) -> DataFrame:
    """Weekly cohorts by first-seen week, and how many of each cohort are active in later weeks.

    Activity is first reduced to distinct (user, week) pairs; the per-user
    window then holds at most one row per week of the time span.
    """
    weeks = (
        activity.where(F.col("user_id").isNotNull())
        .select("user_id", week_start("activity_ts").alias("week"))
        .distinct()
    )
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("weeks_since")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    size = Window.partitionBy("cohort_week")
    return active.withColumn(
        "cohort_size", F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(size)
    ).withColumn("retention", F.col("active_users") / F.col("cohort_size"))


USER_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', activity_ts) AS DATE) AS week
           FROM shop_activity WHERE user_id IS NOT NULL),
     c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
     a AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS active_users
           FROM c GROUP BY ALL)
SELECT cohort_week, weeks_since, active_users,
       max(CASE WHEN weeks_since = 0 THEN active_users END) OVER (PARTITION BY cohort_week) AS cohort_size,
       active_users / max(CASE WHEN weeks_since = 0 THEN active_users END) OVER (PARTITION BY cohort_week) AS retention
FROM a
"""


def product_view_to_purchase_lag(activity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product, how long buyers take from their first browse to their first purchase.

    Only (user, product) pairs with a browse before the first purchase count.
    Each pair is one row after a grouped aggregation; the per-product lag
    quantiles use ``percentile_approx`` (a bounded digest per product), so a
    product every user buys never gathers all its lags in one task.
    """
    t = F.col("activity_type")
    pairs = (
        activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.min(F.when(t == "Browse", F.col("activity_ts"))).alias("first_browse"),
            F.min(F.when(t == "Purchase", F.col("activity_ts"))).alias("first_purchase"),
        )
        .where(F.col("first_browse") < F.col("first_purchase"))
        .select("product_id", (micros_between("first_browse", "first_purchase") / F.lit(60_000_000)).alias("lag"))
    )
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), q.alias("q")).select(
        "product_id",
        "buyers",
        F.col("q")[0].alias("median_lag_minutes"),
        F.col("q")[1].alias("p90_lag_minutes"),
    )


def cart_to_purchase_by_hour(activity: DataFrame) -> DataFrame:
    """Per hour of day, add-to-cart rows and the share later followed by a purchase.

    A cart row converts when the same user purchases the same product at the
    same time or later. Purchases are reduced to the latest purchase per
    (user, product) before the cart rows meet them in an equi-join, so no
    cart row is ever paired with more than one row.
    """
    t = F.col("activity_type")
    keyed = activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    last_purchase = (
        keyed.where(t == "Purchase").groupBy("user_id", "product_id").agg(F.max("activity_ts").alias("last_purchase"))
    )
    carts = keyed.where(t == "AddToCart").select("user_id", "product_id", "activity_ts")
    return (
        carts.join(last_purchase, ["user_id", "product_id"], "left")
        .groupBy(hour_of("activity_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("cart_rows"),
            F.count_if(F.col("activity_ts") <= F.col("last_purchase")).alias("converted_rows"),
        )
        .withColumn("conversion_share", F.col("converted_rows") / F.col("cart_rows"))
    )


CART_TO_PURCHASE_BY_HOUR_SQL = """
WITH k AS (SELECT * FROM shop_activity WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
     p AS (SELECT user_id, product_id, max(activity_ts) AS last_purchase FROM k
           WHERE activity_type = 'Purchase' GROUP BY ALL)
SELECT CAST(hour(c.activity_ts) AS INTEGER) AS hour, count(*) AS cart_rows,
       count(*) FILTER (WHERE c.activity_ts <= p.last_purchase) AS converted_rows,
       (count(*) FILTER (WHERE c.activity_ts <= p.last_purchase))::DOUBLE / count(*) AS conversion_share
FROM k c LEFT JOIN p ON c.user_id = p.user_id AND c.product_id = p.product_id
WHERE c.activity_type = 'AddToCart' GROUP BY 1
"""


def hourly_cart_abandonment(activity: DataFrame) -> DataFrame:
    """Per hour of day of a pair's first add-to-cart, carted user-product pairs and those never bought."""
    t = F.col("activity_type")
    pairs = (
        activity.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(
            F.min(F.when(t == "AddToCart", F.col("activity_ts"))).alias("first_cart"),
            F.max(F.coalesce(t == "Purchase", F.lit(False))).alias("bought"),
        )
        .where(F.col("first_cart").isNotNull())
    )
    return (
        pairs.groupBy(hour_of("first_cart").alias("hour"))
        .agg(F.count(F.lit(1)).alias("carted_pairs"), F.count_if(~F.col("bought")).alias("abandoned_pairs"))
        .withColumn("abandonment_rate", F.col("abandoned_pairs") / F.col("carted_pairs"))
    )


HOURLY_CART_ABANDONMENT_SQL = """
WITH p AS (SELECT user_id, product_id,
                  min(activity_ts) FILTER (WHERE activity_type = 'AddToCart') AS first_cart,
                  coalesce(bool_or(activity_type = 'Purchase'), false) AS bought
           FROM shop_activity WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT CAST(hour(first_cart) AS INTEGER) AS hour, count(*) AS carted_pairs,
       count(*) FILTER (WHERE NOT bought) AS abandoned_pairs,
       (count(*) FILTER (WHERE NOT bought))::DOUBLE / count(*) AS abandonment_rate
FROM p WHERE first_cart IS NOT NULL GROUP BY 1
"""
