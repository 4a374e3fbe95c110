"""How visitors become buyers, and whether the activity log and the sales agree about them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.parsing import day_of, micros_between, strict_timestamp, week_start
from basketflow.operators.catalog import current_categories
from basketflow.operators.sessions import with_session_starts
from basketflow.plans import sqltext

HOUR_US = 3_600_000_000


def exact_medians(values: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """The exact median of a whole-number column per key, as ``median``.

    Equal values are counted first, and only ranges of ``width`` that hold the
    middle of their key are sorted, so no task holds all values of a key.
    """
    counted = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(F.col(value) / width))
    by_key = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (
        counted.groupBy(key, "_range")
        .agg(F.sum("_n").alias("_rows"))
        .withColumn("_until", F.sum("_rows").over(by_key))
        .withColumn("_all", F.sum("_rows").over(Window.partitionBy(key)))
        .withColumn("_before", F.col("_until") - F.col("_rows"))
    )
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = ranges.where((F.col("_before") <= high) & (low < F.col("_until"))).select(key, "_range", "_before", "_all")
    in_range = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.join(middle, [key, "_range"]).withColumn("_end", F.col("_before") + F.sum("_n").over(in_range))
    hits = placed.where((F.col("_end") - F.col("_n") <= high) & (low < F.col("_end")))
    return hits.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def new_user_first_purchase_lag(activity: DataFrame) -> DataFrame:
    """Per week of users' first activity: users, buyers, and the median days until their first purchase."""
    bought = F.min(F.when(F.col("activity_type") == "Purchase", F.col("activity_ts")))
    users = (
        activity.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("activity_ts").alias("signup"), bought.alias("bought"))
        .select(week_start("signup").alias("week_start"), micros_between("signup", "bought").alias("lag_us"))
    )
    weeks = users.groupBy("week_start").agg(F.count(F.lit(1)).alias("new_users"), F.count("lag_us").alias("buyers"))
    medians = exact_medians(users.where(F.col("lag_us").isNotNull()), "week_start", "lag_us", HOUR_US)
    return weeks.join(medians, "week_start", "left").select(
        "week_start", "new_users", "buyers", (F.col("median") / (24 * HOUR_US)).alias("median_days")
    )


def session_conversion(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog category of a session's first event: sessions, and those with a purchase.

    Copies of an event change neither the first event nor whether there is a purchase, so they stay.
    """
    events = activity.where(F.col("user_id").isNotNull()).select("user_id", "activity_ts", "log_id", "product_id", "activity_type")
    visits = with_session_starts(events).groupBy("user_id", "session_start").agg(
        F.min(F.struct("activity_ts", "log_id", "product_id")).alias("entry"),
        F.max(F.coalesce(F.col("activity_type") == "Purchase", F.lit(False))).alias("buying"),
    )
    entries = visits.select(F.col("entry.product_id").alias("product_id"), "buying")
    return (
        entries.join(current_categories(products), "product_id", "left")
        .groupBy(F.col("category").alias("entry_category"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("buying").alias("buying_sessions"))
        .withColumn("conversion_rate", F.col("buying_sessions") / F.col("sessions"))
    )


def purchases_by_table(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct purchases (day, user, product), and whether the log (``logged``) and the export (``sold``) hold them."""
    log = activity.where(F.col("activity_type") == "Purchase").select(day_of("activity_ts").alias("day"), "user_id", "product_id", F.lit(True).alias("logged"), F.lit(False).alias("sold"))
    export = transactions.select(day_of(strict_timestamp("transaction_ts")).alias("day"), "user_id", "product_id", F.lit(False).alias("logged"), F.lit(True).alias("sold"))
    both = log.union(export).where(F.col("day").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return both.groupBy("day", "user_id", "product_id").agg(F.max("logged").alias("logged"), F.max("sold").alias("sold"))


def purchase_log_reconciliation(purchases: DataFrame) -> DataFrame:
    """Per day: purchases in the log, in the export, and in both."""
    return purchases.groupBy("day").agg(
        F.count_if("logged").alias("logged"), F.count_if("sold").alias("sold"), F.count_if(F.col("logged") & F.col("sold")).alias("matched")
    )


def run_purchase_log_reconciliation(activity: DataFrame, transactions: DataFrame, out: str) -> str:
    """Writes the daily counts, and the purchases that only one table holds with that table's name."""
    purchases = purchases_by_table(activity, transactions)
    purchase_log_reconciliation(purchases).write.parquet(os.path.join(out, "days"))
    single = purchases.where(F.col("logged") != F.col("sold"))
    table = F.when(F.col("logged"), "activity").otherwise("transactions").alias("found_in")
    single.select("day", "user_id", "product_id", table).write.parquet(os.path.join(out, "unmatched"))
    return out


NEW_USER_FIRST_PURCHASE_LAG_SQL = """
WITH u AS (SELECT min(activity_ts) AS s, min(activity_ts) FILTER (WHERE activity_type = 'Purchase') AS p
           FROM shop_activity WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(date_trunc('week', s) AS DATE) AS week_start, count(*) AS new_users, count(p) AS buyers,
       median((epoch_us(p) - epoch_us(s)) / 86400000000.0) AS median_days
FROM u GROUP BY 1
"""

SESSION_CONVERSION_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM shop_activity WHERE user_id IS NOT NULL),
     g AS (SELECT *, lag(activity_ts) OVER (PARTITION BY user_id ORDER BY activity_ts, log_id) AS prev FROM e),
     n AS (SELECT *, sum(CASE WHEN prev IS NULL OR activity_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                     OVER (PARTITION BY user_id ORDER BY activity_ts, log_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
     s AS (SELECT first(product_id ORDER BY activity_ts, log_id) AS product_id,
                  coalesce(bool_or(activity_type = 'Purchase'), false) AS buying FROM n GROUP BY user_id, sid)
SELECT c.category AS entry_category, count(*) AS sessions, count(*) FILTER (WHERE buying) AS buying_sessions,
       count(*) FILTER (WHERE buying) / count(*) AS conversion_rate
FROM s LEFT JOIN {sqltext.CURRENT_CATALOG} c ON s.product_id = c.product_id GROUP BY 1
"""

PURCHASE_LOG_RECONCILIATION_SQL = f"""
WITH l AS (SELECT DISTINCT CAST(activity_ts AS DATE) AS day, user_id, product_id FROM shop_activity
           WHERE activity_type = 'Purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL),
     t AS (SELECT DISTINCT CAST({sqltext.strict_ts('transaction_ts')} AS DATE) AS day, user_id, product_id
           FROM shop_transactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL
             AND {sqltext.strict_ts('transaction_ts')} IS NOT NULL)
SELECT coalesce(l.day, t.day) AS day, count(l.day) AS logged, count(t.day) AS sold,
       count(*) FILTER (WHERE l.day IS NOT NULL AND t.day IS NOT NULL) AS matched
FROM l FULL JOIN t ON l.day = t.day AND l.user_id = t.user_id AND l.product_id = t.product_id GROUP BY 1
"""
