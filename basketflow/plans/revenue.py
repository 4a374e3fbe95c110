"""Where the money comes from: product revenue rankings, daily series, spenders.

Revenue is summed as ``decimal`` cents, never as binary doubles, so totals do
not depend on the order rows arrive in. Product totals are aggregated before
the catalog lookup; the lookup then joins one row per product to the current
catalog (one row per product), and Spark broadcasts whichever side its size
estimate proves small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.parsing import MONEY_SUM_TYPE, day_of, money, strict_timestamp, week_start
from basketflow.operators.catalog import usable_catalog
from basketflow.operators.ranking import rank_all_per_group, top_k, top_k_per_group
from basketflow.plans import sqltext
from basketflow.plans.conversion import kept_sales


def product_revenue(transactions: DataFrame) -> DataFrame:
    """Per product with a kept sale: total_revenue and the number of kept sales."""
    return kept_sales(transactions).groupBy("product_id").agg(
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("total_revenue"),
        F.count(F.lit(1)).alias("transactions"),
    )


def rank_products(totals: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    """Ranks products by revenue within their catalog category; ties to the smaller id."""
    joined = totals.join(catalog, "product_id")
    return top_k_per_group(
        joined, ["category"], [F.desc("total_revenue"), F.asc("product_id")], k
    )


def product_revenue_ranking(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold catalog product ranked by revenue within its catalog category."""
    sold = product_revenue(transactions).join(usable_catalog(products), "product_id")
    ranked = rank_all_per_group(sold, "category", "total_revenue", "product_id")
    return ranked.select(
        "category", "rank", "product_id", "product_name", "price", "total_revenue", "transactions"
    )


def top_products_by_category(transactions: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Per catalog category, the k products with the highest total revenue."""
    ranked = rank_products(product_revenue(transactions), usable_catalog(products), k)
    return ranked.select("category", "rank", "product_id", "product_name", "price", "total_revenue")


def product_average_revenue(transactions: DataFrame) -> DataFrame:
    """Per product: kept sales, total revenue and average revenue per sale."""
    return product_revenue(transactions).select(
        "product_id",
        "transactions",
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("transactions")).alias("avg_revenue"),
    )


def _dated_sales(transactions: DataFrame) -> DataFrame:
    """Each sale with a category, a plain-decimal revenue and a real time once, typed.

    Rows with one transaction id are copies, so only the id and the typed columns are compared.
    """
    typed = transactions.select(
        "transaction_id", "category", "quantity", money("revenue").alias("amount"), strict_timestamp("transaction_ts").alias("ts")
    )
    return typed.where(F.col("category").isNotNull() & F.col("amount").isNotNull() & F.col("ts").isNotNull()).distinct()


def daily_category_revenue(transactions: DataFrame) -> DataFrame:
    """Per category and day: sales, revenue and units, rows repeated in full counted once."""
    return (
        _dated_sales(transactions)
        .groupBy("category", day_of("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        )
    )


def running_category_revenue(transactions: DataFrame) -> DataFrame:
    """Per category, daily revenue and its running total; the window holds one row per day."""
    daily = (
        _dated_sales(transactions)
        .groupBy("category", day_of("ts").alias("day"))
        .agg(F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast(MONEY_SUM_TYPE))


def top_spenders(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the largest spend; refunds reduce it; full copies count once."""
    spend = (
        transactions.select("transaction_id", "user_id", money("revenue").alias("amount"))
        .where(F.col("amount").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(F.sum("amount").cast(MONEY_SUM_TYPE).alias("spend"), F.count(F.lit(1)).alias("transactions"))
    )
    return top_k(spend, [F.desc("spend"), F.asc("user_id")], k)


def repeat_buyers(transactions: DataFrame) -> DataFrame:
    """Per category: buyers, and buyers with at least two distinct transactions."""
    per_user = (
        transactions.where(F.col("category").isNotNull())
        .select("category", "user_id", "transaction_id")
        .distinct()
        .groupBy("category", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.groupBy("category").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_share", F.col("repeat_buyers").cast("double") / F.col("buyers"))


_PRODUCT_TOTALS = f"""(SELECT product_id, sum(amount) AS total_revenue, count(*) AS transactions
  FROM (SELECT product_id, {sqltext.money('revenue')} AS amount FROM shop_transactions)
  WHERE product_id IS NOT NULL AND amount IS NOT NULL GROUP BY product_id)"""

PRODUCT_REVENUE_RANKING_SQL = f"""
SELECT c.category,
       CAST(row_number() OVER (PARTITION BY c.category ORDER BY t.total_revenue DESC, t.product_id) AS INTEGER) AS rank,
       t.product_id, c.product_name, c.price, t.total_revenue, t.transactions
FROM {_PRODUCT_TOTALS} t JOIN {sqltext.USABLE_CATALOG} c ON t.product_id = c.product_id
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT category, rank, product_id, product_name, price, total_revenue
FROM ({PRODUCT_REVENUE_RANKING_SQL}) WHERE rank <= 3
"""

PRODUCT_AVERAGE_REVENUE_SQL = f"""
SELECT product_id, transactions, total_revenue, total_revenue::DOUBLE / transactions AS avg_revenue
FROM {_PRODUCT_TOTALS}
"""

_DATED = f"""(SELECT DISTINCT * FROM (
  SELECT *, {sqltext.money('revenue')} AS amount,
         {sqltext.strict_ts('transaction_ts')} AS ts
  FROM shop_transactions)
  WHERE category IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL)"""

DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT category, CAST(ts AS DATE) AS day, count(*) AS transactions, sum(amount) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM {_DATED} GROUP BY ALL
"""

RUNNING_CATEGORY_REVENUE_SQL = f"""
SELECT category, day, revenue,
       sum(revenue) OVER (PARTITION BY category ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM (SELECT category, CAST(ts AS DATE) AS day, sum(amount) AS revenue FROM {_DATED} GROUP BY ALL)
"""

TOP_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank, user_id, spend, transactions
FROM (SELECT user_id, sum(amount) AS spend, count(*) AS transactions FROM (
        SELECT DISTINCT *, {sqltext.money('revenue')} AS amount FROM shop_transactions)
      WHERE amount IS NOT NULL GROUP BY user_id)
ORDER BY spend DESC, user_id LIMIT 10
"""

REPEAT_BUYERS_SQL = """
SELECT category, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_share
FROM (SELECT category, user_id, count(DISTINCT transaction_id) AS n FROM shop_transactions
      WHERE category IS NOT NULL GROUP BY ALL)
GROUP BY category
"""


def category_weekly_revenue_share(transactions: DataFrame) -> DataFrame:
    """Each category's share of the week's kept revenue (full copies counted once).

    The week total is a window over one row per category and week, so it
    never holds more rows than there are categories.
    """
    weekly = (
        _dated_sales(transactions)
        .groupBy("category", week_start("ts").alias("week_start"))
        .agg(F.sum("amount").cast(MONEY_SUM_TYPE).alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("week_start"))
    return weekly.withColumn(
        "share", F.try_divide(F.col("revenue").cast("double"), total.cast("double"))
    )


CATEGORY_WEEKLY_REVENUE_SHARE_SQL = f"""
SELECT category, week_start, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY week_start) = 0 THEN NULL
            ELSE revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY week_start))::DOUBLE END AS share
FROM (SELECT category, CAST(date_trunc('week', ts) AS DATE) AS week_start, sum(amount) AS revenue
      FROM {_DATED} GROUP BY ALL)
"""


def category_price_band_mix(transactions: DataFrame, products: DataFrame, bands: int = 4) -> DataFrame:
    """Per catalog category, kept revenue by list-price band and its share of the category.

    Bands split the current usable catalog prices at their approximate
    quantiles (``percentile_approx`` over the catalog, a scalar subquery), so
    band 1 holds the cheapest products. Product revenue is aggregated before
    the catalog join; the share is a window over at most ``bands`` rows per
    category.
    """
    catalog = usable_catalog(products)
    cuts = catalog.select(
        F.percentile_approx(F.col("price").cast("double"), [i / bands for i in range(1, bands)], 10000)
    ).scalar()
    band = F.lit(1)
    for i in range(bands - 1):
        band = band + (F.col("price").cast("double") > cuts[i]).cast("int")
    priced = catalog.select("product_id", "category", "price", band.alias("band"))
    per_band = (
        product_revenue(transactions)
        .join(priced, "product_id")
        .groupBy("category", "band")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count(F.lit(1)).alias("products"),
            F.sum("total_revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        )
    )
    total = F.sum("revenue").over(Window.partitionBy("category"))
    return per_band.withColumn(
        "share", F.try_divide(F.col("revenue").cast("double"), total.cast("double"))
    ).select("category", F.col("band").cast("int").alias("band"), "min_price", "max_price", "products", "revenue", "share")


def product_return_rate(transactions: DataFrame) -> DataFrame:
    """Per product, the share of its sale lines that are refunds, and the amount refunded.

    Lines with a product and a plain-decimal revenue count, full copies once;
    a refund is a negative amount.
    """
    lines = (
        transactions.select("transaction_id", "product_id", money("revenue").alias("amount"))
        .where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
        .distinct()
    )
    refund = F.col("amount") < 0
    return (
        lines.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("sale_lines"),
            F.count_if(refund).alias("refund_lines"),
            F.coalesce(F.sum(F.when(refund, -F.col("amount"))), F.lit(0)).cast(MONEY_SUM_TYPE).alias("refunded"),
        )
        .withColumn("refund_rate", F.col("refund_lines") / F.col("sale_lines"))
    )


PRODUCT_RETURN_RATE_SQL = f"""
SELECT product_id, count(*) AS sale_lines, count(*) FILTER (WHERE amount < 0) AS refund_lines,
       coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS refunded,
       (count(*) FILTER (WHERE amount < 0))::DOUBLE / count(*) AS refund_rate
FROM (SELECT DISTINCT *, {sqltext.money('revenue')} AS amount FROM shop_transactions)
WHERE product_id IS NOT NULL AND amount IS NOT NULL GROUP BY product_id
"""
