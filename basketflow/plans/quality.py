"""Data-quality views: typed tables, quarantine reasons and cross-table checks.

These are the checks that explain why two jobs disagree (a sale filed under
another category than the catalog's), what the exports contain that no job
can use, and what the catalog file changed over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.parsing import MONEY_SUM_TYPE, MONEY_TYPE, exact_decimal, is_plain_decimal, lenient_hour, money, strict_timestamp
from basketflow.operators.catalog import current_catalog
from basketflow.plans import sqltext


def current_catalog_rows(products: DataFrame) -> DataFrame:
    """The current catalog: the last row of the catalog file for each product, uncleaned."""
    return current_catalog(products)


def unknown_product_references(
    activity: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Product ids used by activity or sales but absent from every catalog row."""
    a = activity.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("activity_rows")
    )
    t = transactions.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transaction_rows")
    )
    known = products.select("product_id").distinct()
    return (
        a.join(t, "product_id", "full")
        .join(known, "product_id", "left_anti")
        .select(
            "product_id",
            F.coalesce("activity_rows", F.lit(0)).cast("bigint").alias("activity_rows"),
            F.coalesce("transaction_rows", F.lit(0)).cast("bigint").alias("transaction_rows"),
        )
    )


def category_mismatch(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose recorded category differs exactly from the product's current category."""
    sales = transactions.select("transaction_id", "product_id", "category").distinct()
    cats = current_catalog(products).select("product_id", F.col("category").alias("catalog_category"))
    return (
        sales.join(cats, "product_id")
        .where(~F.col("category").eqNullSafe(F.col("catalog_category")))
        .select("transaction_id", "product_id", F.col("category").alias("sale_category"), "catalog_category")
    )


def unit_price_check(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale's revenue per unit against the current list price, as exact decimals."""
    sales = (
        transactions.select("transaction_id", "product_id", "quantity", "revenue")
        .distinct()
        .where((F.col("quantity") >= 1) & is_plain_decimal("revenue"))
    )
    prices = (
        current_catalog(products)
        .select("product_id", exact_decimal("price").alias("list_price"))
        .where(F.col("list_price").isNotNull() & (F.col("list_price") != 0))
    )
    # Exact decimal operands, divided in double: a decimal product or quotient
    # would be cut to a shorter scale, down to zero for tiny prices.
    rev = exact_decimal("revenue").cast("double")
    return sales.join(prices, "product_id").select(
        "transaction_id",
        "product_id",
        (rev / F.col("quantity")).alias("unit_revenue"),
        F.col("list_price").cast("double").alias("list_price"),
        (rev / F.col("quantity") / F.col("list_price").cast("double")).alias("ratio"),
    )


def catalog_changes(products: DataFrame) -> DataFrame:
    """Products listed more than once, with first and last price and category."""
    first = F.min(F.struct("line_no", "price", "category"))
    last = F.max(F.struct("line_no", "price", "category"))
    return (
        products.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("listings"), first.alias("f"), last.alias("l"))
        .where(F.col("listings") > 1)
        .select(
            "product_id",
            "listings",
            F.col("f.price").alias("first_price"),
            F.col("l.price").alias("last_price"),
            F.col("f.category").alias("first_category"),
            F.col("l.category").alias("last_category"),
            (~F.col("f.category").eqNullSafe(F.col("l.category"))).alias("category_changed"),
        )
    )


def quarantine_reason(transactions: DataFrame) -> F.Column:
    """The first failing check of an exported transaction, else null."""
    return (
        F.when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(~is_plain_decimal("revenue"), F.lit("bad_revenue"))
        .when(lenient_hour("transaction_ts").isNull(), F.lit("bad_time"))
    )


def classify_transactions(transactions: DataFrame) -> DataFrame:
    """All columns of every exported row plus ``reason`` (null when usable)."""
    return transactions.withColumn("reason", quarantine_reason(transactions))


def transaction_quarantine(transactions: DataFrame) -> DataFrame:
    """(transaction_id, reason) for every row, repeated rows included."""
    return classify_transactions(transactions).select("transaction_id", "reason")


def typed_transaction_rows(transactions: DataFrame) -> DataFrame:
    """Each distinct row with its typed revenue and time (null when unusable)."""
    return transactions.distinct().select(
        "transaction_id", "user_id", "category", "product_id", "quantity",
        money("revenue", MONEY_TYPE).alias("revenue"), strict_timestamp("transaction_ts").alias("transaction_ts"),
    )


def typed_transactions(transactions: DataFrame) -> DataFrame:
    """The export as a typed table: one row per distinct accepted row."""
    rows = typed_transaction_rows(transactions)
    return rows.where(
        F.col("product_id").isNotNull() & F.col("revenue").isNotNull() & F.col("transaction_ts").isNotNull()
    )


def typed_transaction_rejects(transactions: DataFrame) -> DataFrame:
    """One row with the number of distinct rows the typed table rejects."""
    rows = typed_transaction_rows(transactions)
    bad = F.col("product_id").isNull() | F.col("revenue").isNull() | F.col("transaction_ts").isNull()
    return rows.agg(F.count_if(bad).alias("rejected_rows"))


CURRENT_CATALOG_SQL = f"""
SELECT product_id, product_name, category, price, line_no FROM {sqltext.CURRENT_CATALOG}
"""

UNKNOWN_PRODUCT_REFERENCES_SQL = """
WITH a AS (SELECT product_id, count(*) AS n FROM shop_activity WHERE product_id IS NOT NULL GROUP BY ALL),
     t AS (SELECT product_id, count(*) AS n FROM shop_transactions WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.product_id, t.product_id) AS product_id, coalesce(a.n, 0) AS activity_rows,
       coalesce(t.n, 0) AS transaction_rows
FROM a FULL OUTER JOIN t ON a.product_id = t.product_id
WHERE coalesce(a.product_id, t.product_id) NOT IN (SELECT product_id FROM shop_products)
"""

CATEGORY_MISMATCH_SQL = f"""
SELECT DISTINCT s.transaction_id, s.product_id, s.category AS sale_category, c.category AS catalog_category
FROM shop_transactions s JOIN {sqltext.CURRENT_CATALOG} c ON s.product_id = c.product_id
WHERE s.category IS DISTINCT FROM c.category
"""

UNIT_PRICE_CHECK_SQL = f"""
SELECT DISTINCT s.transaction_id, s.product_id,
       CAST(s.revenue AS DOUBLE) / s.quantity AS unit_revenue,
       CAST(c.price AS DOUBLE) AS list_price,
       CAST(s.revenue AS DOUBLE) / s.quantity / CAST(c.price AS DOUBLE) AS ratio
FROM shop_transactions s JOIN {sqltext.CURRENT_CATALOG} c ON s.product_id = c.product_id
WHERE s.quantity >= 1 AND {sqltext.plain_decimal('s.revenue')} AND {sqltext.plain_decimal('c.price')}
  AND CAST(c.price AS DOUBLE) <> 0
"""

CATALOG_CHANGES_SQL = """
WITH g AS (SELECT product_id, count(*) AS n, min(line_no) AS fl, max(line_no) AS ll
           FROM shop_products GROUP BY product_id HAVING count(*) > 1)
SELECT g.product_id, g.n AS listings, f.price AS first_price, l.price AS last_price,
       f.category AS first_category, l.category AS last_category,
       f.category IS DISTINCT FROM l.category AS category_changed
FROM g JOIN shop_products f ON f.product_id = g.product_id AND f.line_no = g.fl
       JOIN shop_products l ON l.product_id = g.product_id AND l.line_no = g.ll
"""

TRANSACTION_QUARANTINE_SQL = f"""
SELECT transaction_id,
  CASE WHEN product_id IS NULL THEN 'null_product'
       WHEN NOT {sqltext.plain_decimal('revenue')} THEN 'bad_revenue'
       WHEN {sqltext.lenient_hour('transaction_ts')} IS NULL THEN 'bad_time' END AS reason
FROM shop_transactions
"""

TYPED_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT transaction_id, user_id, category, product_id, quantity,
         {sqltext.money('revenue')} AS revenue, {sqltext.strict_ts('transaction_ts')} AS transaction_ts
  FROM (SELECT DISTINCT * FROM shop_transactions))
WHERE product_id IS NOT NULL AND revenue IS NOT NULL AND transaction_ts IS NOT NULL
"""


def run_transaction_quarantine(
    transactions: DataFrame, accepted_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Writes usable rows and set-aside rows (all columns plus reason); returns counts per reason."""
    classified = classify_transactions(transactions)
    classified.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(accepted_path)
    classified.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    spark = transactions.sparkSession
    return spark.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def write_typed_transactions(transactions: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Writes the typed transaction table; returns one row with the rejected-row count."""
    typed_transactions(transactions).write.mode(mode).parquet(path)
    return typed_transaction_rejects(transactions)


def category_mismatch_impact(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, kept revenue as filed on the sales against revenue by current catalog category.

    The conversion analysis files revenue under the sale's category and the
    revenue ranking under the catalog's; this shows how far the two disagree.
    Sales are summed per (product, sale category) first, so the catalog join
    meets one row per pair.
    """
    sales = (
        transactions.where(F.col("product_id").isNotNull())
        .select("product_id", "category", money("revenue").alias("amount"))
        .where(F.col("amount").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.sum("amount").alias("amount"))
    )
    cats = current_catalog(products).select("product_id", F.col("category").alias("catalog_category"))
    joined = sales.join(cats, "product_id", "left")
    by_sale = joined.groupBy("category").agg(F.sum("amount").alias("by_sale"))
    by_catalog = joined.groupBy(F.col("catalog_category").alias("category")).agg(F.sum("amount").alias("by_catalog"))
    both = by_sale.join(by_catalog, by_sale["category"].eqNullSafe(by_catalog["category"]), "full")
    return both.select(
        F.coalesce(by_sale["category"], by_catalog["category"]).alias("category"),
        F.coalesce("by_sale", F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue_by_sale_category"),
        F.coalesce("by_catalog", F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue_by_catalog_category"),
    ).withColumn("difference", F.col("revenue_by_sale_category") - F.col("revenue_by_catalog_category"))


CATEGORY_MISMATCH_IMPACT_SQL = f"""
WITH s AS (SELECT t.category, c.category AS catalog_category, {sqltext.money('t.revenue')} AS amount
           FROM shop_transactions t LEFT JOIN {sqltext.CURRENT_CATALOG} c ON t.product_id = c.product_id
           WHERE t.product_id IS NOT NULL AND {sqltext.money('t.revenue')} IS NOT NULL),
     a AS (SELECT category, sum(amount) AS v FROM s GROUP BY category),
     b AS (SELECT catalog_category AS category, sum(amount) AS v FROM s GROUP BY catalog_category)
SELECT coalesce(a.category, b.category) AS category,
       coalesce(a.v, 0) AS revenue_by_sale_category, coalesce(b.v, 0) AS revenue_by_catalog_category,
       coalesce(a.v, 0) - coalesce(b.v, 0) AS difference
FROM a FULL OUTER JOIN b ON a.category IS NOT DISTINCT FROM b.category
"""
