"""The current product catalog.

The catalog file re-lists products with new prices or categories; the row
with the highest line number is the current one. The result has one row per
product id, so joining it to a fact table never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.parsing import MONEY_TYPE, is_plain_decimal, money

CATALOG_COLUMNS = ["product_id", "product_name", "category", "price", "line_no"]


def current_catalog(products: DataFrame) -> DataFrame:
    """One row per product_id: the row with the highest line_no, unchanged."""
    latest = F.max_by(F.struct(*[c for c in CATALOG_COLUMNS if c != "product_id"]), F.col("line_no"))
    return (
        products.groupBy("product_id")
        .agg(latest.alias("row"))
        .select("product_id", "row.product_name", "row.category", "row.price", "row.line_no")
    )


def current_categories(products: DataFrame) -> DataFrame:
    """product_id and the current row's category (null kept)."""
    return current_catalog(products).select("product_id", "category")


def usable_catalog(products: DataFrame) -> DataFrame:
    """Current rows among catalog rows with a category and a plain-decimal price.

    Rows without a category or with an unusable price are ignored before the
    latest row is chosen. ``price`` comes out as cents.
    """
    usable = products.where(F.col("category").isNotNull() & is_plain_decimal("price"))
    return current_catalog(usable).select(
        "product_id", "product_name", "category", money("price", MONEY_TYPE).alias("price"), "line_no"
    )
