"""Values far from the usual size: long fields, large amounts, tiny prices, odd folder names."""

from decimal import Decimal

import pytest

from basketflow.functions.parsing import csv_fields
from basketflow.plans.conversion import category_conversion
from basketflow.plans.quality import unit_price_check

SALES = "transaction_id long, user_id long, category string, product_id long, quantity int, revenue string, transaction_ts string"


def test_long_quoted_fields_parse(spark):
    long = "x" * 100_000
    lines = spark.createDataFrame([(f'a,"{long}""",b',), (f'a,"{long}',)], "line string").select(csv_fields("line").alias("f"))
    assert [r.f for r in lines.collect()] == [["a", long + '"', "b"], ["a", long]]


def test_amounts_of_twenty_digits_count(spark):
    activity = spark.createDataFrame([(1, 1, "Browse", 5)], "log_id long, user_id long, activity_type string, product_id long")
    sales = spark.createDataFrame([(1, 1, "Books", 5, 1, "12345678901234567890.12", None), (2, 1, "Books", 5, 1, "1", None)], SALES)
    found = {r.category: r.total_revenue for r in category_conversion(activity, sales).collect()}
    assert found == {"Books": Decimal("12345678901234567891.12")}


def test_tiny_list_prices_give_finite_ratios(spark):
    sales = spark.createDataFrame([(1, 1, "Books", 5, 2, "4", None)], SALES)
    products = spark.createDataFrame([(5, "n", "Books", "0.0000001", 2)], "product_id long, product_name string, category string, price string, line_no long")
    assert unit_price_check(sales, products).first().ratio == pytest.approx(2e7)
