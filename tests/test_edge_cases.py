"""Small hand-built tables that pin tie-breaks, parsing rules and empty cases."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from basketflow.functions.parsing import csv_fields, lenient_hour, money, split_fields, strict_timestamp
from basketflow.plans import conversion, engagement, revenue, timing

ACTIVITY = "log_id bigint, user_id bigint, activity_type string, product_id bigint, activity_ts timestamp_ntz, received_ts timestamp_ntz"
TRANSACTIONS = "transaction_id bigint, user_id bigint, category string, product_id bigint, quantity int, revenue string, transaction_ts string"
PRODUCTS = "product_id bigint, product_name string, category string, price string, line_no bigint"
T0 = datetime.datetime(2024, 1, 1, 9, 0, 0)


def values(spark, exprs, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [tuple(r) for r in df.select(*[e("v") for e in exprs]).collect()]


def test_money_rounds_half_away_from_zero_and_rejects_non_plain_text(spark):
    got = values(spark, [money], ["2.675", "-0.005", "12", "+5.10", "1.2349", "NaN", "1e3", " 1.00", "12,50", "$1", "", None, "1."])
    assert [g[0] for g in got] == [Decimal("2.68"), Decimal("-0.01"), Decimal("12.00"), Decimal("5.10"),
                                   Decimal("1.23"), None, None, None, None, None, None, None, None]


def test_time_rules(spark):
    texts = ["2024-02-30 10:00:00", "2024-01-01 24:00:00", "2024-01-01 24:00:01", " 2024-01-01 10:00:00",
             "0000-01-01 10:00:00", "2024-13-01 10:00:00", "2024-01-01T10:00:00", "2024-01-01 10:00:00.5",
             "2024-02-29 23:59:59", "2023-02-29 12:00:00"]
    got = values(spark, [lenient_hour, strict_timestamp], texts)
    assert [g[0] for g in got] == [10, 0, None, None, None, None, None, None, 23, 12]
    assert [g[1] for g in got] == [None, None, None, None, None, None, None, None,
                                   datetime.datetime(2024, 2, 29, 23, 59, 59), None]


def test_field_splitting(spark):
    got = values(spark, [split_fields, csv_fields], ['a,"b,c",,', "", ',x', '"q""r",s"t'])
    assert got == [
        (["a", '"b', 'c"'], ["a", "b,c", "", ""]),
        ([""], []),
        (["", "x"], ["", "x"]),
        (['"q""r"', 's"t'], ['q"r', 's"t']),
    ]


def test_top_users_ties_go_to_smaller_id(spark):
    rows = [(i, u, "Browse", 1, T0, T0) for i, u in enumerate([5, 5, 3, 3, 9, None, None, None])]
    act = spark.createDataFrame(rows, ACTIVITY)
    assert [tuple(r) for r in engagement.top_engaged_users(act, k=2).collect()] == [(1, 3, 2), (2, 5, 2)]
    assert [tuple(r) for r in engagement.top_engagement_levels(act).collect()] == [(3, 2), (9, 1)]


def test_peak_hour_ties_go_to_the_earliest_hour(spark):
    rows = [(1, 1, "A", 1, 1, "1.00", "2024-01-01 17:00:00"), (2, 1, "A", 1, 1, "1.00", "2024-01-02 02:00:00"),
            (3, 1, "", 1, 1, "x", "2024-01-01 24:00:00"), (4, 1, None, 1, 1, "1.00", "2024-01-01 05:00:00")]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    assert sorted(tuple(r) for r in timing.peak_purchase_hour(tx).collect()) == [("", 0, 1), ("A", 2, 1)]


def test_conversion_empty_category_and_zero_denominator(spark):
    act = spark.createDataFrame([(1, 1, "Browse", 7, T0, T0), (2, 1, "Browse", 8, T0, T0)], ACTIVITY)
    tx = spark.createDataFrame(
        [(1, 1, "Toys", 9, 1, "2.50", "x"), (2, 1, "Books", 8, 1, "1.005", "x"), (3, 1, "Zebra", 8, 1, "bad", "x")],
        TRANSACTIONS,
    )
    got = {r.category: (r.interactions, r.purchases, r.conversion_rate, r.total_revenue)
           for r in conversion.category_conversion(act, tx).collect()}
    assert got == {"": (1, 0, 0.0, Decimal("0.00")), "Books": (1, 1, 1.0, Decimal("1.01")),
                   "Toys": (0, 1, 0.0, Decimal("2.50"))}


def test_top_products_use_the_last_usable_catalog_row(spark):
    products = spark.createDataFrame(
        [(1, "One", "Books", "5.00", 2), (1, "One", "Toys", "TBD", 3), (2, "Two", "Books", "3.00", 4),
         (3, "Three", "Books", "1.00", 5), (3, "Three", None, "1.00", 6), (4, "Four", "Books", "2.00", 7)],
        PRODUCTS,
    )
    tx = spark.createDataFrame(
        [(1, 1, "x", 1, 1, "10.00", "t"), (2, 1, "x", 2, 1, "10.00", "t"), (3, 1, "x", 3, 1, "4.00", "t"),
         (4, 1, "x", 4, 1, "4.00", "t"), (5, 1, "x", 9, 1, "99.00", "t"), (6, 1, "x", None, 1, "5.00", "t")],
        TRANSACTIONS,
    )
    got = [(r.category, r.rank, r.product_id, r.price) for r in revenue.top_products_by_category(tx, products).orderBy("rank").collect()]
    assert got == [("Books", 1, 1, Decimal("5.00")), ("Books", 2, 2, Decimal("3.00")), ("Books", 3, 3, Decimal("1.00"))]


def test_empty_inputs_give_empty_results(spark):
    act = spark.createDataFrame([], ACTIVITY)
    tx = spark.createDataFrame([], TRANSACTIONS)
    assert conversion.category_conversion(act, tx).count() == 0
    assert engagement.top_engaged_users(act).count() == 0
    assert timing.peak_purchase_hour(tx).where(F.col("category").isNotNull()).count() == 0
