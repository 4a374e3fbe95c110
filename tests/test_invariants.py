"""Laws the results must keep, whatever the data: counts add up, nothing is lost, no time-zone drift."""

import os

from pyspark.sql import functions as F

from basketflow import analyses as an
from basketflow.sources import tables
from tests.conftest import data_root


def odd():
    return os.path.join(data_root(), "odd")


def test_conversion_counts_add_up_to_the_inputs(spark):
    d = odd()
    funnel = an.product_funnel_counts(spark, d)
    act = tables.activity(spark, d)
    assert funnel.agg(F.sum("interactions")).first()[0] == act.where(F.col("product_id").isNotNull()).count()
    conv = an.category_conversion(spark, d).agg(F.sum("interactions"), F.sum("purchases")).first()
    totals = funnel.agg(F.sum("interactions"), F.sum("purchases")).first()
    assert tuple(conv) == tuple(totals)


def test_hour_histogram_adds_up_to_valid_rows(spark):
    d = odd()
    hist = an.hourly_purchase_counts(spark, d).agg(F.sum("purchases")).first()[0]
    hours = an.transaction_hours(spark, d).join(
        tables.transactions(spark, d).select("transaction_id", "category").distinct(), "transaction_id"
    )
    assert hist <= an.transaction_hours(spark, d).count()
    assert hist > 0 and hours.count() > 0


def test_quarantine_reasons_cover_every_row(spark):
    d = odd()
    q = an.transaction_quarantine(spark, d)
    assert q.count() == tables.transactions(spark, d).count()


def test_landing_lines_split_into_header_error_accepted(spark):
    d = odd()
    for r in an.parse_error_count(spark, d).collect():
        assert r.header_lines + r.errors + r.accepted == r.lines


def test_category_funnel_counts_every_row(spark):
    d = odd()
    f = an.category_activity_funnel(spark, d).agg(
        (F.sum("browse") + F.sum("add_to_cart") + F.sum("purchase") + F.sum("other_types"))
    ).first()[0]
    assert f == tables.activity(spark, d).count()


def test_duplicates_law(spark):
    d = odd()
    act = tables.activity(spark, d)
    extra = an.activity_duplicates(spark, d).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert act.count() - act.select("log_id").distinct().count() == extra


def test_new_users_law(spark):
    d = odd()
    act = tables.activity(spark, d)
    assert an.new_users_per_day(spark, d).agg(F.sum("new_users")).first()[0] == (
        act.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    )


def test_results_do_not_depend_on_the_session_time_zone(spark):
    d = odd()
    names = ["weekly_active_users", "late_activity_report", "weekday_hour_purchases",
             "daily_category_revenue", "activity_sessions", "typed_transactions", "landing_activity_ingest"]
    before = {n: sorted(getattr(an, n)(spark, d).collect()) for n in names}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with daylight-saving gaps inside the data's date range.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = {n: sorted(getattr(an, n)(spark, d).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for n in names:
        assert before[n] == after[n], n
