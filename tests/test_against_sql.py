"""Each analysis against its expected-result SQL, run by DuckDB over the same tables."""

import os

import pytest

from basketflow import analyses as an
from basketflow.plans import activity, baskets, campaigns, conversion, customers, engagement, quality, revenue, timing
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = {
    "user_interaction_counts": (an.user_interaction_counts, engagement.USER_INTERACTION_COUNTS_SQL),
    "top_engaged_users": (an.top_engaged_users, engagement.TOP_ENGAGED_USERS_SQL),
    "top_engagement_levels": (an.top_engagement_levels, engagement.TOP_ENGAGEMENT_LEVELS_SQL),
    "user_funnel_stages": (an.user_funnel_stages, engagement.USER_FUNNEL_STAGES_SQL),
    "tagged_events_union": (an.tagged_events_union, conversion.TAGGED_EVENTS_UNION_SQL),
    "product_funnel_counts": (an.product_funnel_counts, conversion.PRODUCT_FUNNEL_COUNTS_SQL),
    "category_conversion": (an.category_conversion, conversion.CATEGORY_CONVERSION_SQL),
    "transaction_hours": (an.transaction_hours, timing.TRANSACTION_HOURS_SQL),
    "hourly_purchase_counts": (an.hourly_purchase_counts, timing.HOURLY_PURCHASE_COUNTS_SQL),
    "peak_purchase_hour": (an.peak_purchase_hour, timing.PEAK_PURCHASE_HOUR_SQL),
    "weekday_hour_purchases": (an.weekday_hour_purchases, timing.WEEKDAY_HOUR_PURCHASES_SQL),
    "hourly_activity_profile": (an.hourly_activity_profile, timing.HOURLY_ACTIVITY_PROFILE_SQL),
    "category_peak_activity_hour": (an.category_peak_activity_hour, timing.CATEGORY_PEAK_ACTIVITY_HOUR_SQL),
    "product_revenue_ranking": (an.product_revenue_ranking, revenue.PRODUCT_REVENUE_RANKING_SQL),
    "top_products_by_category": (an.top_products_by_category, revenue.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "product_average_revenue": (an.product_average_revenue, revenue.PRODUCT_AVERAGE_REVENUE_SQL),
    "daily_category_revenue": (an.daily_category_revenue, revenue.DAILY_CATEGORY_REVENUE_SQL),
    "running_category_revenue": (an.running_category_revenue, revenue.RUNNING_CATEGORY_REVENUE_SQL),
    "top_spenders": (an.top_spenders, revenue.TOP_SPENDERS_SQL),
    "repeat_buyers": (an.repeat_buyers, revenue.REPEAT_BUYERS_SQL),
    "activity_duplicates": (an.activity_duplicates, activity.ACTIVITY_DUPLICATES_SQL),
    "dedupe_activity": (an.dedupe_activity, activity.DEDUPE_ACTIVITY_SQL),
    "activity_sessions": (an.activity_sessions, activity.ACTIVITY_SESSIONS_SQL),
    "weekly_active_users": (an.weekly_active_users, activity.WEEKLY_ACTIVE_USERS_SQL),
    "new_users_per_day": (an.new_users_per_day, activity.NEW_USERS_PER_DAY_SQL),
    "late_activity_report": (an.late_activity_report, activity.LATE_ACTIVITY_REPORT_SQL),
    "activity_type_audit": (an.activity_type_audit, activity.ACTIVITY_TYPE_AUDIT_SQL),
    "category_activity_funnel": (an.category_activity_funnel, activity.CATEGORY_ACTIVITY_FUNNEL_SQL),
    "cart_abandonment": (an.cart_abandonment, activity.CART_ABANDONMENT_SQL),
    "top_viewed_products": (an.top_viewed_products, activity.TOP_VIEWED_PRODUCTS_SQL),
    "user_category_affinity": (an.user_category_affinity, activity.USER_CATEGORY_AFFINITY_SQL),
    "current_catalog": (an.current_catalog, quality.CURRENT_CATALOG_SQL),
    "unknown_product_references": (an.unknown_product_references, quality.UNKNOWN_PRODUCT_REFERENCES_SQL),
    "category_mismatch": (an.category_mismatch, quality.CATEGORY_MISMATCH_SQL),
    "unit_price_check": (an.unit_price_check, quality.UNIT_PRICE_CHECK_SQL),
    "catalog_changes": (an.catalog_changes, quality.CATALOG_CHANGES_SQL),
    "transaction_quarantine": (an.transaction_quarantine, quality.TRANSACTION_QUARANTINE_SQL),
    "typed_transactions": (an.typed_transactions, quality.TYPED_TRANSACTIONS_SQL),
    "user_retention_cohorts": (an.user_retention_cohorts, activity.USER_RETENTION_COHORTS_SQL),
    "category_weekly_revenue_share": (an.category_weekly_revenue_share, revenue.CATEGORY_WEEKLY_REVENUE_SHARE_SQL),
    "cart_to_purchase_by_hour": (an.cart_to_purchase_by_hour, activity.CART_TO_PURCHASE_BY_HOUR_SQL),
    "product_return_rate": (an.product_return_rate, revenue.PRODUCT_RETURN_RATE_SQL),
    "category_mismatch_impact": (an.category_mismatch_impact, quality.CATEGORY_MISMATCH_IMPACT_SQL),
    "hourly_cart_abandonment": (an.hourly_cart_abandonment, activity.HOURLY_CART_ABANDONMENT_SQL),
    "new_user_first_purchase_lag": (an.new_user_first_purchase_lag, customers.NEW_USER_FIRST_PURCHASE_LAG_SQL),
    "session_conversion": (an.session_conversion, customers.SESSION_CONVERSION_SQL),
    "purchase_log_reconciliation": (an.purchase_log_reconciliation, customers.PURCHASE_LOG_RECONCILIATION_SQL),
    "products_bought_together": (an.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_rfm_scores": (an.customer_rfm_scores, campaigns.CUSTOMER_RFM_SCORES_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, data_dir), data_dir, sql)
