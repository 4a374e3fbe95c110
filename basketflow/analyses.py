"""Ready-to-run analyses: each takes a SparkSession and a data folder.

The data folder holds the shop's Parquet tables (``shop_activity``,
``shop_transactions``, ``shop_products``, ``raw_lines``). Every function
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.plans import activity as act
from basketflow.plans import approx, baskets, campaigns, conversion, customers, engagement, jobs, landing, models, quality, revenue, timing
from basketflow.sources import tables as t


# Engagement
def user_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null user, any activity type, repeated rows included."""
    return engagement.user_interaction_counts(t.activity(spark, data_dir))


def top_engaged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most active users; ties go to the smaller user id."""
    return engagement.top_engaged_users(t.activity(spark, data_dir))


def top_engagement_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement job's ranking: one user per distinct count, ten largest counts."""
    return engagement.top_engagement_levels(t.activity(spark, data_dir))


def user_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: browse, add-to-cart and purchase rows and the furthest stage reached."""
    return engagement.user_funnel_stages(t.activity(spark, data_dir))


# Conversion
def tagged_events_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fact tables stacked into one row set, tagged by origin, duplicates kept."""
    return conversion.tagged_events_union(t.activity(spark, data_dir), t.transactions(spark, data_dir))


def product_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product seen in either table: interactions, kept sales, revenue, sale category."""
    return conversion.product_funnel_counts(t.activity(spark, data_dir), t.transactions(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: activity rows, kept transactions, their ratio and total revenue."""
    return conversion.category_conversion(t.activity(spark, data_dir), t.transactions(spark, data_dir))


# Timing
def transaction_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """(transaction_id, hour) for every row whose time text is valid, repeats kept."""
    return timing.transaction_hours(t.transactions(spark, data_dir))


def hourly_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per (category as written, hour of day) over all dates."""
    return timing.hourly_purchase_counts(t.transactions(spark, data_dir))


def peak_purchase_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the hour of day with the most transactions over all dates, and that number."""
    return timing.peak_purchase_hour(t.transactions(spark, data_dir))


def weekday_hour_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per category, ISO weekday and hour, for real dates and times only."""
    return timing.weekday_hour_purchases(t.transactions(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per (hour of day, activity type as written)."""
    return timing.hourly_activity_profile(t.activity(spark, data_dir))


def category_peak_activity_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category, the hour of day with most interactions (earliest on ties)."""
    return timing.category_peak_activity_hour(t.activity(spark, data_dir), t.products(spark, data_dir))


# Revenue
def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold catalog product ranked by revenue within its catalog category."""
    return revenue.product_revenue_ranking(t.transactions(spark, data_dir), t.products(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category, the k products with the highest total revenue."""
    return revenue.top_products_by_category(t.transactions(spark, data_dir), t.products(spark, data_dir))


def product_average_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: kept sales, total revenue and average revenue per sale."""
    return revenue.product_average_revenue(t.transactions(spark, data_dir))


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and day: sales, revenue and units, rows repeated in full counted once."""
    return revenue.daily_category_revenue(t.transactions(spark, data_dir))


def running_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, daily revenue and its running total; the window holds one row per day."""
    return revenue.running_category_revenue(t.transactions(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k users with the largest spend; refunds reduce it; full copies count once."""
    return revenue.top_spenders(t.transactions(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: buyers, and buyers with at least two distinct transactions."""
    return revenue.repeat_buyers(t.transactions(spark, data_dir))


# Activity
def activity_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log ids delivered more than once, with the number of copies."""
    return act.activity_duplicates(t.activity(spark, data_dir))


def dedupe_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged event once; copies are identical, so any copy may stay."""
    return act.dedupe_activity(t.activity(spark, data_dir))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user, split by more than ``gap_seconds`` of inactivity."""
    return act.activity_sessions(t.activity(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and purchasing users per week (weeks start on Monday)."""
    return act.weekly_active_users(t.activity(spark, data_dir))


def new_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen for the first time, per day."""
    return act.new_users_per_day(t.activity(spark, data_dir))


def late_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity day: rows, rows arriving more than an hour late, and the worst delay."""
    return act.late_activity_report(t.activity(spark, data_dir))


def activity_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users per activity type value as written, flagging unknown values."""
    return act.activity_type_audit(t.activity(spark, data_dir))


def category_activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category (null for unknown products): funnel counts and users."""
    return act.category_activity_funnel(t.activity(spark, data_dir), t.products(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: user-product pairs carted, and those never purchased."""
    return act.cart_abandonment(t.activity(spark, data_dir), t.products(spark, data_dir))


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category, the k most browsed products."""
    return act.top_viewed_products(t.activity(spark, data_dir), t.products(spark, data_dir))


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the category they interact with most and its share of their rows."""
    return act.user_category_affinity(t.activity(spark, data_dir), t.products(spark, data_dir))


# Data quality
def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalog: the last row of the catalog file for each product, uncleaned."""
    return quality.current_catalog_rows(t.products(spark, data_dir))


def unknown_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids used by activity or sales but absent from every catalog row."""
    return quality.unknown_product_references(
        t.activity(spark, data_dir), t.transactions(spark, data_dir), t.products(spark, data_dir)
    )


def category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose recorded category differs exactly from the product's current category."""
    return quality.category_mismatch(t.transactions(spark, data_dir), t.products(spark, data_dir))


def unit_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's revenue per unit against the current list price, as exact decimals."""
    return quality.unit_price_check(t.transactions(spark, data_dir), t.products(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed more than once, with first and last price and category."""
    return quality.catalog_changes(t.products(spark, data_dir))


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """(transaction_id, reason) for every row, repeated rows included."""
    return quality.transaction_quarantine(t.transactions(spark, data_dir))


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as a typed table: one row per distinct accepted row."""
    return quality.typed_transactions(t.transactions(spark, data_dir))


# Approximate
def approx_distinct_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per current catalog category."""
    return approx.approx_distinct_users_per_category(t.activity(spark, data_dir), t.products(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day."""
    return approx.approx_daily_active_users(t.activity(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least ``share`` of all rows with a user, found in bounded memory."""
    return approx.approx_heavy_users(t.activity(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale revenue per sale category."""
    return approx.approx_revenue_quantiles(t.transactions(spark, data_dir))


def sampled_engagement_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, interactions estimated from a reproducible 1% sample of rows."""
    return approx.sampled_engagement_estimate(t.activity(spark, data_dir), t.products(spark, data_dir))


# Landing folder
def split_activity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity line split at commas the way the activity jobs read it."""
    return landing.split_activity_lines(t.raw_lines(spark, data_dir))


def parse_transaction_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction line read as one quote-aware CSV record."""
    return landing.parse_transaction_csv_lines(t.raw_lines(spark, data_dir))


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, header repeats, blank lines, CRLF lines, longest line, last line."""
    return landing.landing_file_summary(t.raw_lines(spark, data_dir))


def landing_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted activity lines as a typed activity table."""
    return landing.landing_activity_ingest(t.raw_lines(spark, data_dir))


def landing_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted transaction lines as a typed transaction table (quote-aware)."""
    return landing.landing_transaction_ingest(t.raw_lines(spark, data_dir))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog file as one current row per product id (the last accepted line wins)."""
    return landing.load_catalog(t.raw_lines(spark, data_dir))


def parse_error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction file: header lines, parse errors and accepted lines."""
    return landing.parse_error_count(t.raw_lines(spark, data_dir))


# The four batch jobs, from the landing folder
def engaged_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest distinct per-user line counts, one user (smallest text id) each."""
    return jobs.engaged_users_job(t.raw_lines(spark, data_dir))


def conversion_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: activity lines, kept transaction lines, their ratio and revenue."""
    return jobs.conversion_report_job(t.raw_lines(spark, data_dir))


def peak_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category (field 3), the hour with most valid 7-field transaction lines."""
    return jobs.peak_hour_job(t.raw_lines(spark, data_dir))


def product_revenue_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category the k products (text ids) with the highest revenue."""
    return jobs.product_revenue_report_job(t.raw_lines(spark, data_dir))


# Behaviour models
def user_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with a behaviour segment from k-means over their profile."""
    return models.user_behavior_segments(t.activity(spark, data_dir), t.transactions(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's chance of purchasing in the next ``horizon_days``, from recent activity."""
    return models.purchase_propensity(t.activity(spark, data_dir), t.transactions(spark, data_dir))


# Added analyses
def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first-seen week, and how many of each cohort are active in later weeks."""
    return act.user_retention_cohorts(t.activity(spark, data_dir))


def category_weekly_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of the week's kept revenue (full copies counted once)."""
    return revenue.category_weekly_revenue_share(t.transactions(spark, data_dir))


def product_view_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how long buyers take from their first browse to their first purchase."""
    return act.product_view_to_purchase_lag(t.activity(spark, data_dir))


def cart_to_purchase_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day, add-to-cart rows and the share later followed by a purchase."""
    return act.cart_to_purchase_by_hour(t.activity(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale category, how many days pass between a user's consecutive purchases in it."""
    return timing.repeat_purchase_interval(t.transactions(spark, data_dir))


def category_price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category, kept revenue by list-price band and its share of the category."""
    return revenue.category_price_band_mix(t.transactions(spark, data_dir), t.products(spark, data_dir))


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the share of its sale lines that are refunds, and the amount refunded."""
    return revenue.product_return_rate(t.transactions(spark, data_dir))


def category_mismatch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, kept revenue as filed on the sales against revenue by current catalog category."""
    return quality.category_mismatch_impact(t.transactions(spark, data_dir), t.products(spark, data_dir))


def hourly_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day of a pair's first add-to-cart, carted user-product pairs and those never bought."""
    return act.hourly_cart_abandonment(t.activity(spark, data_dir))


def new_user_first_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup week, new users, buyers and the median days until their first purchase."""
    return customers.new_user_first_purchase_lag(t.activity(spark, data_dir))


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category a visit starts in, how many visits end in a purchase."""
    return customers.session_conversion(t.activity(spark, data_dir), t.products(spark, data_dir))


def purchase_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, purchases in the activity log, in the transaction export, and in both."""
    return customers.purchase_log_reconciliation(
        customers.purchases_by_table(t.activity(spark, data_dir), t.transactions(spark, data_dir))
    )


def rejected_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landing catalog file that could not be used, with the reason."""
    return landing.rejected_catalog_lines(t.raw_lines(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, scores from 1 to 5 for how recently, how often and for how much they bought."""
    return campaigns.customer_rfm_scores(t.transactions(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others whose buyers overlap most with its own."""
    return baskets.products_bought_together(t.transactions(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each buyer, five catalog products not bought yet, learned from buyers with similar purchases."""
    return baskets.product_recommendations(t.transactions(spark, data_dir), t.products(spark, data_dir))
