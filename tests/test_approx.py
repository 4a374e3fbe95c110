"""Approximate analyses against exact brute-force answers, within their stated error."""

import os

import pytest

from basketflow.plans import approx
from basketflow import analyses as an
from tests.compare import duckdb_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]

CURRENT = """(SELECT * FROM shop_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1)"""


def exact(folder, sql):
    return {r[0]: r[1:] for r in duckdb_rows(os.path.join(data_root(), folder), sql)[1]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_per_category(spark, folder):
    truth = exact(folder, f"""
        SELECT c.category, count(DISTINCT a.user_id) FROM shop_activity a JOIN {CURRENT} c
        ON a.product_id = c.product_id WHERE a.user_id IS NOT NULL AND c.category IS NOT NULL GROUP BY 1""")
    got = {r.category: r.users for r in an.approx_distinct_users_per_category(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(truth)
    for k, (n,) in truth.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_users(spark, folder):
    truth = exact(folder, """SELECT CAST(activity_ts AS DATE), count(DISTINCT user_id) FROM shop_activity
                             WHERE user_id IS NOT NULL GROUP BY 1""")
    got = {r.day: r.active_users for r in an.approx_daily_active_users(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(truth)
    for k, (n,) in truth.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_users(spark, folder):
    truth = exact(folder, "SELECT user_id, count(*) FROM shop_activity WHERE user_id IS NOT NULL GROUP BY 1")
    total = sum(n for (n,) in truth.values())
    got = {r.user_id: r.interactions for r in an.approx_heavy_users(spark, os.path.join(data_root(), folder)).collect()}
    for user, (n,) in truth.items():
        if n >= 0.01 * total:
            assert user in got
        if n < 0.005 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - truth[user][0]) <= 0.001 * total


def test_heavy_user_made_of_one_redelivered_event(spark):
    rows = spark.range(990).selectExpr("id AS log_id", "id AS user_id").union(spark.range(10).selectExpr("5000L", "-1L"))
    got = {r.user_id: r.interactions for r in approx.approx_heavy_users(rows).collect()}
    assert got == {-1: 10}


@pytest.mark.parametrize("folder", FOLDERS)
def test_revenue_quantiles(spark, folder):
    _, rows = duckdb_rows(os.path.join(data_root(), folder), """
        SELECT category, CAST(try_cast(revenue AS DECIMAL(18,2)) AS DOUBLE) FROM shop_transactions
        WHERE category IS NOT NULL AND regexp_full_match(revenue, '[+-]?[0-9]+(\\.[0-9]+)?')""")
    values = {}
    for cat, v in rows:
        values.setdefault(cat, []).append(v)
    got = {r.category: (r.p50, r.p90, r.p99) for r in an.approx_revenue_quantiles(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.9, 0.99), got[cat]):
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_close(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    first = {r.category: r.interactions for r in an.sampled_engagement_estimate(spark, data_dir).collect()}
    again = {r.category: r.interactions for r in an.sampled_engagement_estimate(spark, data_dir).repartition(3).collect()}
    assert first == again
    truth = exact("sf0.1", f"""SELECT c.category, count(*) FROM shop_activity a JOIN {CURRENT} c
        ON a.product_id = c.product_id WHERE c.category IS NOT NULL GROUP BY 1""")
    for cat, (n,) in truth.items():
        if n >= 20000:
            assert abs(first[cat] - n) <= 0.2 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_view_to_purchase_lag(spark, folder):
    _, rows = duckdb_rows(os.path.join(data_root(), folder), """
        SELECT product_id, epoch_us(fp) - epoch_us(fb) FROM (
          SELECT user_id, product_id, min(activity_ts) FILTER (WHERE activity_type = 'Browse') AS fb,
                 min(activity_ts) FILTER (WHERE activity_type = 'Purchase') AS fp
          FROM shop_activity WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
        WHERE fb < fp""")
    lags = {}
    for pid, us in rows:
        lags.setdefault(pid, []).append(us / 60_000_000)
    got = {r.product_id: r for r in an.product_view_to_purchase_lag(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(lags)
    for pid, vs in lags.items():
        vs.sort()
        n = len(vs)
        assert got[pid].buyers == n
        for q, est in ((0.5, got[pid].median_lag_minutes), (0.9, got[pid].p90_lag_minutes)):
            lo = sum(1 for v in vs if v < est - 1e-9)
            hi = sum(1 for v in vs if v <= est + 1e-9)
            assert lo - 1 <= q * n <= hi + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeat_purchase_interval(spark, folder):
    _, rows = duckdb_rows(os.path.join(data_root(), folder), """
        WITH s AS (SELECT DISTINCT transaction_id, user_id, category,
                          try_strptime(transaction_ts, '%Y-%m-%d %H:%M:%S') AS ts
                   FROM shop_transactions
                   WHERE category IS NOT NULL AND substr(transaction_ts, 1, 4) <> '0000'
                     AND regexp_full_match(transaction_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
             g AS (SELECT category, user_id, ts - lag(ts) OVER (PARTITION BY user_id, category ORDER BY ts) AS gap
                   FROM s WHERE ts IS NOT NULL)
        SELECT category, epoch_us(gap) / 86400000000.0 FROM g WHERE gap IS NOT NULL""")
    gaps = {}
    for cat, days in rows:
        gaps.setdefault(cat, []).append(days)
    got = {r.category: r for r in an.repeat_purchase_interval(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(gaps)
    for cat, vs in gaps.items():
        vs.sort()
        n = len(vs)
        assert got[cat].gaps == n
        for q, est in ((0.5, got[cat].median_gap_days), (0.9, got[cat].p90_gap_days)):
            lo = sum(1 for v in vs if v < est - 1e-9)
            hi = sum(1 for v in vs if v <= est + 1e-9)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_band_mix(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = an.category_price_band_mix(spark, data_dir).collect()
    ranking = {(r.product_id): r for r in an.product_revenue_ranking(spark, data_dir).collect()}
    # Every ranked product lies in exactly one band of its category, by its price.
    total = {}
    for r in ranking.values():
        total[r.category] = total.get(r.category, 0) + r.total_revenue
    by_cat = {}
    for g in got:
        by_cat.setdefault(g.category, []).append(g)
    assert set(by_cat) == set(total)
    for cat, rows in by_cat.items():
        assert sum(r.revenue for r in rows) == total[cat]
        assert sum(r.products for r in rows) == sum(1 for r in ranking.values() if r.category == cat)
        rows.sort(key=lambda r: r.band)
        for a, b in zip(rows, rows[1:]):
            assert a.max_price <= b.min_price
        if total[cat] != 0:
            assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
