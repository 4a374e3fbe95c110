"""Behaviour models: exact profiles, stable k-means assignment, held-out propensity accuracy."""

import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketflow.plans import models
from basketflow.sources import tables
from tests.compare import duckdb_rows
from tests.conftest import data_root

PROFILE_SQL = """
WITH a AS (SELECT user_id, count(*) FILTER (WHERE activity_type = 'Browse') AS browse,
                  count(*) FILTER (WHERE activity_type = 'AddToCart') AS add_to_cart,
                  count(*) FILTER (WHERE activity_type = 'Purchase') AS purchase
           FROM shop_activity WHERE user_id IS NOT NULL GROUP BY 1),
     t AS (SELECT user_id, count(*) AS transactions, sum(try_cast(revenue AS DECIMAL(18,2))) AS spend
           FROM shop_transactions WHERE user_id IS NOT NULL
             AND regexp_full_match(revenue, '[+-]?[0-9]+(\\.[0-9]+)?') GROUP BY 1)
SELECT coalesce(a.user_id, t.user_id), coalesce(browse, 0), coalesce(add_to_cart, 0), coalesce(purchase, 0),
       coalesce(transactions, 0), coalesce(spend, 0)
FROM a FULL OUTER JOIN t ON a.user_id = t.user_id
"""


def test_segments(spark):
    data_dir = os.path.join(data_root(), "odd")
    seg = models.user_behavior_segments(tables.activity(spark, data_dir), tables.transactions(spark, data_dir), k=4)
    rows = seg.collect()
    _, truth = duckdb_rows(data_dir, PROFILE_SQL)
    expected = {r[0]: tuple(float(x) for x in r[1:]) for r in truth}
    got = {r.user_id: (r.browse, r.add_to_cart, r.purchase, r.transactions, float(r.spend)) for r in rows}
    assert got == expected
    labels = np.array([r.segment for r in rows])
    points = np.array([r.scaled_features for r in rows])
    assert set(labels) == {0, 1, 2, 3}
    centers = np.array([points[labels == s].mean(axis=0) for s in range(4)])
    nearest = np.argmin(((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.99
    spend_order = [float(np.mean([r.spend for r in rows if r.segment == s])) for s in range(4)]
    assert spend_order == sorted(spend_order)


def test_propensity_beats_chance_on_held_out_users(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    act, tx = tables.activity(spark, data_dir), tables.transactions(spark, data_dir)
    train = models.propensity_training_set(act, tx)
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(4)) == 0
    model = models.propensity_model(train.where(~held_out))
    scored = model.transform(models.log_features(train.where(held_out), models.FEATURES))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.7
    result = models.purchase_propensity(act, tx)
    users = act.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert result.count() == users == result.select("user_id").distinct().count()
    assert result.where((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0
