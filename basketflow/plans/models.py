"""Behaviour models over per-user profiles, trained with Spark MLlib.

Both models start from one row of features per user, built with grouped
aggregations (partial aggregation keeps a crawler account cheap). Training
and scoring are MLlib estimators and transformers, so every pass over the
users runs distributed; only model parameters (a few numbers per segment or
feature) reach the driver.

* ``user_behavior_segments``: k-means (Lloyd's refinement until the centres
  move less than ``tol``) on standardized log-scaled browse, cart, purchase
  and spend profiles. Segments are numbered by ascending mean spend so the
  labels mean the same thing from run to run.
* ``purchase_propensity``: logistic regression that learns, at a cut-off
  time in the past, how recent browsing and cart activity predicts a
  purchase in the following days; the model then scores every user from
  their most recent activity.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.parsing import MONEY_SUM_TYPE, money, strict_timestamp

PROFILE_COLUMNS = ["browse", "add_to_cart", "purchase", "transactions", "spend"]


def user_profiles(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user: browse, add-to-cart and purchase rows, kept sales and their spend."""
    t = F.col("activity_type")
    acts = (
        activity.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(t == "Browse").alias("browse"),
            F.count_if(t == "AddToCart").alias("add_to_cart"),
            F.count_if(t == "Purchase").alias("purchase"),
        )
    )
    sales = (
        transactions.select("user_id", money("revenue").alias("amount"))
        .where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY_SUM_TYPE).alias("spend"))
    )
    joined = acts.join(sales, "user_id", "full")
    return joined.select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["browse", "add_to_cart", "purchase", "transactions"]],
        F.coalesce("spend", F.lit(0)).cast(MONEY_SUM_TYPE).alias("spend"),
    )


def log_features(df: DataFrame, columns: list[str]) -> DataFrame:
    # Spend may be negative after refunds; a signed log keeps its order.
    """Adds a signed log1p column ``_f_<name>`` for each named column."""
    return df.select(
        "*",
        *[(F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double")))).alias(f"_f_{c}") for c in columns],
    )


def user_behavior_segments(
    activity: DataFrame,
    transactions: DataFrame,
    k: int = 4,
    seed: int = 7,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> DataFrame:
    """Every user with a behaviour segment from k-means over their profile."""
    profiles = log_features(user_profiles(activity, transactions), PROFILE_COLUMNS)
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in PROFILE_COLUMNS], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="_cluster")
    # Fitting passes over the profiles several times (scaler, k-means
    # initialisation, each refinement); keep them for the fit only.
    profiles.persist()
    try:
        model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    finally:
        profiles.unpersist()
    scored = model.transform(profiles)
    # Number segments by the spend coordinate of their centre (ascending), a
    # k-entry lookup computed from the model's parameters.
    centers = model.stages[-1].clusterCenters()
    spend_axis = PROFILE_COLUMNS.index("spend")
    order = sorted(range(len(centers)), key=lambda i: (float(centers[i][spend_axis]), i))
    relabel = F.create_map(*[F.lit(x) for old, new in zip(order, range(len(order))) for x in (old, new)])
    return scored.select(
        "user_id",
        relabel[F.col("_cluster")].cast("int").alias("segment"),
        *PROFILE_COLUMNS,
        vector_to_array("features").alias("scaled_features"),
    )


def _window_features(activity: DataFrame, start: Column, end: Column, prefix: str) -> DataFrame:
    t = F.col("activity_type")
    recent = activity.where(F.col("user_id").isNotNull() & (F.col("activity_ts") >= start) & (F.col("activity_ts") < end))
    return recent.groupBy("user_id").agg(
        F.count_if(t == "Browse").alias(f"{prefix}browse"),
        F.count_if(t == "AddToCart").alias(f"{prefix}cart"),
        F.count_if(t == "Purchase").alias(f"{prefix}purchase"),
        F.countDistinct("product_id").alias(f"{prefix}products"),
        F.count(F.lit(1)).alias(f"{prefix}rows"),
    )


FEATURES = ["browse", "cart", "purchase", "products", "rows"]


def _features_at(activity: DataFrame, users: DataFrame, end: Column, lookback_days: int) -> DataFrame:
    start = end - F.expr(f"INTERVAL {lookback_days} DAYS")
    feats = _window_features(activity, start, end, "")
    out = users.join(feats, "user_id", "left")
    return out.select("user_id", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in FEATURES])


def purchase_labels(activity: DataFrame, transactions: DataFrame, start: Column, end: Column) -> DataFrame:
    """Users with a purchase event or a kept sale in [start, end)."""
    a = activity.where(
        (F.col("activity_type") == "Purchase") & (F.col("activity_ts") >= start) & (F.col("activity_ts") < end)
    ).select("user_id")
    ts = strict_timestamp("transaction_ts")
    t = transactions.where(
        money("revenue").isNotNull() & (ts >= start) & (ts < end)
    ).select("user_id")
    return a.unionByName(t).where(F.col("user_id").isNotNull()).distinct().withColumn("label", F.lit(1.0))


def propensity_training_set(
    activity: DataFrame, transactions: DataFrame, horizon_days: int = 14, lookback_days: int = 28
) -> DataFrame:
    """Features before a past cut-off and whether the user bought in the following horizon."""
    last = activity.select(F.max("received_ts")).scalar()  # no client clock moves it
    cutoff = last - F.expr(f"INTERVAL {horizon_days} DAYS")
    users = activity.where(F.col("user_id").isNotNull() & (F.col("activity_ts") < cutoff)).select("user_id").distinct()
    feats = _features_at(activity, users, cutoff, lookback_days)
    labels = purchase_labels(activity, transactions, cutoff, last + F.expr("INTERVAL 1 MICROSECOND"))
    return feats.join(labels, "user_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def propensity_model(training: DataFrame, reg_param: float = 0.01):
    """Fits scaler and logistic regression on a training set from ``propensity_training_set``."""
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    features = log_features(training, FEATURES).persist()
    try:
        return Pipeline(stages=[assembler, scaler, lr]).fit(features)
    finally:
        features.unpersist()


def score_users(model, features: DataFrame) -> DataFrame:
    """Purchase probability per user from a fitted propensity model."""
    scored = model.transform(log_features(features, FEATURES))
    return scored.select(
        "user_id", *FEATURES, vector_to_array("probability")[1].alias("purchase_probability")
    )


def purchase_propensity(
    activity: DataFrame, transactions: DataFrame, horizon_days: int = 14, lookback_days: int = 28
) -> DataFrame:
    """Every user's chance of purchasing in the next ``horizon_days``, from recent activity."""
    model = propensity_model(propensity_training_set(activity, transactions, horizon_days, lookback_days))
    last = activity.select(F.max("received_ts")).scalar()  # no client clock moves it
    users = activity.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    end = last + F.expr("INTERVAL 1 MICROSECOND")
    return score_users(model, _features_at(activity, users, end, lookback_days))


