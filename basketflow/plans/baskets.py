"""What buyers of a product also buy: overlap of buyers, and suggestions for each buyer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Products of one buyer that are paired with each other in one piece of work.
PRODUCTS_AT_ONCE = 256


def purchases(transactions: DataFrame) -> DataFrame:
    """The distinct products that each user bought."""
    return transactions.where("product_id is not null and user_id is not null").select("user_id", "product_id").distinct()


def shared_buyer_counts(bought: DataFrame, at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """For products ``a`` < ``b`` with a buyer in common, the number of such buyers.

    A buyer's products are dealt into blocks of about ``at_once``, and every
    pair of blocks is a piece of work of its own: a buyer of very many products
    is spread over many tasks, and all others have a single block. Pairs are
    counted before they are shuffled, so at most one row per pair leaves a task.
    """
    heavy = bought.groupBy("user_id").agg(F.ceil(F.count("*") / at_once).cast("int").alias("blocks")).where("blocks > 1")
    dealt = bought.join(heavy, "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    met = dealt.select("user_id", "product_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    products = lambda block: F.collect_list(F.when(F.col("own") == F.col(block), F.col("product_id")))
    work = (
        met.select("user_id", "product_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .groupBy("user_id", "low", "high")
        .agg(products("low").alias("left"), products("high").alias("right"))
    )
    pairs = work.select("low", "high", "right", F.explode("left").alias("x")).select("low", "high", "x", F.explode("right").alias("y"))
    # Within one block, every pair comes up from both sides.
    once = pairs.where("low != high or x < y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return once.groupBy("a", "b").agg(F.count("*").alias("shared_buyers"))


def products_bought_together(transactions: DataFrame, k: int = 5, at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """For each product, the k others whose buyers overlap most with its own.

    ``similarity`` is the share of users who bought both among those who bought
    at least one of them; ties go to the smaller product id.
    """
    bought = purchases(transactions)
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    side = lambda name: buyers.toDF(name, f"{name}_buyers")
    pairs = shared_buyer_counts(bought, at_once).join(side("a"), "a").join(side("b"), "b")
    similarity = (F.col("shared_buyers") / (F.col("a_buyers") + F.col("b_buyers") - F.col("shared_buyers"))).alias("similarity")
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
    seen = pairs.select(both.alias("pair"), "shared_buyers", similarity).select("pair.*", "shared_buyers", "similarity")
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    ranked = seen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "other_product_id", "shared_buyers", "similarity")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_transactions WHERE product_id IS NOT NULL AND user_id IS NOT NULL),
     n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
     s AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared_buyers
           FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL),
     j AS (SELECT s.*, shared_buyers / (n.buyers + m.buyers - shared_buyers) AS similarity
           FROM s JOIN n USING (product_id) JOIN n m ON m.product_id = s.other_product_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank FROM j)
SELECT product_id, rank, other_product_id, shared_buyers, similarity FROM r WHERE rank <= 5
"""


def _numbered(ids: DataFrame, name: str, number: str) -> DataFrame:
    """Distinct ids with whole numbers from 0, given out in 4,096 parts side by side."""
    placed = ids.select(name, F.pmod(F.xxhash64(name), F.lit(4096)).cast("int").alias("part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(name)) - 1
    return placed.withColumn("place", within).join(F.broadcast(parts), "part").select(name, (F.col("ahead") + F.col("place")).cast("int").alias(number))


#: Catalog products whose factors are sent to the tasks at a time; a larger catalog takes further passes.
CANDIDATES = 500_000


def product_recommendations(
    transactions: DataFrame, catalog: DataFrame, k: int = 5, rank: int = 16, regularization: float = 0.3, rounds: int = 8
) -> DataFrame:
    """For each buyer, the k catalog products not bought yet that suit them best.

    Alternating least squares on who bought what gives every buyer and product
    a few factors; their product is the score. The strong regularization draws
    buyers without a pattern of their own towards the best-sellers. Products
    that nobody bought score 0; buyers of nothing in the catalog get what suits
    the average buyer. Ties go to the smaller product id.
    """
    products = _numbered(catalog.where("product_id is not null").select("product_id").distinct(), "product_id", "item")
    bought = purchases(transactions)
    users = _numbered(bought.select("user_id").distinct(), "user_id", "user").persist()
    try:
        known = bought.join(products, "product_id").join(users, "user_id").select("user", "item", F.lit(1.0).cast("float").alias("bought"))
        als = ALS(userCol="user", itemCol="item", ratingCol="bought", implicitPrefs=True, rank=rank, regParam=regularization, maxIter=rounds, seed=1)
        model = als.fit(known)
    finally:
        users.unpersist()
    factor = lambda i: F.avg(F.col("features")[i])
    average = model.userFactors.agg(*(factor(i).cast("float") for i in range(rank))).first()
    owned = bought.join(products, "product_id").groupBy("user_id").agg(F.collect_list("product_id").alias("owned"))
    asking = (
        users.join(model.userFactors.withColumnRenamed("id", "user"), "user", "left")
        .join(owned, "user_id", "left")
        .select("user_id", F.coalesce("features", F.array(*(F.lit(float(x or 0)).cast("float") for x in average))).alias("features"), F.coalesce("owned", F.array().cast("array<bigint>")).alias("owned"))
    )
    candidates = products.join(model.itemFactors.withColumnRenamed("id", "item"), "item", "left").select("product_id", "features")
    passes = max(1, -(-candidates.count() // CANDIDATES))
    found = None
    for number in range(passes):
        part = candidates.where(F.pmod(F.xxhash64("product_id"), F.lit(passes)) == number).orderBy("product_id").toPandas()
        best = _best_unbought(asking, part, k, rank)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "product_id", "score")


def _best_unbought(asking: DataFrame, candidates: pd.DataFrame, k: int, rank: int) -> DataFrame:
    """The k best candidates that each asking user doesn't own, scored a block of users at a time."""
    ids = candidates["product_id"].to_numpy(np.int64)
    factors = np.array([[0.0] * rank if f is None else f for f in candidates["features"]], np.float32).reshape(-1, rank)
    sent = asking.sparkSession.sparkContext.broadcast((ids, factors))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, factors = sent.value
        size = max(1, 4_000_000 // max(1, len(ids)))
        for users in (b.iloc[i : i + size] for b in batches for i in range(0, len(b), size)):
            scores = np.stack(users["features"]).astype(np.float32) @ factors.T
            for row, owned in zip(scores, users["owned"]):
                at = np.searchsorted(ids, owned)
                hit = at < len(ids)
                row[at[hit][ids[at[hit]] == owned[hit]]] = -np.inf
            chosen = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(scores, chosen, 1)
            user, place = np.nonzero(values > -np.inf)
            yield pd.DataFrame({"user_id": users["user_id"].to_numpy()[user], "product_id": ids[chosen[user, place]], "score": values[user, place].astype(np.float64)})

    return asking.mapInPandas(score, "user_id long, product_id long, score double")
