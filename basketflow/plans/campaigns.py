"""Whom a campaign should address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.parsing import MONEY_SUM_TYPE, money, ntz_seconds, strict_timestamp
from basketflow.operators.ranking import range_of
from basketflow.plans import sqltext


def _fifths(values: DataFrame) -> dict[int, list[tuple[int, object]]]:
    """Per ``measure``, the least ``value`` of each score from 1 to 5.

    A value's score is 1 plus the whole part of 5b/n, where b of the n rows are
    smaller. Equal values are counted first and ranked within ranges, so no
    task sorts all values; at most five rows per measure come back.
    """
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("range", range_of("value"))
    lower = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("measure", "range").agg(F.sum("n").alias("rows")).select(
        "measure", "range",
        F.coalesce(F.sum("rows").over(lower), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy("measure")).alias("all"),
    )
    within = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    placed = counted.join(ranges, ["measure", "range"]).withColumn("score", F.floor(smaller * 5 / F.col("all")) + 1)
    cuts: dict[int, list[tuple[int, object]]] = {}
    for row in placed.groupBy("measure", "score").agg(F.min("value").alias("least")).collect():
        cuts.setdefault(row.measure, []).append((row.score, row.least))
    return cuts


def customer_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Per buyer: last sale, number of sales and spend, each also as a score from 1 to 5 among all buyers."""
    sold_at, amount = strict_timestamp("transaction_ts").alias("sold_at"), money("revenue").alias("amount")
    buyers = (
        transactions.select("transaction_id", "user_id", sold_at, amount)
        .where(F.col("sold_at").isNotNull() & F.col("amount").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(
            F.max("sold_at").alias("last_sale"),
            F.count(F.lit(1)).alias("sales"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("spend"),
        )
    )
    measures = [c.cast(MONEY_SUM_TYPE) for c in (ntz_seconds("last_sale"), F.col("sales"), F.col("spend"))]
    cuts = _fifths(buyers.select(F.posexplode(F.array(*measures)).alias("measure", "value")))

    def score(measure: int) -> Column:
        found = F.lit(1)
        for number, least in sorted(cuts.get(measure, [])):
            found = F.when(measures[measure] >= F.lit(least), F.lit(number)).otherwise(found)
        return found.cast("int")

    return buyers.select(
        "user_id", "last_sale", "sales", "spend",
        score(0).alias("recency_score"), score(1).alias("frequency_score"), score(2).alias("spend_score"),
    )


CUSTOMER_RFM_SCORES_SQL = f"""
WITH s AS (SELECT DISTINCT transaction_id, user_id, {sqltext.strict_ts('transaction_ts')} AS sold_at,
                  {sqltext.money('revenue')} AS amount FROM shop_transactions),
     u AS (SELECT user_id, max(sold_at) AS last_sale, count(*) AS sales, sum(amount) AS spend
           FROM s WHERE sold_at IS NOT NULL AND amount IS NOT NULL GROUP BY user_id)
SELECT user_id, last_sale, sales, spend,
       1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score
FROM u
"""
