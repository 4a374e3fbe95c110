"""Rankings with explicit tie-breaks, so every result is deterministic.

* ``top_k``: a global top-k. Spark plans ``orderBy().limit()`` as a
  TakeOrderedAndProject: every task keeps only its k best rows, so no task
  ever sorts the whole input.
* ``top_k_per_group``: ``row_number`` over a per-group window; with a rank
  cut Spark inserts a WindowGroupLimit that trims each group before the
  shuffle. Use it on aggregated rows (a bounded number per group).
* ``rank_all_per_group``: every row's rank in its group, by a decimal amount.
  Groups are cut into ranges of the amount, so a group that holds most rows is
  sorted by many tasks.
* ``argmax_per_group``: best row per group as an aggregation (max of a
  struct), so partial aggregation keeps one row per group per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The k first rows in ``order``; adds a 1-based ``rank`` column first."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Ranks rows within each group by ``order``; keeps ranks 1..k (all when k is None)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(k))
    return ranked


def range_of(amount: str) -> Column:
    """A number that grows with the amount: its sign, number of digits and first three digits."""
    digits = F.abs(F.col(amount)).cast("decimal(38,2)").cast("string")
    digits = F.ltrim(F.translate(digits, ".", ""), F.lit("0"))
    size = F.length(digits) * 1000 + F.rpad(F.substring(digits, 1, 3), 3, "0").cast("int")
    return F.when(F.col(amount) == 0, 0).otherwise(F.signum(F.col(amount)).cast("int") * size)


def rank_all_per_group(df: DataFrame, group: str, amount: str, tiebreak: str, rank_col: str = "rank") -> DataFrame:
    """Ranks all rows of each group from the largest amount down; ties to the smaller ``tiebreak``.

    A row's rank is its place within its range plus the number of rows in
    higher ranges of the group. Amounts are decimals with two places and not null.
    """
    rows = df.withColumn("_range", range_of(amount))
    higher = Window.partitionBy("_group").orderBy(F.desc("_above")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_above")).agg(F.count(F.lit(1)).alias("_rows"))
    ranges = ranges.withColumn("_higher", F.coalesce(F.sum("_rows").over(higher), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(F.desc(amount), F.asc(tiebreak)))
    placed = rows.withColumn("_within", within).join(
        ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_above"))
    )
    return placed.select(*df.columns, (F.col("_within") + F.col("_higher")).cast("int").alias(rank_col))


def argmax_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: str,
    value_alias: str,
    tiebreak_alias: str,
) -> DataFrame:
    """Per group, the row with the largest ``value``; ties go to the smallest numeric ``tiebreak``."""
    best = F.max(F.struct(F.col(value).alias("v"), (-F.col(tiebreak)).alias("t"))).alias("best")
    return df.groupBy(*group).agg(best).select(
        *group,
        (-F.col("best.t")).cast("int").alias(tiebreak_alias),
        F.col("best.v").alias(value_alias),
    )
