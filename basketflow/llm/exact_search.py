"""Exact nearest vectors by integer inner product, scored one component at a time.

Queries meet all vectors block by block. Within a pair of blocks, each nonzero
component of a query adds its weighted column of the block to a dense array of
scores; partial selection keeps the best, and the blocks' winners are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import settle

#: Vectors and queries in a block; with them the memory of a task is fixed.
BLOCK, QUERY_BLOCK = 25_000, 2_000


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``parts``: floor(scale * x) of every component, for vectors whose components are all finite."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", F.transform(parts, lambda x: F.floor(x * scale).cast("long")).alias("parts")).distinct()


def best_scores(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its k best vectors, ties to smaller ids; ``columns`` has a row per component."""
    for i, query in enumerate(queries):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(query[: len(columns)]):
            scores += query[term] * columns[term]
        chosen = np.flatnonzero(ids != own[i])
        if len(chosen) > k:
            least = -np.partition(-scores[chosen], k - 1)[k - 1]
            chosen = chosen[scores[chosen] >= least]
        order = np.lexsort((ids[chosen], -scores[chosen]))[:k]
        yield int(own[i]), ids[chosen][order], scores[chosen][order]


def _matrix(parts: pd.Series) -> np.ndarray:
    width = max(map(len, parts), default=0)
    out = np.zeros((len(parts), width), np.int64)
    for row, values in zip(out, parts):
        row[: len(values)] = values
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for every query, among all others.

    Takes ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. Vectors that are null or hold null or non-finite components
    take no part; repeated rows count once; shorter vectors count as padded with zeros. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; an empty table gives no rows.
    """
    numbers = settle(whole_numbers(vectors), "search-vectors")
    queries = numbers.where(is_query)
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((numbers, BLOCK), (queries, QUERY_BLOCK)))
    salted = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(salted(query_blocks).alias("q"), every(blocks).alias("b"), "vec_id", "parts")
    right = numbers.select(every(query_blocks).alias("q"), salted(blocks).alias("b"), "vec_id", "parts")

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            columns = np.ascontiguousarray(_matrix(block["parts"]).T)
            found = list(best_scores(_matrix(asked["parts"]), asked["vec_id"].to_numpy(), block["vec_id"].to_numpy(), columns, k))
        return pd.DataFrame({
            "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), [len(i) for _, i, _ in found]),
            "vec_id": np.concatenate([i for _, i, _ in found]) if found else np.zeros(0, np.int64),
            "score": np.concatenate([s for _, _, s in found]) if found else np.zeros(0, np.int64),
        })

    partial = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
