"""Rank all texts of a corpus for each of a set of items by the terms they share, exactly.

Texts are scored by dense matrix products. The items' terms form a compact
vocabulary; a tile of texts becomes a matrix of their terms' impacts, a tile of
the vocabulary one of the terms' weights, and BLAS multiplies the two. Weights
and impacts are whole numbers and a tile of the vocabulary is narrow enough
that no sum reaches 2**53, so float64 holds every partial score exactly; the
partial scores of all tiles are added as integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import batch, settle, text_blocks
from basketflow.llm.word_hashes import byte_classes, words

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
INSIDE, CODES = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Texts and terms in a tile. Weights are below 2**16 and impacts below 10**6, so 2**11 terms stay below 2**47.
TEXTS, TERMS = 512, 2048
#: Items, and pairs of an item and a term, that are sent to the tasks at a time; further items take further passes.
ITEMS, ENTRIES = 500, 100_000


def _term_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first text's index, the terms' hashes, and where each text begins in them."""
    for first, data, bounds in text_blocks(texts):
        yield first, *words(data, bounds, INSIDE, CODES)


def _item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item, as hashes."""
    schema = pa.schema([("item_id", pa.int64()), ("term", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, terms, begins in _term_counts(rows["text"]):
                owner = np.repeat(np.arange(first, first + len(begins) - 1), np.diff(begins))
                yield batch(schema, rows["item_id"].take(pa.array(owner)), terms.view(np.int64))

    return items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(run, "item_id long, term long").distinct()


def _count(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each text's number of terms ``n`` and how often it holds those of the vocabulary, and rows that count texts by term."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.binary()), ("times", pa.binary()), ("term", pa.int32()), ("texts", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        texts = np.zeros(len(known), np.int64)
        for rows in batches:
            for first, terms, begins in _term_counts(rows["text"]):
                sizes = np.diff(begins)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                at = np.searchsorted(known, terms)
                hit = at < len(known)
                hit[hit] = known[at[hit]] == terms[hit]
                pairs, times = np.unique(owner[hit] * len(known) + at[hit], return_counts=True)
                owner, at = np.divmod(pairs, max(1, len(known)))
                texts += np.bincount(at, minlength=len(known))
                cuts = np.searchsorted(owner, np.arange(len(sizes) + 1)).tolist()
                cut = lambda values: [values[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])]
                yield batch(schema, rows["doc_id"].slice(first, len(sizes)), sizes, cut(at), cut(times), *[[None] * len(sizes)] * 2)
        met = np.flatnonzero(texts)
        yield batch(schema, *[[None] * len(met)] * 4, met, texts[met])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms binary, times binary, term int, texts long")


class Best:
    """The k highest-scoring texts of each item so far; equal scores go to the smaller id, rows without an id come last."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.rows = [np.zeros(0, np.int64)] * 4

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """Take in a tile of scores (texts by items). Scores equal to an item's k-th best stay until ids decide."""
        text, item = np.nonzero(scores >= self.least)
        if len(text) == 0:
            return
        joined = [np.concatenate(x) for x in zip(self.rows, (item, -scores[text, item], unnamed[text], ids[text]))]
        order = np.lexsort(joined[::-1])
        item = joined[0][order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.rows = [column[order[place < self.k]] for column in joined]
        last = order[place == self.k - 1]
        self.least[joined[0][last]] = -joined[1][last]


def _scored(counted: DataFrame, weights: np.ndarray, names: list[int | None], texts: int, terms: int, k: int) -> DataFrame:
    """The k best texts of each item within each partition; ``texts`` and ``terms`` count those of the whole corpus."""
    sent = counted.sparkSession.sparkContext.broadcast(weights)
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        best = Best(weights.shape[1], k)
        for rows in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
            at, times = (np.frombuffer(b"".join(rows[c].to_pylist()), "<i4").astype(np.int64) for c in ("terms", "times"))
            owner = np.repeat(np.arange(len(rows)), [len(t.as_buffer()) // 4 for t in rows["terms"]])
            slack = 10 + 90 * rows["n"].to_numpy() * texts // terms
            impacts = 1_000_000_000 * times // (1000 * times + 8 * slack[owner])
            scores = np.zeros((len(rows), weights.shape[1]), np.int64)
            for first in range(0, len(weights), TERMS):
                here = (at >= first) & (at < first + TERMS)
                tile = weights[first : first + TERMS].astype(np.float64)
                dense = np.zeros((len(rows), len(tile)))
                dense[owner[here], at[here] - first] = impacts[here]
                scores += (dense @ tile).astype(np.int64)
            unnamed = np.asarray(rows["doc_id"].is_null()).astype(np.int64)
            best.add(scores, rows["doc_id"].fill_null(0).to_numpy(), unnamed)
        item, score, unnamed, ids = best.rows
        yield batch(schema, [names[i] for i in item.tolist()], pa.array(ids, mask=unnamed.astype(bool)), -score)

    return counted.where("n > 0").select("doc_id", "n", "terms", "times").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k texts that match each item best, among all texts.

    Takes ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text``
    of the items; other columns are ignored. A-Z count as a-z. With N texts
    that have terms, L terms in all of them and df texts that hold a term, the
    term weighs floor(1000 * ln((2 N + 2) / (2 df + 1))); a text of n terms
    that holds it tf times gets that weight times
    (10**9 tf) div (1000 tf + 8 m), where m = 10 + (90 n N) div L, for each
    distinct term of the item. Returns ``item_id``, ``rank`` from 1, ``doc_id``
    and ``score`` for scores above 0. Equal scores are ranked by ``doc_id``,
    null last. Repeated documents are ranked each on their own; rows of one
    ``item_id`` (null included) are one item with the terms of all. Items
    without terms and empty tables give no rows.
    """
    terms = settle(_item_terms(items), "search-terms")
    size = terms.agg(F.count_distinct(F.struct("item_id")).alias("items"), F.count("*").alias("entries")).first()
    passes = max(-(-size["items"] // ITEMS), -(-size["entries"] // ENTRIES))
    results = []
    for number in range(passes):
        table = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        if len(table) == 0:
            continue
        vocabulary, at = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
        names = sorted(set(table["item_id"].to_pylist()), key=lambda i: (i is None, i))
        column = {name: i for i, name in enumerate(names)}
        counted = settle(_count(documents, vocabulary), "search-texts")
        corpus = counted.where("n > 0").agg(F.count("*").alias("texts"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        held = np.zeros(len(vocabulary), np.int64)
        for row in counted.where("term is not null").groupBy("term").agg(F.sum("texts").alias("texts")).toLocalIterator():
            held[row["term"]] = row["texts"]
        weights = np.zeros((len(vocabulary), len(names)), np.uint16)
        worth = np.array([math.floor(1000 * math.log((2 * corpus["texts"] + 2) / (2 * df + 1))) for df in held.tolist()])
        weights[at, [column[i] for i in table["item_id"].to_pylist()]] = worth[at]
        results.append(_scored(counted, weights, names, corpus["texts"], corpus["terms"], k))
    if not results:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # First within parts of the corpus, so that no task ranks what all partitions found for an item.
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    whole = Window.partitionBy("item_id").orderBy(*order)
    return found.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
