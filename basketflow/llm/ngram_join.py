"""Link texts by the Jaccard similarity of their word sequences, exactly.

Sets of shingles meet in an inverted index over the rarest shingles of each
set. An index list is cut into blocks by set size, and by the position of the
shingle within the set; blocks that can't reach the needed overlap are
skipped. The first pass compares every set of a list only with the list's
leader, the set in which the shingle stands foremost. What the leader is
linked to holds for the sets linked to it, so the second pass compares only
sets whose groups are still apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected
from basketflow.llm.tables import batch, sent_if_small, settle, text_blocks
from basketflow.llm.word_hashes import SPACES, byte_classes, mixed, sequences, words

INSIDE, CODES = byte_classes(SPACES)
#: A set's sketch counts its shingles in so many groups; two sets share at most the sum of the smaller counts.
SKETCH = 128
#: Shingles are counted in 2**17 groups, so what goes to the driver and back has a fixed size.
GROUP_BITS = 17
REST = np.uint64(64 - GROUP_BITS)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    for _, data, bounds in text_blocks(texts):
        tokens, begins = words(data, bounds, INSIDE, CODES)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            yield np.unique(sequences(tokens[a:b], width))


def _set_id(shingles: np.ndarray) -> int:
    """One number for equal sets."""
    return int(mixed(mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))[None])[0].astype(np.int64))


def _measure(documents: DataFrame, width: int) -> DataFrame:
    """A row for every document with its set's size and number, and rows with counts of shingle groups."""
    schema = pa.schema([("doc_id", pa.int64()), ("row_id", pa.int64()), ("n", pa.int64()), ("set_id", pa.int64()), ("sketch", pa.binary()), ("shingles", pa.int32()), ("texts", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << GROUP_BITS, np.int64)
        for rows in batches:
            sizes, ids, sketches = [], [], []
            for shingles in shingle_sets(rows["text"], width):
                np.add.at(counts, (shingles >> REST).astype(np.int64), 1)
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                sketches.append(np.bincount((shingles % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH).astype("<u4").tobytes())
            yield batch(schema, rows["doc_id"], rows["row_id"], sizes, ids, sketches, [None] * len(ids), [None] * len(ids))
        met = np.flatnonzero(counts)
        yield batch(schema, *[[None] * len(met)] * 5, met, counts[met])

    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), "text")
    return rows.mapInArrow(run, "doc_id long, row_id long, n long, set_id long, sketch binary, shingles int, texts long")


def _ranks(measured: DataFrame) -> np.ndarray:
    """The place of each shingle group from the rarest to the most frequent."""
    found = measured.where("shingles is not null").groupBy("shingles").agg(F.sum("texts").alias("texts")).toPandas()
    counts = np.zeros(1 << GROUP_BITS, np.int64)
    counts[found["shingles"].to_numpy(int)] = found["texts"].to_numpy(int)
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _postings(documents: DataFrame, width: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """The rarest shingles of every set, as many as any similar set must share one of, with their positions."""
    schema = pa.schema([("token", pa.int64()), ("set_id", pa.int64()), ("n", pa.int32()), ("at", pa.int32())])
    sent = documents.sparkSession.sparkContext.broadcast(ranks)
    low = np.uint64((1 << int(REST)) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = sent.value
        for rows in batches:
            tokens, sizes, ids, places = [np.zeros(0, np.uint64)], [], [], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(rows["text"], width):
                if n := len(shingles):
                    kept = n - -(-percent * n // 100) + 1
                    ordered = (ranks[shingles >> REST] << REST) | (shingles & low)
                    tokens.append(np.sort(np.partition(ordered, kept - 1)[:kept]))
                    places.append(np.arange(kept))
                    sizes.append((n, kept))
                    ids.append(_set_id(shingles))
            repeats = [kept for _, kept in sizes]
            yield batch(schema, np.concatenate(tokens).view(np.int64), np.repeat(np.array(ids, np.int64), repeats), np.repeat([n for n, _ in sizes], repeats).astype(np.int32), np.concatenate(places).astype(np.int32))

    return documents.select("doc_id", "text").mapInArrow(run, "token long, set_id long, n int, at int")


def _possible(pairs: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches allow enough shared shingles."""
    ids = settle(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "ngram-pair-sets")
    sketches = measured.select("set_id", "sketch").join(sent_if_small(ids), "set_id").dropDuplicates(["set_id"])
    both = pairs.join(sketches.toDF("a", "a_sketch"), "a").join(sketches.toDF("b", "b_sketch"), "b")
    result = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x, y = (np.frombuffer(b"".join(rows[c].to_pylist()), "<u4").reshape(-1, SKETCH).astype(np.int64) for c in ("a_sketch", "b_sketch"))
            shared = np.minimum(x, y).sum(1)
            yield batch(result, rows["a"], rows["b"]).filter(pa.array(100 * shared >= percent * (x.sum(1) + y.sum(1) - shared)))

    return both.mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, documents: DataFrame, measured: DataFrame, reps: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose whole sets are similar enough."""
    pairs = settle(_possible(pairs, measured, percent), "ngram-pairs")
    schema = pa.schema([("set_id", pa.int64()), ("shingles", pa.binary())])
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select(F.col("b").alias("set_id"))).distinct().join(reps, "set_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            found = [(_set_id(s), s.tobytes()) for s in shingle_sets(rows["text"], width) if len(s)]
            yield batch(schema, [i for i, _ in found], [s for _, s in found])

    texts = documents.select("doc_id", "text").join(sent_if_small(settle(needed.select("doc_id").distinct(), "ngram-texts")), "doc_id").select("text")
    shingles = texts.mapInArrow(sets, "set_id long, shingles binary").dropDuplicates(["set_id"])
    side = lambda name: shingles.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    result = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kept = []
            for i in range(len(rows)):
                x, y = (np.frombuffer(rows[c][i].as_buffer(), np.uint64) for c in ("a_shingles", "b_shingles"))
                joined = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((joined[1:] == joined[:-1]).sum())
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    kept.append(i)
            yield batch(result, rows["a"].take(pa.array(kept, pa.int64())), rows["b"].take(pa.array(kept, pa.int64())))

    return both.mapInArrow(compare, "a long, b long")


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Every row's ``doc_id``, ``row_id`` (one for rows of equal id and text), set size ``n`` and ``group``, null for empty sets."""
    measured = settle(_measure(documents, width), "ngram-sets")
    sets = measured.where("shingles is null").select("doc_id", "row_id", "n", "set_id")
    reps = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    postings = _postings(documents, width, percent, _ranks(measured)).distinct()
    foremost = F.min(F.struct("at", "n", "set_id"))
    lists = postings.groupBy("token").agg(foremost.alias("leader"), F.count("*").alias("size")).where("size > 1").drop("size")
    shared = settle(postings.join(lists, "token"), "ngram-lists")

    # A pair that meets at these positions can share at most this many shingles, and must share that many.
    reach = lambda a, an, b, bn: F.least(an - a, bn - b) * (100 + percent) >= percent * (an + bn)
    leader = F.col("leader")
    first = shared.where((leader.set_id != F.col("set_id")) & reach(F.col("at"), F.col("n"), leader["at"], leader.n))
    first = settle(first.select(leader.set_id.alias("a"), F.col("set_id").alias("b")).distinct(), "ngram-first-pairs")
    links = settle(_verified(first, documents, measured, reps, width, percent), "ngram-links")
    groups = connected(links)

    grouped = shared.drop("leader").join(groups, shared.set_id == groups.node, "left").withColumn("component", F.coalesce("component", "set_id")).drop("node")
    apart = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("token")
    open_lists = settle(grouped.join(apart, "token"), "ngram-open-lists")
    block = F.floor(F.log(F.col("n")) / -math.log(percent / 100)).cast("int") if percent < 100 else F.col("n")
    small = open_lists.select("token", F.explode(F.array(block, block + 1, block + 2)).alias("block"), *(F.col(c).alias(f"a_{c}") for c in ("set_id", "n", "at", "component")))
    large = open_lists.select("token", block.alias("block"), *(F.col(c).alias(f"b_{c}") for c in ("set_id", "n", "at", "component")))
    fits = (F.col("a_n") < F.col("b_n")) | ((F.col("a_n") == F.col("b_n")) & (F.col("a_set_id") < F.col("b_set_id")))
    second = small.join(large, ["token", "block"]).where(fits & (F.col("a_component") != F.col("b_component")) & reach(F.col("a_at"), F.col("a_n"), F.col("b_at"), F.col("b_n")))
    second = second.select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct()
    tried = first.union(first.select("b", "a"))
    more = _verified(settle(second.join(tried, ["a", "b"], "left_anti"), "ngram-second-pairs"), documents, measured, reps, width, percent)
    root = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_root"))
    bridges = more.join(root("a"), "a", "left").join(root("b"), "b", "left").select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    bridged = connected(bridges).toDF("root", "joined")

    placed = sets.join(groups, sets.set_id == groups.node, "left").withColumn("root", F.coalesce("component", "set_id"))
    return placed.join(bridged, "root", "left").select("doc_id", "row_id", "n", F.coalesce("joined", "root").alias("group"))


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document under links of at least ``percent`` / 100 Jaccard similarity.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are runs
    of characters other than white space, with A-Z as a-z; a set holds the
    distinct runs of ``width`` words, or the whole text if it has fewer.
    Returns a row per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links lead to. Null texts and texts without words have an empty set, are
    linked with nothing and form a group of their own; rows without an id have
    a null group unless a text like theirs has one. Sets are compared by
    64-bit hashes of their shingles.
    """
    placed = _grouped(documents, width, percent)
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one row of each group of ``similar_groups``: one with the smallest id.

    Rows without an id stay only where no row of their group has one. Rows
    with equal ids are told apart by their texts, and of equal rows one stays.
    Texts without words all stay.
    """
    placed = settle(_grouped(documents, width, percent).where("group is not null").select("group", "doc_id", "row_id"), "ngram-groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    firsts = placed.groupBy("group").agg(F.min(order).alias("first"), F.count("*").alias("size")).where("size > 1")
    several = placed.join(firsts.select("group", F.col("first.row_id").alias("first")), "group")
    counted = settle(several.groupBy("row_id").agg(F.max(F.col("row_id") == F.col("first")).alias("stays"), F.count("*").alias("n")).where("not stays or n > 1"), "ngram-dropped")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_id"))
    kept = rows.join(sent_if_small(counted.select("row_id")), "row_id", "left_anti").select("row.*")
    copied = counted.where("stays").select("row_id")
    return kept if copied.isEmpty() else kept.union(rows.join(sent_if_small(copied), "row_id").dropDuplicates(["row_id"]).select("row.*"))
