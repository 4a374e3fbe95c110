"""Find and remove passages that stand more than once in a corpus.

A suffix array of the whole corpus would be too large to sort, so only the
suffixes at anchors are: in every stretch as long as the shortest passage, the
position whose following bytes have the smallest hash. Equal passages have
their anchors at equal places, so all occurrences of a passage meet under the
hash of its anchor. There the suffixes are sorted, and a stack scan over their
common prefixes visits the tree of intervals from the deepest up. An interval
joins groups of occurrences with different left contexts; the longest common
left context of an occurrence with those of another group, together with the
interval's common prefix, tells how far a repeated passage reaches around it.

Passages can be measured in words, too: then the search runs over texts in
which every word is a code of fixed size, and the first occurrence stays.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketflow.llm.tables import batch, joined_where_listed, sent_if_small, settle
from basketflow.llm.word_hashes import BYTE_CODES, SPACES, byte_classes, span_hashes

#: Bytes whose hash makes an anchor, and positions looked at together.
GRAM, STRIDE = 64, 1 << 20
#: Bytes of the code that stands for a word.
CODE = 4
INSIDE, _ = byte_classes(SPACES)
#: The first two UTF-8 bytes of characters that are written without spaces between words: Thai, Lao, Burmese, Khmer, Chinese, Japanese.
UNSPACED = np.zeros(1 << 16, bool)
UNSPACED[[int.from_bytes(chr(c).encode()[:2]) for a, b in ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3000, 0xA000)) for c in range(a, b, 32)]] = True


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Positions of the smallest hash in each stretch of ``length`` bytes, the first one on ties."""
    found = []
    window = length - GRAM + 1
    for begin in range(0, len(data) - length + 1, STRIDE):
        part = data[begin : begin + STRIDE + length - 1]
        starts = np.arange(len(part) - GRAM + 1)
        keys = (span_hashes(part, BYTE_CODES, starts, starts + GRAM) & ~np.uint64((1 << 21) - 1)) | starts.astype(np.uint64)
        padded = np.full(-(-len(keys) // window) * window, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(keys)] = keys
        rows = padded.reshape(-1, window)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(keys) - window + 1
        least = np.minimum(behind[:count], ahead[window - 1 : window - 1 + count])
        found.append(np.unique(least & np.uint64((1 << 21) - 1)).astype(np.int64) + begin)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def reaches(contexts: list[tuple[bytes, bytes]], length: int) -> list[tuple[int, int]]:
    """How far repeated passages of at least ``length`` bytes reach to the left and right of each anchor.

    ``contexts`` are pairs of the bytes from the anchor on and those before it
    in reverse, all different and in sorted order. (0, 0) where none repeats.
    """
    left, right = [0] * len(contexts), [0] * len(contexts)

    def join(small: list[tuple[bytes, int]], large: list[tuple[bytes, int]], depth: int) -> list[tuple[bytes, int]]:
        if len(small) > len(large):
            small, large = large, small
        places = [bisect.bisect_left(large, x) for x in small]
        for (before, i), at in zip(small, places):
            for other, j in large[max(0, at - 1) : at + 1]:
                shared = common(before, other)
                if shared + depth >= length:
                    for k in (i, j):
                        left[k], right[k] = max(left[k], shared), max(right[k], depth)
        if len(small) * 8 < len(large):
            for x in small:
                bisect.insort(large, x)
            return large
        return sorted(large + small)

    stack: list[tuple[int, list[tuple[bytes, int]]]] = []  # common prefix with the entry below, occurrences by left context
    for i, (after, before) in enumerate(contexts):
        depth = common(contexts[i - 1][0], after) if i else 0
        while len(stack) > 1 and stack[-1][0] > depth:
            inner, members = stack.pop()
            below, others = stack.pop()
            stack.append((below, join(members, others, inner)))
        stack.append((depth, [(before, i)]))
    while len(stack) > 1:
        inner, members = stack.pop()
        below, others = stack.pop()
        stack.append((below, join(members, others, inner)))
    return list(zip(left, right))


def _occurrences(texts: DataFrame, length: int) -> DataFrame:
    """The anchors of every text, with a hash of the anchor, one of all bytes that passages around it can cover, and how far these reach."""
    schema = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("text_id", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()), ("reach", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in schema]
            for text, text_id, doc_id in zip(rows["text"], rows["text_id"].to_pylist(), rows["doc_id"].to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                at = anchors(data, length)
                if len(at):
                    hashes = span_hashes(data, BYTE_CODES, np.concatenate([at, np.maximum(at - (length - GRAM), 0)]), np.concatenate([at + GRAM, np.minimum(at + length, len(data))]))
                    for column, values in zip(out, (hashes[: len(at)].view(np.int64), hashes[len(at) :].view(np.int64), np.full(len(at), text_id), np.full(len(at), doc_id), at, np.minimum(length, len(data) - at))):
                        column.append(values)
            yield batch(schema, *map(np.concatenate, out))

    return texts.mapInArrow(run, "anchor long, context long, text_id long, doc_id long, at long, reach long")


def _contexts(wanted: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes around each wanted anchor (``text_id``, ``doc_id``, ``at``, ``anchor``)."""
    schema = pa.schema([("anchor", pa.int64()), ("text_id", pa.int64()), ("at", pa.int64()), ("after", pa.binary()), ("before", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, 200) for b in batches for i in range(0, len(b), 200)):
            out: list[list] = [[] for _ in schema]
            for text, text_id, marks in zip(rows["text"], rows["text_id"].to_pylist(), rows["marks"].to_pylist()):
                data = text.as_buffer().to_pybytes()
                for mark in marks:
                    at = mark["at"]
                    for column, value in zip(out, (mark["anchor"], text_id, at, data[at : at + length], data[max(0, at - length + GRAM) : at][::-1])):
                        column.append(value)
            yield batch(schema, *out)

    by_text = settle(wanted.groupBy("text_id", "doc_id").agg(F.collect_list(F.struct("anchor", "at")).alias("marks")), "repeat-marks")
    rows = joined_where_listed(texts, by_text, ["text_id", "doc_id"], lists="marks").select("text", "text_id", "marks")
    return rows.mapInArrow(run, "anchor long, text_id long, at long, after binary, before binary")


def _scanned(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated passages around anchors, from the interval tree of each anchor's suffixes."""
    schema = pa.schema([("text_id", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        held: list[tuple] = []
        for rows in batches:
            for row in zip(*(column.to_pylist() for column in rows.columns)):
                if held and held[0][0] != row[0]:
                    yield held
                    held = []
                if not held or held[-1][3:] != row[3:]:
                    held.append(row)
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        for group in groups(batches):
            for (_, text_id, at, _, _), (left, right) in zip(group, reaches([row[3:] for row in group], length)):
                if right:
                    found.append((text_id, at - left, at + right))
            if len(found) > 10_000:
                yield batch(schema, *zip(*found))
                found = []
        if found:
            yield batch(schema, *zip(*found))

    return contexts.repartition("anchor").sortWithinPartitions("anchor", "after", "before").mapInArrow(run, "text_id long, begin long, end long")


def repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """Every stretch of a text that is covered by strings of ``length`` bytes that also start elsewhere.

    Takes ``doc_id``, ``text`` and, if there is one, ``text_id``, a number for equal texts; returns ``text_id``
    (else Spark's ``xxhash64`` of the text), ``begin`` and ``end`` in UTF-8 bytes. Stretches of one text may overlap.
    """
    text_id = F.col("text_id") if "text_id" in documents.columns else F.xxhash64("text")
    texts = documents.where(F.octet_length("text") >= length).select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text", text_id.alias("text_id"))
    occurrences = settle(_occurrences(texts, length), "repeat-anchors")
    place = F.struct("text_id", "doc_id", "at")
    contexts = settle(occurrences.groupBy("anchor", "context").agg(F.min(place).alias("first"), F.max(place).alias("last")), "repeat-contexts")
    # Where all bytes around an anchor stand elsewhere too, passages reach to their ends.
    whole = occurrences.join(contexts.where("first != last").select("anchor", "context"), ["anchor", "context"])
    whole = whole.select("text_id", F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("begin"), (F.col("at") + F.col("reach")).alias("end"))
    several = contexts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = contexts.join(several, "anchor").select("anchor", "first.text_id", "first.doc_id", "first.at")
    partly = _scanned(_contexts(wanted, texts, length), length)
    # Repeated rows have one doc_id, so their copies don't show above.
    copied = texts.groupBy("text_id").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).cast("long").alias("end"))
    copied = copied.where("n > 1").select("text_id", F.lit(0).cast("long").alias("begin"), "end")
    return whole.union(partly).union(copied)


def merged(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Spans in order, cut at ``size``, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        end = min(end, size)
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _stretches(documents: DataFrame, length: int) -> DataFrame:
    """The repeated stretches of each text that has some, merged (``text_id``, ``found``)."""
    schema = pa.schema([("text_id", pa.int64()), ("found", pa.list_(pa.list_(pa.int64())))])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield batch(schema, rows["text_id"], [list(map(list, merged(found, 1 << 62))) for found in rows["found"].to_pylist()])

    spans = repeated_passages(documents, length).groupBy("text_id").agg(F.collect_set(F.array("begin", "end")).alias("found"))
    return settle(spans.mapInArrow(merge, "text_id long, found array<array<long>>"), "repeat-spans")


def _kept(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for run in runs for x in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Texts without the bytes that repeated passages of at least ``length`` bytes cover.

    Takes ``doc_id`` and ``text``; other columns are ignored. All occurrences
    of a passage go, judged on the texts as given; matches don't cross
    documents. Returns one row per row: ``doc_id``, ``text_id``, ``n_bytes``,
    ``kept`` (binary), ``spans`` (the removed runs as arrays of begin and end).
    A null text counts as empty; repeated rows are copies of each other, so
    their texts go if they are long enough.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("text_id"), text.alias("text"))
    rows = joined_where_listed(rows, _stretches(documents, length), ["text_id"], "left", lists="found").select("doc_id", "text_id", "text", "found")
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.list_(pa.int64())))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            data = [text.as_buffer().to_pybytes() for text in part["text"]]
            runs = [merged(found or [], len(d)) for d, found in zip(data, part["found"].to_pylist())]
            yield batch(schema, part["doc_id"], part["text_id"], [len(d) for d in data], [_kept(d, r) for d, r in zip(data, runs)], [list(map(list, r)) for r in runs])

    return rows.mapInArrow(cut, "doc_id long, text_id long, n_bytes long, kept binary, spans array<array<long>>")


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end; where no spaces are written, each character is a word."""
    inside = np.concatenate([[False], INSIDE[data], [False]])
    pairs = np.concatenate([data, [0]]).astype(np.int64)
    single = np.flatnonzero(UNSPACED[pairs[:-1] << 8 | pairs[1:]] & (data >= 0xE0))
    edge = inside[1:] != inside[:-1]
    edge[single] = edge[np.minimum(single + 3, len(data))] = True
    edges = np.flatnonzero(edge)
    starts = inside[edges + 1]
    return edges[starts], edges[1:][starts[:-1]]


def _coded(documents: DataFrame, row_id: Column) -> DataFrame:
    """``doc_id`` (nulls last), ``row_id`` and ``code``, the text's words as codes."""
    schema = pa.schema([("doc_id", pa.int64()), ("row_id", pa.int64()), ("code", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = (np.frombuffer(t.as_buffer(), np.uint8) for t in rows["text"])
            yield batch(schema, rows["doc_id"], rows["row_id"], [span_hashes(t, BYTE_CODES, *word_places(t)).astype("<u4").tobytes() for t in texts])

    rows = documents.where("text != ''").select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), row_id.alias("row_id"), "text")
    return rows.mapInArrow(run, "doc_id long, row_id long, code binary")


def passage_words(documents: DataFrame, words: int = 50) -> DataFrame:
    """How many words of each text lie in passages of more than ``words`` words that also stand elsewhere.

    Takes ``doc_id`` and ``text``; returns ``text_id`` (Spark's ``xxhash64`` of
    the text) and ``n_words`` for the texts that have such passages. White
    space between the words doesn't matter; all occurrences count.
    """
    coded = _coded(documents, F.xxhash64("text")).select("doc_id", F.col("row_id").alias("text_id"), F.col("code").alias("text"))
    # Matches may begin inside a code; only whole words count.
    whole = lambda run: F.greatest(F.floor(run[1] / CODE) - F.ceil(run[0] / CODE), F.lit(0))
    stretches = _stretches(coded, (words + 1) * CODE)
    return stretches.select("text_id", F.aggregate("found", F.lit(0).cast("long"), lambda total, run: total + whole(run)).alias("n_words"))


def _later_passages(documents: DataFrame, width: int) -> DataFrame:
    """Runs of words (``row_id``, ``runs``) covered by passages of ``width`` words that also stand earlier."""
    length = width * CODE
    coded = _coded(documents, F.xxhash64("doc_id", "text"))
    stretches = _stretches(coded.select(F.col("row_id").alias("doc_id"), F.col("code").alias("text")), length)
    schema = pa.schema([("passage", pa.int64()), ("doc_id", pa.int64()), ("row_id", pa.int64()), ("at", pa.int64())])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, 200) for b in batches for i in range(0, len(b), 200)):
            out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in schema]
            for code, found, doc_id, row_id in zip(rows["code"], *(rows[c].to_pylist() for c in ("found", "doc_id", "row_id"))):
                data = np.frombuffer(code.as_buffer(), np.uint8)
                at = np.concatenate([np.arange(-(-begin // CODE), (end - length) // CODE + 1) for begin, end in merged(found, len(data))])
                hashes = span_hashes(data, BYTE_CODES, at * CODE, at * CODE + length).view(np.int64)
                for column, values in zip(out, (hashes, np.full(len(at), doc_id), np.full(len(at), row_id), at)):
                    column.append(values)
            yield batch(schema, *map(np.concatenate, out))

    rows = joined_where_listed(coded.withColumn("text_id", F.xxhash64("code")), stretches, ["text_id"], lists="found").select("doc_id", "row_id", "code", "found")
    places = settle(rows.mapInArrow(passages, "passage long, doc_id long, row_id long, at long"), "passage-places")
    place = F.struct("doc_id", "row_id", "at")
    firsts = places.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    firsts = settle(firsts.select("passage", F.col("first.row_id").alias("first_row"), F.col("first.at").alias("first_at")), "passage-firsts")
    # A passage that overlaps its own first occurrence, as in a word said over and over, would take that with it.
    later = places.join(sent_if_small(firsts), "passage").where((F.col("row_id") != F.col("first_row")) | (F.col("at") >= F.col("first_at") + width))
    result = pa.schema([("row_id", pa.int64()), ("runs", pa.list_(pa.list_(pa.int64())))])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield batch(result, rows["row_id"], [list(map(list, merged([(x, x + width) for x in at], 1 << 62))) for at in rows["places"].to_pylist()])

    return settle(later.groupBy("row_id").agg(F.collect_set("at").alias("places")).mapInArrow(join, "row_id long, runs array<array<long>>"), "passage-runs")


def without_repeats(documents: DataFrame, words: int = 50) -> DataFrame:
    """All columns of the documents, and ``kept_text``: the text without passages that stand earlier in the corpus.

    Passages of more than ``words`` words count, whatever the white space
    between these. The first occurrence by ``doc_id`` and place stays. Rows
    with equal ``doc_id`` and text count as one document. Documents that lose
    everything are left out; texts that were empty before stay.
    """
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_id"))
    rows = joined_where_listed(rows, _later_passages(documents, words + 1), ["row_id"], "left", lists="runs").select("row", "runs")
    fields = StructType([*rows.select("row").schema.fields, StructField("kept_text", StringType())])

    def keep(text: pa.Scalar, runs: list[list[int]] | None) -> str | None:
        if not runs:
            return text.as_py()
        data = text.as_buffer().to_pybytes()
        starts = np.append(word_places(np.frombuffer(data, np.uint8))[0], len(data))
        return _kept(data, [(int(starts[a]), int(starts[b])) for a, b in runs]).decode()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 200) for b in batches for i in range(0, len(b), 200)):
            runs = part["runs"].to_pylist()
            kept = [keep(text, found) for text, found in zip(part["row"].field("text"), runs)]
            stays = pa.array([not found or bool(k.strip()) for k, found in zip(kept, runs)], pa.bool_())
            yield pa.record_batch([part["row"], pa.array(kept, pa.string())], names=["row", "kept_text"]).filter(stays)

    return rows.mapInArrow(cut, fields).select(*(F.col("row")[c].alias(c) for c in documents.columns if c != "kept_text"), "kept_text")
