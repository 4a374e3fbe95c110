"""SimHash fingerprints of texts, their likeness, and all pairs within a Hamming radius."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import batch, text_blocks
from basketflow.llm.word_hashes import SPACES, byte_classes, mixed, sequences, words

BITS = 128
INSIDE, CODES = byte_classes(SPACES)


def fingerprint(tokens: np.ndarray) -> bytes:
    """Each distinct word and pair of words votes on every bit, weighted by one plus the log of its count."""
    if not len(tokens):
        return bytes(BITS // 8)
    terms, counts = np.unique(np.concatenate([tokens, sequences(tokens, 2)]), return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    hashes = np.stack([mixed(terms + np.uint64(i)) for i in range(BITS // 64)], 1)
    votes = weights @ np.unpackbits(hashes.view(np.uint8), axis=1)
    return np.packbits(votes > weights.sum() / 2).tobytes()


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """Fingerprints of whole texts; null and empty ones have no bit set."""
    out = []
    for _, data, bounds in text_blocks(pa.array(texts, pa.string())):
        tokens, begins = words(data, bounds, INSIDE, CODES)
        out += [fingerprint(tokens[a:b]) for a, b in itertools.pairwise(begins.tolist())]
    return out


def likeness(a: bytes, b: bytes) -> float:
    """The cosine that the differing bits stand for: 1 for equal fingerprints, 0 for unrelated ones."""
    differing = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, math.cos(math.pi * differing / (8 * len(a))))


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (lowercase hex) of every row; see ``fingerprints`` for null and empty texts."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield batch(schema, rows["doc_id"], [f.hex() for f in fingerprints(rows["text"].to_pylist())])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def within_radius(marked: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    Takes ``fingerprint`` in hex. The bits are cut into radius + 2 blocks; two
    fingerprints within the radius agree on at least two of them, so a table
    for each pair of blocks, keyed by their values, brings every such pair
    together. Returns ``a`` < ``b`` and ``distance``; rows with equal
    fingerprints stand behind one entry and are found by joining on it.
    """
    size = -(-(BITS // 4) // (radius + 2))
    blocks = [(i, F.substring("fingerprint", i * size + 1, size)) for i in range(radius + 2)]
    if (radius + 1) * size >= BITS // 4:
        raise ValueError(f"a radius of {radius} needs longer fingerprints")
    tables = F.array(*(F.concat(F.lit(f"{i}-{j}:"), x, y) for (i, x), (j, y) in itertools.combinations(blocks, 2)))
    keyed = marked.select("fingerprint").dropna().distinct().select("fingerprint", F.explode(tables).alias("key"))
    pairs = keyed.select("key", F.col("fingerprint").alias("a")).join(keyed.select("key", F.col("fingerprint").alias("b")), "key").where("a < b")
    half = lambda c, at: F.conv(F.substring(c, at, 8), 16, 10).cast("long")
    distance = sum(F.bit_count(half("a", at).bitwiseXOR(half("b", at))) for at in range(1, BITS // 4, 8))
    return pairs.select("a", "b").distinct().withColumn("distance", distance).where(F.col("distance") <= radius)


def edited(text: str, other: str) -> str:
    """A text whose last third is replaced by as many characters from the start of another."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def _ranges(documents: DataFrame) -> list[int]:
    """Ids that cut the documents into ranges, about one for each shuffle partition."""
    count = documents.count()
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, count // max(1, parts))
    picked = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("doc_id").distinct()
    last = documents.agg(F.max("doc_id")).first()[0]
    return sorted({r.doc_id for r in picked.dropna().collect()} | ({last} if last is not None else set()))


def edit_robustness(documents: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one.

    Each text is edited by ``edited`` with the next document in descending
    order of ``doc_id`` (the last one with the first). Takes ``doc_id`` and
    ``text``; returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to that of the edited text (``near_edited``) and of the next
    document (``near_next``). Null texts count as empty. Rows with equal ids
    follow each other in the order of a hash of their texts; those without an
    id come last.
    """
    cuts = np.array(_ranges(documents), np.int64)
    dealt = pa.schema([("part", pa.int32()), ("guest", pa.bool_()), ("doc_id", pa.int64()), ("text", pa.string())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each row its range; the first rows of a range are also guests of the one before it in the order."""
        for rows in batches:
            ids = np.array([np.iinfo(np.int64).min if i is None else i for i in rows["doc_id"].to_pylist()], np.int64)
            part = np.searchsorted(cuts, ids)
            heads = np.flatnonzero(np.isin(ids, cuts)) if len(cuts) else np.arange(len(ids))
            order = np.concatenate([np.arange(len(ids)), heads])
            after = (part[heads] + 1) % max(1, len(cuts))
            taken = pa.Table.from_batches([rows]).take(pa.array(order)).combine_chunks()
            yield batch(dealt, np.concatenate([part, after]), np.arange(len(order)) >= len(ids), taken["doc_id"].combine_chunks(), taken["text"].combine_chunks())

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row whose next row hasn't come yet: part, doc_id, text, fingerprint
        for rows in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            texts = [t or "" for t in rows["text"].to_pylist()]
            pairs = []
            for part, guest, doc_id, text, mark in zip(rows["part"].to_pylist(), rows["guest"].to_pylist(), rows["doc_id"].to_pylist(), texts, fingerprints(texts)):
                if held and held[0] == part:
                    pairs.append((held, text, mark))
                    held = None
                if not guest:
                    held = part, doc_id, text, mark
            changed = [edited(row[2], text) for row, text, _ in pairs]
            marks = fingerprints(changed)
            yield batch(
                schema, [row[1] for row, _, _ in pairs], [len(row[2]) for row, _, _ in pairs], [hashlib.sha256(t.encode()).hexdigest() for t in changed],
                [row[3].hex() for row, _, _ in pairs], [m.hex() for m in marks], [likeness(row[3], m) for (row, _, _), m in zip(pairs, marks)],
                [likeness(row[3], mark) for row, _, mark in pairs],
            )

    rows = documents.select("doc_id", "text").mapInArrow(deal, "part int, guest boolean, doc_id long, text string")
    ordered = rows.repartition("part").sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return ordered.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
