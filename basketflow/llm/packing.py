"""Pack tokenized documents into fixed-length sequences that keep a source mixture.

Every source is a queue of tokens that is served in quanta. A source earns
credit in proportion to its target share and is served when it has the most,
so each sequence is filled close to the target proportions and what a source
was given too little or too much is settled in the sequences after it. The
place of a quantum in that schedule depends only on its number within its
queue and on the queues' totals, so every task can work out the places of its
own documents, and the balance carries over from one partition to the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.byte_bpe import SPLIT, ByteBpe, ship, unload
from basketflow.llm.tables import batch, sent_if_small, settle

#: Sources with a queue of their own, largest first; all others share one more queue.
OWN_QUEUES = 2000


def _quick_chunks(bpe: ByteBpe):
    """Encode chunks with a compiled merge loop over the same vocabulary."""
    special = set(bpe.added.values())
    made = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks={s: i for i, s in bpe.strings.items() if i not in special}, special_tokens={})
    return lambda chunk: np.array(made.encode_ordinary(chunk), bpe.dtype).tobytes()


def tokenize(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Token ids of each document with ``end_id`` behind them, and its place among its source's tokens in the partition."""
    encoder = ship(documents, vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64()), ("wide", pa.bool_()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, served = encoder(), TaskContext.get().partitionId(), {}
        quick = _quick_chunks(bpe)
        end = np.array([end_id], bpe.dtype).tobytes()
        for rows in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            sources, before, sizes, ids = rows["source"].to_pylist(), [], [], []
            for source, text in zip(sources, rows["text"]):
                ids.append(bpe.encode(text.as_py() or "", quick).tobytes() + end)
                sizes.append(len(ids[-1]) // bpe.dtype.itemsize)
                before.append(served.get(source, 0))
                served[source] = before[-1] + sizes[-1]
            yield batch(schema, rows["doc_id"], sources, [part] * len(ids), before, sizes, [bpe.dtype.itemsize == 4] * len(ids), ids)
        unload()

    chosen = documents.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    return chosen.mapInArrow(run, "doc_id long, source string, part int, before long, n long, wide boolean, ids binary")


class Schedule:
    """Where the tokens of each queue go when queues are served in quanta by credit."""

    def __init__(self, totals: list[int], shares: list[float], quantum: int):
        self.totals, self.shares, self.quantum = np.array(totals, np.int64), np.array(shares, np.float64), quantum
        self.full = self.totals // quantum
        rest = self.totals % quantum
        self.tails = self.full.sum() * quantum + np.cumsum(rest) - rest

    def places(self, queues: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The place in the packed stream of quanta, given by queue and number within it."""
        due, places = (numbers + 0.5) / self.shares[queues], np.zeros(len(numbers), np.int64)
        for other, share in enumerate(self.shares):
            near = np.floor(due * share - 0.5).astype(np.int64) - 1
            served = near.copy()
            for step in range(4):
                theirs = (near + step + 0.5) / share
                served += (theirs < due) | ((theirs == due) & (other < queues))
            places += np.where(queues == other, numbers, np.clip(served, 0, self.full[other]))
        # What is left of a queue goes behind all full quanta.
        return np.where(numbers < self.full[queues], places * self.quantum, self.tails[queues])

    def pieces(self, queues: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
        """How documents are cut, none across a sequence's end.

        Documents are given by queue, start within it and size; the rows are
        (index of the document, start in it, length, place in the stream).
        """
        q = self.quantum
        first = starts // q
        counts = -(-(starts + sizes) // q) - first
        owner = np.repeat(np.arange(len(starts)), counts)
        numbers = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
        begins, ends = np.maximum(numbers * q, starts[owner]), np.minimum((numbers + 1) * q, (starts + sizes)[owner])
        at = self.places(queues[owner], numbers) + begins - numbers * q
        cut = begins + length - at % length
        over = np.flatnonzero(cut < ends)
        owner, at, ends, begins = np.insert(owner, over + 1, owner[over]), np.insert(at, over + 1, (at + cut - begins)[over]), np.insert(ends, over, cut[over]), np.insert(begins, over + 1, cut[over])
        new = np.ones(len(begins), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + ends[:-1] - begins[:-1]) | (at[1:] % length == 0)
        heads = np.flatnonzero(new)
        lasts = np.append(heads[1:], len(begins))[: len(heads)] - 1
        return np.stack([owner[heads], begins[heads] - starts[owner[heads]], ends[lasts] - begins[heads], at[heads]], 1)


def pack(
    documents: DataFrame,
    vocabulary: str,
    length: int = 2048,
    end_id: int = 1,
    quantum: int = 128,
    targets: dict[str, float] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``targets`` gives sources their shares of each sequence (sources without
    one, and all sources by default, get shares by their token counts). A
    source that runs out leaves its share to the others, so every token is
    packed and only the last sequence can be short. Returns one row per piece
    of a document: ``doc_id``, ``source``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and, if asked for, ``ids`` (unsigned little-endian 32-bit). A null text is packed as its end token
    alone, a null source counts as the empty name, repeated rows are packed
    each on their own, and an empty table gives an empty result.
    """
    if length % quantum:
        raise ValueError("length must be a multiple of quantum")
    tokens = settle(tokenize(documents, vocabulary, end_id), "packing-tokens")
    counts = tokens.groupBy("source", "part").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("source").agg(F.sum("n").alias("total"))
    largest = [tuple(r) for r in totals.orderBy(F.desc("total"), "source").limit(OWN_QUEUES).collect()]
    total = totals.agg(F.sum("total")).first()[0] or 0
    names = [name for name, _ in largest]
    sizes = [n for _, n in largest] + [total - sum(n for _, n in largest)]
    given = [(targets or {}).get(name) for name in names] + [None]
    free = max(0.0, 1 - sum(t for t in given if t))
    rest = sum(n for n, t in zip(sizes, given) if not t) or 1
    shares = [t or max(free, 1e-9) * max(n, 1) / rest for n, t in zip(sizes, given)]
    schedule = Schedule(sizes, shares, quantum)

    queues = documents.sparkSession.createDataFrame([(name, i) for i, name in enumerate(names)], "source string, queue int")
    starts = (
        counts.join(queues, "source", "left")
        .withColumn("queue", F.coalesce("queue", F.lit(len(names))))
        .withColumn("ahead", F.sum("n").over(Window.partitionBy("queue").orderBy("source", "part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
        .select("source", "part", "queue", "ahead")
    )
    fields = [("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
    schema = pa.schema(fields if with_ids else fields[:-1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            out: list[list] = [[] for _ in schema]
            number = lambda name: rows[name].to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = schedule.pieces(number("queue"), number("ahead") + number("before"), number("n"), length)
            documents = rows.select(["doc_id", "source", "n"]).to_pylist()
            ids = [np.frombuffer(i.as_buffer(), "<u4" if wide else "<u2").astype("<u4") for i, wide in zip(rows["ids"], rows["wide"].to_pylist())]
            for i, start, size, at in cuts.tolist():
                piece, r = ids[i][start : start + size].tobytes(), documents[i]
                for column, value in zip(out, (r["doc_id"], r["source"], start, size, zlib.crc32(piece), r["n"], at // length, at % length, piece)):
                    column.append(value)
            yield batch(schema, *out)

    types = "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return tokens.join(sent_if_small(settle(starts, "packing-starts")), ["source", "part"]).mapInArrow(place, types + ", ids binary" * with_ids)
