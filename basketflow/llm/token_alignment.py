"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for which.

Both token streams of a text cover the same bytes, so aligning them means
merging two sorted lists of token ends. The merge is cut where its path
crosses evenly spaced diagonals, found by binary search; every piece then
holds the same number of ends and is merged on its own. Ends that both lists
share close a group of tokens; where a cut separates two equal ends, the
pieces beside it are stitched together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.byte_bpe import SPLIT, ByteBpe, chunks
from basketflow.llm.tables import batch, settle

#: Token ends in a piece of the merge, and pieces of text that a worker remembers the tokens of.
WORK, REMEMBERED = 1 << 16, 300_000
#: Id pairs whose counts are sent to every task: the most frequent ones, up to this many.
FREQUENT = 1 << 20


def cuts(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` lie before each cut of their merge; of equal values, that of ``a`` comes first."""
    steps = np.minimum(np.arange(0, len(a) + len(b) + work, work), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (unsure := low < high).any():
        middle = (low + high) // 2
        earlier = np.zeros(len(steps), bool)
        earlier[unsure] = a[middle[unsure]] <= b[(steps - 1 - middle)[unsure]]
        low, high = np.where(unsure & earlier, middle + 1, low), np.where(unsure & ~earlier, middle, high)
    return low, steps - low


def shared_ends(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """The places in two strictly rising lists at which they hold the same value."""
    of_a, of_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    left, right = cuts(a, b, work)
    for i, i_end, j, j_end in zip(left[:-1].tolist(), left[1:].tolist(), right[:-1].tolist(), right[1:].tolist()):
        mine, theirs = a[i:i_end], b[j:j_end]
        at = np.searchsorted(theirs, mine)
        same = np.flatnonzero(at < len(theirs))
        same = same[theirs[at[same]] == mine[same]]
        of_a.append(same + i)
        of_b.append(at[same] + j)
        if i_end and j_end < len(b) and a[i_end - 1] == b[j_end]:
            of_a.append(np.array([i_end - 1]))
            of_b.append(np.array([j_end]))
    return np.concatenate(of_a), np.concatenate(of_b)


class TokenPair:
    """Both tokenizers, made from the text of a byte-level BPE file and the bytes of a SentencePiece model."""

    def __init__(self, definition: str, model: bytes):
        bpe = ByteBpe(definition)
        own = {s: i for i, s in bpe.strings.items() if i not in set(bpe.added.values())}
        self.a = tiktoken.Encoding("alignment", pat_str=SPLIT, mergeable_ranks=own, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [bpe.strings.get(i, b"") for i in range(max(bpe.strings) + 1)]
        self.b_bytes = [self._piece(i) for i in range(self.b.vocab_size())]
        self.a_sizes, self.b_sizes = (np.array([len(s) for s in strings]) for strings in (self.a_bytes, self.b_bytes))
        numbers = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        # What stands in a written-out alignment for each id of A inside and at the end of a group, then for each of B.
        self.written = np.array([n + sign for size, signs in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for sign in signs for n in numbers[:size]], object)
        self._known: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _chunk(self, chunk: str) -> tuple[bytes, bytes] | None:
        """Ids of A and B for a piece of text that begins with a space; None where one of them loses bytes."""
        # B puts a space in front of any text but an empty one, so a lone space is looked up.
        a, b, whole = self.a.encode_ordinary(chunk), self.b.encode(chunk[1:]) or [self.b.piece_to_id("▁")], chunk.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return None
        return np.array(a, np.uint32).tobytes(), np.array(b, np.uint32).tobytes()

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids of a space and the text by A and by B as 32-bit numbers; none if either can't give back the text.

        No token of either kind crosses a single space between two words, so
        the parts between such spaces are encoded on their own.
        """
        found, known = [], self._known
        for chunk in filter(None, chunks(" " + text) if text else []):
            if chunk in known:
                ids = known[chunk]
            else:
                ids = self._chunk(chunk)
                if len(known) < REMEMBERED and len(chunk) < 64:
                    known[chunk] = ids
            if ids is None:
                return b"", b""
            found.append(ids)
        return b"".join([a for a, _ in found]), b"".join([b for _, b in found])

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """Per text: tokens of A, tokens of B, the written-out groups, and a code for the id pair of each link."""
        encoded = [self.encode(t) for t in texts]
        a, b = (np.frombuffer(b"".join(ids), np.uint32).astype(np.int64) for ids in zip(*encoded))
        i, j = shared_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        # Tokens are written group by group, those of A first.
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[i], last_b[j] = True, True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order[np.arange(len(a)) + np.concatenate([[0], j + 1])[group_a]] = a + last_a * len(self.a_bytes)
        order[np.arange(len(b)) + (i + 1)[group_b]] = b + last_b * len(self.b_bytes) + 2 * len(self.a_bytes)
        links = a[i] * len(self.b_bytes) + b[j]
        ends = np.cumsum([(len(x) // 4, len(y) // 4) for x, y in encoded], 0)
        groups = np.searchsorted(i, ends[:, 0])
        start = first = 0
        for (x, y), end, last in zip(encoded, ends.sum(1).tolist(), groups.tolist()):
            yield len(x) // 4, len(y) // 4, "".join(self.written[order[start:end]].tolist())[:-1], links[first:last]
            start, first = end, last


_loaded: dict[str, TokenPair] = {}


def _load(definition: str, model: bytes) -> TokenPair:
    """The tokenizers, made once in each process so that they remember their words."""
    key = hashlib.sha256(definition.encode() + model).hexdigest()
    if key not in _loaded:
        _loaded[key] = TokenPair(definition, model)
    return _loaded[key]


def _aligned(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """A row for every document with a number of its own, the figures of its alignment and its links' codes."""
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        sent = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    schema = pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row_id = _load(*sent.value), TaskContext.get().partitionId() << 40
        for rows in (b.slice(i, 100) for b in batches for i in range(0, len(b), 100)):
            found = [(a, b, len(links), hashlib.sha256(text.encode()).hexdigest() if text else "", links.astype("<i8").tobytes()) for a, b, text, links in pair.align([t or "" for t in rows["text"].to_pylist()])]
            yield batch(schema, np.arange(row_id, row_id + len(rows)), rows["doc_id"], *zip(*found))
            row_id += len(rows)

    return documents.select("doc_id", "text").mapInArrow(run, "row_id long, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, links binary")


def _pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How often each id pair is linked in the corpus, and whether no other pair of its B id is linked more often."""
    schema = pa.schema([("link", pa.int64()), ("times", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in batches:
            for links in rows["links"]:
                held.append(np.frombuffer(links.as_buffer(), "<i8"))
                size += len(held[-1])
                if size > 1 << 21:
                    yield batch(schema, *np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
        if held:
            yield batch(schema, *np.unique(np.concatenate(held), return_counts=True))

    pairs = settle(aligned.select("links").mapInArrow(count, "link long, times long").groupBy("link").agg(F.sum("times").alias("times")), "alignment-pairs")
    b = (F.col("link") % size_b).alias("b")
    # One row for each token of B that occurs, so never more than its vocabulary holds.
    most = F.broadcast(pairs.groupBy(b).agg(F.max("times").alias("most")))
    return pairs.select("link", "times", b).join(most, "b").select("link", "times", (F.col("times") == F.col("most")).cast("long").alias("best"))


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: str, frequent: int = FREQUENT) -> DataFrame:
    """Align every text's tokens by a byte-level BPE (A) with those by a SentencePiece model (B).

    Takes ``doc_id`` and ``text``; other columns are ignored. Both tokenize the
    text with a space in front and treat the names of special tokens as plain
    text. Returns one row per row: ``doc_id``; ``n_a`` and ``n_b``, its tokens;
    ``n_groups``, the parts between places where both have a token end;
    ``n_links``, the pairs of tokens that end together; ``n_best``, links whose
    id pair is linked in the corpus as often as any with the same B id;
    ``count_sum``, how often the pairs of its links are linked in the corpus,
    added up; ``groups_sha256``, a digest of the groups' ids. Texts that are
    null or empty, or that a tokenizer can't give back byte by byte, have no
    tokens, zeros and an empty digest. Repeated rows count each time. An empty
    table gives an empty result.

    The counts of the up to ``frequent`` most frequent id pairs are sent to
    every task; links of rarer pairs meet their counts in a join.
    """
    aligned = settle(_aligned(documents, byte_vocabulary, piece_model), "alignment-links")
    pairs = settle(_pair_counts(aligned, sentencepiece.SentencePieceProcessor(model_file=piece_model).vocab_size()), "alignment-counts")
    # The least power of two from which on pairs are few enough.
    sizes = {r["size"]: r["n"] for r in pairs.groupBy(F.floor(F.log2("times")).cast("int").alias("size")).agg(F.count("*").alias("n")).collect()}
    least = next(s for s in range(65) if sum(n for size, n in sizes.items() if size >= s) <= frequent)
    is_frequent = F.floor(F.log2("times")) >= least
    table = pairs.where(is_frequent).orderBy("link").toPandas()
    sent = documents.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy(np.int64) for c in ("link", "times", "best")))
    fields = [("row_id", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("rare", pa.list_(pa.int64()))]
    schema = pa.schema(fields)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, best = sent.value
        for rows in batches:
            found = []
            for value in rows["links"]:
                links = np.frombuffer(value.as_buffer(), "<i8")
                at = np.searchsorted(known, links)
                hit = at < len(known)
                hit[hit] = known[at[hit]] == links[hit]
                found.append((int(best[at[hit]].sum()), int(times[at[hit]].sum()), links[~hit]))
            yield batch(schema, *(rows[name] for name, _ in fields[:6]), *(zip(*found) if found else [[]] * 3))

    counted = aligned.mapInArrow(look_up, "row_id long, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long, rare array<long>")
    if least:
        counted = settle(counted, "alignment-frequent")
        rare = counted.select("row_id", F.explode("rare").alias("link")).join(pairs.where(~is_frequent), "link")
        rare = rare.groupBy("row_id").agg(F.sum("best").alias("rare_best"), F.sum("times").alias("rare_times"))
        added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
        counted = counted.join(rare, "row_id", "left").select("doc_id", "n_a", "n_b", "n_links", "groups_sha256", added("n_best", "rare_best"), added("count_sum", "rare_times"))
    return counted.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
