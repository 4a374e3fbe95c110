"""Byte-level BPE: encode texts by merge ranks, decode ids by joining vocabulary strings.

The vocabulary is a ``tokenizers`` JSON file of the byte-level kind. A word's
bytes form a doubly linked list of symbols; a priority queue holds the
mergeable neighbours by merge rank and then position, and entries whose
symbols have changed since are skipped. Words repeat, so each worker process
keeps the ids of those it has met, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from basketflow.llm.tables import batch

#: How byte-level BPE splits text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and chunks whose ids a worker keeps; fewer where a compiled merge loop makes them quickly.
REMEMBERED, REMEMBERED_QUICK = 600_000, 150_000

_TWO_SPACES = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, mapped to the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def chunks(text: str) -> list[str]:
    """Cut a text before each lone space; no word of the split pattern crosses such a cut."""
    parts = _LONE_SPACE.split(text) if _TWO_SPACES.search(text) else text.split(" ")
    return [parts[0], *[" " + p for p in parts[1:]]]


class ByteBpe:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, definition: str):
        made = json.loads(definition)
        letters = byte_letters()
        vocabulary = made["model"]["vocab"]
        self.strings = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.added = {t["content"]: t["id"] for t in made["added_tokens"]}
        self.strings |= {i: content.encode() for content, i in self.added.items()}
        self.first = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in made["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.dtype = np.dtype("<u2" if max(self.strings) < 1 << 16 else "<u4")
        self._split = regex.compile(SPLIT)
        self._apart = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._words: dict[str, list[int]] = {}
        self._chunks: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word of the split pattern."""
        symbols: list[int] = [self.first[b] for b in word.encode()]
        merges, n = self.merges, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(merges[pair][0], i, merges[pair][1], pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, i, made, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue
            symbols[i], symbols[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := (made, symbols[k])) in merges:
                    rank, new = merges[pair]
                    heapq.heappush(queue, (rank, i, new, pair))
            if (h := before[i]) >= 0 and (pair := (symbols[h], made)) in merges:
                rank, new = merges[pair]
                heapq.heappush(queue, (rank, h, new, pair))
        return [s for s in symbols if s >= 0]

    def _chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for word in self._split.findall(chunk):
            if (known := self._words.get(word)) is None:
                known = self.merge(word)
                if len(self._words) < REMEMBERED and len(word) < 64:
                    self._words[word] = known
            ids += known
        return np.array(ids, self.dtype).tobytes()

    def encode(self, text: str, chunk_ids: Callable[[str], bytes] | None = None) -> np.ndarray:
        """Ids of a whole text; added tokens written out in the text become their own ids."""
        limit = REMEMBERED_QUICK if chunk_ids else REMEMBERED
        chunk_ids, seen, out = chunk_ids or self._chunk, self._chunks, []
        for part in self._apart.split(text) if self._apart else [text]:
            if part in self.added:
                out.append(np.array([self.added[part]], self.dtype).tobytes())
                continue
            for chunk in chunks(part):
                if (ids := seen.get(chunk)) is None:
                    ids = chunk_ids(chunk)
                    if len(seen) < limit and len(chunk) < 64:
                        seen[chunk] = ids
                out.append(ids)
        return np.frombuffer(b"".join(out), self.dtype)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def load(definition: str) -> ByteBpe:
    """The encoder of a vocabulary, made once in each process so that it remembers its words."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ByteBpe(definition)
    return _loaded[key]


def unload() -> None:
    """Free the encoders and the words they remember, for workers that go on to other work."""
    _loaded.clear()


def ship(df: DataFrame, path: str) -> Callable[[], ByteBpe]:
    """Send the vocabulary file from the driver to the tasks; they call the result to get the encoder."""
    with open(path, encoding="utf-8") as file:
        sent = df.sparkSession.sparkContext.broadcast(file.read())
    return lambda: load(sent.value)


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text and the text that they decode to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row: ``doc_id``, ``ids`` (binary, unsigned little-endian 32-bit ids),
    ``n_tokens`` and ``decoded``. A null text counts as empty; an empty table
    gives an empty result; repeated rows give repeated results.
    """
    encoder = ship(documents, vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("n_tokens", pa.int64()), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for rows in batches:
            for part in (rows.slice(i, 1000) for i in range(0, len(rows), 1000)):
                ids = [bpe.encode(t or "") for t in part["text"].to_pylist()]
                yield batch(schema, part["doc_id"], [i.astype("<u4").tobytes() for i in ids], [len(i) for i in ids], [bpe.decode(i) for i in ids])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, n_tokens long, decoded string")


def encoding_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``encode_texts``: token count, and SHA-256 of the ids (decimal, comma-joined) and of the decoded text."""
    encoder = ship(documents, vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        decimal = {i: str(i) for i in bpe.strings}
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for rows in batches:
            ids = (bpe.encode(t.as_py() or "") for t in rows["text"])
            found = [(len(i), sha(",".join(map(decimal.__getitem__, i.tolist()))), sha(bpe.decode(i))) for i in ids]
            yield batch(schema, rows["doc_id"], *zip(*found)) if found else batch(schema, [], [], [], [])

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
