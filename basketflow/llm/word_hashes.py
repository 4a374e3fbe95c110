"""64-bit hashes of words and of word sequences, computed over whole blocks of text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""
    global _powers
    if len(_powers[0]) < size:
        made = []
        for base in (_BASE, _INVERSE):
            factors = np.full(max(size, 1 << 21), base, np.uint64)
            factors[0] = 1
            made.append(np.cumprod(factors, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits; equal values stay equal."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_classes(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and the code of each byte with A-Z taken as a-z."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    codes = BYTE_CODES.copy()
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return inside, codes


SPACES = bytes([0x20, *range(0x09, 0x0E)])


def span_hashes(data: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end, whatever their place in the block."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block begin and end; no word crosses from one text into the next."""
    member = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = member[:-1], member[1:]
    edges = bounds[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    return np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and at which word each text begins (with the end)."""
    starts, ends = word_spans(data, bounds, inside)
    return span_hashes(data, codes, starts, ends), np.searchsorted(starts, bounds)


def sequences(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole text as one run when it has fewer."""
    if len(hashes) == 0:
        return hashes
    size = min(width, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = mixed(total * np.uint64(_BASE) + hashes[i : i + len(total)])
    return total
