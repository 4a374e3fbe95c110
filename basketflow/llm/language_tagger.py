"""Find the languages of text word by word, also where they alternate within a text.

A linear-chain conditional random field scores each word by its affixes, the
byte n-grams in it and a lexicon, and each change of language from one word to
the next by a learned transition. Forward and backward messages over all words
of a text give every word's probability of each language. Training sequences
are spliced from stretches of texts in different languages, so that
transitions are learned from text that switches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import batch, text_blocks
from basketflow.llm.word_hashes import byte_classes, mixed, span_hashes, word_spans

#: Words are runs of ASCII letters and of all characters beyond ASCII.
INSIDE, CODES = byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))
LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Rows of weights for each kind of feature: three bytes in a row, two bytes in a row, affixes.
ROWS = 1 << 16
#: Bytes in the longest affixes.
AFFIXES = 4
#: A lexicon lists the words that occur at least so often in the sample, and in one language more than in all others together.
OFTEN = 3
#: Words in a training sequence, and in a stretch of one language on average.
SEQUENCE, STRETCH = 64, 16
#: Words between the places at which messages are worked out one after the other.
SEGMENT = 128


class Features(NamedTuple):
    """The features of a block's words: weight rows of ``grams``, of which each word has ``sizes``, and of ``affixes``; the words' hashes."""

    grams: np.ndarray
    sizes: np.ndarray
    affixes: np.ndarray
    hashes: np.ndarray


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> Features:
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
    here = LOWER[data[at]]
    before, after = np.roll(here, 1), np.roll(here, -1)
    before[first], after[first + sizes - 1] = 32, 32
    three = ((before << 16 | here << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    grams = np.stack([three, ROWS + (before << 8 | here)], 1)
    affixes = []
    for edge, step in (first, 1), (first + sizes - 1, -1):
        # The affix's bytes as one number, which grows by a byte from the word's edge on.
        packed = np.full(len(sizes), 2 + step, np.uint64)
        for n in range(AFFIXES):
            grown = packed << np.uint64(8) | here[edge + step * np.minimum(n, sizes - 1)]
            packed = np.where(sizes > n, grown, packed)
            affixes.append(2 * ROWS + (mixed(packed) >> np.uint64(48)).astype(np.int64))
    return Features(grams, sizes, np.stack(affixes, 1), hashes)


class Model(NamedTuple):
    """Languages, the feature weights for each, the transition scores, and the lexicon's word hashes with their languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    listed: np.ndarray

    def lexicon_rows(self, hashes: np.ndarray) -> np.ndarray:
        """The weight row of each word's lexicon entry; words that aren't listed share one."""
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return 3 * ROWS + np.where(self.lexicon[at] == hashes, self.listed[at], len(self.languages))

    def scores(self, found: Features) -> np.ndarray:
        """How well each word fits each language."""
        grams = self.weights[found.grams[:, 0]] + self.weights[found.grams[:, 1]]
        total = np.add.reduceat(grams, np.cumsum(found.sizes) - found.sizes, axis=0)
        for column in found.affixes.T:
            total += self.weights[column]
        return total + self.weights[self.lexicon_rows(found.hashes)]


def _normal(values: np.ndarray) -> np.ndarray:
    return values / values.sum(tuple(range(1, values.ndim)), keepdims=True)


def messages(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages of each word, and the words' exponential scores; ``starts`` marks first words of texts.

    The words are cut into segments. What a segment does to a message is a
    matrix, made for all segments side by side; with the messages at the
    segments' edges, those inside are worked out side by side, too.
    """
    count, n = scores.shape
    moves = np.exp(transitions - transitions.max())
    segments = -(-count // SEGMENT)
    fit = np.ones((segments * SEGMENT, n))
    fit[:count] = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
    new = np.ones(segments * SEGMENT, bool)
    new[:count] = starts
    fit, new = fit.reshape(segments, SEGMENT, n), new.reshape(segments, SEGMENT)
    firsts = [np.flatnonzero(column) for column in new.T]

    def forth(message: np.ndarray, t: int) -> np.ndarray:
        """Messages after the move to word ``t`` of each segment; a text's first word may be in any language."""
        out = message @ moves
        out[firsts[t]] = message[firsts[t]].sum(-1, keepdims=True)
        return _normal(out) if t % 8 == 0 else out

    whole = np.broadcast_to(np.eye(n), (segments, n, n))
    for t in range(SEGMENT):
        whole = forth(whole, t) * fit[:, t, None, :]
    whole = _normal(whole)
    enters, leaves = np.ones((segments, n)), np.ones((segments, n))
    for s in range(1, segments):
        enters[s] = enters[s - 1] @ whole[s - 1]
        enters[s] /= enters[s].sum()
    for s in range(segments - 1, 0, -1):
        leaves[s - 1] = whole[s] @ leaves[s]
        leaves[s - 1] /= leaves[s - 1].sum()

    forward, backward = np.empty_like(fit), np.empty_like(fit)
    message = enters
    for t in range(SEGMENT):
        message = forward[:, t] = forth(message, t) * fit[:, t]
    message = leaves
    for t in range(SEGMENT - 1, -1, -1):
        backward[:, t] = message
        ahead = message * fit[:, t]
        message = ahead @ moves.T
        message[firsts[t]] = ahead[firsts[t]].sum(1, keepdims=True)
        message = _normal(message) if t % 8 == 0 else message
    return tuple(m.reshape(-1, n)[:count] for m in (forward, backward, fit))


def _sample(labelled: DataFrame, texts: int, characters: int) -> list[tuple[str, str]]:
    """For each language, stretches of up to so many characters from up to so many texts, chosen by hashes."""
    usable = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    counts = F.broadcast(usable.groupBy("lang").agg(F.count("*").alias("n")))
    chosen = F.xxhash64("doc_id", "text")
    # Twice as many rows as needed pass the filter, so ranking them is little work whatever the table's size.
    few = usable.join(counts, "lang").where(F.pmod(chosen, F.lit(1 << 30)) * F.col("n") <= F.lit(2 * texts << 30))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - characters, F.lit(0)) + 1).cast("int") + 1
    few = few.select("lang", F.substring(F.col("text"), start, F.lit(characters)).alias("text"), chosen.alias("chosen"))
    order = Window.partitionBy("lang").orderBy("chosen", "text")
    rows = few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts).orderBy("lang", "place")
    return [(r["lang"], r["text"]) for r in rows.collect()]


def _spliced(pools: list[np.ndarray], sequences: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Words (as numbers from the pools) and their languages for training sequences that switch between languages."""
    random = np.random.default_rng(seed)
    size = sequences * SEQUENCE
    switches = random.random(size) < 1 / STRETCH
    switches[::SEQUENCE] = True
    stretch = np.cumsum(switches) - 1
    language = random.integers(0, len(pools), stretch[-1] + 1)
    begin = random.random(len(language))
    place = np.arange(size) - np.flatnonzero(switches)[stretch]
    chosen, labels = np.empty(size, np.int64), language[stretch]
    for i, pool in enumerate(pools):
        mine = labels == i
        chosen[mine] = pool[((begin[stretch[mine]] * len(pool)).astype(np.int64) + place[mine]) % len(pool)]
    return chosen, labels


def fit(labelled: DataFrame, texts: int = 300, characters: int = 1000, sequences: int = 1500, rounds: int = 30) -> Model | None:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; None if no row has a language and a letter.

    For each language, at most ``texts`` texts take part, each with a stretch
    of at most ``characters``, so the sample's size depends only on the number
    of languages.
    """
    sample = _sample(labelled, texts, characters)
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    _, data, bounds = next(text_blocks(pa.array([t for _, t in sample]), limit=1 << 40))
    starts, ends = word_spans(data, bounds, INSIDE)
    of_text = np.array([languages.index(lang) for lang, _ in sample])
    owner = of_text[np.searchsorted(bounds, starts, "right") - 1]
    found = features(data, starts, ends, span_hashes(data, CODES, starts, ends))

    distinct, number = np.unique(found.hashes, return_inverse=True)
    times = np.zeros((len(distinct), len(languages)))
    np.add.at(times, (number, owner), 1)
    listed = (times.sum(1) >= OFTEN) & (2 * times.max(1) > times.sum(1))
    listed[0] |= not listed.any()
    weights = np.zeros((3 * ROWS + len(languages) + 1, len(languages)), np.float32)
    model = Model(languages, weights, np.zeros((len(languages), len(languages))), distinct[listed], times[listed].argmax(1))

    chosen, labels = _spliced([np.flatnonzero(owner == i) for i in range(len(languages))], sequences)
    first = np.cumsum(found.sizes) - found.sizes
    sizes = found.sizes[chosen]
    grams = np.arange(sizes.sum()) + np.repeat(first[chosen] - (np.cumsum(sizes) - sizes), sizes)
    drawn = Features(found.grams[grams], sizes, found.affixes[chosen], found.hashes[chosen])
    rows = np.concatenate([drawn.grams.T.ravel(), drawn.affixes.T.ravel(), model.lexicon_rows(drawn.hashes)]).astype(np.int64)
    word = np.concatenate([np.tile(np.repeat(np.arange(len(sizes)), sizes), 2), np.tile(np.arange(len(sizes)), len(drawn.affixes.T) + 1)])
    begins = np.arange(len(chosen)) % SEQUENCE == 0
    truth = np.eye(len(languages))[labels]
    inner = np.flatnonzero(~begins)
    moved = truth[inner - 1].T @ truth[inner]
    seen, seen_moves = np.full(weights.shape, 1e-8), np.full(moved.shape, 1e-8)
    for _ in range(rounds):
        forward, backward, fits = messages(model.scores(drawn), begins, model.transitions)
        missed = truth - _normal(forward * backward)
        slope = np.stack([np.bincount(rows, missed[word, i], len(weights)) for i in range(len(languages))], 1) - 0.1 * weights
        pairs = _normal(forward[inner - 1][:, :, None] * np.exp(model.transitions) * (fits[inner] * backward[inner])[:, None, :])
        slope_moves = moved - pairs.sum(0) - 0.1 * model.transitions
        seen += slope**2
        seen_moves += slope_moves**2
        weights += 0.2 * slope / np.sqrt(seen)
        model.transitions[:] += 0.2 * slope_moves / np.sqrt(seen_moves)
    return model


def word_languages(model: Model, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first text's index, where texts begin among the words, the words' spans, and the probability of each language for each word."""
    for first, data, bounds in text_blocks(texts, limit=1 << 21):
        starts, ends = word_spans(data, bounds, INSIDE)
        begins = np.searchsorted(starts, bounds)
        hashes, one, number = np.unique(span_hashes(data, CODES, starts, ends), return_index=True, return_inverse=True)
        scores = [np.zeros((0, len(model.languages)), np.float32)]
        for i in range(0, len(one), 100_000):
            part = one[i : i + 100_000]
            scores.append(model.scores(features(data, starts[part], ends[part], hashes[i : i + 100_000])))
        new = np.zeros(len(starts) + 1, bool)
        new[begins] = True
        forward, backward, _ = messages(np.concatenate(scores)[number], new[:-1], model.transitions)
        yield first, begins, starts, ends, _normal(forward * backward)


def tag_words(documents: DataFrame, model: Model) -> DataFrame:
    """The stretches of one language in each text.

    Returns ``doc_id``, ``first_byte`` and ``last_byte`` (behind the last word)
    in the UTF-8 text, ``lang`` and ``words``. Texts without words, null
    included, give no rows.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("first_byte", pa.int64()), ("last_byte", pa.int64()), ("lang", pa.string()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for rows in batches:
            sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in rows["text"]], np.int64)
            for first, begins, starts, ends, chances in word_languages(model, rows["text"]):
                if len(starts) == 0:
                    continue
                owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
                offset = np.cumsum(sizes[first : first + len(begins) - 1]) - sizes[first : first + len(begins) - 1]
                label = chances.argmax(1)
                heads = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])))
                lasts = np.append(heads[1:], len(starts)) - 1
                ids = rows["doc_id"].take(pa.array(first + owner[heads]))
                yield batch(schema, ids, starts[heads] - offset[owner[heads]], ends[lasts] - offset[owner[heads]], [model.languages[i] for i in label[heads].tolist()], lasts - heads + 1)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, first_byte long, last_byte long, lang string, words long")


def main_language(documents: DataFrame, model: Model | None) -> DataFrame:
    """The language that most words of each text are in.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row: ``doc_id``, ``lang_pred`` and ``score``, the expected share of
    words in that language. A text that is null or has no letter gives ``und``
    and 0, as does every text without a model. Repeated rows give repeated
    results; an empty table gives none.
    """
    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = documents.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, "und"], object)
        for rows in batches:
            for first, begins, _, _, chances in word_languages(model, rows["text"]):
                sums = np.zeros((len(chances) + 1, len(model.languages)))
                np.cumsum(chances, axis=0, out=sums[1:])
                counts = np.diff(begins)
                shares = (sums[begins[1:]] - sums[begins[:-1]]) / np.maximum(counts, 1)[:, None]
                known = np.asarray(rows["letters"].slice(first, len(counts)).to_numpy(zero_copy_only=False), bool) & (counts > 0)
                best = np.where(known, shares.argmax(1), len(model.languages))
                yield batch(schema, rows["doc_id"].slice(first, len(counts)), names[best], np.where(known, shares.max(1).clip(0, 1), 0.0))

    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
