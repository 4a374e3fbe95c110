"""Score texts for toxicity with a weighted grammar over clauses.

Small transducers read the words of a clause side by side: one finds insults,
one threats, one remembers who is addressed, one negations and one reported
speech. Their composition gives each matched insult or threat a weight that
depends on the state of the others, so ``you are an idiot`` weighs more than
``he was called an idiot`` or ``not an idiot``. Only clauses that hold an
insult or a threat are read; a string automaton finds them in one pass over
the whole text.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import batch

#: Beginnings of common insults in English, German, French and Spanish.
INSULTS = "idiot moron stupid imbecile scum trash loser worthless pathetic disgusting clown bastard dumbass asshole arschloch dummkopf trottel abschaum connard salaud crétin pendejo estúpid gilipollas imbécil".split()
#: Beginnings of words that threaten.
THREATS = "murder strangle slaughter umbringen erschlag égorge matarte mataré".split()
TARGETS = frozenset("you your you're u ur du dich dir ihr euch tu te toi vous tú ti usted ustedes".split())
NEGATIONS = frozenset("not never isn't aren't wasn't don't kein keine nicht niemals pas jamais nunca jamás".split())
REPORTS = frozenset("said says wrote called quoted reported according sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())

#: Added to the weight of a match by the state of the grammar in which it is met.
TARGETED, NEGATED, REPORTED = 1.0, -2.5, -2.0
#: Weight of a listed word that the labelled rows say nothing about, and of a text without any match.
LISTED, BASE = 4.5, -3.0
#: Most that negated or reported words add up to, and an untargeted word that a text of more than ``SHORT`` words says once.
MILD, SHORT = 2.5, 5
#: In texts of more words than this, weights count by their share of so many words.
SPAN = 100

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:,\n]")


def transducer(span: int, weight: float) -> tuple[dict[tuple[int, bool], int], dict[int, float]]:
    """Counts down over ``span`` words from one of its words on; while it does, matches get ``weight``."""
    steps = {(state, True): span for state in range(span + 1)} | {(state, False): max(0, state - 1) for state in range(span + 1)}
    return steps, {state: weight if state else 0.0 for state in range(span + 1)}


def compose(*parts: tuple[dict, dict]) -> tuple[dict, dict]:
    """The transducer whose states are tuples of states and whose weights add up."""
    states = list(itertools.product(*(outputs for _, outputs in parts)))
    signs = list(itertools.product((False, True), repeat=len(parts)))
    steps = {(s, sign): tuple(step[x, y] for (step, _), x, y in zip(parts, s, sign)) for s in states for sign in signs}
    return steps, {s: sum(out[x] for (_, out), x in zip(parts, s)) for s in states}


CONTEXTS = (TARGETS, NEGATIONS, REPORTS)
STEPS, WEIGHTS = compose(transducer(6, TARGETED), transducer(3, NEGATED), transducer(5, REPORTED))


class Grammar:
    """The composed transducers with a weighted list of word beginnings for insults and threats."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.finder = ahocorasick.Automaton()
        for stem in stems:
            self.finder.add_word(stem, len(stem))
        self.finder.make_automaton()

    def clauses(self, text: str) -> Iterator[str]:
        """The clauses of a lower-case text in which some word begins like an insult or a threat."""
        done = 0
        for last, size in self.finder.iter(text):
            first = last - size + 1
            if first < done or (first and text[first - 1].isalpha()):
                continue
            begin = first
            while begin > done and text[begin - 1] not in ".!?;:,\n":
                begin -= 1
            end = CLAUSE_END.search(text, last)
            done = end.end() if end else len(text)
            yield text[begin:done]

    def matches(self, clause: str) -> Iterator[tuple[float, float]]:
        """The weight of each match in a clause, and what the state in which the grammar meets it adds to that."""
        state = 0, 0, 0
        words = WORD.findall(clause)
        for i, word in enumerate(words):
            state = STEPS[state, tuple(word in group for group in CONTEXTS)]
            found = [self.stems[word[:n]] for n in range(3, len(word) + 1) if word[:n] in self.stems]
            if found:
                follows = any(w in TARGETS for w in words[i + 1 : i + 3]) and not state[0]
                context = WEIGHTS[state] + TARGETED * follows
                yield max(0.0, max(found) + context), context

    def score(self, text: str) -> float:
        """Probability-like score of a whole text, from 0 to 1."""
        found = [match for clause in self.clauses(text.lower()) for match in self.matches(clause)]
        size = len(text.split()) if found else 0
        meant = [weight for weight, context in found if context >= 0]
        total = sum(meant) * min(1.0, SPAN / max(1, size))
        if len(meant) == 1 and size > SHORT and not any(context > 0 for _, context in found):
            total = min(total, MILD)
        total = BASE + max(total, min(MILD, max((weight for weight, context in found if context < 0), default=0.0)))
        return 1 / (1 + math.exp(-min(total, 30.0)))


def learned_stems(rows: Iterable[tuple[str, int]], least: int = 6, ratio: float = 20.0) -> dict[str, float]:
    """Word beginnings that mark toxic texts, weighted by log odds, from labelled texts.

    A text that shares most of its word pairs with an earlier one is skipped,
    so that copies of one toxic text don't turn its every word into an insult.
    Listed words that stand in clean texts are returned with a lower weight.
    """
    seen: set[int] = set()
    counts, texts = (Counter(), Counter()), [0, 0]
    for text, toxic in rows:
        words = WORD.findall((text or "").lower())
        sketch = sorted({zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])})[:8]
        known = sum(x in seen for x in sketch)
        seen.update(sketch)
        if not words or (sketch and known >= max(1, len(sketch) // 2)):
            continue
        texts[toxic] += 1
        counts[toxic].update({w[:n] for w in set(words) for n in range(4, min(len(w), 9) + 1)})
    found: dict[str, float] = {}
    for stem, n in sorted(counts[1].items(), key=lambda x: len(x[0])):
        odds = ((n + 0.1) / (texts[1] + 0.2)) / ((counts[0][stem] + 0.1) / (texts[0] + 0.2))
        if n >= least and odds >= ratio and not any(stem[:k] in found for k in range(4, len(stem))):
            found[stem] = min(6.5, max(LISTED, math.log(odds)))
    longest = {s: max((t for t, n in counts[1].items() if t.startswith(s) and n >= 0.9 * counts[1][s]), key=len) for s in found}
    met = {s: (counts[0][s[:9]], counts[1][s[:9]]) for s in (*INSULTS, *THREATS)}
    lowered = {s: max(0.0, LISTED + math.log((toxic + 1) / (clean + 1))) for s, (clean, toxic) in met.items() if clean > toxic}
    return lowered | {longest[s]: weight for s, weight in found.items()}


def fit(documents: DataFrame, labels: DataFrame, most_rows: int = 8000) -> dict[str, float]:
    """Stems for the grammar: the listed ones and those learned from labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). At most ``most_rows``
    labelled documents are read, chosen by a hash of their id.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = learned_stems((r["text"].as_py(), r["toxic"].as_py()) for b in batches for r in _rows(b))
        yield pa.record_batch({"stem": pa.array(list(found), pa.string()), "weight": pa.array(list(found.values()), pa.float64())})

    found = rows.repartition(1).sortWithinPartitions("doc_id").mapInArrow(learn, "stem string, weight double").collect()
    return dict.fromkeys([*INSULTS, *THREATS], LISTED) | {r.stem: r.weight for r in found}


def _rows(rows: pa.RecordBatch) -> Iterator[dict[str, pa.Scalar]]:
    for i in range(len(rows)):
        yield {name: rows[name][i] for name in rows.schema.names}


def score_texts(documents: DataFrame, stems: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) for every row.

    Only ``text`` is read for the score. Null and empty texts get the lowest
    score; repeated rows get equal scores; an empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for rows in batches:
            yield batch(schema, rows["doc_id"], np.array([grammar.score(t.as_py() or "") for t in rows["text"]], float))

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_clean(documents: DataFrame, stems: dict[str, float], threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all of their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for rows in batches:
            yield rows.filter(pa.array([grammar.score(t.as_py() or "") < threshold for t in rows["text"]], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
