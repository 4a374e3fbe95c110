"""Find licence names and notices with templates compiled to word automata.

A template is plain wording with two kinds of markup: ``[[words]]`` may be
missing, and ``{{least-most}}`` stands for that many words of any kind, such as
a name or a year. A text matches where all of the remaining wording stands
word for word; case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm.tables import batch, text_blocks
from basketflow.llm.word_hashes import byte_classes, words

#: Names of licences and the labels they give.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of licence notices and the labels they give.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files [[the software]] to deal in the software without restriction": "mit-text",
    "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted": "isc-text",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-text",
    "licensed under the apache license version 2 0 [[the license]] you may not use this file except in compliance with the license": "apache-notice",
    "{{1-12}} is free software you can redistribute it and or modify it under the terms of the gnu [[lesser]] [[affero]] "
    "general public license as published by the free software foundation": "gpl-notice",
    "licensed under [[the]] [[a]] creative commons attribution {{0-4}} license": "cc-by-notice",
}

#: ASCII bytes other than letters and digits separate words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
INSIDE, CODES = byte_classes(SEPARATORS)


def word_hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(data, np.array([0, len(data)]), INSIDE, CODES)[0].tolist()


class Template:
    """A token automaton: at each state the word that is needed, or any word, and where to go next."""

    def __init__(self, wording: str):
        self.steps: list[list[tuple[int | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        for optional, least, most, plain in re.findall(r"\[\[(.*?)\]\]|\{\{(\d+)-(\d+)\}\}|([^\[{]+)", wording):
            begin = len(self.steps) - 1
            if most:
                for i in range(int(most)):
                    self._add(None)
                for state in range(begin + int(least), begin + int(most)):
                    self.skips[state].append(begin + int(most))
            else:
                for word in word_hashes(optional or plain):
                    self._add(word)
                if optional:
                    self.skips[begin].append(len(self.steps) - 1)
        self.end = len(self.steps) - 1
        # Matching starts at the first word that must stand, so an open beginning needs no search of its own.
        self.start = next(i for i, s in enumerate(self.steps) if s and s[0][0] is not None)
        self.first = self.steps[self.start][0][0]

    def _add(self, word: int | None) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self.steps.append([])
        self.skips.append([])

    def _reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def matches(self, tokens: np.ndarray, at: int) -> int:
        """The number of words matched from ``at`` on, or 0."""
        states = {self.start}
        for n, token in enumerate(tokens[at : at + len(self.steps)].tolist()):
            states = self._reached({to for s in states for word, to in self.steps[s] if word is None or word == token})
            if self.end in states:
                return n + 1
            if not states:
                return 0
        return 0


def scan(documents: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence names and notices in every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row: ``doc_id``, ``n_words``, ``n_base`` (places where a name stands),
    ``first_word`` and ``last_word`` (the first and last of these places,
    words counted from 0; null without any), ``base_labels``, ``labels`` (with
    those of the notices; distinct, sorted, comma-joined) and ``score``: 1 with
    a whole notice, 0.5 with a name alone, else 0. A null text counts as empty.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = [(Template(wording), label, base) for kind, base in ((names, True), (notices, False)) for wording, label in kind.items()]
        firsts = np.unique(np.array([t.first for t, _, _ in templates], np.uint64))
        for rows in batches:
            sizes, found = np.zeros(len(rows), np.int64), {}
            for row, data, bounds in text_blocks(rows["text"]):
                tokens, begins = words(data, bounds, INSIDE, CODES)
                sizes[row : row + len(begins) - 1] = np.diff(begins)
                near = firsts[np.minimum(np.searchsorted(firsts, tokens), len(firsts) - 1)] == tokens
                for at in np.flatnonzero(near).tolist():
                    doc = int(np.searchsorted(begins, at, "right")) - 1
                    own = tokens[begins[doc] : begins[doc + 1]]
                    for template, label, base in templates:
                        if template.first == tokens[at] and template.matches(own, at - int(begins[doc])):
                            found.setdefault(row + doc, []).append((at - int(begins[doc]), label, base))
            places = [[at for at, _, base in found.get(i, ()) if base] for i in range(len(rows))]
            joined = lambda i, all_: ",".join(sorted({label for _, label, base in found.get(i, ()) if base or all_}))
            yield batch(
                schema, rows["doc_id"], sizes, [len(p) for p in places], [min(p, default=None) for p in places], [max(p, default=None) for p in places],
                [joined(i, False) for i in range(len(rows))], [joined(i, True) for i in range(len(rows))],
                [0.0 if i not in found else 0.5 if all(base for _, _, base in found[i]) else 1.0 for i in range(len(rows))],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
