"""Licence notices found through a suffix automaton of licence texts.

All templates are held in one automaton that recognises every part of them.
Streaming a document's words through it gives, at each word, the longest run
ending there that occurs in a template. Long runs from one template, in its
order and near each other, are chained; the share of the template they cover is
the span's score, so notices with changed or missing words are still found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.llm.frames import text_batches

# Phrases that name a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names that give a text its label without counting as a phrase.
NAMES = {"mit license": "mit"}

# Openings of common notices, with the label of each.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl": "licensed under the GNU General Public License, version",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
}

LONG = 4
GAP = 6
COVERED = 0.6
# A word holds ASCII letters and digits and anything beyond ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class SuffixAutomaton:
    """Recognises every run of words of the texts added to it."""

    def __init__(self):
        self.next, self.link, self.length, self.end = [{}], [-1], [0], [None]

    def _state(self, length: int, end, after: dict, link: int) -> int:
        self.next.append(dict(after))
        self.length.append(length)
        self.end.append(end)
        self.link.append(link)
        return len(self.next) - 1

    def add(self, words: list[bytes], name) -> int:
        """Add a text; returns the state that all its words lead to."""
        last = 0
        for i, word in enumerate(words):
            last = self._extend(last, word, (name, i))
        return last

    def _extend(self, last: int, word: bytes, end) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, end, {}, 0)
        state = last
        while new is not None and state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        known = self.next[state][word]
        if self.length[known] != self.length[state] + 1:
            copy = self._state(self.length[state] + 1, self.end[known], self.next[known], self.link[known])
            self.link[known] = copy
            while state >= 0 and self.next[state].get(word) == known:
                self.next[state][word] = copy
                state = self.link[state]
            known = copy
        if new is None:
            return known
        self.link[new] = known
        return new

    def stream(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Matching statistics: state and length of the longest known run ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length


class Scanner:
    def __init__(self, phrases: dict[str, str], templates: dict[str, str], names: dict[str, str] = NAMES):
        self.automaton = SuffixAutomaton()
        self.templates = {name: words_of(text.encode()) for name, text in templates.items()}
        for name, words in self.templates.items():
            self.automaton.add(words, name)
        listed = [(words_of(p.encode()), label, counts) for of, counts in ((phrases, True), (names, False)) for p, label in of.items()]
        for words, _, _ in listed:
            self.automaton.add(words, None)
        # A state's texts end with a phrase if the phrase's own state is among its suffix links.
        own: dict[int, list[tuple[int, str, bool]]] = {}
        for words, label, counts in listed:
            state = 0
            for word in words:
                state = self.automaton.next[state][word]
            own.setdefault(state, []).append((len(words), label, counts))
        self.phrases = []
        for state in range(len(self.automaton.next)):
            found = []
            while state > 0:
                found += own.get(state, [])
                state = self.automaton.link[state]
            self.phrases.append(found)
        self.known = {w for words in [*self.templates.values(), *(x[0] for x in listed)] for w in words}
        self.shortest = min([LONG, *(len(x[0]) for x in listed)])

    def _covered(self, runs: list[tuple[int, int, str, int]]) -> Iterator[tuple[int, int, str, float]]:
        """Chain runs (first word, words, template, place in it) into spans."""
        chain: list[tuple[int, int, str, int]] = []
        for run in [*sorted(runs, key=lambda r: (r[2], r[0])), (0, 0, "", -1)]:
            if chain:
                start, n, name, place = chain[-1]
                if run[2] == name and run[3] >= place + n and run[0] - start - n <= GAP:
                    chain.append(run)
                    continue
                share = sum(r[1] for r in chain) / len(self.templates[name])
                if share >= COVERED:
                    yield chain[0][0], start + n - 1, name, share
            chain = [run]

    def __call__(self, words: list[bytes]) -> tuple[int, int | None, int | None, set[str], set[str], float]:
        """Phrase places, their first and last word, labels by phrase, all labels, score."""
        hits = np.fromiter(map(self.known.__contains__, words), np.int8, len(words))
        edges = np.flatnonzero(np.diff(np.r_[0, hits, 0]))
        starts, runs, base, named = [], [], set(), set()
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a < self.shortest:
                continue
            seen = [*self.automaton.stream(words[a:b]), (0, 0)]
            for i, (state, length) in enumerate(seen[:-1]):
                for n, label, counts in self.phrases[state]:
                    if n <= length:
                        named.add(label)
                        if counts:
                            starts.append(a + i - n + 1)
                            base.add(label)
                if length >= LONG and seen[i + 1][1] <= length and self.automaton.end[state][0] is not None:
                    name, end = self.automaton.end[state]
                    runs.append((a + i - length + 1, length, name, end - length + 1))
        spans = list(self._covered(runs))
        labels = named | {name for _, _, name, _ in spans}
        return len(starts), min(starts, default=None), max(starts, default=None), base, labels, 1.0 if named else min(1.0, max((s[3] for s in spans), default=0.0))


def _scan(*known: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(*known)
        for batch, texts in text_batches(batches):
            rows = []
            for text in texts:
                words = words_of(text or b"")
                n, first, last, base, labels, score = scan(words)
                rows.append((len(words), n, first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                  ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return run


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, names: dict[str, str] = NAMES) -> DataFrame:
    """Licence phrases and notices in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places where a phrase's words follow each
    other), first_word and last_word (smallest and largest start of those, null
    without any), base_labels (by phrases alone), labels (by other names and
    covered templates too) and score, from 0 to 1. Case does not matter and punctuation separates
    words. A null text has no words; rows are independent, so repeated rows, null
    ids and further columns change nothing, and an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan(phrases, templates, names), "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
