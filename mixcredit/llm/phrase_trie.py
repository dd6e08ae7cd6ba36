"""A double-array trie of phrases that counts them at all positions of a text at once.

A word is a 64-bit key. Within a trie it has a number, whose three bytes are the
labels of three steps, so a node has at most 256 children. A state is a place in
two arrays: from state ``s``, label ``c`` leads to ``base[s] + c`` if
``check[base[s] + c] == s``.
"""

from __future__ import annotations

import numpy as np

STEPS = 3  # bytes of a word's number
ROOT = 0
TRIES = 64


def _placed(parents: np.ndarray, labels: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for every node so that no two children share a place, and the
    number of places. ``parents`` is sorted."""
    first = np.flatnonzero(np.diff(parents, prepend=-1))
    sizes = np.diff(np.r_[first, len(parents)])
    base, free, end = np.zeros(nodes, np.int64), np.ones(1 << 16, bool), 1
    free[ROOT] = False
    rng = np.random.default_rng(0)
    many = np.flatnonzero(sizes > 1)
    for i in many[np.argsort(-sizes[many], kind="stable")].tolist():
        own = labels[first[i]:first[i] + sizes[i]]
        tried = rng.integers(0, end, TRIES)
        fits = free[tried[:, None] + own].all(axis=1)
        at = int(tried[fits.argmax()]) if fits.any() else end
        free[at + own] = False
        base[parents[first[i]]] = at
        end = max(end, at + int(own[-1]) + 1)
        if end + 512 > len(free):
            free = np.r_[free, np.ones(len(free), bool)]
    # An only child goes to any place that is left; its parent's base follows from that.
    single = first[sizes == 1]
    left = 255 + np.flatnonzero(np.r_[free[255:end], np.ones(len(single), bool)])[:len(single)]
    base[parents[single]] = left - labels[single]
    return base, max(end, int(left.max(initial=0)) + 1) + 256


class PhraseTrie:
    """``phrases`` has a row of word keys for each phrase; short ones end in zeros
    and have their length in ``lengths``."""

    def __init__(self, words: np.ndarray, base: np.ndarray, check: np.ndarray, ends: np.ndarray):
        self.words, self.base, self.check, self.ends = words, base, check, ends

    @classmethod
    def of(cls, phrases: np.ndarray, lengths: np.ndarray) -> PhraseTrie:
        words = np.unique(phrases[np.arange(phrases.shape[1]) < lengths[:, None]])
        node, nodes, edges = np.zeros(len(phrases), np.int64), 1, []
        last = np.zeros(len(phrases), np.int64)
        for k in range(phrases.shape[1]):
            longer = np.flatnonzero(lengths > k)
            word = np.searchsorted(words, phrases[longer, k])
            for step in reversed(range(STEPS)):
                label = word >> 8 * step & 255
                found, place = np.unique(node[longer] << 8 | label, return_inverse=True)
                edges.append(np.stack([found >> 8, found & 255, nodes + np.arange(len(found))]))
                node[longer] = nodes + place
                nodes += len(found)
            last[longer] = node[longer]
        parents, labels, children = np.concatenate(edges, axis=1)
        base, size = _placed(parents, labels, nodes)
        state = np.zeros(nodes, np.int64)
        state[children] = base[parents] + labels
        check, bases = np.full(size, -1, np.int32), np.zeros(size, np.int32)
        check[state[children]] = state[parents]
        bases[state] = base
        return cls(words, bases, check, state[last].astype(np.int32))

    def counts(self, keys: np.ndarray, pieces: np.ndarray, longest: int, places: np.ndarray | None = None) -> np.ndarray:
        """How often each phrase stands in a text, given its words' keys and the
        piece each word lies in; phrases don't cross pieces. With ``places``, only
        phrases that start there count, and only the words around them are looked up."""
        at = np.arange(len(keys)) if places is None else places
        near = np.zeros(len(keys) + longest, bool)
        for k in range(longest):
            near[at + k] = True
        near = np.flatnonzero(near[:len(keys)])
        numbers, known = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        numbers[near] = np.minimum(np.searchsorted(self.words, keys[near]), len(self.words) - 1)
        known[near] = self.words[numbers[near]] == keys[near]
        states, reached = np.full(len(at), ROOT, np.int32), []
        for k in range(longest):
            there = at + k < len(keys)
            there[there] = known[at[there] + k] & (pieces[at[there] + k] == pieces[at[there]])
            at, states = at[there], states[there]
            word = numbers[at + k]
            for step in reversed(range(STEPS)):
                to = self.base[states] + (word >> 8 * step & 255)
                goes = self.check[to] == states
                at, states, word = at[goes], to[goes].astype(np.int32), word[goes]
            reached.append(states)
        return np.bincount(np.concatenate(reached), minlength=len(self.check))[self.ends]
