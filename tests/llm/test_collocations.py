import random
import re
from collections import Counter

import numpy as np
import pytest

from mixcredit.llm import collocations as co
from mixcredit.llm.phrase_trie import PhraseTrie


def by_hand(rows, least, most, inside):
    out = []
    for lang in sorted({r[0] or "und" for r in rows}):
        found, n = Counter(), 0
        for own, text, _ in rows:
            for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text or "") if (own or "und") == lang else []:
                words = re.findall(r"[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
                n += len(words)
                found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= inside * a for q, b in frequent.items()):
                continue
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:most])]
    return out


@pytest.mark.parametrize("held, known, shard", [(1 << 21, 1 << 22, 1 << 20), (300, 20, 30)])
def test_same_as_by_hand(spark, tmp_path, monkeypatch, held, known, shard):
    for name, value in (("HELD", held), ("KNOWN", known), ("SHARD", shard), ("OWNED", shard * 10)):
        monkeypatch.setattr(co, name, value)
    rng = random.Random(7)
    vocabulary = ["the", "The", "of", "é", "É", "New", "york", "city", "\x00", "a b", "ß"] + [f"w{i}" for i in range(30)]
    weights = [9, 3, 6, 4, 2, 5, 5, 5, 2, 2, 2] + [1] * 30
    text = lambda n: "".join(w + rng.choice([" "] * 8 + ["\t ", ", ", ".", "\r\n"]) for w in rng.choices(vocabulary, weights, k=n))
    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randint(0, 60)), i) for i in range(400)]
    rows += [("en", None, 1), ("xx", "", 2), ("en", "new york city " * 40, 3), ("long", "x" * 100_000 + " of y " * 50_000, 4), ("long", " y\n" * 5, 5)]
    docs = spark.createDataFrame(rows, "lang string, text string, rank int").repartition(4)
    got = co.collocations(docs, str(tmp_path), most=60).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, 10, 60, 50)


def test_empty_table(spark, tmp_path):
    assert co.collocations(spark.createDataFrame([], "lang string, text string"), str(tmp_path)).collect() == []


def test_trie_counts_every_place():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << 63, 700, np.uint64)
    text = keys[rng.integers(0, 700, 30_000) * rng.integers(0, 2, 30_000)]
    pieces = np.arange(len(text)) // 11
    phrases = np.unique(np.stack([text[:-2], text[1:-1], text[2:]], axis=1)[::3], axis=0)
    lengths = rng.integers(2, 4, len(phrases))
    phrases[lengths == 2, 2] = 0
    phrases, place = np.unique(phrases, axis=0, return_index=True)
    lengths = lengths[place]
    want = Counter(tuple(text[i:i + k].tolist()) for k in (2, 3) for i in range(len(text) - k + 1) if pieces[i] == pieces[i + k - 1])
    got = PhraseTrie.of(phrases, lengths).counts(text, pieces, 3)
    assert got.tolist() == [want[tuple(p[:n].tolist())] for p, n in zip(phrases, lengths)]


def test_trie_counts_only_from_given_places():
    rng = np.random.default_rng(4)
    text, pieces = rng.integers(1, 20, 5_000), np.arange(5_000) // 7
    phrases = np.unique(np.stack([text[:-2], text[1:-1], text[2:]], axis=1), axis=0)
    trie = PhraseTrie.of(phrases, np.full(len(phrases), 3))
    shard = (text[:-1] * 20 + text[1:]) % 3
    parts = [trie.counts(text, pieces, 3, np.flatnonzero(shard == k)) for k in range(3)]
    assert sum(parts).tolist() == trie.counts(text, pieces, 3).tolist()
    own = (phrases[:, 0] * 20 + phrases[:, 1]) % 3
    assert all(not part[own != k].any() for k, part in enumerate(parts))
