"""Quality classifier trained without hand labels.

Several heuristics vote on each document: 1 for good, 0 for bad, -1 where they
cannot tell. Expectation-maximisation over the counts of vote patterns estimates
how often each heuristic is right for either class, and from that the chance
that a document with given votes is good. These chances are the labels a linear
scorer over hashed byte trigrams learns from, so it also judges documents on
which the heuristics are silent.

The pattern counts cover every document; the scorer is fitted on at most
``SAMPLE`` distinct texts, half of them with a bad vote where there are as many,
taken in the order of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mixcredit.llm.frames import text_batches

SAMPLE = 2000
BUCKETS = 4096
BLOCK = 2000  # words among which repeats are counted, as long texts repeat common words anyway
FALSE_ALARMS = 0.001
LEAST_SHARE = 0.05
# Without a heuristic's objection a text is rejected below this quality, and only
# from so many words on: shorter ones score low whether they are good or not.
REJECT_UNMARKED = 0.4
ENOUGH_WORDS = 60
MARKS = b"#*$%&|<>{}[]^~\\="
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))


def votes(text: bytes) -> list[int]:
    """1 (good), 0 (bad) or -1 (cannot tell) by each heuristic."""
    words, size = text.split(), max(1, len(text))
    n = len(words)
    share = lambda drop, of=size: (len(text) - len(text.translate(None, drop))) / max(1, of)
    below = lambda value, good, bad: 1 if value <= good else 0 if value >= bad else -1
    lines = [x for x in text.split(b"\n") if x.strip()]
    letters = len(text) - len(text.translate(None, LETTERS))
    return [
        below(share(MARKS), 0.005, 0.03),
        below(share(CAPITALS, letters), 0.15, 0.5) if letters >= 20 else -1,
        below(1 - sum(len(set(words[i:i + BLOCK])) for i in range(0, n, BLOCK)) / n, 0.5, 0.8) if n >= 20 else -1,
        below(sum(map(eq, words, words[1:])) / n, 0.05, 0.3) if n >= 8 else -1,
        below(1 - len(set(lines)) / len(lines), 0.1, 0.4) if len(lines) >= 4 else -1,
        below(share(b"!", n), 0.05, 0.4) if n >= 5 else -1,
        0 if n == 0 else 1 if n >= 30 else -1,
    ]


def trigrams(text: bytes) -> np.ndarray:
    """Scaled counts of hashed byte trigrams; their length is one."""
    b = np.frombuffer(b"  " + text + b" ", np.uint8).astype(np.uint32)
    codes = ((b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(codes, minlength=BUCKETS))
    return counts / np.linalg.norm(counts)


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Chance that a document with each vote pattern is good.

    Starts from documents without a bad vote being good; each round estimates
    every heuristic's rates from the current chances and then the chances from
    the rates. The heuristics' limits are loose: each objects to no more than
    ``FALSE_ALARMS`` of good documents, which keeps a fault that a single
    heuristic can see from being outvoted by those that look for others, and
    catches at least its equal share of bad ones, which keeps the classes apart.
    Neither class counts as rarer than ``LEAST_SHARE``, or rare junk would pass for
    false alarms.
    """
    good = np.where((patterns == 0).any(axis=1), 0.01, 0.99)
    for _ in range(rounds):
        log_odds = 0.0
        for chance, sign in ((good, 1), (1 - good, -1)):
            weight = counts * chance
            log_odds = log_odds + sign * np.log(max(weight.sum(), LEAST_SHARE * counts.sum()) + 1)
            for votes_of in patterns.T:
                says_good = (weight[votes_of == 1].sum() + 1) / (weight[votes_of >= 0].sum() + 2)
                says_good = max(says_good, 1 - FALSE_ALARMS) if sign > 0 else min(says_good, 1 - 1 / patterns.shape[1])
                log_odds = log_odds + sign * np.select([votes_of == 1, votes_of == 0], [np.log(says_good), np.log1p(-says_good)], 0.0)
        new = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return new


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic scorer; both classes
    weigh the same, whatever their sizes."""
    x = np.c_[features, np.ones(len(features))].astype(np.float32)
    good = good.astype(np.float32)
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    importance = good / share + (1 - good) / (1 - share)
    importance /= importance.sum()
    w = speed = np.zeros(x.shape[1], np.float32)
    for _ in range(rounds):
        error = importance * (1 / (1 + np.exp(-x @ w)) - good)
        speed = 0.9 * speed - 4.0 * (x.T @ error + 1e-5 * w)
        w = w + speed
    return w


def _hash(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        found = [pa.array([votes(t or b"") for t in texts], pa.list_(pa.int32())), pa.array([_hash(t or b"") for t in texts], pa.int64())]
        yield pa.record_batch(found, ["votes", "hash"])


def _drawn(below: tuple[int, int]):
    """Votes and features of texts whose hash is below the limit for texts
    without and with a bad vote; copies in one task come once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, texts in text_batches(batches):
            rows = []
            for text in texts:
                text = text or b""
                h = _hash(text)
                if h >= max(below) or h in seen:
                    continue
                cast = votes(text)
                if h < below[0 in cast]:
                    seen.add(h)
                    rows.append((h, cast, trigrams(text).astype(np.float32).tobytes()))
            if rows:
                kinds = (pa.int64(), pa.list_(pa.int32()), pa.binary())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["hash", "votes", "features"])

    return run


def training_sample(docs: DataFrame, distinct: tuple[float, float], sample: int) -> pa.Table:
    """At most ``sample`` distinct texts of ``docs``, as votes and features.

    Half of it goes to texts without and half to texts with a bad vote, the first
    by hash of each. ``distinct`` estimates how many there are of both; the
    limits drawn from it leave room for its error.
    """
    share = sample // 2
    below = tuple(int(min(1.0, (1.2 * share + 50) / max(n, 1.0)) * 2**63) for n in distinct)
    drawn = docs.select("text").mapInArrow(_drawn(below), "hash long, votes array<int>, features binary").dropDuplicates(["hash"]).toArrow().sort_by("hash")
    marked = np.array([0 in v for v in drawn["votes"].to_pylist()], bool)
    return drawn.take(pa.array(np.sort(np.r_[np.flatnonzero(~marked)[:share], np.flatnonzero(marked)[:share]])))


def _judged(texts: list[bytes | None], weights: np.ndarray, reject_below: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quality, marked and kept of each text."""
    score = np.array([trigrams(t or b"") @ weights[:-1] for t in texts]) + weights[-1]
    quality, marked = 1 / (1 + np.exp(-score)), np.array([0 in votes(t or b"") for t in texts])
    enough = np.array([len((t or b"").split(None, ENOUGH_WORDS)) >= ENOUGH_WORDS for t in texts])
    return quality, marked, quality >= np.where(marked, reject_below, np.where(enough, min(REJECT_UNMARKED, reject_below), 0.0))


def _scored(*how):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            yield pa.record_batch([batch.column(0), *map(pa.array, _judged(texts, *how))], ["doc_id", "quality", "marked", "kept"])

    return run


def _good(column: str, *how):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, column):
            yield batch.filter(pa.array(_judged(texts, *how)[2]))

    return run


def _weights(docs: DataFrame, sample: int) -> np.ndarray:
    """The scorer fitted on ``docs``; all zero where the heuristics see one class only."""
    found = docs.select("text").mapInArrow(_voted, "votes array<int>, hash long").groupBy("votes").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("hash", 0.02).alias("distinct")).collect()  # at most 3 ** heuristics
    patterns = np.array([r["votes"] for r in found], int).reshape(len(found), len(votes(b"")))
    counts, distinct = (np.array([r[c] for r in found], float) for c in ("n", "distinct"))
    weights, marked = np.zeros(BUCKETS + 1), (patterns == 0).any(axis=1)
    if marked.any() and not marked.all():
        good = dict(zip(map(tuple, patterns.tolist()), posteriors(patterns, counts)))
        drawn = training_sample(docs, (distinct[~marked].sum(), distinct[marked].sum()), sample)
        features = np.frombuffer(b"".join(drawn["features"].to_pylist()), np.float32).reshape(-1, BUCKETS)
        weights = fit_scorer(features, np.array([good[tuple(v)] for v in drawn["votes"].to_pylist()]))
    return weights


def score_quality(docs: DataFrame, reject_below: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The chance that each document (doc_id, text) is good prose.

    Returns doc_id, quality (0 to 1), marked (a heuristic voted bad) and kept. A
    document that a heuristic objects to is rejected when the scorer finds it below
    ``reject_below``, any other of 60 words or more below 0.4, so unusual but clean
    text stays. A null text is
    judged as an empty one. Repeated rows and null ids are scored like any other;
    other columns are ignored. An empty table gives an empty result, and where no
    heuristic objects to anything all rows are kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scored(_weights(docs, sample), reject_below), "doc_id long, quality double, marked boolean, kept boolean")


def good_documents(docs: DataFrame, reject_below: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all their columns."""
    # Columns go through by place, as their names may hold dots.
    names = [f"c{i}" for i in range(len(docs.columns))]
    schema = StructType([StructField(c, f.dataType) for c, f in zip(names, docs.schema)])
    good = _good(names[docs.columns.index("text")], _weights(docs, sample), reject_below)
    return docs.toDF(*names).mapInArrow(good, schema).toDF(*docs.columns)
