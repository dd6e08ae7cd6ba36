"""Hard negatives for contrastive training, from exact scores of all pairs.

An anchor's positives are its best-scoring rows of the same label. A hard negative
of a positive is a row of another label that scores nearly as high, but not so high
that it may be a positive with a wrong label.

Scores are integer inner products by the method of Four Russians. For every eight
dimensions, an anchor's 256 possible sums over subsets of them are computed once.
Candidates are kept as bit planes, so that a byte holds one bit of eight
dimensions and picks such a sum; shifted and added, the sums of all planes give the
full score without a multiplication.

Anchors are stored and read block by block in every task: neither they nor the
candidates are ever held as a whole, and candidates are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcredit.llm.frames import read_stored, stored

SCALE = 256
LARGEST = 1 << 27  # of a scaled component; keeps scores of long vectors within 64 bits
ANCHORS = 256
ROWS = 2048
HELD = 1 << 16


def scaled_rows(column: pa.Array) -> np.ndarray:
    """Vectors times ``SCALE``, rounded down; shorter ones are padded with zeros."""
    sizes = np.asarray(column.value_lengths())
    table = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8))
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.asarray(column.flatten().cast(pa.float64()))
    return np.clip(np.floor(table * SCALE), -LARGEST, LARGEST).astype(np.int64)


def bit_planes(table: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight dimensions and row; the last plane is the sign."""
    planes = int(np.abs(table).max(initial=0)).bit_length() + 1
    groups = table.reshape(len(table), -1, 8)
    return np.stack([np.packbits(groups >> p & 1, axis=2, bitorder="little")[:, :, 0].T for p in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums over every subset of each eight dimensions, by group, subset and anchor."""
    parts = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(parts), 256, len(anchors)), np.int64)
    for j in range(8):
        sums[:, 1 << j:2 << j] = sums[:, :1 << j] + parts[:, j:j + 1]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all rows (down) with all anchors (across)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    picked = np.empty_like(total)
    for p in reversed(range(len(planes))):
        total += total
        add = np.subtract if p == len(planes) - 1 else np.add
        for byte, own in zip(planes[p], sums):
            np.take(own, byte, axis=0, out=picked)
            add(total, picked, out=total)
    return total


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of each group's ``most`` highest scores; of equal ones, smaller ids come first."""
    order = np.lexsort((ids, -score, group))
    new = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(new, np.diff(np.r_[new, len(order)]))
    return order[place < most]


class _Candidates:
    """Rows held by a task, as bit planes, in order of their label."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks().sort_by("label")
        self.ids, self.labels = np.asarray(rows["vec_id"]), np.asarray(rows["label"])
        table = scaled_rows(rows["embedding"].combine_chunks())
        self.planes, self.width, self.largest = bit_planes(table), table.shape[1], int(np.abs(table).max(initial=0))

    def scored(self, anchors: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """(first row, scores) of blocks of the rows from ``begin`` to ``end``."""
        width = max(self.width, anchors.shape[1])
        fits = self.largest * int(np.abs(anchors).sum(axis=1).max(initial=0)) < 1 << 30
        sums = subset_sums(np.pad(anchors, ((0, 0), (0, width - anchors.shape[1])))).astype(np.int32 if fits else np.int64)
        for i in range(begin, end, ROWS):
            yield i, scores(self.planes[:, :, i:min(end, i + ROWS)], sums)


def _meeting(folder: str, name: str, meet: Callable[[_Candidates, pa.RecordBatch], Iterator[pa.RecordBatch]]):
    """A task's candidates, some at a time, with every block of stored anchors."""

    def met(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = _Candidates(held)
        for batch in read_stored(folder, name):
            for i in range(0, batch.num_rows, ANCHORS):
                yield from meet(candidates, batch.slice(i, ANCHORS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= HELD:
                yield from met(held)
                held, n = [], 0
        if n:
            yield from met(held)

    return run


def _positives(most: int):
    def meet(rows: _Candidates, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = np.asarray(anchors["vec_id"]), np.asarray(anchors["label"]), scaled_rows(anchors["embedding"])
        for label in np.unique(labels):
            own = labels == label
            begin, end = np.searchsorted(rows.labels, [label, label + 1])
            for i, found in rows.scored(vectors[own], int(begin), int(end)):
                row, at = np.nonzero(rows.ids[i:i + len(found), None] != ids[own])
                score, row = found[row, at].astype(np.int64), row + i
                top = best(at, score, rows.ids[row], most)
                yield pa.record_batch([ids[own][at[top]], rows.ids[row[top]], score[top]], ["anchor_id", "positive_id", "positive_score"])

    return meet


def _negatives(most: int, low: int, high: int):
    def meet(rows: _Candidates, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = np.asarray(anchors["vec_id"]), np.asarray(anchors["label"]), scaled_rows(anchors["embedding"])
        wanted = anchors["scores"]
        sizes = np.asarray(wanted.value_lengths())
        held = np.full((len(ids), int(sizes.max(initial=1))), -1, np.int64)  # a negative score has no range
        held[np.arange(held.shape[1]) < sizes[:, None]] = np.asarray(wanted.flatten())
        least, highest = -(-low * np.where(held < 0, LARGEST, held).min(axis=1) // 100), high * held.max(axis=1) // 100
        for i, found in rows.scored(vectors, 0, len(rows.ids)):
            row, at = np.nonzero((found >= least) & (found <= highest) & (rows.labels[i:i + len(found), None] != labels))
            score, row = found[row, at].astype(np.int64), row + i
            for place in range(held.shape[1]):
                positive = held[at, place]
                near = np.flatnonzero((low * positive <= 100 * score) & (100 * score <= high * positive))
                top = near[best(at[near], score[near], rows.ids[row[near]], most)]
                yield pa.record_batch([ids[at[top]], pa.array(np.full(len(top), place + 1, np.int32)), rows.ids[row[top]], score[top]],
                                      ["anchor_id", "place", "negative_id", "negative_score"])

    return meet


def _first(found: DataFrame, keys: list[str], role: str, most: int, name: str) -> DataFrame:
    """The ``most`` best rows of each key, numbered in column ``name``. Spark drops
    most of the others before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{role}_score"), f"{role}_id")
    return found.withColumn(name, F.row_number().over(order)).where(F.col(name) <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, folder: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, label, embedding) for which ``anchor`` holds.

    For each anchor and each of its best ``positives``, the best ``negatives`` that
    score between ``low`` and ``high`` hundredths of the positive. Returns anchor_id,
    positive_id, rank (of the negative, from 1), negative_id, positive_score and
    negative_score; of equal scores, smaller ids come first. Components count as 256
    times their value, rounded down.

    Rows with a null id, label or vector or a null or non-finite component take no
    part. Positives that score below 0 have no negatives. Shorter vectors count as
    padded with zeros. Rows that repeat a vec_id are candidates one by one, and
    only the smallest of them is an anchor. Other columns are ignored, and an empty table gives
    an empty result. Work tables go below ``folder``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    anchors = rows.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    anchors = stored(anchors, folder, "anchors")
    found = rows.mapInArrow(_meeting(folder, "anchors", _positives(positives)), "anchor_id long, positive_id long, positive_score long")
    chosen = stored(_first(found, ["anchor_id"], "positive", positives, "place"), folder, "positives")
    wanted = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("held"))
    stored(anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "embedding", F.col("held.positive_score").alias("scores")), folder, "wanted")
    found = rows.mapInArrow(_meeting(folder, "wanted", _negatives(negatives, low, high)), "anchor_id long, place int, negative_id long, negative_score long")
    best_ones = _first(found, ["anchor_id", "place"], "negative", negatives, "rank")
    return best_ones.join(chosen, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
