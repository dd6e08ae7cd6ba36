"""Sampled SentencePiece segmentations, the same for a row in every run.

A text has many segmentations into vocabulary pieces. For each distinct word a
lattice of its pieces is filtered forwards (the total weight of all ways to
reach each character), and every occurrence then samples one way backwards
from it, with random numbers that depend only on the row's key, the word's
place and a seed. No piece crosses a space or a line end, so words are
independent and the result is an exact sample over the whole text's lattice.

A piece of a merge-ranked vocabulary weighs ``(1 + rank) ** -power``, as word
frequencies fall with rank; a character without a piece is spelt in bytes.
Joining the pieces' bytes gives back the text, whatever was sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mixcredit.llm.frames import SpanHashes, mixed, segments, text_batches

POWER = 1.5
HELD = 1 << 17  # bytes of texts whose lattices are held together
DRAW = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A vocabulary's pieces, with a space in place of its space mark."""

    def __init__(self, path: str, power: float = POWER):
        model = SentencePieceProcessor(model_file=path)
        self.bytes = [b""] * model.vocab_size()
        self.byte_ids = np.zeros(256, np.int64)
        known = []
        for i in range(model.vocab_size()):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[1:-1], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = model.id_to_piece(i).replace("▁", " ")
                self.bytes[i] = text.encode()
                if " " not in text[1:]:
                    known.append((text, i, -power * np.log1p(max(0.0, -model.get_score(i)))))
        self.longest = max(len(k[0]) for k in known)
        lengths = np.array([len(k[0]) for k in known])
        ends = np.cumsum(lengths)
        keys = SpanHashes(code_points("".join(k[0] for k in known)))(ends - lengths, ends)
        order = np.argsort(keys)
        self.keys, self.ids, self.weights = keys[order], np.array([k[1] for k in known])[order], np.array([k[2] for k in known])[order]
        self.buckets = np.searchsorted(self.keys, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        self.buckets = np.append(self.buckets, np.int32(len(self.keys)))
        self.fullest = int(np.diff(self.buckets).max())
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.sizes = np.array([len(b) for b in self.bytes])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and where these stand in ``ids``."""
        bucket = (keys >> np.uint64(44)).astype(np.int64)
        maybe = np.flatnonzero(self.buckets[bucket] < self.buckets[bucket + 1])
        keys, place = keys[maybe], self.buckets[bucket[maybe]]
        for _ in range(self.fullest - 1):
            place = np.where(self.keys[place] < keys, np.minimum(place + 1, len(self.keys) - 1), place)
        hit = self.keys[place] == keys
        return maybe[hit], place[hit]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a whole row's ids, as UTF-8."""
        return self.flat[segments(self.begins[ids], self.sizes[ids])].tobytes()[1:]


def code_points(text: str) -> np.ndarray:
    """Code points plus one, so that no character hashes to nothing."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)


class Lattice:
    """The filtered lattices of some distinct words. Node ``i`` is the place
    before character ``i`` of the joined words, with one more node per word end."""

    def __init__(self, pieces: Pieces, words: list[str]):
        lengths = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(lengths)
        points = code_points("".join(words))
        spans, start = SpanHashes(points), np.arange(len(points))
        word = np.repeat(np.arange(len(words)), lengths)
        left = ends[word] - start
        firsts, places, bare = [], [], start[:0]
        for n in range(1, min(pieces.longest, int(lengths.max(initial=0))) + 1):
            start = start[left[start] >= n]
            hit, place = pieces.find(spans(start, start + n))
            firsts.append(start[hit])
            places.append(place)
            if n == 1:
                bare = np.delete(start, hit)
        # Characters without a piece: minus their code point less one stands for their bytes.
        first = np.concatenate([*firsts, bare])
        size = np.repeat(np.r_[np.arange(len(firsts)) + 1, 1], [*map(len, firsts), len(bare)])
        place = np.concatenate([*places, bare[:0]]).astype(np.int64)
        piece = np.r_[pieces.ids[place], -points[bare].astype(np.int64)]
        weight = np.r_[pieces.weights[place], np.full(len(bare), -20.0)]
        # An edge's target and size make it unique, so its rank never depends on other words.
        target = first + word[first] + size
        order = np.argsort(target * (pieces.longest + 1) + size, kind="stable")
        first, size, target, weight, self.piece = first[order], size[order], target[order], weight[order], piece[order]
        self.source = target - size
        depth = first + size - (ends - lengths)[word[first]]
        deepest = int(depth.max(initial=0))
        by_depth = np.argsort(depth.astype(np.uint16 if deepest < 1 << 16 else np.int64), kind="stable")
        steps = np.r_[0, np.cumsum(np.bincount(depth, minlength=deepest + 1)[1:])]
        total = np.zeros(len(points) + len(words))
        share = np.empty(len(weight))
        for a, b in zip(steps[:-1], steps[1:]):
            edges = by_depth[a:b]
            ends_at = target[edges]
            into = np.flatnonzero(np.r_[True, ends_at[1:] != ends_at[:-1]])
            width = np.diff(np.r_[into, b - a])
            score = total[self.source[edges]] + weight[edges]
            top = np.maximum.reduceat(score, into)
            part = np.exp(score - np.repeat(top, width))
            sums = np.add.reduceat(part, into)
            total[ends_at[into]] = top + np.log(sums)
            share[edges] = part / np.repeat(sums, width)
        # Each edge's share on top of those before it at the same node; the last one's reaches 1.
        running = np.cumsum(share)
        new = np.flatnonzero(np.r_[True, target[1:] != target[:-1]][:len(target)])
        self.upto = np.minimum(running - np.repeat((running - share)[new], np.diff(np.r_[new, len(target)])), 1.0)
        self.upto[np.r_[new[1:], len(target)][:len(new)] - 1] = 1.0
        self.first_edge = np.zeros(len(total) + 1, np.int64)
        self.first_edge[target[new]] = new
        self.starts, self.ends = ends - lengths + np.arange(len(words)), ends + np.arange(len(words))

    def sample(self, words: np.ndarray, streams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all occurrences in reading order, and how many each has."""
        node, active, drawn = self.ends[words], np.arange(len(words)), []
        counts = np.zeros(len(words), np.int64)
        active = active[node > self.starts[words]]
        while len(active):
            random = mixed(streams[active] + DRAW * (counts[active] + 1).astype(np.uint64)) >> np.uint64(34)
            chance, edge = random / 2.0**30, self.first_edge[node[active]]
            later = np.flatnonzero(self.upto[edge] <= chance)
            while len(later):
                edge[later] += 1
                later = later[self.upto[edge[later]] <= chance[later]]
            drawn.append((active, self.piece[edge]))
            node[active] = self.source[edge]
            counts[active] += 1
            active = active[self.source[edge] > self.starts[words[active]]]
        out, after = np.empty(counts.sum(), np.int64), np.cumsum(counts)
        for step, (who, piece) in enumerate(drawn):
            out[after[who] - 1 - step] = piece
        return out, counts


def spelt(pieces: Pieces, ids: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the ids of their bytes."""
    bare = np.flatnonzero(ids < 0)
    if not len(bare):
        return ids, row
    letters = [chr(-1 - i).encode() for i in ids[bare].tolist()]
    width = np.ones(len(ids), np.int64)
    width[bare] = [len(b) for b in letters]
    out = np.repeat(ids, width)
    out[segments((np.cumsum(width) - width)[bare], width[bare])] = pieces.byte_ids[np.frombuffer(b"".join(letters), np.uint8)]
    return out, np.repeat(row, width)


def sample_texts(pieces: Pieces, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """Sampled piece ids of each text."""
    parts, n_words = [], []
    for text in texts:
        mark = next(c for c in map(chr, range(0x110000)) if c not in text and c not in " \n")
        own = (" " + text).replace(" ", mark + " ").replace("\n", f"{mark}\n{mark}").split(mark)
        parts += own
        n_words.append(len(own))
    words = list(dict.fromkeys(parts))
    codes = dict(zip(words, range(len(words))))
    occurrences = np.fromiter(map(codes.__getitem__, parts), np.int64, len(parts))
    n_words = np.array(n_words)
    place = segments(np.zeros(len(texts), np.int64), n_words).astype(np.uint64)
    streams = mixed(np.repeat(keys, n_words) + mixed(place))
    ids, counts = Lattice(pieces, words).sample(occurrences, streams)
    ids, row = spelt(pieces, ids, np.repeat(np.repeat(np.arange(len(texts)), n_words), counts))
    return np.split(ids, np.searchsorted(row, np.arange(1, len(texts))))


def _encode(path: str, power: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(path, power)
        for batch, texts in text_batches(batches, most=HELD):
            keys = mixed(np.asarray(batch.column(1)).view(np.uint64) + np.uint64(seed))
            found = sample_texts(pieces, [(t or b"").decode() for t in texts], keys)
            ends = np.cumsum([0, *map(len, found)])
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(found).astype(np.int32)))
            same = pa.array([pieces.decode(f) == (t or b"") for f, t in zip(found, texts)])
            yield pa.record_batch([batch.column(0), pa.array(np.diff(ends)), ids, same], ["doc_id", "n_pieces", "piece_ids", "lossless"])

    return run


def sampled_segmentations(docs: DataFrame, model: str, power: float = POWER, seed: int = 1) -> DataFrame:
    """One sampled segmentation per row of ``docs`` (doc_id, text).

    Returns doc_id, n_pieces, piece_ids and lossless (whether decoding the ids
    gave the text back). Rows with the same id and text get the same ids, in any
    partitioning. A null text counts as empty and is a single space mark; null ids
    share one random stream. Other columns are ignored; an empty table gives an
    empty result. ``model`` is a SentencePiece model file that every executor can open.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id").alias("key"), "text")
    return rows.mapInArrow(_encode(model, power, seed), "doc_id long, n_pieces long, piece_ids array<int>, lossless boolean")
