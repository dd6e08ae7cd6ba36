"""Intermediate tables, and Arrow batches of texts, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import dataset, fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT_ROWS = 256
TEXT_BYTES = 1 << 20
HASHES_KEPT = 300_000
SPANS = 1 << 16


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under ``folder`` and read it back.

    The shared folder outlives any executor, so a lost one costs only its own
    tasks, and later steps never recompute what lies before this table.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Store ``df`` with a column ``number`` that counts its rows from 1 without gaps."""
    rows = stored(df.withColumn("__at", F.monotonically_increasing_id()), folder, f"{name}_rows")
    part = F.shiftright("__at", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    # A row per task that wrote rows: few enough for one ordered sum.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    found = rows.join(F.broadcast(starts), part == F.col("part"))
    return stored(found.select(*df.columns, (F.col("start") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1).alias("number")), folder, name)


def read_stored(folder: str, name: str, columns: list[str] | None = None, rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Batches, of at most ``rows`` rows each, of a table that ``stored`` wrote, read inside a task. What every
    task needs but no one can hold at once is read this way, batch by batch,
    instead of being broadcast."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    yield from dataset.dataset(path, filesystem=store, format="parquet").to_batches(columns=columns, batch_size=rows, batch_readahead=0, fragment_readahead=0)


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = TEXT_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Short slices of each batch with their texts as UTF-8 bytes, so that
    only a few texts are held as Python objects at a time: up to ``most`` bytes, or
    a single longer text."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)))
        start = 0
        while start < batch.num_rows:
            full = int(np.searchsorted(sizes, most + (sizes[start - 1] if start else 0)))
            end = min(start + TEXT_ROWS, max(full, start + 1))
            yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()
            start = end


class WordHashes(dict):
    """64-bit hash of each word, kept for words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HASHES_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class SpanHashes:
    """Hash of any span of a word sequence in constant time.

    Spans with the same words get the same hash wherever they start: the
    running sum of ``word * BASE**position`` is taken between the ends and
    shifted back by the inverse power of the odd base (arithmetic modulo 2**64).
    """

    BASE = 0x9E3779B97F4A7C15
    _up = np.ones(1, np.uint64)
    _down = np.ones(1, np.uint64)

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        if n >= len(SpanHashes._up):
            size = 1 << int(n + 1).bit_length()
            SpanHashes._up = np.cumprod(np.r_[np.uint64(1), np.full(size, self.BASE, np.uint64)])
            SpanHashes._down = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(self.BASE, -1, 1 << 64), np.uint64)])
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * self._up[:n], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._down[starts])


_BYTES = np.random.default_rng(12).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def span_keys(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans come in order and don't overlap."""
    keys = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), SPANS):
        own = slice(i, i + SPANS)
        begin, end = starts[i], ends[own][-1]
        keys[own] = SpanHashes(_BYTES[letters[begin:end]])(starts[own] - begin, ends[own] - begin)
    return keys


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def segments(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
