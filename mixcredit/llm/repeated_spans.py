"""Passages that repeat anywhere in the corpus, removed from every document.

A word is removed when one of the ``window``-word sequences covering it also
starts somewhere else, in another document or in the same one. Equal windows
hold the same smallest ``GRAM``-word gram at the same place, so each window is
represented by that gram, its anchor, and about one anchor per dozen words
stands for all windows around it:

1. Anchors seen once cannot belong to a repeated window and are dropped.
2. Each remaining occurrence has a context, the words of all windows it
   represents. A context seen twice repeats as a whole; that settles copies.
3. Only where contexts of one anchor differ (the ends of a shared passage,
   edited places) are single windows compared.

All comparisons are grouped counts of hashes, which combine before their
shuffle, so a passage in a third of all documents costs no more than others.
Results depend on a document's text alone and are keyed by a hash of it, so
copies share one result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mixcredit.functions.sizing import broadcast_if_small
from mixcredit.llm.frames import SpanHashes, WordHashes, stored, text_batches

GRAM = 12
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
TEXT_KEY = ["text_a", "text_b"]


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, context hash, and first and last window start of each
    anchor of a word sequence."""
    gram = min(GRAM, window)
    if len(words) < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    spans = SpanHashes(words)
    at = np.arange(len(words) - gram + 1)
    grams = spans(at, at + gram)
    starts = np.arange(len(words) - window + 1)
    place = starts + np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).argmin(axis=1)
    new = np.r_[True, place[1:] != place[:-1]]
    first, last = starts[new], starts[np.r_[new[1:], True]]
    return grams[place[new]], spans(first, last + window), first, last


def _anchored(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch, texts in text_batches(batches):
            found = [anchors(hashes.of(t.split()), window) for t in texts]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            anchor, context, first, last = (np.concatenate([f[i] for f in found]) for i in range(4))
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(anchor.view(np.int64)),
                                   pa.array(context.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                                  ["text_a", "text_b", "anchor", "context", "first", "last"])

    return run


def _single_windows(window: int):
    """One row per window of the contexts listed beside each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch, texts in text_batches(batches):
            for row, text in enumerate(texts):
                spans = SpanHashes(hashes.of(text.split()))
                listed = batch.column(3)[row].values
                anchor, first, last, times = (np.asarray(listed.field(i)) for i in range(4))
                n = last - first + 1
                which = np.repeat(np.arange(len(n)), n)
                start = first[which] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                key = [pa.array(np.full(len(start), batch.column(i)[row].as_py())) for i in (0, 1)]
                yield pa.record_batch([*key, pa.array(anchor[which]), pa.array(spans(start, start + window).view(np.int64)), pa.array(start.astype(np.int32)),
                                       pa.array(times[which] > 1)], ["text_a", "text_b", "anchor", "words", "start", "again"])

    return run


def repeated_spans(docs: DataFrame, folder: str, window: int = 35) -> DataFrame:
    """Word ranges covered by repeated windows, as ``(text_a, text_b, spans)``
    with one row per text that has any. ``docs`` has text_a, text_b and text."""
    docs = docs.where("text is not null")
    found = stored(docs.mapInArrow(_anchored(window), "text_a long, text_b long, anchor long, context long, first int, last int"), folder, "anchors")
    twice = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), folder, "repeated")
    found = stored(found.join(broadcast_if_small(twice), "anchor"), folder, "candidates")
    here = F.struct(*TEXT_KEY, "first", "last")
    contexts = stored(found.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("times"), F.min(here).alias("at")), folder, "contexts")
    whole = found.join(contexts.where("times > 1").select("anchor", "context"), ["anchor", "context"])
    whole = whole.select(*TEXT_KEY, F.col("first").alias("start"), (F.col("last") + window).alias("end"))

    open_anchors = contexts.groupBy("anchor").agg(F.min("times").alias("least"), F.count(F.lit(1)).alias("n")).where("least = 1 and n > 1").select("anchor")
    unsettled = contexts.join(open_anchors, "anchor").groupBy("at.text_a", "at.text_b").agg(
        F.collect_list(F.struct("anchor", "at.first", "at.last", "times")).alias("listed"))
    texts = docs.select(*TEXT_KEY, "text").join(broadcast_if_small(stored(unsettled, folder, "unsettled")), TEXT_KEY)
    single = stored(texts.select(*TEXT_KEY, "text", "listed").mapInArrow(
        _single_windows(window), "text_a long, text_b long, anchor long, words long, start int, again boolean"), folder, "windows")
    place = F.struct(*TEXT_KEY, "start")
    repeated = single.groupBy("anchor", "words").agg(F.max("again").alias("again"), F.min(place).alias("low"), F.max(place).alias("high"))
    repeated = repeated.where("again or low != high").select("anchor", "words")
    parts = single.where("not again").join(repeated, ["anchor", "words"]).select(*TEXT_KEY, "start", (F.col("start") + window).alias("end"))
    spans = whole.union(parts).groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return stored(spans, folder, "spans")


def _cut(position: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, f"c{position}"):
            spans, words, removed, kept = batch.column(batch.num_columns - 1), [], [], []
            for row, text in enumerate(texts):
                if text is None or not spans[row].is_valid:
                    kept.append(text)
                    words.append(len((text or b"").split()))
                    removed.append(0)
                    continue
                places = [m.span() for m in WORD.finditer(text)]
                edges = np.zeros(len(places) + 1, np.int64)
                np.add.at(edges, np.asarray(spans[row].values.field(0)), 1)
                np.add.at(edges, np.asarray(spans[row].values.field(1)), -1)
                gone = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                parts, end = [], 0
                for k in gone.tolist():
                    parts.append(text[end:places[k][0]])
                    end = places[k][1]
                kept.append(b"".join([*parts, text[end:]]))
                words.append(len(places))
                removed.append(len(gone))
            columns = batch.columns[:-1]
            columns[position] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.record_batch([*columns, pa.array(words, pa.int64()), pa.array(removed, pa.int64())], [*batch.schema.names[:-1], "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, folder: str, window: int = 35) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus ``n_words``
    and ``n_removed``.

    Words are what lies between ASCII white space, compared unchanged. The white
    space around removed words stays, so kept words never join. All copies of a
    passage go, the first one too. Null texts stay null with no words; texts of
    fewer than ``window`` words can only stay whole. Every row is kept, repeated
    rows and null ids included, and a repeated row counts as another place.
    Columns named n_words, n_removed, text_a, text_b or spans are replaced or
    dropped; all others pass through. An empty table gives an empty result.
    """
    docs = docs.drop("n_words", "n_removed", "spans", *TEXT_KEY)
    keyed = docs.select("*", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b"))
    spans = repeated_spans(keyed.select(*TEXT_KEY, "text"), folder, window)
    joined = keyed.join(broadcast_if_small(spans), TEXT_KEY, "left").select(*(f"`{c}`" for c in docs.columns), "spans")
    # Columns go through by place, as their names may hold dots.
    names = [f"c{i}" for i in range(len(docs.columns))]
    schema = StructType([*(StructField(c, f.dataType) for c, f in zip(names, docs.schema)), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return joined.toDF(*names, "spans").mapInArrow(_cut(docs.columns.index("text")), schema).toDF(*docs.columns, "n_words", "n_removed")
