"""Near-duplicate documents: MinHash signatures met by multi-index Hamming search.

A signature has ``CHUNKS * CHUNK`` positions of 16 bits, each the reduced
MinHash of the document's word shingles. If two signatures differ in fewer
than ``2 * CHUNKS`` positions, the pigeonhole principle leaves a chunk with at
most one difference; so each chunk is looked up once for every position left
out, and every pair within that signature distance meets in a bucket. For two
documents of similarity 0.85 that fails about three times in a million.

Documents that meet form loose groups, and inside each group links are decided
on the full shingle sets, so a bucket can bring in candidates but no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.functions.sizing import broadcast_if_small
from mixcredit.llm.components import connected_components
from mixcredit.llm.frames import SpanHashes, WordHashes, mixed, stored, text_batches

CHUNKS = 10
CHUNK = 7
GROUP_SHINGLES = 1_000_000
HUBS = 32

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**63, CHUNKS * CHUNK, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(0, 2**63, (CHUNKS, CHUNK), np.uint64) * np.uint64(2) + np.uint64(1)
_LEFT_OUT = _rng.integers(0, 2**63, (CHUNKS, CHUNK), np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; fewer words than ``size``
    count as one shingle, no words as none."""
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - size + 1))
    return np.unique(SpanHashes(words)(starts, np.minimum(starts + size, len(words))))


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash of a non-empty shingle set under each of the hash functions."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for i in range(0, len(found), 512):
        np.minimum(least, (found[i:i + 512, None] * _FACTORS).min(axis=0), out=least)
    return mixed(least) >> np.uint64(48)


def lookup_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of every chunk with each of its positions left out, per signature."""
    terms = signatures.reshape(-1, CHUNKS, CHUNK) * _PLACES
    return mixed(terms.sum(axis=2, keepdims=True) - terms + _LEFT_OUT).reshape(len(signatures), -1)


def _signed(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch, texts in text_batches(batches):
            sets = [shingles(words.of((t or b"").lower().split()), size) for t in texts]
            full = np.array([len(s) > 0 for s in sets])
            keys = lookup_keys(np.array([signature(s) for s in sets if len(s)])).view(np.int64) if full.any() else np.empty((0, 1), np.int64)
            ends = np.cumsum(np.r_[0, full * keys.shape[1]]).astype(np.int32)
            totals = np.array([(s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(totals[:, 0]), pa.array(totals[:, 1]),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))], schema=schema)

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key: each id with the one before it under the same
    key. The partition's first and last rows come with their key instead of a
    partner, to be tied to those of the neighbouring partitions."""
    last = None
    for batch in batches:
        key, node = (np.asarray(batch.column(i)) for i in (0, 1))
        if not len(key):
            continue
        if last is None:
            yield pa.record_batch([pa.array(node[:1]), pa.nulls(1, pa.int64()), pa.array(key[:1])], ["a", "b", "key"])
        else:
            key, node = np.r_[last[0], key], np.r_[last[1], node]
        same = (key[1:] == key[:-1]) & (node[1:] != node[:-1])
        pairs = np.unique(np.stack([node[:-1][same], node[1:][same]]), axis=1)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1]), pa.nulls(pairs.shape[1], pa.int64())], ["a", "b", "key"])
        last = key[-1:], node[-1:]
    if last is not None:
        yield pa.record_batch([pa.array(last[1]), pa.nulls(1, pa.int64()), pa.array(last[0])], ["a", "b", "key"])


def _meetings(classes: DataFrame, folder: str) -> DataFrame:
    """Links that tie together all ids sharing a key. Rows are dealt by range
    of key and id, so that a key of any size spreads over many tasks."""
    rows = classes.select(F.explode("keys").alias("key"), "id").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    found = stored(rows.mapInArrow(_neighbours, "a long, b long, key long"), folder, "met")
    edges = found.where("key is not null").groupBy("key").agg(F.min("a").alias("first"), F.collect_set("a").alias("ends"))
    return found.where("key is null").select("a", "b").union(edges.select("first", F.explode("ends")))


def _linked(size: int, percent: int):
    """Links inside a group, decided on full shingle sets.

    First every set is compared with a few others, the hubs, which connects most
    of a large group in linear time. Then an inverted index of each set's rarest
    shingles finds the pairs that can reach the threshold; pairs that earlier links
    already connect are passed over, and so are shingles that only connected sets have.
    """

    def run(table: pa.Table) -> pa.Table:
        words, ids = WordHashes(), np.asarray(table["id"])
        sets = [shingles(words.of(t.lower().split()), size) for t in table["text"].cast(pa.large_binary()).to_pylist()]
        lengths = np.array([len(s) for s in sets])
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        by_count = np.argsort(np.argsort(counts, kind="stable"), kind="stable")
        sets = [np.sort(s) for s in np.split(by_count[codes], np.cumsum(lengths)[:-1])]
        alone = int((counts == 1).sum())  # codes below this are in one set only
        order = np.argsort(lengths, kind="stable").tolist()
        rare = [s[: n - -(-percent * n // 100) + 1] for s, n in zip(sets, lengths.tolist())]
        root, links = np.arange(len(ids)), []
        members, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
        left = np.arange(len(ids))
        for _ in range(HUBS if len(ids) > HUBS else 0):
            if not len(left):
                break
            hub, inside = int(left[len(left) // 2]), np.zeros(len(counts), bool)
            inside[sets[hub]] = True
            both = np.bincount(owners[inside[members]], minlength=len(ids))
            near = np.flatnonzero(100 * both >= percent * (lengths + lengths[hub] - both))
            links += [(ids[hub], ids[y]) for y in near.tolist() if y != hub]
            root[np.isin(root, root[near])] = root[hub]
            left = np.setdiff1d(left, near)
        rare = [s[s >= alone] for s in rare]
        held, holders = np.concatenate(rare), root[np.repeat(np.arange(len(rare)), [len(r) for r in rare])]
        least, most = np.full(len(counts), len(ids)), np.full(len(counts), -1)
        np.minimum.at(least, held, holders)
        np.maximum.at(most, held, holders)
        rare = [r[least[r] < most[r]] for r in rare]
        holders = np.repeat(order, [len(rare[x]) for x in order])
        held = np.concatenate([rare[x] for x in order])
        holders = holders[np.argsort(held, kind="stable")]
        begin = np.searchsorted(np.sort(held), np.arange(len(counts) + 1))
        filled = begin.copy()
        shared = [set(s[s >= alone].tolist()) for s in sets]
        for x in order:
            n = int(lengths[x])
            met = np.concatenate([holders[begin[r]:filled[r]] for r in rare[x]] or [holders[:0]])
            others, hits = np.unique(met[(100 * lengths[met] >= percent * n) & (root[met] != root[x])], return_counts=True)
            others = others[np.argsort(-hits, kind="stable")]
            while len(others):
                y, others = int(others[0]), others[1:]
                both = len(shared[x] & shared[y])
                if 100 * both >= percent * (n + int(lengths[y]) - both):
                    links.append((ids[x], ids[y]))
                    root[root == root[y]] = root[x]
                    others = others[root[others] != root[x]]
            filled[rare[x]] += 1
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def near_duplicates(docs: DataFrame, folder: str, size: int = 5, percent: int = 85) -> DataFrame:
    """The component of near-duplicates each document belongs to.

    Words are what lies between ASCII white space, with A-Z lower-cased. Two
    documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` hundredths of their union (80 or more). Returns a row per
    row of ``docs`` (``doc_id``, ``text``; other columns are ignored): doc_id,
    n_shingles, component_id (smallest doc_id reachable by links, itself
    included) and kept (whether that is the document itself).

    Null, empty and blank texts have no shingles and no links. Copies under
    several ids are collapsed before any comparison; rows repeated under one id
    share one result. A null doc_id is linked through its text alone and is kept
    only if no other document has that text. An empty table gives an empty result.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _signed(size), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), folder, "signed")
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("n_shingles").alias("n_shingles")).where("id is not null")
    classes = stored(classes, folder, "classes")
    loose = connected_components(_meetings(classes, folder), f"{folder}/loose")
    loose = stored(loose.join(classes.select("id", "n_shingles"), "id"), folder, "groups")
    blocks = loose.groupBy("component_id").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks"))
    # A group too large for a task is cut into blocks, and each pair of blocks is a task.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = loose.join(blocks, "component_id").select("id", F.col("component_id").alias("group"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("id", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("text is not null")
    texts = texts.join(broadcast_if_small(placed, bound=loose), "id")
    links = texts.groupBy("group", "i", "j").applyInArrow(_linked(size, percent), "a long, b long")
    final = connected_components(links, f"{folder}/final")
    named = classes.select("set_a", "set_b", "id").join(final, "id", "left").select("set_a", "set_b", F.coalesce("component_id", "id").alias("component_id"))
    joined = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
