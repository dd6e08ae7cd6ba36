"""Exact duplicates of texts, found by exchanging compressed fingerprints.

1. Each partition of documents sorts the fingerprints of its texts, cuts the list
   by value into one part for each owner, and sends the parts Golomb coded: about
   ten bits a fingerprint instead of a text.
2. An owner sees all fingerprints of its range and answers each partition with a
   bitmap: which of those it sent occur elsewhere or twice.
3. Only texts with such a fingerprint are shuffled and compared byte by byte, so
   fingerprints may be short: a chance hit costs a comparison, never a wrong result.

Copies are collapsed before they leave a partition, so a text that a third of all
documents share costs its owner one fingerprint for each partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.functions.sizing import broadcast_if_small
from mixcredit.llm.frames import read_stored, stored, text_batches

SPARE_BITS = 7  # one in 128 fingerprints of single texts is a chance hit
LEAST_OWNERS = 32
OWNED = 1 << 24
HOT = 100_000


def golomb_coded(values: np.ndarray) -> bytes:
    """Sorted non-negative integers as the Golomb codes of their differences.

    The divisor is a power of two near the mean difference. Quotients come first,
    in unary, then all remainders.
    """
    steps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    width = int(max(1, int(values[-1]) // len(values))).bit_length() - 1 if len(values) else 0
    quotients = (steps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(width, dtype=np.uint64)
    rest = (steps[:, None] >> places & np.uint64(1)).astype(np.uint8)
    return bytes([width]) + len(unary).to_bytes(8, "little") + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decoded(code: bytes) -> np.ndarray:
    width, n = code[0], int.from_bytes(code[1:9], "little")
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, -(-n // 8), 9), count=n))
    steps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(width)
    if width:
        rest = np.unpackbits(np.frombuffer(code, np.uint8, offset=9 + -(-n // 8)), count=len(ends) * width)
        steps += rest.reshape(-1, width) @ (np.uint64(1) << np.arange(width, dtype=np.uint64))
    return np.cumsum(steps, dtype=np.uint64)


def _sent(bits: int, owners: int):
    """Documents with their digest, then the partition's fingerprints for each owner."""
    schema = pa.schema([("sender", pa.int64()), ("owner", pa.int64()), ("code", pa.binary()),
                        ("doc_id", pa.int64()), ("digest", pa.binary()), ("text", pa.binary())])
    edges = np.array([(i << bits) // owners for i in range(owners + 1)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, prints = TaskContext.get().partitionId(), []
        for batch, texts in text_batches(batches):
            digests = [hashlib.sha256((t or b"").lower()).digest() for t in texts]
            prints.append(fingerprints(digests, bits))
            n = batch.num_rows
            yield pa.record_batch([pa.array([sender] * n), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), batch.column(0),
                                   pa.array(digests, pa.binary()), batch.column(1).cast(pa.binary())], schema=schema)
        values, counts = np.unique(np.concatenate(prints or [np.empty(0, np.uint64)]), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        for owner, own in enumerate(np.split(values, np.searchsorted(values, edges[1:-1]))):
            if len(own):
                code = golomb_coded(own - edges[owner])
                yield pa.record_batch([[sender], [owner], [code], pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())], schema=schema)

    return run, edges


def fingerprints(digests: list[bytes], bits: int) -> np.ndarray:
    """The first ``bits`` bits of each digest."""
    heads = np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)
    return heads >> np.uint64(64 - bits)


def _answered(parts: pa.Table) -> pa.Table:
    """An owner's answer: a bit for each fingerprint of each sender, set if it occurs twice or more."""
    lists = [golomb_decoded(code) for code in parts["code"].to_pylist()]
    values, place, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    twice = np.split(counts[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({"sender": parts["sender"], "owner": parts["owner"], "code": parts["code"],
                     "bitmap": pa.array([np.packbits(t).tobytes() for t in twice], pa.binary())})


def _suspects(folder: str, bits: int, edges: np.ndarray):
    """Documents whose fingerprint is set in the bitmaps that their partition received."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            senders = np.asarray(batch.column(0))
            hit = np.zeros(len(senders), bool)
            prints = fingerprints(batch.column(2).to_pylist(), bits)
            for sender in np.unique(senders).tolist():
                if sender not in known:
                    found = [np.empty(0, np.uint64)]
                    for part in read_stored(folder, f"answers/sender={sender}"):
                        for owner, code, bitmap in zip(*(part[c].to_pylist() for c in ("owner", "code", "bitmap"))):
                            values = golomb_decoded(code) + edges[owner]
                            found.append(values[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(values)).astype(bool)])
                    known = {sender: np.concatenate(found)}
                own = senders == sender
                hit[own] = np.isin(prints[own], known[sender])
            texts = pa.array([t.lower() for t in batch.column(3).filter(pa.array(hit)).to_pylist()], pa.binary())
            yield pa.record_batch([batch.column(1).filter(pa.array(hit)), batch.column(2).filter(pa.array(hit)), texts], ["doc_id", "digest", "text"])

    return run


def exact_copies(docs: DataFrame, folder: str) -> DataFrame:
    """Groups of documents (doc_id, text) whose texts are equal but for the case of A-Z.

    Returns a row per row of ``docs``: doc_id, keep_id (the group's largest doc_id),
    group_size, kept (whether that is the document itself) and text_sha256 (hex
    digest of the text with A-Z lower-cased). A null text counts as an empty one, so
    null and empty texts form a group. A null doc_id is smaller than any other, and a
    group without ids keeps all its rows; rows
    that repeat a doc_id count one by one and share a result. Other columns are
    ignored; an empty table gives an empty result. Work tables go below ``folder``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = rows.count()
    bits = min(60, max(8, n.bit_length() + SPARE_BITS))
    owners = max(LEAST_OWNERS, n // OWNED)
    send, edges = _sent(bits, owners)
    sent = stored(rows.mapInArrow(send, "sender long, owner long, code binary, doc_id long, digest binary, text binary"), folder, "sent")
    parts = sent.where("owner is not null").select("sender", "owner", "code")
    answers = parts.groupBy("owner").applyInArrow(_answered, "sender long, owner long, code binary, bitmap binary")
    answers.repartition("sender").write.partitionBy("sender").parquet(f"{folder}/answers")
    texts = sent.where("owner is null")
    suspects = texts.select("sender", "doc_id", "digest", "text").mapInArrow(_suspects(folder, bits, edges), "doc_id long, digest binary, text binary")
    # Grouping by the text itself compares every byte; copies collapse before the shuffle.
    groups = suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.first("digest").alias("digest"))
    groups = stored(groups.where("group_size > 1").drop("text"), folder, "groups")
    joined = _with_groups(texts.select("doc_id", "digest"), groups)
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with its group, if any. Groups too many to broadcast are shuffled,
    but for the few largest, whose rows would all meet in one task."""
    small = broadcast_if_small(groups)
    if small is not groups:
        return rows.join(small, "digest", "left")
    hot = rows.join(F.broadcast(groups.where(F.col("group_size") >= HOT)), "digest", "left")
    rest = hot.where("group_size is null").select(*rows.columns).join(groups.where(F.col("group_size") < HOT), "digest", "left")
    return hot.where("group_size is not null").unionByName(rest)
