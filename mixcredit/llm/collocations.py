"""Collocations: phrases whose words stand together more often than apart.

Phrases are mined level by level. A phrase can only be frequent if the two phrases
that it is made of (without its last word, without its first) are. So tasks send the
pairs of frequent words that they see, and then the triples of two frequent pairs, as
compressed sorted numbers; those that all tasks together have seen often enough are
the candidates. One last pass counts them exactly: a trie of candidates runs over all
places of a text at once, and the counts of its end states are summed over the tasks.

Candidates are cut into shards of bounded size, each with a trie of its own, which
tasks read one after the other. A phrase's first two words say which shard it is in, so
a place in a text is looked up in one trie only, however many there are. Words are
64-bit hashes that include the language, so one pass serves all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcredit.functions.sizing import broadcast_if_small
from mixcredit.llm.exact_copies import golomb_coded, golomb_decoded
from mixcredit.llm.frames import mixed, numbered, read_stored, span_keys, stored, text_batches
from mixcredit.llm.phrase_trie import PhraseTrie

LONGEST = 3
HELD = 1 << 21  # words that a task looks at together
KNOWN = 1 << 17  # keys looked up together
OWNED = 1 << 23  # places whose phrases one task adds up
LEAST_OWNERS = 32
SHARD = 1 << 20  # phrases of one trie

KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\v\f\r")] = 2
_FACTOR = 0xC2B2AE3D27D4EB4F


class Words(NamedTuple):
    """Words of some texts: their keys, the piece each lies in, the text it is in,
    and where its letters begin and end. Phrases stay within a piece."""

    keys: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: bytes


def split_words(texts: list[bytes | None], salts: np.ndarray) -> Words:
    """Words of texts whose languages have the hashes ``salts``."""
    letters = b"\n".join((t or b"").lower() for t in texts) + b"\n"
    values = np.frombuffer(letters, np.uint8)
    kinds = KINDS[values]
    edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    before = np.searchsorted(starts, np.cumsum([0] + [len(t or b"") + 1 for t in texts]))
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    keys = span_keys(values, starts, ends)
    separators = np.cumsum(kinds == 2, dtype=np.int32)
    return Words(mixed(keys ^ salts[text]), separators[starts], text, starts, ends, letters)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """Languages and words of a few texts at a time."""
    salts: dict[str, int] = {}
    for batch, texts in text_batches(batches):
        langs = batch.column(1)
        salts.update((x, xxhash.xxh3_64_intdigest(x)) for x in langs.unique().to_pylist() if x not in salts)
        yield langs, split_words(texts, np.array([salts[x] for x in langs.to_pylist()], np.uint64))


def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and pieces of many texts' words."""
    keys, pieces, n, last = [], [], 0, 0
    for _, words in _parts(batches):
        if not len(words.keys):
            continue
        keys.append(words.keys)
        pieces.append(words.pieces + np.int64(last))
        n, last = n + len(words.keys), int(pieces[-1][-1]) + 1
        if n >= HELD:
            yield np.concatenate(keys), np.concatenate(pieces)
            keys, pieces, n, last = [], [], 0, 0
    if n:
        yield np.concatenate(keys), np.concatenate(pieces)


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct word with its number of places."""
    counts: dict[int, list] = {}
    n = 0

    def found() -> pa.RecordBatch:
        langs, words, totals = zip(*counts.values())
        return pa.record_batch([_signed(np.fromiter(counts, np.uint64, len(counts))), pa.array(langs), pa.array(words, pa.binary()), pa.array(totals, pa.int64())],
                               ["w1", "lang", "word", "n"])

    for langs, words in _parts(batches):
        keys, first, times = np.unique(words.keys, return_index=True, return_counts=True)
        names = langs.to_pylist()
        for key, text, a, b, k in zip(keys.tolist(), words.texts[first].tolist(), words.starts[first].tolist(), words.ends[first].tolist(), times.tolist()):
            if key in counts:
                counts[key][2] += k
            else:
                counts[key] = [names[text], words.letters[a:b], k]
        n += len(words.keys)
        if n >= HELD:
            yield found()
            counts.clear()
            n = 0
    if counts:
        yield found()


def _looked_up(keys: np.ndarray, folder: str, name: str) -> np.ndarray:
    """The number that a stored table (key, number) gives each key, or 0."""
    own, place = np.unique(keys, return_inverse=True)
    numbers = np.zeros(len(own), np.int64)
    if len(own):
        # The table may be much longer than ``keys``, so its rows are looked up among them.
        for batch in read_stored(folder, name, ["key", "number"], KNOWN):
            known, given = (np.asarray(c) for c in batch.columns)
            at = np.minimum(np.searchsorted(own, known), len(own) - 1)
            there = np.flatnonzero(own[at] == known)
            numbers[at[there]] = given[there]
    return numbers[place]


class Codes(NamedTuple):
    """Phrases as whole numbers: the number of all words but the last, times
    ``size``, plus that of the last. For the exchange they are spread evenly over
    0 to 2**bits by an odd factor, which can be undone."""

    size: int
    bits: int
    owners: int

    def spread(self, codes: np.ndarray, back: bool = False) -> np.ndarray:
        factor = pow(_FACTOR, -1, 1 << self.bits) if back else _FACTOR % (1 << self.bits)
        return codes * np.uint64(factor) & np.uint64((1 << self.bits) - 1)

    def edge(self, owner: int) -> int:
        return (owner << self.bits) // self.owners


def _seen(folder: str, codes: Codes, level: int, least: int):
    """For each owner, the candidates of ``level`` words that a task sees and how
    often, up to ``least``."""
    edges = np.array([codes.edge(i) for i in range(codes.owners)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, pieces in words_of(batches):
            words = _looked_up(keys.view(np.int64), folder, "frequent1")
            found, there = words[:-1] * codes.size + words[1:], (words[:-1] > 0) & (words[1:] > 0) & (pieces[:-1] == pieces[1:])
            if level == 3:
                pairs = np.zeros(len(found), np.int64)
                pairs[there] = _looked_up(found[there], folder, "frequent2")
                found, there = pairs[:-1] * codes.size + words[2:], (pairs[:-1] > 0) & (pairs[1:] > 0)
            values, n = np.unique(codes.spread(found[there].view(np.uint64)), return_counts=True)
            cuts = np.searchsorted(values, edges[1:])
            times = np.minimum(n, least).astype(np.int32)
            for owner, (own, often) in enumerate(zip(np.split(values, cuts), np.split(times, cuts))):
                if len(own):
                    yield pa.record_batch([[owner], [golomb_coded(own - edges[owner])], [often.tobytes()]], ["owner", "codes", "times"])

    return run


def _often(codes: Codes, least: int):
    """An owner's candidates that all tasks together have seen often enough."""

    def run(parts: pa.Table) -> pa.Table:
        values = np.concatenate([golomb_decoded(c) for c in parts["codes"].to_pylist()])
        times = np.frombuffer(b"".join(parts["times"].to_pylist()), np.int32)
        order = np.argsort(values)
        values = values[order]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        often = values[first][np.add.reduceat(times[order], first, dtype=np.int64) >= least]
        return pa.table({"key": pa.array(codes.spread(often + np.uint64(codes.edge(parts["owner"][0].as_py())), back=True).view(np.int64))})

    return run


def _built(phrases: pa.Table) -> pa.Table:
    """The trie of one shard as a row of binary columns."""
    columns = [phrases[f"w{k + 1}"] for k in range(LONGEST)]
    lengths = sum(np.asarray(c.is_valid()).astype(np.int64) for c in columns)
    trie = PhraseTrie.of(np.stack([np.asarray(c.fill_null(0)) for c in columns], axis=1), lengths)
    arrays = {"ids": np.asarray(phrases["number"]), "words": trie.words, "base": trie.base, "check": trie.check, "ends": trie.ends}
    columns = {name: pa.array([x.tobytes()], pa.binary()) for name, x in arrays.items()}
    return pa.table({"shard": phrases["shard"][:1], **columns})


def _totals(folder: str, size: int, shards: int):
    """How often every candidate stands in the task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, pieces in words_of(batches):
            words = _looked_up(keys.view(np.int64), folder, "frequent1")
            places = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0) & (pieces[:-1] == pieces[1:]))
            shard = (words[places] * size + words[places + 1]) % shards
            order = np.argsort(shard, kind="stable")
            places, edges = places[order], np.searchsorted(shard[order], np.arange(shards + 1))
            for batch in read_stored(folder, "tries", rows=1):
                for own, ids, known, base, check, ends in zip(*(c.to_pylist() for c in batch.columns)):
                    trie = PhraseTrie(np.frombuffer(known, np.int64), *(np.frombuffer(x, np.int32) for x in (base, check, ends)))
                    counts = trie.counts(words, pieces, LONGEST, places[edges[own]:edges[own + 1]])
                    seen = np.flatnonzero(counts)
                    yield pa.record_batch([np.frombuffer(ids, np.int64)[seen], counts[seen]], ["number", "a"])

    return run


def collocations(docs: DataFrame, folder: str, least: int = 10, most: int = 2000, inside: int = 50) -> DataFrame:
    """The ``most`` strongest collocations of two or three words in each language.

    ``docs`` has text and lang. A-Z is lower-cased, texts are cut at ``.,;:!?`` and line
    breaks, and words are what lies between spaces and tabs. For a phrase that stands
    at ``a`` places (``least`` or more), any cut gives two parts with ``l`` and ``r``
    places, and floor(1000000 a a / (l r)) is its score at the weakest cut. A phrase is
    left out if a longer one around it has ``inside`` hundredths of its places or more.

    Returns lang, rank (by score, then a, then phrase), phrase, a, l, r, n (words of the
    language) and score. A null text is empty and a null lang is ``und``; other columns
    are ignored, repeated rows count each time, and an empty table gives an empty
    result. Work tables go below ``folder``.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = texts.mapInArrow(_counted, "w1 long, lang string, word binary, n long")
    words = stored(words.groupBy("w1", "lang", "word").agg(F.sum("n").alias("n")), folder, "words")
    # Tables that tasks look up are sorted, which makes that faster.
    frequent = words.where(F.col("n") >= least).withColumnRenamed("w1", "key").sortWithinPartitions("key")
    frequent = numbered(frequent, folder, "frequent1")
    size, places = words.agg(F.count(F.when(F.col("n") >= least, 1)) + 1, F.coalesce(F.sum("n"), F.lit(0))).first()

    def often(level: int, heads: int) -> DataFrame:
        codes = Codes(size, max(8, (heads * size).bit_length()), max(LEAST_OWNERS, places // OWNED))
        seen = texts.mapInArrow(_seen(folder, codes, level, least), "owner long, codes binary, times binary")
        return seen.groupBy("owner").applyInArrow(_often(codes, least), "key long")

    head, last = F.expr(f"key div {size}"), F.expr(f"key % {size}")
    pairs = numbered(often(2, size).sortWithinPartitions("key"), folder, "frequent2")
    triples = stored(often(3, pairs.count() + 1).select(head.alias("number"), last.alias("w3")), folder, "frequent3")
    pairs = pairs.select("number", head.alias("w1"), last.alias("w2"))
    phrases = pairs.withColumn("w3", F.lit(None).cast("long")).unionByName(pairs.join(triples, "number"))
    phrases = numbered(phrases.drop("number"), folder, "phrases")
    shards = phrases.count() // SHARD + 1
    placed = phrases.withColumn("shard", (F.col("w1") * size + F.col("w2")) % shards)
    built = placed.groupBy("shard").applyInArrow(_built, "shard long, ids binary, words binary, base binary, check binary, ends binary")
    stored(built, folder, "tries")
    totals = texts.mapInArrow(_totals(folder, size, shards), "number long, a long").groupBy("number").agg(F.sum("a").alias("a"))
    counted = stored(phrases.join(totals, "number"), folder, "counted")
    return _ranked(_scored(counted, frequent, size, inside), frequent, words, most)


def _scored(counted: DataFrame, words: DataFrame, size: int, inside: int) -> DataFrame:
    """Counted phrases with the places of their parts at the weakest cut."""
    three = F.col("w3").isNotNull()
    part = lambda a, b=None: F.col(a) * size + (F.lit(0) if b is None else F.col(b))
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    cuts = F.when(three, F.array(cut(1, part("w1"), part("w2", "w3")), cut(2, part("w1", "w2"), part("w3")))).otherwise(F.array(cut(1, part("w1"), part("w2"))))
    parts = words.select((F.col("number") * size).alias("part"), "n").union(counted.where(~three).select(part("w1", "w2"), "a"))
    parts = broadcast_if_small(parts)
    rows = counted.select("*", F.inline(cuts))
    rows = rows.join(parts.select(F.col("part").alias("left"), F.col("n").alias("l")), "left").join(parts.select(F.col("part").alias("right"), F.col("n").alias("r")), "right")
    # Whole numbers of up to 38 digits: products may need more than 64 bits.
    whole = lambda c: f"cast({c} as decimal(14, 0))"
    score = F.expr(f"cast(1000000 as decimal(7, 0)) * {whole('a')} * {whole('a')} div ({whole('l')} * {whole('r')})")
    weakest = rows.withColumn("score", score).groupBy("w1", "w2", "w3", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = counted.where(three).select(F.explode(F.array(part("w1", "w2"), part("w2", "w3"))).alias("part"), F.col("a").alias("longer"))
    around = around.groupBy("part").agg(F.max("longer").alias("longer"))
    kept = weakest.withColumn("part", F.when(F.col("w3").isNull(), part("w1", "w2"))).join(around, "part", "left")
    kept = kept.where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    return kept.select("w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")


def _ranked(scored: DataFrame, frequent: DataFrame, words: DataFrame, most: int) -> DataFrame:
    names = broadcast_if_small(frequent.select("number", F.col("word").cast("string").alias("word")))
    for k in range(LONGEST):
        own = names.select(F.col("number").alias(f"w{k + 1}"), F.col("word").alias(f"word{k + 1}"))
        scored = scored.join(own, f"w{k + 1}", "left")
    phrase = F.concat_ws(" ", *(f"word{k + 1}" for k in range(LONGEST)))
    scored = scored.join(broadcast_if_small(frequent.select(F.col("number").alias("w1"), "lang")), "w1").withColumn("phrase", phrase)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return first.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
