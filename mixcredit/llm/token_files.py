"""Token ids as Arrow files of equal-length sequences.

A folder of token files holds the whole corpus in ascending document order.
Each file is in Arrow's random-access format and its batches have two
fixed-size-list columns: ``ids`` (unsigned 16-bit, or 32-bit for vocabularies
that need it) and ``mask`` (false on the padding of the file's last sequence).
A memory-mapped file therefore gives any sequence as a view, without reading
or copying others. Documents follow each other without gaps, each closed by the
end id; ``<name>.docs.arrow`` beside each file has their ids and lengths.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mixcredit.llm.frames import segments, span_keys, stored, text_batches

SEQUENCE = 2048
BATCH = 64
END_ID = 0
PARTS_KEPT = 800_000
JOINED = 1000
# A byte-level vocabulary splits texts into units before it merges bytes. A new one
# always starts at a space before visible ASCII or before the first byte of a longer
# character (but for those that other kinds of space begin with), and between ASCII
# letters or digits and punctuation, unless an apostrophe comes first.
STARTS, LETTERS, MARKS = np.zeros((3, 256), bool)
STARTS[0x21:0x7F] = STARTS[0xC3:0xF5] = True
STARTS[0xE1:0xE4] = False
LETTERS[[c for c in range(128) if chr(c).isalnum()]] = True
MARKS[0x21:0x7F] = ~LETTERS[0x21:0x7F]
ENDING = MARKS.copy()
ENDING[ord("'")] = False


class PartEncoder:
    """Ids of whole texts, encoding each distinct part of them once.

    New parts are encoded many at a time as one text. The tokens of a byte-level
    vocabulary cover its bytes without gaps, so their lengths tell where each
    part's ids end. Texts with special tokens in them are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [str(t).encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[int, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def _learn(self, keys: list[int], parts: list[bytes]) -> None:
        """Keep the ids of new parts. Only those that start a unit may follow each other."""
        joins = np.array([len(p) > 1 and p[0] == 32 and STARTS[p[1]] for p in parts])
        order = np.flatnonzero(joins).tolist() + np.flatnonzero(~joins).tolist()
        n = int(joins.sum())
        texts = [b"".join(parts[k] for k in order[i:min(n, i + JOINED)]) for i in range(0, n, JOINED)] + [parts[k] for k in order[n:]]
        ids = np.concatenate(self._encode(texts))
        sizes = np.cumsum(np.fromiter((len(parts[k]) for k in order), np.int64, len(order)))
        self.codes.update(zip((keys[k] for k in order), range(len(self.codes), len(self.codes) + len(order))))
        self.ends = np.r_[self.ends, len(self.ids) + np.searchsorted(np.cumsum(self.sizes[ids]), sizes) + 1]
        self.ids = np.concatenate([self.ids, ids])

    def _by_parts(self, texts: list[bytes]) -> list[np.ndarray]:
        letters = b"".join(texts)
        if not letters:
            return [self.ids[:0]] * len(texts)
        values = np.frombuffer(letters, np.uint8)
        edges = np.cumsum([0, *map(len, texts)])
        inner = edges[edges < len(values)]
        before, after = np.append(np.uint8(0), values[:-1]), np.append(values[1:], np.uint8(0))
        cut = (values == 32) & STARTS[after]
        cut[inner - 1] = False  # a text's last space belongs to what precedes it
        cut |= LETTERS[before] & MARKS[values] | ENDING[before] & LETTERS[values]
        cut[inner] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(values))
        keys, first, place = np.unique(span_keys(values, starts, ends), return_index=True, return_inverse=True)
        if len(self.codes) > PARTS_KEPT:
            self._forget()
        listed = keys.tolist()
        new = [k for k, key in enumerate(listed) if key not in self.codes]
        if new:
            self._learn([listed[k] for k in new], [letters[starts[first[k]]:ends[first[k]]] for k in new])
        codes = np.fromiter(map(self.codes.__getitem__, listed), np.int64, len(listed))[place]
        sizes = self.ends[codes + 1] - self.ends[codes]
        ids = self.ids[segments(self.ends[codes], sizes)]
        places = np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, edges)]
        return [ids[a:b] for a, b in zip(places[:-1].tolist(), places[1:].tolist())]

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text, the end id included."""
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        found = self._by_parts(texts)
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            found[i] = ids
        return [np.append(ids, np.uint32(END_ID)) for ids in found]


@lru_cache(maxsize=1)
def part_encoder(path: str) -> PartEncoder:
    """The encoder of a Python worker, whose tasks come one after the other and
    share the parts that it knows."""
    return PartEncoder(path)


class SequenceWriter:
    """Appends ids to one token file, a batch of whole sequences at a time."""

    def __init__(self, sink, dtype):
        self.dtype, self.held, self.n = dtype, [], 0
        lists = lambda kind: pa.list_(kind, SEQUENCE)
        self.schema = pa.schema([("ids", lists(pa.from_numpy_dtype(dtype))), ("mask", lists(pa.bool_()))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.n += len(ids)
        if self.n >= SEQUENCE * BATCH:
            self._write(self.n - self.n % SEQUENCE)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.held)
        self.held, self.n = [ids[n:]], max(0, self.n - n)
        mask = np.arange(-(-n // SEQUENCE) * SEQUENCE) < len(ids)
        ids = np.resize(np.append(ids, np.zeros(SEQUENCE, self.dtype)), len(mask)) if len(ids) < len(mask) else ids[:len(mask)]
        for i in range(0, len(mask), SEQUENCE * BATCH):
            part = slice(i, i + SEQUENCE * BATCH)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[part]), type=t.type) for x, t in zip((ids, mask), self.schema)]
            self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.n:
            self._write(-(-self.n // SEQUENCE) * SEQUENCE)
        self.file.close()


def _write_files(tokenizer: str, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already keep every core busy
        encode, store = part_encoder(tokenizer), fs.FileSystem.from_uri(folder)
        dtype = np.uint16 if encode.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        name, doc_ids, lengths, writer = uuid.uuid4().hex, [], [], None
        for batch, texts in text_batches(batches):
            if writer is None:
                sink = store[0].open_output_stream(f"{store[1]}/{name}.arrow")
                writer = SequenceWriter(sink, dtype)
            for ids in encode([t or b"" for t in texts]):
                writer.append(ids)
                lengths.append(len(ids))
            doc_ids.append(batch.column(0))
        if writer is None:
            return
        writer.close()
        sink.close()
        docs = pa.table({"doc_id": pa.chunked_array(doc_ids), "n_tokens": pa.array(lengths, pa.int64())})
        with store[0].open_output_stream(f"{store[1]}/{name}.docs.arrow") as out, pa.ipc.new_file(out, docs.schema) as file:
            file.write_table(docs)
        yield pa.record_batch([[TaskContext.get().partitionId()], [name], pa.array([sum(lengths)], pa.int64())], ["part", "name", "n_tokens"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files below ``folder``.

    Returns the list of files in corpus order: part, name, n_tokens and start,
    the number of ids in the files before. A file is named by the task that
    wrote it, and only finished tasks are listed; files that a lost executor left
    half-written are never read. A null text is an empty document, which is its
    end id alone. Null doc_ids come first; rows that share an id follow each
    other. An empty table gives an empty list. ``folder`` must be reachable from
    every executor.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    path = fs.FileSystem.from_uri(f"{folder}/tokens")
    path[0].create_dir(path[1])
    files = stored(rows.mapInArrow(_write_files(tokenizer, f"{folder}/tokens"), "part long, name string, n_tokens long"), folder, "files")
    # A row per file: few enough for one ordered sum.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{path}/{name}.docs.arrow") as source:
                    docs = pa.ipc.open_file(source).read_all()
                sums, n_tokens = [], np.asarray(docs["n_tokens"])
                with store.open_input_file(f"{path}/{name}.arrow") as source:
                    file = pa.ipc.open_file(source)
                    held, k = np.empty(0, np.uint16), 0
                    for n in n_tokens.tolist():
                        crc = 0
                        while n:
                            if not len(held):
                                held, k = np.asarray(file.get_batch(k).column(0).flatten()), k + 1
                            crc = zlib.crc32(held[:n].astype("<u4"), crc)
                            n, held = n - min(n, len(held)), held[n:]
                        sums.append(crc)
                starts = start + np.cumsum(n_tokens) - n_tokens
                yield pa.record_batch([docs["doc_id"].combine_chunks(), pa.array(starts), pa.array(n_tokens), pa.array(sums, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_document_checksums(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the token files: where its ids start in the corpus, how
    many there are, and the CRC-32 of them as little-endian 32-bit integers."""
    spread = files.select("name", "start").repartition(max(1, files.count()), "name")
    return spread.mapInArrow(_read_files(f"{folder}/tokens"), "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
