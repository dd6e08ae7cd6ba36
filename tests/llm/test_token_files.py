import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mixcredit.llm import token_files as tf


def whole_text_ids(texts):
    tokenizer = Tokenizer.from_file(tf.default_tokenizer())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


SPACES = "ab1!' \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000é漢ⅷ²"


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*SPACES, *"   ", "<|endoftext|>", "<|endof"]) | st.characters(codec="utf-8"), max_size=30).map("".join), max_size=8))
def test_parts_give_the_ids_of_whole_texts(texts):
    encode = test_parts_give_the_ids_of_whole_texts.encode = getattr(test_parts_give_the_ids_of_whole_texts, "encode", None) or tf.PartEncoder(tf.default_tokenizer())
    if texts:
        assert [x.tolist() for x in encode([t.encode() for t in texts])] == whole_text_ids(texts)


def test_files_hold_every_document_in_order(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["the", "of", "Zürich,", "x1", "\n", "", "don't", "<|endoftext|>"], k=rng.choice([0, 1, 50, 900, 20_000]))) for _ in range(150)]
    texts[3], texts[4] = None, ""
    rows = [(i * 7 - 50, t, "x") for i, t in enumerate(texts)]
    shuffled = rng.sample(rows, len(rows))
    docs = spark.createDataFrame(shuffled, "doc_id long, text string, n_tokens string").repartition(4)
    files = tf.write_token_files(docs, f"file://{tmp_path}", tf.default_tokenizer())
    got = sorted(tuple(r) for r in tf.read_document_checksums(files, f"file://{tmp_path}").collect())
    want, start = [], 0
    for (doc_id, _, _), ids in zip(rows, whole_text_ids(texts)):
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want

    listed = files.orderBy("part").collect()
    corpus = []
    for row in listed:
        batches = pa.ipc.open_file(pa.memory_map(f"{tmp_path}/tokens/{row['name']}.arrow"))
        table = batches.read_all()
        assert table.schema.field("ids").type == pa.list_(pa.uint16(), tf.SEQUENCE)
        mask = np.asarray(table["mask"].combine_chunks().flatten())
        assert mask.sum() == row["n_tokens"] and mask[:row["n_tokens"]].all() and len(mask) - mask.sum() < tf.SEQUENCE
        corpus += np.asarray(table["ids"].combine_chunks().flatten())[mask].tolist()
    assert corpus == [i for ids in whole_text_ids(texts) for i in ids]


def test_empty_table_and_null_ids(spark, tmp_path):
    schema = "doc_id long, text string"
    files = tf.write_token_files(spark.createDataFrame([], schema), f"file://{tmp_path}/a", tf.default_tokenizer())
    assert tf.read_document_checksums(files, f"file://{tmp_path}/a").count() == 0
    files = tf.write_token_files(spark.createDataFrame([(2, "a"), (None, None), (2, "a")], schema), f"file://{tmp_path}/b", tf.default_tokenizer())
    got = [tuple(r)[:3] for r in tf.read_document_checksums(files, f"file://{tmp_path}/b").collect()]
    assert sorted(got, key=str) == [(2, 1, 2), (2, 3, 2), (None, 0, 1)]
