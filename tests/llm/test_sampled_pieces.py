from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mixcredit.llm import sampled_pieces as sp
from mixcredit.llm.token_files import default_tokenizer

PIECES = sp.Pieces(default_tokenizer("piece_bpe_32k.model"))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abth  \n\t\x00▁é漢")) | st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=6))
def test_decoding_gives_the_text_back(texts):
    found = sp.sample_texts(PIECES, texts, np.arange(len(texts), dtype=np.uint64))
    assert [PIECES.decode(f).decode() for f in found] == texts


def test_segmentations_come_with_their_share_of_the_weight():
    weight = {PIECES.bytes[i].decode(): np.exp(w) for i, w in zip(PIECES.ids, PIECES.weights)}

    def ways(text):
        if not text:
            yield (), 1.0
        for n in range(1, len(text) + 1):
            if text[:n] in weight:
                yield from (((text[:n], *rest), weight[text[:n]] * w) for rest, w in ways(text[n:]))

    want = dict(ways(" there"))
    n = 40_000
    found = sp.sample_texts(PIECES, ["there"] * n, sp.mixed(np.arange(n, dtype=np.uint64)))
    got = Counter(tuple(PIECES.bytes[i].decode() for i in f) for f in found)
    assert set(got) <= set(want)
    for way, w in want.items():
        p = w / sum(want.values())
        assert abs(got[way] / n - p) < 5 * (p * (1 - p) / n) ** 0.5 + 1e-4, way


def test_same_ids_in_any_partitioning(spark):
    rows = [(i, "The quick brown fox " * (i % 5)) for i in range(40)] + [(None, "a b"), (7, None), (8, ""), (9, "漢▁ x" * 3000)]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, piece_ids string")
    runs = [sorted(map(str, sp.sampled_segmentations(docs.repartition(k), default_tokenizer("piece_bpe_32k.model")).collect())) for k in (1, 5)]
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    assert all("lossless=True" in r for r in runs[0])
    assert sp.sampled_segmentations(docs.limit(0), default_tokenizer("piece_bpe_32k.model")).count() == 0
