import hashlib
import random

import numpy as np
import pytest

from mixcredit.llm import exact_copies as ec

SCHEMA = "text string, doc_id long, digest string"


@pytest.mark.parametrize("values", [[0], [5, 5, 5], [0, 1, 2**59, 2**59 + 3], sorted(random.Random(1).randrange(2**20) for _ in range(999))])
def test_coded_lists_come_back(values):
    assert ec.golomb_decoded(ec.golomb_coded(np.array(values, np.uint64))).tolist() == values


def test_codes_are_short():
    values = np.sort(np.random.default_rng(2).integers(0, 2**30, 2**15, np.uint64))
    assert len(ec.golomb_coded(values)) * 8 < 17.5 * len(values)


@pytest.mark.parametrize("spare, limit", [(7, None), (-6, 0)])  # few bits give chance hits; no broadcast splits hot groups
def test_same_groups_as_by_text(spark, tmp_path, monkeypatch, spare, limit):
    monkeypatch.setattr(ec, "SPARE_BITS", spare)
    if limit is not None:
        monkeypatch.setattr(ec, "broadcast_if_small", lambda df: df.select("*"))
        monkeypatch.setattr(ec, "HOT", 50)
    rng = random.Random(3)
    texts = ["", None, " ", "É", "é", "Straße", "STRASSE", "x" * 300_000, "X" * 300_000, "x" * 299_999 + "y"] + [f"Text {i % 150} {'Ab'[i % 2]}" for i in range(400)] + ["hot text"] * 200
    rows = [(t, i, "clash") for i, t in enumerate(texts)] + [("Hot Text", None, None), ("alone", None, None), ("hot text", 500, "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    lowered = lambda t: (t or "").encode().lower()
    groups = {}
    for t, i, _ in rows:
        groups.setdefault(lowered(t), []).append(i)
    want = []
    for t, i, _ in rows:
        ids = groups[lowered(t)]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(lowered(t)).hexdigest()))
    assert sorted(map(tuple, ec.exact_copies(docs, str(tmp_path)).collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark, tmp_path):
    assert ec.exact_copies(spark.createDataFrame([], SCHEMA), str(tmp_path)).collect() == []
