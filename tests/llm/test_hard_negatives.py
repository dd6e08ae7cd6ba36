import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcredit.llm import hard_negatives as hn

SCHEMA = "embedding array<float>, rank int, vec_id long, label int"


def by_hand(rows):
    usable = []
    for v, _, i, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable.append((i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]))
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v in usable:
        if i % 10:
            continue
        ranked = sorted((-score(v, w), j, other) for j, other, w in usable if j != i)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(n, j) for n, j, other in ranked if other != label and -50 * p <= -100 * n <= -95 * p]
            out += [(i, positive, k + 1, j, -p, -n) for k, (n, j) in enumerate(near[:3])]
    return sorted(out)


@pytest.mark.parametrize("size, spread", [(12, 1.0), (5, 1e-3), (8, 3e5)])
def test_same_as_by_hand(spark, tmp_path, monkeypatch, size, spread):
    for name, value in (("ANCHORS", 7), ("ROWS", 16), ("HELD", 60)):
        monkeypatch.setattr(hn, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, size))
    rows = [((centres[i % 6] + rng.normal(size=size) * 0.5).clip(-1.7, 1.7) * spread, 1, i, int(rng.integers(0, 3))) for i in range(300)]
    rows = [(v.tolist(), a, i, label) for v, a, i, label in rows]
    rows += [(rows[0][0], 1, 300 + i, i % 4) for i in range(40)]
    rows += [(None, 1, 400, 1), ([None] * size, 1, 410, 1), ([float("nan")] * size, 1, 420, 1), ([float("inf")] * size, 1, 430, 1), (rows[0][0], 1, 440, None), (rows[0][0], 1, None, 1), ([], 1, 450, 1), ([0.0] * size, 1, 460, 7), ([1.0], 1, 470, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hn.hard_negatives(docs, F.col("vec_id") % 10 == 0, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == by_hand(rows)


def test_empty_table(spark, tmp_path):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True), str(tmp_path)).collect() == []
