import numpy as np
import pytest

from mixcredit.llm import similar_vectors as sv


@pytest.mark.parametrize("residents", [20, 4096])
def test_same_links_as_all_pairs(spark, tmp_path, monkeypatch, residents):
    monkeypatch.setattr(sv, "RESIDENTS", residents)
    monkeypatch.setattr(sv, "VISITORS", 37)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    x = np.vstack([centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 8)) * 0.25, np.tile(centres[0], (90, 1)) * rng.uniform(1e-3, 1e3, (90, 1)), rng.normal(size=(60, 8))])
    rows = [(int(i), v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [1.0, None] * 4), (1004, [float("nan")] * 8), (1005, [float("inf")] * 8), (None, x[0].tolist())]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.array([label[near[i]].min() for i in range(len(x))])
    want = {i: (int(near[i].sum()) - 1, int(label[i]), int(label[i]) == i) for i in range(len(x))} | {i: (0, i, True) for i, _ in odd}
    table = spark.createDataFrame([(v, i, 3) for i, v in rows + odd], "embedding array<double>, vec_id long, n_links int").repartition(4)
    got = {r["vec_id"]: tuple(r)[1:] for r in sv.similar_vectors(table, str(tmp_path)).collect()}
    assert got == want


def test_empty_table(spark, tmp_path):
    assert sv.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), str(tmp_path)).count() == 0
