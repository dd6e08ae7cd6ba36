import os
import random

import numpy as np

from mixcredit.llm import quality_labels as ql


def test_estimated_chances_find_faults_that_one_heuristic_sees():
    rng = np.random.default_rng(2)
    fault = np.where(rng.random(20_000) < 0.15, rng.integers(0, 4, 20_000), -1)
    cast = np.where((fault[:, None] == np.arange(4)) & (rng.random((20_000, 4)) < 0.9), 0, 1)
    cast[rng.random(cast.shape) < 0.1] = -1
    patterns, index, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    assert ((ql.posteriors(patterns, counts.astype(float))[index.ravel()] > 0.5) == (fault < 0)).mean() > 0.95


def test_repeats_are_seen_at_every_length():
    prose = " ".join(f"w{i}" for i in range(3000))
    assert 0 not in ql.votes(prose.encode())
    for text in ("Opening words here. " + "For " * 3800, (prose[:300] + " ") * 200, "one one two two three three four four five five", prose + " so" * 9000):
        assert 0 in ql.votes(text.encode()), text[:40]


def test_scorer_rejects_texts_without_objections():
    weights = np.zeros(ql.BUCKETS + 1)
    texts = [" ".join(f"w{i}" for i in range(n)).encode() for n in (60, 10)]
    for intercept, kept in ((-1.0, [False, True]), (-0.2, [True, True])):
        weights[-1] = intercept
        _, marked, got = ql._judged(texts, weights, 0.5)
        assert not marked.any() and got.tolist() == kept


def test_held_out_labels(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = ql.score_quality(docs).join(labels.select("doc_id", "quality").withColumnRenamed("quality", "true"), "doc_id").collect()
    good = [r["kept"] for r in rows if r["true"] == 1]
    bad = [r["kept"] for r in rows if r["true"] == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad), (sum(good), len(good), sum(bad), len(bad))


def test_sample_holds_both_classes_whatever_is_copied(spark):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    junk = [f"{prose()} {'### $$$ ' * 20}" for _ in range(5)]  # made-up junk
    texts = [prose() for _ in range(3000)] + [prose()] * 3000 + junk * 2
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    drawn = [ql.training_sample(docs.repartition(n), (3001.0, 5.0), 200) for n in (3, 7)]
    assert drawn[0].equals(drawn[1]) and drawn[0].num_rows == len(set(drawn[0]["hash"].to_pylist())) == 105
    assert sum(0 in v for v in drawn[0]["votes"].to_pylist()) == 5
    kept = {r["doc_id"] for r in ql.score_quality(docs, sample=200).where("kept").collect()}
    assert kept == set(range(6000))


def test_odd_rows(spark):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) + "."
    rows = [(i, prose()) for i in range(60)] + [(100, None), (101, ""), (None, prose()), (0, "x"), (102, "SHOUT!! " * 200)] + [(200 + i, "a### b$$$ c&&& " * 30) for i in range(9)]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, quality string").repartition(3)
    got = ql.score_quality(docs).collect()
    assert len(got) == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert all(kept[i] for i in range(1, 60)) and kept[None] and not any(kept[200 + i] for i in range(9))
    assert ql.score_quality(docs.limit(0)).count() == 0
