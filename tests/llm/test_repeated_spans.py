import random
from collections import Counter

from mixcredit.llm.repeated_spans import remove_repeats


def brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdé", k=4))
    passages = [[word() for _ in range(n)] for n in (20, 34, 35, 36, 60, 200)]
    texts = []
    for _ in range(80):
        w = []
        for _ in range(rng.randint(1, 5)):
            w += [word() for _ in range(rng.randint(0, 40))] + rng.choice(passages)[rng.randint(0, 8):]
        if rng.random() < 0.3:
            w[rng.randrange(len(w))] = "edited"
        texts.append(rng.choice([" ", "\n", " \t "]).join(w))
    return texts + texts[:6] + [None, "", " \n", "same " * 300, "same " * 34, "a b " * 40, "x y " * 40]


def test_same_words_removed_as_counting_every_window(spark, tmp_path):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, spans string, `n chars.` int").repartition(6)
    for window in (35, 9):
        rows = {r["doc_id"]: r for r in remove_repeats(docs, f"{tmp_path}/{window}", window).collect()}
        want = brute_force(texts, window)
        assert len(rows) == len(texts)
        for i, (n, removed, left) in enumerate(want):
            assert (rows[i]["n_words"], rows[i]["n_removed"]) == (n, removed), i
            assert b" ".join((rows[i]["text"] or "").encode().split()).decode() == left
            assert removed or rows[i]["text"] == texts[i]
        assert rows[0]["n chars."] == 7


def test_empty_table_and_repeated_rows(spark, tmp_path):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema), f"{tmp_path}/a").count() == 0
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (None, "new " + text), (2, None)]
    got = [(r["doc_id"], r["n_removed"]) for r in remove_repeats(spark.createDataFrame(rows, schema), f"{tmp_path}/b").collect()]
    assert sorted(got, key=str) == [(1, 50), (1, 50), (2, 0), (None, 50)]
