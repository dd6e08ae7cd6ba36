import random

import pytest

from mixcredit.llm import near_duplicates as nd
from mixcredit.llm.components import connected_components


def brute_force(rows, percent=85):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_documents():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    line = [word() for _ in range(12)]
    rows, n = [], 0
    for family in range(25):
        base = [word() for _ in range(rng.randint(30, 150))] + line
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((n := n + 1, " ".join(copy)))
    odd = [None, "", " \n\t ", "one two", "One  TWO", "Ä b c d e", "ä b c d e", "a b c d e f", "x " * 5000, "x " * 6000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("block", [nd.GROUP_SHINGLES, 300])
def test_same_components_as_all_pairs(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(nd, "GROUP_SHINGLES", block)
    rows = made_up_documents()
    docs = spark.createDataFrame([(t, i, True, "x") for i, t in rows], "text string, doc_id long, kept boolean, component_id string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in nd.near_duplicates(docs, str(tmp_path)).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_null_ids(spark, tmp_path):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(spark.createDataFrame([], schema), f"{tmp_path}/a").count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "g h i"), (None, None)]
    got = sorted(map(str, nd.near_duplicates(spark.createDataFrame(rows, schema), f"{tmp_path}/b").select("doc_id", "component_id", "kept").collect()))
    assert got == sorted(["Row(doc_id=None, component_id=3, kept=False)"] + ["Row(doc_id=3, component_id=3, kept=True)"] * 2
                         + ["Row(doc_id=None, component_id=None, kept=True)"] * 2)


def test_components_of_paths_and_stars(spark, tmp_path):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 400), (400, 500), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect())
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}, 400: 400, 500: 400}
