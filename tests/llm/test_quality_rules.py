import random
import re
from collections import Counter

from mixcredit.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measurements_and_policies(spark):
    rng = random.Random(8)
    texts = [rng.choice([" ", "\n", "  ", "\t\n"]).join(rng.choices(["a", "b", "c#", "é漢", "😀|", "x\x0by", "$"], k=rng.choice([0, 1, 3, 9, 60, 400]))) for _ in range(120)]
    texts += [None, "", " \n\n ", "a b c " * 3000, "one line\n" * 70, " ".join(f"w{i}" for i in range(3000))]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)] + [("a", None, "x")] * 2, "text string, doc_id long, words string").repartition(4)
    found = qr.ledger(docs).cache()
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == by_hand(t), (i, (t or "")[:80])
        base = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
        assert bool(r["failed"] & qr.policy_mask("base-1")) == base
    assert found.count() == len(texts) + 2
    mask = qr.policy_mask("standard-1")
    for r in qr.ablations(found, "standard-1").collect():
        bit = 1 << list(qr.RULES).index(r["rule"])
        bits = [x["failed"] & mask for x in found.collect()]
        assert (r["fails"], r["fails_alone"]) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))
    assert qr.ledger(docs.limit(0)).count() == 0
