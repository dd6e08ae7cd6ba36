from hypothesis import given, settings
from hypothesis import strategies as st

from mixcredit.llm import licences as lic

SCAN = lic.Scanner(lic.PHRASES, lic.TEMPLATES)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("a b ab under the mit license apache version 2 cc by nc x".split()), max_size=25))
def test_phrases_are_counted_at_every_place(words):
    text = " ".join(words)
    want = [i for i in range(len(words)) for p in lic.PHRASES if words[i:i + len(p.split())] == p.split()]
    n, first, last, base, _, _ = SCAN([w.encode() for w in words])
    assert (n, first, last) == (len(want), min(want, default=None), max(want, default=None)), text


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics(texts, probe):
    automaton = lic.SuffixAutomaton()
    for i, t in enumerate(texts):
        automaton.add([c.encode() for c in t], i)
    got = [n for _, n in automaton.stream([c.encode() for c in probe])]
    assert got == [max(n for n in range(i + 1) if any(probe[i - n:i] in t for t in texts)) for i in range(1, len(probe) + 1)]


def test_documents(spark):
    notice = lic.TEMPLATES["mit"]
    rows = [(1, "Released under the MIT License."), (2, "Licensed under the Apache License, Version 2.0, or CC BY-NC 4.0"), (3, None), (4, ""),
            (5, "x " * 900 + notice.replace("free of charge", "gratis")), (6, "permission is hereby denied"), (None, "under the mit licenses; Under the MIT\x00LICENSE mit licensé"), (8, "The MIT License (MIT)"),
            (7, "This work is licensed under the GNU General Public License, version 3.")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, labels string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in lic.scan_licences(docs).collect()}
    assert got[1] == (5, 1, 1, 1, "mit", "mit", 1.0)
    assert got[2] == (14, 2, 3, 9, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0)
    assert got[3] == got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[5][1:6] == (0, None, None, "", "mit") and 0.8 < got[5][6] < 1
    assert got[6][1:] == (0, None, None, "", "", 0.0)
    assert got[7][4:6] == ("", "gpl")
    assert got[None][:4] == (10, 1, 4, 4)
    assert got[8][1:] == (0, None, None, "", "mit", 1.0)
    assert lic.scan_licences(docs.limit(0)).count() == 0
