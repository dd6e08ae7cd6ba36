import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, source string, `a.b` int"


def words(name, n=50):
    return " ".join(f"{name}{i}" for i in range(n))


def test_one_row_of_repeated_rows_stays_whole(spark):
    rows = [(7, words("a"), "src0", 1)] * 2 + [(None, words("b"), "src0", 2)] * 2 + [(None, words("c"), "src0", 3), (9, words("c"), "src0", 4), (8, words("c"), "src0", 5)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    left = cp.without_repeats(spark, cp.one_of_each(spark, docs, ""), "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[3]) == [rows[0], rows[2], rows[6]]


def test_near_copies_go_from_80_hundredths(spark):
    # With k words changed at the end, two texts of 100 shingles share (100 - k) / (100 + k).
    text = words("a", 104).split()
    near, far = (" ".join(text[:-k] + [f"new{i}" for i in range(k)]) for k in (10, 12))
    for other, left in ((near, [1]), (far, [1, 2])):
        docs = spark.createDataFrame([(1, " ".join(text), "src0", 1), (2, other, "src0", 2)], SCHEMA)
        assert sorted(r["doc_id"] for r in cp.one_of_each(spark, docs, "").collect()) == left


def test_rejected_rows_with_null_ids_go(spark):
    junk = "a### b$$$ c&&& " * 30  # made-up junk
    rows = [(i, words(f"w{i}x"), "src0", i) for i in range(60)] + [(None, junk, "src0", 100 + i) for i in range(9)] + [(5, junk, "src0", 200)]
    good = cp.good_quality(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, good.collect())) == rows[:60]


def test_sampling_decides_on_each_row(spark):
    rows = [(None, words(f"t{i}x", 20), f"src{i % 10 // 9}", i) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'en' as lang")
    mixed = cp.mixed(spark, docs, "")
    assert mixed.columns == docs.columns
    assert 0 < mixed.where("source = 'src0'").count() < 300 and mixed.where("source = 'src1'").count() == 40
