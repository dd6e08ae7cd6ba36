"""The broadcast gate: rows and bytes measured on the data."""

from mixcredit.functions.sizing import broadcast_each_if_small, broadcast_if_small, measured_sizes


def _is_broadcast(df) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_small_side_is_broadcast(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), (None, 2.0)], "k string, v double")
    assert _is_broadcast(broadcast_if_small(df))


def test_bytes_count_text_lengths(spark):
    df = spark.createDataFrame([("x" * 100,), (None,), ("",)], "k string")
    [(rows, size)] = measured_sizes([df], max_rows=10)
    # Three rows of header and one field word each, plus 100 bytes of text.
    assert rows == 3 and size == 3 * 16 + 100


def test_side_over_either_limit_is_not_broadcast(spark):
    wide = spark.createDataFrame([("x" * 1000,)] * 5, "k string")
    assert not _is_broadcast(broadcast_if_small(wide, max_bytes=4000))
    assert _is_broadcast(broadcast_if_small(wide, max_bytes=6000))
    assert not _is_broadcast(broadcast_if_small(wide, max_rows=4))


def test_bound_is_measured_instead_of_the_side(spark):
    side = spark.createDataFrame([("a",)], "k string")
    bound = spark.createDataFrame([("y" * 500,)] * 3, "k string")
    kept, hinted = broadcast_each_if_small([(side, bound), (side, side)], max_bytes=1000)
    assert not _is_broadcast(kept) and _is_broadcast(hinted)
