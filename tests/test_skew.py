"""Hot keys: one model or one spend key holding a large share of the rows."""

from functools import reduce

from pyspark.sql import functions as F

from mixcredit import current_exports, redistribute, standardize
from mixcredit.sources.tables import Tables
from tests.compare import rows_of_spark, same_rows


def _redistribute(t: Tables, decomp):
    std = standardize(current_exports(decomp), t.variable_map, t.product_map, t.calendar, t.revenue)
    return redistribute(std)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_one_model_change_nothing(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    hot = t.decomp.select("model_id").groupBy("model_id").count().orderBy(F.col("count").desc()).first()[0]
    copies = reduce(lambda a, b: a.unionByName(b), [t.decomp.filter(F.col("model_id") == hot)] * 12)
    skewed = t.decomp.unionByName(copies)
    total, in_hot = skewed.count(), skewed.filter(F.col("model_id") == hot).count()
    assert in_hot * 3 > total
    assert same_rows(rows_of_spark(_redistribute(t, skewed)), rows_of_spark(_redistribute(t, t.decomp))) is None


def test_repeated_rows_are_collapsed_on_the_map_side(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(current_exports(t.decomp))
    lines = [line.strip() for line in plan.split("\n")]
    # The exact-duplicate removal shuffles partial aggregates, not raw rows.
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert shuffles
    for i in shuffles:
        assert "HashAggregate" in lines[i + 1]
