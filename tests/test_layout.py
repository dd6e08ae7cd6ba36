"""How the rows of the standard table lie in partitions."""

from pyspark.sql import functions as F

from mixcredit import standardize
from mixcredit.functions import sizing
from mixcredit.plans import attribution
from mixcredit.sources.exports import attributable_exports, filled_exports
from tests.compare import rows_of_spark, same_rows
from tests.golden import frames


def test_a_cell_keeps_its_weeks_together_and_models_lie_in_order(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    f = frames(spark)
    models = spark.range(6).select(F.concat(F.lit("m"), F.col("id")).alias("model_id"))
    weeks = spark.createDataFrame([(f"1/{d}/2020",) for d in range(1, 29)], "week string")

    def per_model(df):
        return df.drop("model_id").crossJoin(models).select(*df.columns)

    decomp = per_model(f["decomp"]).drop("week").crossJoin(weeks).select(*f["decomp"].columns)
    std = standardize(decomp, per_model(f["variable_map"]), per_model(f["product_map"]), f["calendar"], per_model(f["revenue"]))
    found = std.select(F.spark_partition_id().alias("p"), "model_id", "Geogname").distinct().collect()
    # One geography per model here, so a model has a single cell in all weeks.
    assert len(found) == 6 and len({r["p"] for r in found}) > 1
    assert [r["model_id"] for r in sorted(found)] == [f"m{i}" for i in range(6)]


def test_partitions_follow_the_rows(spark):
    assert sizing.partitions_for(spark.range(10), 20) == 1
    assert sizing.partitions_for(spark.range(sizing.TASK_ROWS), 400) == 400


def test_repeated_rows_count_once_without_a_shuffle_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    f = frames(spark)
    lookups = [f[t] for t in ("variable_map", "product_map", "calendar", "revenue")]
    once = standardize(attributable_exports(f["decomp"]), *lookups)
    got = standardize(filled_exports(f["decomp"].union(f["decomp"])), *lookups, repeats=True)
    exchanges = [line for line in got._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange " in line]
    assert sum("rangepartitioning" in line for line in exchanges) == 1
    # Removing repeats by itself would hash the rows by all of their columns.
    assert not [line for line in exchanges if "hashpartitioning" in line and line.count("#") > 10]
    assert got.count() > 0 and same_rows(rows_of_spark(got), rows_of_spark(once)) is None


def test_yearly_changes_move_the_exports_only(spark, data_dir, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 1000)
    causes = attribution.revenue_change_causes(spark, f"{data_dir}/sf0.001")
    exchanges = [line for line in causes._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange " in line]
    assert sum("rangepartitioning" in line for line in exchanges) == 1
    # Long rows stay where their model and geography lie.
    assert not [line for line in exchanges if "hashpartitioning" in line and "variable#" in line]


def test_a_geography_too_large_for_a_task_is_split(spark, monkeypatch):
    f = frames(spark)
    lookups = [f[t] for t in ("variable_map", "product_map", "calendar", "revenue")]
    keys = spark.range(40).select(F.col("id").alias("geogkey"))
    decomp = f["decomp"].drop("geogkey").crossJoin(keys).select(*f["decomp"].columns)

    def standard():
        std = standardize(decomp, *lookups)
        return std, std.select(F.spark_partition_id().alias("p"), "geogkey").distinct().collect()

    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    whole, together = standard()
    monkeypatch.setattr(sizing, "GROUP_ROWS", 200)
    got, apart = standard()
    places = got.select("model_id", "Geogname").distinct().count()
    assert len({r["p"] for r in together}) <= places < len({r["p"] for r in apart})
    assert got.count() > 0 and same_rows(rows_of_spark(got), rows_of_spark(whole)) is None


def test_largest_groups_by_ever_more_columns(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", 1, None), (None, None, None)]
    df = spark.createDataFrame(rows, "m string, g int, l string")
    assert sizing.largest_groups(df, ["m", "g", "l"], 1) == [3, 2, 1]
    assert sizing.largest_groups(df.limit(0), ["m", "g", "l"], 2) == [0, 0]
