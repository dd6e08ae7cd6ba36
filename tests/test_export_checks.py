"""Missing weeks, lost contributions, path patterns, refreshed exports and split
spend, each against results worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mixcredit import current_exports, redistribute, standardize
from mixcredit.operators import analysis
from mixcredit.sources.exports import route_by_pattern, two_latest_exports
from tests.golden import MODEL, frames


def _std(spark, decomp=None, **kw):
    f = frames(spark, **kw)
    return standardize(current_exports(f["decomp"]) if decomp is None else decomp, f["variable_map"], f["product_map"], f["calendar"], f["revenue"])


def test_path_patterns(spark):
    paths = ["/a/m1/x.xlsx", "/a/m1/x.xlsx", "/a/m1/~$x.xlsx", "/a/m2/x.xlsx", "/b/m2/y.xlsx"]
    df = spark.createDataFrame([(p,) for p in paths], "source_path string")
    got = {tuple(r) for r in route_by_pattern(df, {"one": "/m1/", "two": "m2", "b": "^/b/.*y", "M1": "M1"}).collect()}
    assert got == {("one", 1, "one", "/a/m1/x.xlsx"), ("two", 2, "several", None), ("b", 1, "one", "/b/m2/y.xlsx"), ("M1", 0, "none", None)}
    assert route_by_pattern(df, {}).collect() == []


def test_effect_of_a_refresh(spark):
    day = F.expr("interval 1 day")
    old = frames(spark)["decomp"]
    new = frames(spark, sales_over={"tv": 15.0})["decomp"].withColumn("exported_at", F.col("exported_at") + day)
    # Only the newer export has a second geography; the oldest one doesn't count.
    south = new.where("prodkey = 1").withColumn("Geogname", F.when(F.col("Geogname") == "North", "South").otherwise(F.col("Geogname")))
    oldest = old.withColumn("exported_at", F.col("exported_at") - day).withColumn("tv", F.lit(999.0))
    both = two_latest_exports(oldest.union(old).union(new).union(south))
    out = analysis.refresh_impact(*(redistribute(_std(spark, rows)) for rows in both))
    got = {r["variable"]: r for r in out.collect()}
    assert set(got) == {"_Actual", "_FinlFit", "resid", "intercept", "weather", "tv", "search", "visits"}
    assert tuple(got["tv"]) == (MODEL, "tv", 40.0, 50.0, 10.0, 320.0, 400.0)
    assert got["visits"]["unit_change"] == 0.0
    assert analysis.refresh_impact(*(redistribute(_std(spark, rows)) for rows in two_latest_exports(old))).collect() == []
