"""Redistribution of one hand-checked cell and its variants."""

import pytest
from pyspark.sql import functions as F

from mixcredit import current_exports, model_fit, period_summary, redistribute, standardize, weekly_detail
from mixcredit.operators.prune import kept_driver_names
from mixcredit.operators.redistribute import attribute_rows
from mixcredit.operators.standardize import priced_rows
from mixcredit.sources.exports import attributable_exports
from mixcredit.sources.tables import driver_columns
from tests.compare import rows_of_spark, same_rows
from tests.golden import DECOMP_SCHEMA, decomp_rows, frames

CONTRIBUTING = ["intercept", "weather", "tv", "search", "visits"]


def run(spark, **kw):
    f = frames(spark, **kw)
    std = standardize(current_exports(f["decomp"]), f["variable_map"], f["product_map"],
                      f["calendar"], f["revenue"])
    return f, std, redistribute(std)


def sales_rows(out):
    rows = out.filter(F.col("product") == "Sales Unit").collect()
    return {r["variable"]: r for r in rows}


def adjusted(out, variables=("tv", "search", "visits")):
    s = sales_rows(out)
    return tuple(s[v]["decomp_unit_adjust"] if v in s else None for v in variables)


def test_standard_rows(spark):
    _, std, _ = run(spark)
    assert std.count() == 16
    assert set(r["variable"] for r in std.collect()) == {
        "_Actual", "_FinlFit", "resid", "intercept", "weather", "tv", "search", "visits"}
    s = {r["variable"]: r for r in std.filter(F.col("product") == "Sales Unit").collect()}
    assert s["tv"]["decomp_unit_bump"] == 20.0
    assert s["tv"]["decomp_value"] == 200.0
    assert s["tv"]["decomp_NetRevenue"] == 160.0
    t = {r["variable"]: r for r in std.filter(F.col("product") == "Traffic").collect()}
    assert t["tv"]["decomp_unit_bump"] == 250.0 and t["tv"]["decomp_value"] == 250.0
    assert t["visits"]["decomp_unit"] is None


def test_golden_sales_side(spark):
    _, _, out = run(spark)
    assert out.count() == 16
    s = sales_rows(out)
    expect = {
        "_Actual": (200, None, 0, 0, 200, 2000, 1600),
        "_FinlFit": (192, None, 0, 0, 192, 1920, 1536),
        "resid": (8, None, 0, 0, 8, 80, 64),
        "intercept": (80, None, 0, 0, 80, 800, 640),
        "weather": (12, None, 0, 0, 12, 120, 96),
        "tv": (20, 0.25, 20, 30, 40, 400, 320),
        "search": (0, 0.125, 10, 30, 10, 100, 80),
        "visits": (80, None, 0, 30, 50, 500, 400),
    }
    cols = ["decomp_unit_bump", "traffic_contri", "traffic_unit", "traffic_mkt",
            "decomp_unit_adjust", "decomp_value_adjust", "decomp_NetRevenue_adjust"]
    for v, values in expect.items():
        got = tuple(s[v][c] for c in cols)
        assert got == pytest.approx(values, nan_ok=False) if None not in values else all(
            (g is None and e is None) or g == pytest.approx(e) for g, e in zip(got, values)), (v, got)
    for v in ("tv", "search", "visits"):
        assert s[v]["actual_weekly"] == 1000 and s[v]["traffic_weekly"] == 80
    for v in ("_Actual", "intercept"):
        assert s[v]["actual_weekly"] is None and s[v]["traffic_weekly"] is None
    assert sum(s[v]["decomp_unit_adjust"] for v in CONTRIBUTING) == pytest.approx(192)


def test_golden_traffic_side(spark):
    _, _, out = run(spark)
    t = {r["variable"]: r for r in out.filter(F.col("product") == "Traffic").collect()}
    assert len(t) == 8
    for v, r in t.items():
        assert r["decomp_unit_adjust"] == r["decomp_unit"]
        assert r["decomp_value_adjust"] == r["decomp_value"]
        assert r["decomp_NetRevenue_adjust"] == r["decomp_value"]
        assert r["actual_weekly"] == 1000
        assert r["traffic_weekly"] is None and r["traffic_unit"] is None and r["traffic_mkt"] is None
        if r["decomp_unit"] is not None:
            assert r["traffic_contri"] == pytest.approx(r["decomp_unit"] / 1000)


@pytest.mark.parametrize(
    "name, kw, expect, total, rows",
    [
        ("E1", dict(sales_over={"search": None}), (40, None, 50), 182, 16),
        ("E2", dict(traffic_over={"_Actual": 0.0}), (20, 0, 80), 192, 16),
        ("E3", dict(traffic=False), (20, 0, 80), 192, 8),
        ("E5", dict(revenue=False), (None, None, None), None, 16),
        ("E6", dict(traffic_over={"tv": -250.0}), (0, 10, 90), 192, 16),
        ("E7", dict(traffic_over={"visits": 125.0}), (40, 10, 40), 182, 16),
    ],
)
def test_variants(spark, name, kw, expect, total, rows):
    _, _, out = run(spark, **kw)
    assert out.count() == rows, name
    got = adjusted(out)
    for g, e in zip(got, expect):
        assert (g is None and e is None) or g == pytest.approx(e), (name, got)
    s = sales_rows(out)
    values = [s[v]["decomp_unit_adjust"] for v in CONTRIBUTING]
    if total is None:
        assert None in values
    else:
        assert sum(x for x in values if x is not None) == pytest.approx(total), name


def test_no_sales_row_gives_orphan_rows(spark):
    # E4: the total row keeps visits filled, so it survives the empty-column check.
    _, _, out = run(spark, sales=False)
    assert out.count() == 11
    orphans = out.filter(F.col("product").isNull()).collect()
    assert sorted(r["variable"] for r in orphans) == ["search", "tv", "visits"]
    for r in orphans:
        assert r["decomp_unit_adjust"] is None
        assert r["traffic_unit"] == 0 and r["traffic_mkt"] == 0
        assert r["channel"] == "chn1" and r["Geogname"] == "North" and r["prodkey"] is None


def test_null_brand_on_traffic_row(spark):
    _, _, out = run(spark, traffic_brand=None)
    assert adjusted(out) == (40, 10, 50)


def test_reports(spark):
    f, _, out = run(spark)
    detail = weekly_detail(out)
    assert detail.columns[:4] == ["week", "Prodlvl", "Geoglvl", "variable"]
    assert detail.columns[-1] == "model_id"
    assert period_summary(detail).count() == 16
    fit = {r["metric"]: r for r in model_fit(detail).collect()}
    assert fit["Sales Unit"]["unitbump_Actual"] == 200 and fit["Sales Unit"]["unitbump_Predict"] == 192
    assert fit["Sales Unit"]["netvalue_Actual"] == 1600 and fit["Sales Unit"]["grossvalue_Predict"] == 1920
    assert fit["Sales Unit"]["unit_Actual"] == 100
    assert fit["Traffic"]["netvalue_Predict"] == 950 and fit["Traffic"]["unit_Actual"] == 1000


def test_copies_that_differ_in_how_a_cell_is_empty_count_once(spark):
    f = frames(spark)
    nan = decomp_rows(sales_over={"blank": float("nan")}, traffic_over={"visits": float("nan")})
    twice = f["decomp"].union(spark.createDataFrame(nan, DECOMP_SCHEMA))
    assert attributable_exports(twice).count() == 3
    lookups = [f[t] for t in ("variable_map", "product_map", "calendar", "revenue")]
    once, out = (redistribute(standardize(attributable_exports(d), *lookups)) for d in (f["decomp"], twice))
    assert out.count() == 16 and sorted(map(str, out.collect())) == sorted(map(str, once.collect()))


@pytest.mark.parametrize("change", ["none", "no traffic", "no sales", "two traffic rows", "no observed traffic", "both kinds", "total missing"])
def test_wide_rows_are_credited_like_long_ones(spark, change):
    f = frames(spark, traffic=change != "no traffic", sales=change != "no sales", traffic_over={"_Actual": None} if change == "total missing" else None)
    decomp, variables, products = f["decomp"], f["variable_map"], f["product_map"]
    if change == "two traffic rows":
        decomp = decomp.union(decomp.where("prodkey = 2").withColumn("BRAND", F.lit("Other")))
    if change in ("two traffic rows", "no observed traffic"):
        variables = variables.where("var != '_Actual'")
    if change == "both kinds":
        products = products.withColumn("product", F.lit("Traffic and Sales Unit"))
    current, lookups = attributable_exports(decomp), (variables, products, f["calendar"], f["revenue"])
    want = redistribute(standardize(current, *lookups))
    got = attribute_rows(*priced_rows(current, *lookups), kept_driver_names(driver_columns(current)))
    assert got.dtypes == want.dtypes
    assert same_rows(rows_of_spark(got), rows_of_spark(want)) is None
    assert got.count() > 0 or change == "both kinds"
