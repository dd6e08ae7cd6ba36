"""Input checks and approximate answers, against hand counts and exact answers."""

import datetime as dt

from pyspark.sql import functions as F

from mixcredit.operators import analysis
from mixcredit.operators.calendar import prepare_calendar
from mixcredit.operators.prune import driver_fill
from mixcredit.plans import attribution
from tests.golden import DRIVERS, MODEL


def _row(path, exported, prodkey, geogkey, week, actual):
    values = {d: None for d in DRIVERS}
    values["_Actual"] = actual
    return (MODEL, path, exported, 1.0, prodkey, "Acme Sales", "Total", geogkey, "North", "Region", "Acme",
            week, *[values[d] for d in DRIVERS])


def test_approximate_share_quantiles_are_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    shares = attribution.traffic_shares(spark, folder)
    approx = {(r["var_map"], r["q"]): r["value"] for r in analysis.approx_share_quantiles(shares).collect()}
    base = ["Intercept", "Actual", "Predict", "Residual", "Temperature", "Fourier_season", "Seasonality",
            "Store_Count", "Baidu index"]
    exact = shares.filter(F.col("traffic_contri").isNotNull() & ~F.col("var_map").isin(base)).toPandas()
    assert approx
    for (role, q), value in approx.items():
        values = sorted(exact.loc[exact["var_map"] == role, "traffic_contri"])
        n = len(values)
        below = sum(v < value for v in values)
        at_most = sum(v <= value for v in values)
        # Some rank of the value lies within 0.01 * n of q * n.
        assert below - 0.01 * n <= q * n <= at_most + 0.01 * n, (role, q)


def test_approximate_distinct_series_within_five_percent(spark, data_dir):
    std = attribution.standard_table(attribution.Tables(spark, f"{data_dir}/sf0.01"))
    approx = {(r["channel"], r["kind"]): r["series"] for r in analysis.approx_distinct_series(std).collect()}
    kind = (F.when(F.col("product").contains("Sales Unit"), "sales")
            .when(F.col("product").contains("Traffic"), "traffic"))
    exact = {(r["channel"], r["kind"]): r["n"] for r in std.withColumn("kind", kind).filter(F.col("kind").isNotNull())
             .groupBy("channel", "kind").agg(F.countDistinct("model_id", "prodkey", "geogkey", "week").alias("n"))
             .collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_previous_period_by_hand(spark):
    rows = [("tv", "MAT2019", 5.0), ("tv", "MAT2020", 7.0), ("tv", None, 100.0), ("ott", "MAT2019", 1.0), ("ott", "MAT2021", 4.0), ("ott", None, 9.0)]
    summary = spark.createDataFrame([("chn1", v, m, n, "Sales Unit", "TV") for v, m, n in rows],
                                    "channel string, variable string, mat string, decomp_NetRevenue_adjust double, metric string, var_map string")
    calendar = spark.createDataFrame([("MAT2020",), ("MAT2019",), ("MAT2021",), (None,), ("MAT2021",)], "mat string")
    got = {(r["variable"], r["mat"]): (r["prev_net"], r["change"]) for r in analysis.mat_over_mat(summary, calendar).collect()}
    assert got == {("tv", "MAT2019"): (None, None), ("tv", "MAT2020"): (5.0, 2.0), ("tv", None): (None, None),
                   ("ott", "MAT2019"): (None, None), ("ott", "MAT2021"): (None, None), ("ott", None): (None, None)}


def test_driver_names_may_hold_dots(spark):
    wide = spark.createDataFrame([("m", 1.0, None), ("m", 2.0, float("nan"))], "model_id string, `tv.GRP` double, `a.b` double")
    got = {(r["variable"], r["filled"]) for r in driver_fill(wide, ["tv.GRP", "a.b"]).collect()}
    assert got == {("tv.GRP", True), ("a.b", None)}
