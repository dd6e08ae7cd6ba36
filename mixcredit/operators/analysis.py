"""Analyses over the attributed detail and its reports.

All inputs are aggregated first; windows then run over small per-channel or
per-driver groups (years, weeks, periods), never over a model or a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcredit.config import CELL, DEFAULT_LABELS, SUMMARY_SUMS, Labels
from mixcredit.functions.columns import is_sales, nan_to_null, null_safe_join, outside, sum0
from mixcredit.functions.sizing import broadcast_if_small

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def sales_rows(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    return detail.filter(is_sales("product", labels.sales_marker))


def contributing_sales_rows(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Sales rows other than the observed value, the prediction and the residual."""
    return sales_rows(detail, labels).filter(outside("var_map", labels.fit_and_residual_roles))


def fit_error(fit: DataFrame) -> DataFrame:
    """Mean absolute percentage error and R² of predicted against actual units."""
    rows = fit.filter(F.col("unit_Actual").isNotNull() & F.col("unit_Predict").isNotNull())
    a, p = F.col("unit_Actual"), F.col("unit_Predict")
    g = rows.groupBy("channel", "Geogname", "product", "metric").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg(F.when(a != 0, F.abs(a - p) / F.abs(a))).alias("mape"),
        F.sum((a - p) * (a - p)).alias("__sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("__sst"),
    )
    r2 = F.when(F.col("__sst") != 0, F.lit(1.0) - F.col("__sse") / F.col("__sst"))
    return g.select("channel", "Geogname", "product", "metric", "weeks", "mape", r2.alias("r2"))


def fit_outlier_weeks(fit: DataFrame, p: float = 0.2) -> DataFrame:
    """Weeks where the prediction misses actual units by more than fraction ``p``."""
    a, pr = F.col("unit_Actual"), F.col("unit_Predict")
    rows = fit.filter(a.isNotNull() & (a != 0) & pr.isNotNull() & (F.abs(a - pr) > F.lit(p) * F.abs(a)))
    return rows.select(
        "channel", "Geogname", "product", "week", "metric", "unit_Actual", "unit_Predict",
        ((pr - a) / a).alias("error"),
    )


def driver_yearly_contribution(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Units and net revenue each driver generated per channel and year, through traffic included."""
    return contributing_sales_rows(detail, labels).groupBy("channel", "year", "variable", "var_map").agg(
        sum0("decomp_unit_bump").alias("direct_units"),
        sum0("traffic_unit").alias("indirect_units"),
        sum0("decomp_unit_adjust").alias("total_units"),
        sum0("decomp_NetRevenue_adjust").alias("net_revenue"),
    )


def base_vs_incremental(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Each channel's yearly sales units split into base and marketing-driven parts."""
    base = F.coalesce(F.col("var_map").isin(list(labels.base_roles)), F.lit(False))
    g = contributing_sales_rows(detail, labels).groupBy("channel", "year").agg(
        sum0(F.when(base, F.col("decomp_unit_adjust"))).alias("base_units"),
        sum0(F.when(~base, F.col("decomp_unit_adjust"))).alias("marketing_units"),
    )
    whole = F.col("base_units") + F.col("marketing_units")
    return g.withColumn("marketing_share", F.when(whole != 0, F.col("marketing_units") / whole))


def mat_over_mat(summary: DataFrame, calendar: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Each driver's net revenue per annual period against the period before, per channel.

    Periods and their order come from the calendar. A driver without revenue in
    the period just before has no previous revenue, and neither have rows
    without a period.
    """
    rows = summary.filter(
        (F.col("metric") == labels.sales_marker) & outside("var_map", labels.fit_and_residual_roles)
    )
    net = rows.groupBy("channel", "variable", "mat").agg(F.sum("decomp_NetRevenue_adjust").alias("net"))
    # The ordered period labels: one row per label, a handful per decade.
    periods = calendar.select("mat").filter(F.col("mat").isNotNull()).distinct()
    periods = periods.withColumn("prev_mat", F.lag("mat").over(Window.orderBy("mat")))
    periods = broadcast_if_small(periods, bound=calendar.select("mat", F.col("mat").alias("prev_mat")))
    # The row before counts only if it is of the period just before; rows
    # without a period come first and are never one.
    before = Window.partitionBy("channel", "variable").orderBy("mat")
    follows = F.lag("mat").over(before) == F.col("prev_mat")
    out = net.join(periods, "mat", "left").withColumn("prev_net", F.when(follows, F.lag("net").over(before)))
    return out.select(
        "channel", "variable", "mat", "net", "prev_net", (F.col("net") - F.col("prev_net")).alias("change")
    )


def top_drivers(yearly: DataFrame, labels: Labels = DEFAULT_LABELS, k: int = 5) -> DataFrame:
    """The ``k`` marketing drivers with the most attributed units per channel and year."""
    rows = yearly.filter(outside("var_map", labels.base_roles))
    w = Window.partitionBy("channel", "year").orderBy(F.col("total_units").desc(), F.col("variable").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("channel", "year", "rank", "variable", "total_units")


def geography_ranking(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Geographies ranked by sales units earned through traffic per channel and year."""
    g = sales_rows(detail, labels).groupBy("channel", "year", "Geogname").agg(
        F.sum("traffic_unit").alias("indirect")
    )
    w = Window.partitionBy("channel", "year").orderBy(
        F.col("indirect").desc_nulls_last(), F.col("Geogname").asc_nulls_last()
    )
    return g.withColumn("rank", F.dense_rank().over(w))


def traffic_conversion_rate(mediated: DataFrame, actual: DataFrame) -> DataFrame:
    """Traffic-driven sales units against observed traffic per cell."""
    tw = mediated.groupBy(*CELL).agg(F.sum("traffic_weekly").alias("traffic_weekly"))
    aw = actual.groupBy(*CELL).agg(F.sum("actual_weekly").alias("actual_weekly"))
    both = null_safe_join(tw, aw, list(CELL), "inner")
    return both.withColumn("rate", F.try_divide(F.col("traffic_weekly"), F.col("actual_weekly")))


def indirect_share(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Fraction of each marketing driver's units that comes through traffic."""
    rows = sales_rows(detail, labels).filter(
        F.col("var_map").isNotNull()
        & (F.col("var_map") != labels.mediator_role)
        & outside("var_map", labels.base_roles)
    )
    g = rows.groupBy("model_id", "year", "variable").agg(
        F.sum("traffic_unit").alias("indirect"), F.sum("decomp_unit_adjust").alias("total")
    )
    return g.withColumn("share", F.try_divide(F.col("indirect"), F.col("total")))


def _weekly_units(detail: DataFrame, keys: list[str], labels: Labels) -> DataFrame:
    return sales_rows(detail, labels).groupBy(*keys, "week").agg(F.sum("decomp_unit_adjust").alias("units"))


def rolling_contribution(detail: DataFrame, labels: Labels = DEFAULT_LABELS, days: int = 84,
                         name: str = "rolling_13w") -> DataFrame:
    """Each driver's attributed units over weeks w with week - ``days`` < w <= week, by date."""
    keys = ["model_id", "channel", "Geogname", "variable"]
    units = _weekly_units(detail, keys, labels)
    day = F.datediff(F.col("week"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(-(days - 1), 0)
    return units.select(*keys, "week", "units", F.sum("units").over(w).alias(name))


def week_over_week_change(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Each driver's attributed units against the week seven days before."""
    keys = ["model_id", "channel", "variable"]
    units = _weekly_units(detail, keys, labels)
    day = F.datediff(F.col("week"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(-7, -7)
    out = units.select(*keys, "week", "units", F.max("units").over(w).alias("prev_units"))
    return out.withColumn("change", F.col("units") - F.col("prev_units"))


def unit_conservation(redistributed: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Per cell, contributed sales units before and after redistribution and the loss."""
    contributing = outside("var_map", labels.fit_and_residual_roles)
    g = sales_rows(redistributed, labels).groupBy(*CELL).agg(
        sum0(F.when(contributing, F.col("decomp_unit_bump"))).alias("units_before"),
        sum0(F.when(contributing, F.col("decomp_unit_adjust"))).alias("units_after"),
    )
    return g.withColumn("lost", F.col("units_before") - F.col("units_after"))


def summary_detail_reconciliation(detail: DataFrame, summary: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Whether period totals equal weekly detail totals for every summed measure."""
    measures = list(SUMMARY_SUMS)

    def totals(df: DataFrame, name: str) -> DataFrame:
        one = df.agg(*[F.sum(c).alias(c) for c in measures])
        return one.unpivot([], measures, "measure", name)

    both = totals(detail, "detail_total").join(totals(summary, "summary_total"), "measure")
    d, s = F.coalesce(F.col("detail_total"), F.lit(0.0)), F.coalesce(F.col("summary_total"), F.lit(0.0))
    equal = F.abs(d - s) <= F.lit(tolerance) * F.greatest(F.abs(d), F.abs(s))
    return both.select("measure", "detail_total", "summary_total", equal.alias("equal"))


def contribution_share(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Each role's share of a model-year's contributed sales units after redistribution."""
    g = contributing_sales_rows(detail, labels).groupBy("model_id", "year", "var_map").agg(
        F.sum("decomp_unit_adjust").alias("units")
    )
    total = F.sum("units").over(Window.partitionBy("model_id", "year"))
    return g.withColumn("share", F.try_divide(F.col("units"), total))


def approx_share_quantiles(shares: DataFrame, labels: Labels = DEFAULT_LABELS,
                           quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of marketing traffic shares per role (rank error about 1/accuracy)."""
    rows = shares.filter(F.col("traffic_contri").isNotNull() & outside("var_map", labels.base_roles))
    g = rows.groupBy("var_map").agg(
        F.percentile_approx("traffic_contri", list(quantiles), accuracy).alias("__values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return g.select("var_map", F.explode(F.arrays_zip(qs.alias("q"), F.col("__values").alias("value"))).alias("z")).select(
        "var_map", F.col("z.q").alias("q"), F.col("z.value").alias("value")
    )


def approx_distinct_series(std: DataFrame, labels: Labels = DEFAULT_LABELS, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct product series per channel and model kind."""
    kind = F.when(is_sales("product", labels.sales_marker), F.lit("sales")).when(
        F.coalesce(F.col("product").contains(labels.traffic_marker), F.lit(False)), F.lit("traffic")
    )
    rows = std.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    series = F.struct("model_id", "prodkey", "geogkey", "week")
    return rows.groupBy("channel", "kind").agg(F.approx_count_distinct(series, rsd).alias("series"))


def refresh_impact(new: DataFrame, old: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Units and net revenue credited to each driver by two exports of a model.

    Both are redistributed tables. Only products, geographies and weeks with
    sales rows in both are compared.
    """
    cell = ["model_id", "prodkey", "geogkey", "Geogname", "week"]
    measures = {"units": "decomp_unit_adjust", "revenue": "decomp_NetRevenue_adjust"}

    def side(df: DataFrame, is_new: bool) -> DataFrame:
        rows = df.where(is_sales("product", labels.sales_marker))
        return rows.select(*cell, "variable", *measures.values(), F.lit(is_new).alias("is_new"))

    both = side(new, True).unionByName(side(old, False))
    is_new = F.col("is_new")
    sums = both.groupBy(*cell, "variable").agg(
        *[sum0(F.when(is_new == (age == "new"), F.col(c))).alias(f"{age}_{name}") for age in ("old", "new") for name, c in measures.items()],
        F.bool_or(is_new).alias("in_new"), F.bool_or(~is_new).alias("in_old"),
    )
    # A cell holds one row per driver by now.
    over = Window.partitionBy(*cell)
    sums = sums.select("*", (F.bool_or("in_new").over(over) & F.bool_or("in_old").over(over)).alias("covered")).where("covered")
    out = sums.groupBy("model_id", "variable").agg(*[F.sum(c).alias(c) for c in ("old_units", "new_units", "old_revenue", "new_revenue")])
    return out.select("model_id", "variable", "old_units", "new_units", (F.col("new_units") - F.col("old_units")).alias("unit_change"),
                      "old_revenue", "new_revenue")


def revenue_change_causes(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """How much of each driver's change in net revenue against the year before comes
    from units and how much from price.

    Only weeks count that the series also has 52 weeks earlier. Units are valued at
    the old price, the price change at the new units, so both effects add up to the
    whole change. Each week meets its earlier one by grouping, not by a join.
    """
    series = ["model_id", "channel", "prodkey", "geogkey", "Geogname", "variable"]
    units, price = nan_to_null("decomp_unit_adjust"), nan_to_null("net_price")
    rows = detail.where(is_sales("product", labels.sales_marker) & outside("var_map", labels.fit_and_residual_roles) & units.isNotNull() & price.isNotNull())
    weekly = rows.groupBy(*series, "week").agg(F.sum(units).alias("u"), F.max(price).alias("p"), F.max("mat").alias("mat"))
    now = F.struct("u", "p", "mat")
    both = weekly.select(*series, F.inline(F.array(
        F.struct("week", now.alias("now"), F.lit(None).cast("struct<u:double,p:double,mat:string>").alias("before")),
        F.struct(F.date_add("week", 364).alias("week"), F.lit(None).cast("struct<u:double,p:double,mat:string>").alias("now"), now.alias("before")))))
    both = both.groupBy(*series, "week").agg(F.max("now").alias("now"), F.max("before").alias("before")).where("now is not null and before is not null")
    total = lambda value, name: F.sum(F.expr(value)).alias(name)
    return both.groupBy(*series, F.col("now.mat").alias("mat")).agg(
        F.count(F.lit(1)).alias("weeks"), total("now.u * now.p", "revenue"), total("before.u * before.p", "prev_revenue"),
        total("(now.u - before.u) * before.p", "unit_effect"), total("now.u * (now.p - before.p)", "price_effect"))
