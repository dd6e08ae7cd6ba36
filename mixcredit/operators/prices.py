"""Missing prices and unit factors taken from neighbouring weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.config import DEFAULT_LABELS, Labels
from mixcredit.functions.columns import is_sales, nan_to_null, null_safe_join, outside, sum0
from mixcredit.functions.sizing import broadcast_if_small

SERIES = ("model_id", "channel", "Geogname")
PRICES = ("bumpup_factor", "sold_price", "net_price")
TOTAL_KEYS = ("model_id", "channel", "mat", "variable")


def known_prices(revenue: DataFrame) -> DataFrame:
    """Per model, channel and geography, each price's known weeks as an array of (week, value).

    ``revenue`` has parsed weeks. A week with two different values of a price has
    none. An array has at most one entry a week, so it stays short however many
    rows repeat.
    """
    filled = revenue.where("week is not null").select(*SERIES, "week", *[nan_to_null(p).alias(p) for p in PRICES])
    weekly = filled.groupBy(*SERIES, "week").agg(
        *[F.when(F.min(p) == F.max(p), F.min(p)).alias(p) for p in PRICES]
    )
    points = [F.collect_list(F.when(F.col(p).isNotNull(), F.struct("week", F.col(p).alias("value")))).alias(f"__{p}") for p in PRICES]
    return weekly.groupBy(*SERIES).agg(*points)


def fill_prices(rows: DataFrame, revenue: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """``rows`` with each missing price of a sales product filled from ``revenue``.

    The value comes from the latest week up to the row's own that has one, else
    from the earliest later week; without any it stays missing. Seasons don't matter.
    """
    return fill_from(rows, broadcast_if_small(known_prices(revenue)), labels)


def fill_from(rows: DataFrame, known: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """``fill_prices`` from the result of ``known_prices``."""
    joined = null_safe_join(rows, known, SERIES)

    def filled(p: str):
        points = F.col(f"__{p}")
        before = F.array_max(F.filter(points, lambda x: x["week"] <= F.col("week")))
        after = F.array_min(F.filter(points, lambda x: x["week"] > F.col("week")))
        value = F.coalesce(nan_to_null(p), before["value"], after["value"])
        return F.when(is_sales("product", labels.sales_marker), value).otherwise(F.col(p)).alias(p)

    return joined.select(*[filled(c) if c in PRICES else F.col(f"`{c}`") for c in rows.columns])


def filled_against_given(filled: DataFrame, given: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Units and net revenue of each sales driver per annual period, from the
    attributed rows with filled prices and from those with the given ones."""
    measures = {"units": "decomp_unit_adjust", "net_revenue": "decomp_NetRevenue_adjust"}
    names = [*measures, *[f"given_{m}" for m in measures]]

    def side(df: DataFrame, prefix: str) -> DataFrame:
        rows = df.where(is_sales("product", labels.sales_marker) & outside("var_map", labels.fit_and_residual_roles))
        values = {prefix + m: nan_to_null(c) for m, c in measures.items()}
        return rows.select(*TOTAL_KEYS, *[values.get(n, F.lit(None).cast("double")).alias(n) for n in names])

    return side(filled, "").unionByName(side(given, "given_")).groupBy(*TOTAL_KEYS).agg(*[sum0(n).alias(n) for n in names])
