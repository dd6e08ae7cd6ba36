"""Published reports: weekly detail, period summary and actual versus predicted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcredit.config import (
    DEFAULT_LABELS,
    DETAIL_ORDER,
    FIT_KEYS,
    FIT_MEASURES,
    SUMMARY_KEYS,
    SUMMARY_MEANS,
    SUMMARY_SUMS,
    Labels,
)
from mixcredit.functions.columns import mean_or_null, sum0


def label_metric(df: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """``metric`` is 'Traffic' when the product *name* contains the traffic
    marker, otherwise 'Sales Unit', also for a null name."""
    traffic = F.coalesce(F.col("Prodname").contains(labels.traffic_marker), F.lit(False))
    return df.withColumn(
        "metric", F.when(traffic, F.lit(labels.traffic_marker)).otherwise(F.lit(labels.sales_marker))
    )


def order_columns(df: DataFrame, first=DETAIL_ORDER) -> DataFrame:
    """Move ``first`` to the front; every other column follows in its order."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)


def weekly_detail(redistributed: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """The detail report: all models' redistributed rows, labelled by metric,
    in the fixed reporting column order (``model_id`` follows)."""
    return order_columns(label_metric(redistributed, labels))


def period_summary(detail: DataFrame) -> DataFrame:
    """Weeks collapsed into season and annual-period totals per product,
    geography and driver, across models. Sums are 0 when every value is null;
    means are unweighted and null when every value is null. ``traffic_mkt``
    is summed as stored, although it repeats a cell total on each row."""
    aggs = [sum0(c).alias(c) for c in SUMMARY_SUMS] + [mean_or_null(c).alias(c) for c in SUMMARY_MEANS]
    return detail.groupBy(*SUMMARY_KEYS).agg(*aggs)


def model_fit(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Actual against predicted units and revenue per channel, geography,
    product and week, across models, ordered for reading.

    One conditional aggregation replaces a group-then-pivot: a measure of a
    role is null when the group has no row of that role and 0 when all its
    values are null.
    """
    return _in_reading_order(_fit_rows(detail, labels).groupBy(*FIT_KEYS).agg(*_fit_sums(labels)))


def _fit_rows(detail: DataFrame, labels: Labels) -> DataFrame:
    return detail.filter(F.col("variable").isin(list(labels.fit_variables)))


def _fit_sums(labels: Labels) -> list[Column]:
    return [
        F.sum(F.when(F.col("var_map") == role, F.coalesce(F.col(source), F.lit(0.0)))).alias(f"{name}_{role}")
        for name, source in FIT_MEASURES
        for role in labels.fit_roles
    ]


def _in_reading_order(fit: DataFrame) -> DataFrame:
    return fit.orderBy(
        *[F.col(c).asc_nulls_last() for c in ("channel", "metric", "product", "Geogname", "week")]
    )


# Each model's part of a report, as sums and counts that add up across models.

def summary_parts(detail: DataFrame) -> DataFrame:
    """Each model's part of the period summary; a mean is kept as its sum and count."""
    means = [agg for c in SUMMARY_MEANS for agg in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count"))]
    return detail.groupBy("model_id", *SUMMARY_KEYS).agg(*[sum0(c).alias(c) for c in SUMMARY_SUMS], *means)


def merged_summary(parts: DataFrame) -> DataFrame:
    """The period summary of all models whose parts are given."""
    means = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(c) for c in SUMMARY_MEANS]
    return parts.groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in SUMMARY_SUMS], *means)


def fit_parts(detail: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Each model's part of the fit report."""
    return _fit_rows(detail, labels).groupBy("model_id", *FIT_KEYS).agg(*_fit_sums(labels))


def merged_fit(parts: DataFrame) -> DataFrame:
    """The fit report of all models whose parts are given."""
    measures = [c for c in parts.columns if c not in ("model_id", *FIT_KEYS)]
    return _in_reading_order(parts.groupBy(*FIT_KEYS).agg(*[F.sum(c).alias(c) for c in measures]))
