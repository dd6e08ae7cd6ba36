"""Null-aware aggregates, null-safe joins and model-kind predicates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Blank and NaN cells both mean 'no value'; Spark sums propagate NaN."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def sum0(col: Column | str) -> Column:
    """Sum that skips nulls and is 0 when every value is null."""
    return F.coalesce(F.sum(_c(col)), F.lit(0.0))


def mean_or_null(col: Column | str) -> Column:
    """Unweighted mean that skips nulls and is null when every value is null."""
    return F.avg(_c(col))


def outside(col: Column | str, values: Iterable[str]) -> Column:
    """True unless the value is in ``values``; a null value counts as outside."""
    return ~F.coalesce(_c(col).isin(list(values)), F.lit(False))


def is_traffic(product: Column | str, marker: str) -> Column:
    return F.coalesce(_c(product).contains(marker), F.lit(False))


def is_sales(product: Column | str, marker: str) -> Column:
    return F.coalesce(_c(product).contains(marker), F.lit(False))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | Sequence[tuple[str, str]],
    how: str = "left",
) -> DataFrame:
    """Equi-join where null keys match each other.

    ``keys`` holds names shared by both sides, or (left, right) name pairs.
    The right side's key columns are dropped from the result, so the output
    carries the left side's keys. Null-safe keys still plan as hash joins.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in keys]
    renamed = right
    for _, r in pairs:
        renamed = renamed.withColumnRenamed(r, f"__rk_{r}")
    cond = None
    for l, r in pairs:
        term = left[l].eqNullSafe(renamed[f"__rk_{r}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__rk_{r}" for _, r in pairs])
