"""Column-level helpers: date parsing, null-aware aggregates and predicates."""

from mixcredit.functions.dates import parse_mdy, parse_ymd
from mixcredit.functions.columns import (
    sum0,
    mean_or_null,
    nan_to_null,
    null_safe_join,
    is_sales,
    is_traffic,
    outside,
)

__all__ = [
    "parse_mdy",
    "parse_ymd",
    "sum0",
    "mean_or_null",
    "nan_to_null",
    "null_safe_join",
    "is_sales",
    "is_traffic",
    "outside",
]
