"""The week dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.functions.dates import parse_ymd


def prepare_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar rows with ``week`` as a DATE; repeated rows are kept."""
    return calendar.select(
        parse_ymd("week").alias("week"),
        F.col("season").cast("string").alias("season"),
        F.col("year").cast("int").alias("year"),
        F.col("mat").cast("string").alias("mat"),
    )
