"""Driver columns that the standard table leaves out, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.config import DEFAULT_LABELS, Labels


def tracking_columns(drivers: list[str], labels: Labels = DEFAULT_LABELS) -> list[str]:
    """Current- and previous-period tracking copies: names containing a marker anywhere."""
    return [c for c in drivers if any(m in c for m in labels.tracking_markers)]


def kept_driver_names(drivers: list[str], labels: Labels = DEFAULT_LABELS) -> list[str]:
    tracking = set(tracking_columns(drivers, labels))
    return [c for c in drivers if c not in tracking]


def driver_fill(current: DataFrame, drivers: list[str]) -> DataFrame:
    """(model_id, variable, filled): ``filled`` is true when some current row of
    the model holds a value in the driver column, null otherwise.

    Null and NaN cells are both empty. Judged on all current rows, total rows
    included. One wide aggregate per model; partial aggregation keeps it to a
    row per model and task before the shuffle, however large a model is. The
    aggregate is a ``max``, which repeated rows cannot change, so the optimizer
    drops the exact-duplicate removal beneath it and no second shuffle of the
    fact is planned for this check.
    """
    flags = current.groupBy("model_id").agg(
        *[
            F.max(F.when(F.col(f"`{c}`").isNotNull() & ~F.isnan(F.col(f"`{c}`")), F.lit(True))).alias(c)
            for c in drivers
        ]
    )
    return flags.unpivot(["model_id"], [F.col(f"`{c}`") for c in drivers], "variable", "filled")


def empty_driver_columns(current: DataFrame, drivers: list[str]) -> DataFrame:
    """(model_id, column_name) of driver columns empty in every current row of the model."""
    return (
        driver_fill(current, drivers)
        .filter(F.col("filled").isNull())
        .select("model_id", F.col("variable").alias("column_name"))
    )


def filled_drivers(current: DataFrame, drivers: list[str]) -> DataFrame:
    """(model_id, variable) of driver columns with a value in some current row."""
    return driver_fill(current, drivers).filter(F.col("filled")).select("model_id", "variable")
