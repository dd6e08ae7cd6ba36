"""Wide driver columns to long (variable, decomp_unit) rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.functions.columns import nan_to_null


def unpivot_drivers(
    wide: DataFrame, id_columns: Sequence[str], drivers: Sequence[str]
) -> DataFrame:
    """One row per wide row and driver; empty cells are kept as null rows.

    Written as ``explode`` over an array of structs rather than
    ``DataFrame.unpivot``: the generator keeps the wide rows' hash
    partitioning, so a frame partitioned by cell before the unpivot stays
    partitioned by cell after it and later windows need no second shuffle of
    the (much longer) long rows. NaN cells become null.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(d).alias("variable"),
                nan_to_null(F.col(f"`{d}`").cast("double")).alias("decomp_unit"),
            )
            for d in drivers
        ]
    )
    return wide.select(*id_columns, F.explode(entries).alias("__d")).select(
        *id_columns, "__d.variable", "__d.decomp_unit"
    )
