"""Broadcast a join side only after its size has been checked.

A side is broadcast when it has at most ``max_rows`` rows and at most
``max_bytes`` bytes, both measured on the data rather than estimated from
statistics. One job measures every side of a join plan together and reads
at most ``max_rows + 1`` rows of each, so the check costs bounded work
however large a side turns out to be. A side over either limit is left to
the planner as a shuffle join, which AQE can still turn into a broadcast at
runtime once real sizes are known.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


# Long rows that one task sorts or groups in memory, and those worth a task of their own.
TASK_ROWS = 250_000
LEAST_TASK_ROWS = 50_000
# Long rows of one group that may lie together; a larger one is dealt to several tasks.
GROUP_ROWS = 500_000


def partitions_for(bound: DataFrame, rows_each: int) -> int:
    """Partitions for rows that grow to ``rows_each`` rows each within their task, so
    that a task's share stays the same however large the table is. ``bound`` is a
    frame with at least as many rows, best a stored table, whose rows are quick to count."""
    rows = bound.count() * rows_each
    cores = bound.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(rows / TASK_ROWS), min(cores, rows // LEAST_TASK_ROWS))


def largest_groups(df: DataFrame, columns: list[str], first: int) -> list[int]:
    """Rows of the largest group by the first ``first`` of ``columns``, then by one column
    more each, up to all of them. One job counts them all."""
    level = F.grouping_id().alias("level")
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).rollup(*columns).agg(level, F.sum("n").alias("n"))
    found = {r["level"]: r["n"] for r in groups.groupBy("level").agg(F.max("n").alias("n")).collect()}
    return [found.get((1 << len(columns) - k) - 1, 0) for k in range(first, len(columns) + 1)]


def row_bytes(df: DataFrame) -> Column:
    """Bytes one row of ``df`` takes as a Spark row: a word per field plus
    the header, and the bytes of every text, binary or nested value."""
    size = F.lit(8 + 8 * len(df.schema.fields)).cast("long")
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(c), F.lit(0))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))
    return size


def _tagged_union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def measured_sizes(frames: list[DataFrame], max_rows: int) -> list[tuple[int, int | None]]:
    """(rows, bytes) of each frame, in one job that reads at most
    ``max_rows + 1`` rows of each; bytes are None for frames over ``max_rows``."""
    measured = _tagged_union(
        [f.limit(max_rows + 1).select(F.lit(i).alias("__side"), row_bytes(f).alias("__bytes"))
         for i, f in enumerate(frames)]
    ).groupBy("__side").agg(F.count(F.lit(1)).alias("n"), F.sum("__bytes").alias("b"))
    found = {r["__side"]: (r["n"], r["b"] or 0) for r in measured.collect()}
    sizes = []
    for i in range(len(frames)):
        n, b = found.get(i, (0, 0))
        sizes.append((n, b if n <= max_rows else None))
    return sizes


def broadcast_each_if_small(
    sides: list[tuple[DataFrame, DataFrame]],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> list[DataFrame]:
    """Hint a broadcast for each side within both limits, checked together.

    Each pair is (side, bound): ``bound`` is a frame with at least as many
    rows as the side and at least as many bytes per row, such as the lookup
    table a side is cleaned from. Measuring the bound instead of the side
    keeps the check to plain scans of the small tables, never the job that
    produces the side. All bounds are measured in one job.
    """
    if not sides:
        return []
    sizes = measured_sizes([bound for _, bound in sides], max_rows)
    return [
        F.broadcast(df) if b is not None and n <= max_rows and b <= max_bytes else df
        for (df, _), (n, b) in zip(sides, sizes)
    ]


def fits_broadcast(
    df: DataFrame,
    bound: DataFrame | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """Whether ``df`` (measured through ``bound`` when given) is within both limits."""
    [(n, b)] = measured_sizes([df if bound is None else bound], max_rows)
    return b is not None and n <= max_rows and b <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bound: DataFrame | None = None,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``broadcast_each_if_small`` for one side; ``bound`` defaults to the side itself."""
    return broadcast_each_if_small([(df, df if bound is None else bound)], max_rows, max_bytes)[0]
