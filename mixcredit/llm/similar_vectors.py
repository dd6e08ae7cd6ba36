"""Near-duplicate vectors by an exact metric range join.

On vectors of length one, a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``. Pivots drawn from the vectors partition them into cells by
nearest pivot. By the triangle inequality, a vector can only link into a cell
whose pivot is at most ``r`` plus the cell's radius away, and at most ``2r``
farther than its own pivot; it visits exactly those cells, and each cell is
joined on its own. Crowded cells are split, so a cell's residents always fit a
task, and visitors stream past them.

Vectors without structure lie about equally far from every pivot; then every
cell is visited by half of all vectors and the work is that of comparing all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.llm.components import connected_components
from mixcredit.llm.frames import stored

RESIDENTS = 4096
PIVOTS = 1024
VISITORS = 1024


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one in double precision, and which rows they
    came from. Null, empty and zero vectors and those with null or non-finite
    components are left out."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    flat = column.flatten()
    values = np.asarray(flat.cast(pa.float64()).fill_null(np.nan))
    width = int(sizes.max(initial=0))
    begins = np.cumsum(sizes) - sizes
    full = np.flatnonzero(sizes > 0)
    table = np.zeros((len(full), width))
    if len(full) and (sizes[full] == width).all():
        table = values.reshape(-1, width)
    else:
        for i, row in enumerate(full):
            table[i, :sizes[row]] = values[begins[row]:begins[row] + sizes[row]]
    finite = np.isfinite(table).all(axis=1) & (table != 0).any(axis=1)
    table = table[finite] / np.abs(table[finite]).max(axis=1, keepdims=True, initial=0)
    return table / np.linalg.norm(table, axis=1, keepdims=True), full[finite]


def _widened(table: np.ndarray, width: int) -> np.ndarray:
    return np.pad(table, ((0, 0), (0, max(0, width - table.shape[1]))))


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(x.shape[1], pivots.shape[1])
    return np.sqrt(np.maximum(0, 2 - 2 * _widened(x, width) @ _widened(pivots, width).T))


def _homes(pivots: np.ndarray):
    """The nearest pivot of every usable vector, and the distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = unit_rows(batch.column(1))
            far = _distances(x, pivots)
            near = far.argmin(axis=1) if len(x) else np.empty(0, np.int64)
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(near.astype(np.int32)),
                                   pa.array(far[np.arange(len(x)), near])], ["vec_id", "embedding", "pivot", "far"])

    return run


def _visits(pivots: np.ndarray, radius: np.ndarray, parts: np.ndarray, reach: float):
    """Every vector as resident of its own cell and visitor of others."""
    first = np.cumsum(parts) - parts
    cell_pivot = np.repeat(np.arange(len(parts)), parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _ = unit_rows(batch.column(1))
            home, far = np.asarray(batch.column(2)), np.asarray(batch.column(3))
            cell = first[home] + np.asarray(batch.column(4)) % parts[home]
            away = _distances(x, pivots)
            meets = (away <= radius + reach + 1e-9) & (away <= far[:, None] + 2 * reach + 1e-9)
            row, at = np.nonzero(meets[:, cell_pivot])
            # Of two cells that meet, the vectors of one visit the other: which one alternates.
            own = cell[row]
            goes = (own != at) & ((own < at) ^ ((own + at) % 2 == 1))
            row, at = np.r_[np.arange(len(x)), row[goes]], np.r_[cell, at[goes]]
            visitor = np.arange(len(row)) >= len(x)
            for i in range(0, len(row), 20_000):
                take = pa.array(row[i:i + 20_000])
                yield pa.record_batch([pa.array(at[i:i + 20_000].astype(np.int32)), pa.array(visitor[i:i + 20_000]), batch.column(0).take(take),
                                       batch.column(1).take(take)], ["cell", "visitor", "vec_id", "embedding"])

    return run


def _tied(near: np.ndarray) -> list[tuple[int, int]]:
    """A few pairs (row, column) that connect whatever the true entries connect."""
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    part = near[np.ix_(rows, columns)]
    label, pairs = np.arange(len(rows)), []
    for j in range(part.shape[1]):
        held = np.flatnonzero(part[:, j])
        _, new = np.unique(label[held], return_index=True)
        pairs += [(rows[held[k]], columns[j]) for k in new.tolist()]
        if len(new) > 1:
            label[np.isin(label, label[held])] = label[held[0]]
    return pairs


def _joined(least: float):
    """Count links and tie linked vectors together, cell by cell. Rows come
    sorted, each cell's residents before its visitors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, table = None, np.empty(0, np.int64), np.empty((0, 0))

        def linked(who, x, inside):
            width = max(x.shape[1], table.shape[1])
            near = _widened(x, width) @ _widened(table, width).T >= least
            if inside:
                near &= np.arange(len(table) - len(x), len(table))[:, None] > np.arange(len(table))
            pairs = _tied(near)
            counts = np.r_[near.sum(axis=1), near.sum(axis=0)]
            both = np.r_[who, ids]
            some = np.flatnonzero(counts)
            a, b = [who[i] for i, _ in pairs], [ids[j] for _, j in pairs]
            nothing = [None] * len(a)
            return pa.record_batch([pa.array([*both[some].tolist(), *a], pa.int64()), pa.array([*[None] * len(some), *b], pa.int64()),
                                    pa.array([*counts[some].tolist(), *nothing], pa.int64())], ["a", "b", "n"])

        for batch in batches:
            for start in range(0, batch.num_rows, VISITORS):
                part = batch.slice(start, VISITORS)
                cells, visitor = np.asarray(part.column(0)), np.asarray(part.column(1))
                cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(visitor.astype(np.int8)) != 0)) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cells)]):
                    own = part.slice(a, b - a)
                    x, _ = unit_rows(own.column(3))
                    who = np.asarray(own.column(2))
                    if cells[a] != cell:
                        cell, ids, table = cells[a], np.empty(0, np.int64), np.empty((0, x.shape[1]))
                    if not visitor[a]:
                        width = max(x.shape[1], table.shape[1])
                        ids, table = np.r_[ids, who], np.r_[_widened(table, width), _widened(x, width)]
                    yield linked(who, x, not visitor[a])

    return run


def similar_vectors(vectors: DataFrame, folder: str, cosine: float = 0.9) -> DataFrame:
    """Links between vectors (vec_id, embedding) of at least ``cosine``.

    Returns a row per row of ``vectors``: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links, itself included)
    and kept (whether that is the vector itself). Vectors that are null, empty or
    zero or hold null or non-finite components have no links, and neither have
    rows with a null vec_id. Shorter vectors count as padded with zeros. Rows that
    repeat a vec_id share one result, in which each counts as a vector of its own.
    An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where("vec_id is not null and size(embedding) > 0")
    n = usable.count()
    k = min(PIVOTS, max(1, n // RESIDENTS))
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(k).toArrow()["embedding"].combine_chunks()
    pivots, _ = unit_rows(drawn)
    if not len(pivots):
        pivots = np.ones((1, 1))
    reach = float(np.sqrt(2 - 2 * cosine))
    homes = stored(usable.mapInArrow(_homes(pivots), "vec_id long, embedding array<double>, pivot int, far double"), folder, "homes")
    radius, parts = np.full(len(pivots), -10.0), np.ones(len(pivots), np.int64)
    for pivot, far, size in homes.groupBy("pivot").agg(F.max("far"), F.count(F.lit(1))).collect():
        radius[pivot], parts[pivot] = far, -(-size // RESIDENTS)
    cells = homes.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))).mapInArrow(
        _visits(pivots, radius, parts, reach), "cell int, visitor boolean, vec_id long, embedding array<double>")
    met = cells.repartition(int(parts.sum()), "cell").sortWithinPartitions("cell", "visitor")
    found = stored(met.mapInArrow(_joined(cosine), "a long, b long, n long"), folder, "links")
    components = connected_components(found.where("b is not null").select("a", "b"), folder)
    counts = found.where("n is not null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    out = rows.select("vec_id").join(counts, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
