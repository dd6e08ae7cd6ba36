"""Credit traffic-driven sales back to the marketing that generated the traffic.

A traffic model explains each week's observed traffic by drivers; a sales
model explains sales by drivers and by traffic (the mediator driver). Within
one cell (model, channel, week, geography, product level):

- ``actual_weekly`` is the traffic series' observed traffic (role Actual);
- ``traffic_contri[d]`` is driver d's share of it, null when traffic is 0;
- ``traffic_weekly`` is the sales units the sales model credits to traffic;
- ``traffic_unit[d] = traffic_weekly * traffic_contri[d]`` for marketing
  drivers (roles outside the base roles), and ``traffic_mkt`` is their total;
- a sales driver's adjusted units are its own units plus ``traffic_unit``,
  and the mediator's adjusted units are its units minus ``traffic_mkt``.

Shares are neither clamped nor normalized. A null direct effect stays null
after adding indirect units, and the mediator's own share is subtracted but
never added, so a cell can lose units; ``unit_conservation`` measures that.
A marketing traffic driver with no sales row of its cell yields an extra row
holding only the cell keys, the variable and the five traffic columns.

Everything is computed with windows, never with self-joins. The rows are
sorted once within partitions by cell and driver; every window partitions by
the cell, or by the cell and driver, so that single sort serves all of them.
A standard table from ``standardize`` is already partitioned by cell and
is not shuffled again; any other input is shuffled once, on the cell keys.
A cell holds at most a few products times the model's driver columns once
cells that would multiply rows are set aside, so window groups stay small.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcredit.config import (
    CELL,
    DEFAULT_LABELS,
    REDISTRIBUTED_COLUMNS,
    STANDARD_COLUMNS,
    Labels,
)
from mixcredit.functions.columns import is_sales, is_traffic, nan_to_null, outside
from mixcredit.functions.sizing import broadcast_if_small
from mixcredit.operators.standardize import WIDE_COLUMNS, valued

POLICIES = ("quarantine", "error")

_KIND = "__kind"


def with_kinds(std: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """One row per row and model kind: a product naming both kinds enters both
    halves; a product of neither kind is dropped."""
    kinds = F.array_compact(
        F.array(
            F.when(is_traffic("product", labels.traffic_marker), F.lit("traffic")),
            F.when(is_sales("product", labels.sales_marker), F.lit("sales")),
        )
    )
    return std.withColumn(_KIND, F.explode(kinds))


def cell_conflict(labels: Labels = DEFAULT_LABELS):
    """Per-row flag, computed over the cell, of the structures that would
    multiply rows: two Actual traffic rows, two mediators, or two product
    keys of one kind."""
    cell = Window.partitionBy(*CELL)
    traffic = F.col(_KIND) == "traffic"
    sales = F.col(_KIND) == "sales"
    role = F.col("var_map")
    n_actual = F.count(F.when(traffic & (role == labels.actual_role), 1)).over(cell)
    n_mediator = F.count(F.when(sales & (role == labels.mediator_role), 1)).over(cell)

    def spread(kind):
        key = F.when(kind, F.col("prodkey"))
        return F.coalesce(F.min(key).over(cell) != F.max(key).over(cell), F.lit(False))

    return (n_actual > 1) | (n_mediator > 1) | spread(traffic) | spread(sales)


def _conflict_text():
    parts = [F.lit("cell would multiply rows in redistribution: ")]
    for k in CELL:
        parts += [F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL")), F.lit(" ")]
    return F.concat(*parts)


def _without_conflicts(rows: DataFrame, on_conflict: str) -> DataFrame:
    """Rows of the cells that are not flagged as ``__bad``."""
    if on_conflict not in POLICIES:
        raise ValueError(f"unknown conflict policy {on_conflict!r}; use one of {POLICIES}")
    if on_conflict == "error":
        return rows.filter(F.when(F.col("__bad"), F.raise_error(_conflict_text())).isNull())
    return rows.filter(~F.col("__bad"))


def redistribute(
    std: DataFrame,
    labels: Labels = DEFAULT_LABELS,
    on_conflict: str = "quarantine",
    null_direct_as_zero: bool = False,
    clustered_by_cell: bool = True,
) -> DataFrame:
    """Redistributed detail of every model in the standard table ``std``.

    ``on_conflict`` handles cells with two Actual traffic rows, two mediators
    or two products of one kind: ``"quarantine"`` leaves the cell out (see
    ``cell_key_conflicts``), ``"error"`` fails naming the cell. With
    ``null_direct_as_zero`` a null direct effect on a sales row counts as 0, so
    its indirect units are kept. Pass ``clustered_by_cell=False`` for a standard
    table that is not partitioned by cell (one read from storage, say).
    """
    base = list(labels.base_roles)
    role = F.col("var_map")
    traffic = F.col(_KIND) == "traffic"
    sales = F.col(_KIND) == "sales"
    marketing = outside(role, base)
    bump = F.col("decomp_unit_bump")
    zero = F.lit(0.0)
    cell = Window.partitionBy(*CELL)
    cellvar = Window.partitionBy(*CELL, "variable")

    if not clustered_by_cell:
        std = std.repartition(*CELL)
    rows = with_kinds(std, labels).sortWithinPartitions(*CELL, "variable")

    # With at most one Actual traffic row per cell, the cell's observed
    # traffic is its traffic series' observed traffic.
    totals = [
        F.sum(F.when(traffic & (role == labels.actual_role), F.coalesce(bump, zero)))
        .over(cell)
        .alias("__actual_weekly"),
        F.sum(F.when(sales & (role == labels.mediator_role), F.coalesce(bump, zero)))
        .over(cell)
        .alias("__traffic_weekly"),
    ]
    # The flag and the totals share one pass over each cell. A flagged
    # cell is dropped whole, so the totals of the cells kept are the same
    # as if they were taken after the filter.
    rows = rows.select("*", cell_conflict(labels).alias("__bad"), *totals)
    rows = _without_conflicts(rows, on_conflict)
    rows = rows.withColumn("__contri", F.when(traffic, F.try_divide(bump, F.col("__actual_weekly"))))
    rows = rows.withColumn(
        "__unit", F.when(traffic & marketing, F.col("__traffic_weekly") * F.col("__contri"))
    )
    rows = rows.withColumn(
        "__mkt", F.sum(F.when(traffic & marketing, F.coalesce(F.col("__unit"), zero))).over(cell)
    )

    # Copy the five traffic columns from the marketing traffic row of the same
    # cell and driver onto the sales rows, and note drivers without a sales row.
    donor = traffic & marketing

    def copied(c: str):
        return F.max(F.when(donor, F.col(c))).over(cellvar)

    rows = rows.select(
        "*",
        copied("__contri").alias("__c_contri"),
        copied("__actual_weekly").alias("__c_actual"),
        copied("__traffic_weekly").alias("__c_weekly"),
        copied("__unit").alias("__c_unit"),
        copied("__mkt").alias("__c_mkt"),
        F.max(F.when(sales, F.lit(True))).over(cellvar).alias("__has_sales"),
    )

    return _credited(rows, labels, null_direct_as_zero)


def _credited(rows: DataFrame, labels: Labels, null_direct_as_zero: bool) -> DataFrame:
    """Detail rows from long rows that carry their cell's totals (``__actual_weekly``,
    ``__traffic_weekly``, ``__mkt``), their own share and units (``__contri``,
    ``__unit``), and the same five of their driver's traffic row (``__c_...``)."""
    role, bump, zero = F.col("var_map"), F.col("decomp_unit_bump"), F.lit(0.0)
    traffic, sales = F.col(_KIND) == "traffic", F.col(_KIND) == "sales"
    donor = traffic & outside(role, list(labels.base_roles))
    orphan = donor & F.col("__has_sales").isNull()
    rows = rows.withColumn(
        "__variant",
        F.explode(F.when(orphan, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))),
    )
    is_orphan = F.col("__variant") == 1
    is_sales_row = sales & ~is_orphan
    is_traffic_row = traffic & ~is_orphan

    cell_keys = set(CELL) | {"variable"}

    def kept_on_orphan(c: str):
        return F.col(c) if c in cell_keys else F.when(~is_orphan, F.col(c))

    t_unit = F.coalesce(F.col("__c_unit"), zero)
    t_mkt = F.coalesce(F.col("__c_mkt"), zero)
    o_unit = F.coalesce(F.col("__unit"), zero)
    o_mkt = F.coalesce(F.col("__mkt"), zero)
    direct = F.coalesce(bump, zero) if null_direct_as_zero else bump
    sales_adjust = F.when(role == labels.mediator_role, direct - t_mkt).otherwise(direct + t_unit)

    out = rows.select(
        *[kept_on_orphan(c).alias(c) for c in STANDARD_COLUMNS],
        F.when(is_sales_row, F.col("__c_contri")).otherwise(F.col("__contri")).alias("traffic_contri"),
        F.when(is_sales_row, F.col("__c_actual"))
        .otherwise(F.col("__actual_weekly"))
        .alias("actual_weekly"),
        F.when(is_sales_row, F.col("__c_weekly"))
        .when(is_orphan, F.col("__traffic_weekly"))
        .alias("traffic_weekly"),
        F.when(is_sales_row, t_unit).when(is_orphan, o_unit).alias("traffic_unit"),
        F.when(is_sales_row, t_mkt).when(is_orphan, o_mkt).alias("traffic_mkt"),
        F.when(is_traffic_row, F.col("decomp_unit"))
        .when(is_sales_row, sales_adjust)
        .alias("decomp_unit_adjust"),
        is_traffic_row.alias("__traffic_row"),
    )
    adjust = F.col("decomp_unit_adjust")
    traffic_row = F.col("__traffic_row")
    return out.select(
        *REDISTRIBUTED_COLUMNS[:-2],
        F.when(traffic_row, F.col("decomp_value"))
        .otherwise(adjust * F.col("sold_price"))
        .alias("decomp_value_adjust"),
        F.when(traffic_row, F.col("decomp_value"))
        .otherwise(adjust * F.col("net_price"))
        .alias("decomp_NetRevenue_adjust"),
    )


def attribute_rows(
    wide: DataFrame,
    kept: DataFrame,
    drivers: list[str],
    labels: Labels = DEFAULT_LABELS,
    on_conflict: str = "quarantine",
    null_direct_as_zero: bool = False,
) -> DataFrame:
    """``redistribute`` straight from the wide rows of ``priced_rows``.

    A row's drivers stay together until the last step, so what is sorted by cell is
    one row per product, geography and week, not one per driver. All rows of a model
    have the same drivers. So a cell without conflicts that has observed traffic has
    a single traffic row, and its sales rows take over that row's units as an array.
    """
    role, cell = F.col("var_map"), Window.partitionBy(*CELL)
    credited = outside(role, labels.base_roles)
    # Per model, which drivers have a role: 1 or 0 for each driver column.
    flags = kept.groupBy("model_id").agg(*[
        F.array(*[F.max(F.when(here & (F.col("variable") == d), 1.0).otherwise(0.0)) for d in drivers]).alias(name)
        for name, here in (("__actual", role == labels.actual_role), ("__mediator", role == labels.mediator_role), ("__marketing", credited))
    ], *[F.count(F.when(role == r, 1)).alias(n) for r, n in ((labels.actual_role, "__n_actual"), (labels.mediator_role, "__n_mediator"))])

    units = [nan_to_null(F.col(f"`{d}`")) for d in drivers]
    total = lambda name: reduce(add, [F.get(name, F.lit(i)) * F.coalesce(u, F.lit(0.0)) for i, u in enumerate(units)])
    factor = F.when(is_traffic("product", labels.traffic_marker), 1.0).otherwise(F.col("bumpup_factor"))
    traffic, sales = F.col(_KIND) == "traffic", F.col(_KIND) == "sales"
    rows = with_kinds(wide, labels).join(broadcast_if_small(flags), "model_id")
    rows = rows.select(
        *WIDE_COLUMNS, _KIND, "__n_actual", "__n_mediator", F.array(*units).alias("__units"), total("__marketing").alias("__total"),
        F.when(F.col("__n_actual") > 0, total("__actual")).alias("__observed"),
        F.when(F.col("__n_mediator") > 0, F.coalesce(total("__mediator") * factor, F.lit(0.0))).alias("__mediated"),
    )
    of = lambda kind, c: F.when(kind, F.col(c))
    spread = lambda kind: F.coalesce(F.min(of(kind, "prodkey")).over(cell) != F.max(of(kind, "prodkey")).over(cell), F.lit(False))
    bad = (F.coalesce(F.sum(of(traffic, "__n_actual")).over(cell), F.lit(0)) > 1) | (F.coalesce(F.sum(of(sales, "__n_mediator")).over(cell), F.lit(0)) > 1)
    rows = rows.select(
        *WIDE_COLUMNS, _KIND, "__units", (bad | spread(traffic) | spread(sales)).alias("__bad"),
        F.sum(of(traffic, "__observed")).over(cell).alias("__actual_weekly"), F.sum(of(sales, "__mediated")).over(cell).alias("__traffic_weekly"),
        F.max(of(traffic, "__units")).over(cell).alias("__traffic_units"), F.max(of(traffic, "__total")).over(cell).alias("__total"),
        F.max(F.when(traffic, True)).over(cell).alias("__has_traffic"), F.max(F.when(sales, True)).over(cell).alias("__has_sales"),
    )
    rows = _without_conflicts(rows, on_conflict)

    observed, mediated = F.col("__actual_weekly"), F.col("__traffic_weekly")
    entries = F.array(*[F.struct(F.lit(d).alias("variable"), F.get("__units", F.lit(i)).alias("decomp_unit"), F.get("__traffic_units", F.lit(i)).alias("__donated"))
                        for i, d in enumerate(drivers)])
    carried = [*WIDE_COLUMNS, _KIND, "__actual_weekly", "__traffic_weekly", "__has_traffic", "__has_sales"]
    long = rows.select(*carried, F.coalesce(mediated * F.try_divide(F.col("__total"), observed), F.lit(0.0)).alias("__mkt"), F.inline(entries))
    long = valued(long.join(kept, ["model_id", "variable"]), labels)
    share = F.try_divide(F.col("decomp_unit_bump"), observed)
    donated = F.try_divide(F.col("__donated"), observed)
    from_traffic = lambda c: F.when(credited & F.col("__has_traffic"), c)
    long = long.withColumns({
        "__contri": F.when(traffic, share), "__unit": F.when(traffic & credited, mediated * share),
        "__c_contri": from_traffic(donated), "__c_actual": from_traffic(observed), "__c_weekly": from_traffic(mediated),
        "__c_unit": from_traffic(mediated * donated), "__c_mkt": from_traffic(F.col("__mkt")),
    })
    return _credited(long, labels, null_direct_as_zero)
