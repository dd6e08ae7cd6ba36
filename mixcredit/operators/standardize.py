"""Wide model exports to the long, priced standard decomposition.

Per model the current export rows lose their tracking columns and the driver
columns that are empty in every current row (judged before total rows go),
then the total-geography rows. Each remaining row and driver becomes one long
row, empty cells included, which picks up the driver's role and groups from
the variable map, the product's channel and kind from the product map, the
week's period labels from the calendar, and prices from the revenue sheet.
Sales units are scaled by the bump-up factor and valued at gross and net
price; traffic rows carry their units unchanged.

All joins that only need the row's identifiers run on the wide rows, before
the unpivot, so they move one row per product, geography and week instead of
one per driver. The wide rows are partitioned once, by ranges of models and
geographies, as soon as they are read: repeated rows
meet there and count once, the broadcast joins and the explode-based unpivot keep
that partitioning, and redistribution runs all of its windows without another
shuffle. Any later grouping by model and geography takes none either, sums over
weeks shrink before they are exchanged, and a table stored by
model can be written as the rows lie. The number of partitions follows the number of
long rows, so that a task's share fits in memory. Where a single geography has more rows
than that, the ranges also follow the geography key, product level and week, as far as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcredit.config import DEFAULT_LABELS, IDS, STANDARD_COLUMNS, Labels
from mixcredit.functions import sizing
from mixcredit.functions.columns import is_sales, is_traffic, null_safe_join
from mixcredit.functions.dates import parse_mdy, parse_ymd
from mixcredit.functions.sizing import broadcast_each_if_small, broadcast_if_small, largest_groups, partitions_for
from mixcredit.operators import lookups
from mixcredit.operators.calendar import prepare_calendar
from mixcredit.operators.prune import filled_drivers, kept_driver_names
from mixcredit.operators.unpivot import unpivot_drivers
from mixcredit.sources.tables import driver_columns

# What rows are partitioned by: columns of a cell that every series has, whatever its level.
PLACE = ("model_id", "Geogname")
# Further columns of a cell, by which a place is split if it has too many rows for a task.
WITHIN_PLACE = ("geogkey", "Prodlvl", "week")
PRODUCT_KEYS = ("model_id", "prodkey", "Geogname")
VARIABLE_KEYS = ("model_id", "var")
CALENDAR_KEYS = ("week",)
REVENUE_KEYS = ("model_id", "channel", "season", "week", "Geogname")
# What a wide row has besides its drivers.
WIDE_COLUMNS = ("model_id", *IDS, "channel", "product", "season", "year", "mat", "sold_price", "net_price", "bumpup_factor")
REVENUE_COLUMNS = REVENUE_KEYS + ("sold_price", "net_price", "bumpup_factor")


def revenue_lookup(revenue: DataFrame) -> DataFrame:
    """Revenue rows with a parsed week and only the columns prices are taken from."""
    return revenue.withColumn("week", parse_ymd("week")).select(*REVENUE_COLUMNS)


def variable_lookup(variable_map: DataFrame) -> DataFrame:
    return variable_map.select("model_id", "var", "var_map", "var_key", "group2", "group3", "group4")


def product_lookup(product_map: DataFrame) -> DataFrame:
    return product_map.select("model_id", "prodkey", "Geogname", "channel", "product")


def lookup_conflicts(
    variable_map: DataFrame, product_map: DataFrame, calendar: DataFrame, revenue: DataFrame
) -> DataFrame:
    """(lookup, model_id, key, rows) for every lookup key that maps to two different rows."""
    return (
        lookups.conflicts(variable_lookup(variable_map), VARIABLE_KEYS, "variable_map")
        .unionByName(lookups.conflicts(product_lookup(product_map), PRODUCT_KEYS, "product_map"))
        .unionByName(lookups.conflicts(prepare_calendar(calendar), CALENDAR_KEYS, "calendar"))
        .unionByName(lookups.conflicts(revenue_lookup(revenue), REVENUE_KEYS, "revenue"))
    )


def parsed_weeks(current: DataFrame) -> DataFrame:
    """Current wide rows with ``week`` parsed from month/day/year text."""
    return current.withColumn("week_text", F.col("week")).withColumn("week", parse_mdy("week"))


def valued(long: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Scale units and value them: traffic units pass through, sales units are bumped and priced."""
    traffic = is_traffic("product", labels.traffic_marker)
    sales = is_sales("product", labels.sales_marker)
    unit = F.col("decomp_unit")
    bump = unit * F.col("bumpup_factor")
    return long.select(
        *[c for c in long.columns],
        F.when(traffic, unit).when(sales, bump).alias("decomp_unit_bump"),
        F.when(traffic, unit).when(sales, bump * F.col("sold_price")).alias("decomp_value"),
        F.when(traffic, unit).when(sales, bump * F.col("net_price")).alias("decomp_NetRevenue"),
    )


def priced_rows(
    current: DataFrame,
    variable_map: DataFrame,
    product_map: DataFrame,
    calendar: DataFrame,
    revenue: DataFrame,
    labels: Labels = DEFAULT_LABELS,
    on_conflict: str = "quarantine",
    cluster_by_cell: bool = True,
    bound: DataFrame | None = None,
    repeats: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The wide rows that are attributed, with kind, periods and prices, and the
    drivers that each model keeps, with their roles (see ``standardize``)."""
    bound = current if bound is None else bound
    drivers = kept_driver_names(driver_columns(current), labels)
    vm = lookups.resolve(variable_lookup(variable_map), VARIABLE_KEYS, "variable_map", on_conflict)
    pm = lookups.resolve(product_lookup(product_map), PRODUCT_KEYS, "product_map", on_conflict)
    cal = lookups.resolve(prepare_calendar(calendar), CALENDAR_KEYS, "calendar", on_conflict)
    rev = lookups.resolve(revenue_lookup(revenue), REVENUE_KEYS, "revenue", on_conflict)

    # Drivers a model keeps: mapped, not excluded, and filled in some current row.
    kept = vm.filter(F.col("var_map") != labels.exclude_role).join(
        filled_drivers(current, drivers).withColumnRenamed("variable", "var"),
        ["model_id", "var"],
        "inner",
    )

    wide = parsed_weeks(current)
    wide = wide.filter(
        (F.col("Geogname") != labels.total_geography) & F.col("week").isNotNull()
    )
    if on_conflict == "reject_model":
        rejected = lookup_conflicts(variable_map, product_map, calendar, revenue).select(
            "model_id"
        ).filter(F.col("model_id").isNotNull()).distinct()
        # At most one row per lookup row, so the lookups' row counts bound it.
        lookup_rows = (
            variable_map.select("model_id")
            .unionByName(product_map.select("model_id"))
            .unionByName(revenue.select("model_id"))
            .unionByName(calendar.select(F.lit(None).cast("string").alias("model_id")))
        )
        wide = wide.join(broadcast_if_small(rejected, bound=lookup_rows), "model_id", "left_anti")
    if repeats:
        wide = by_cell(wide, len(drivers), bound).dropDuplicates()

    # Each resolved lookup has at most as many rows as its input table (the
    # kept drivers at most as many as the variable map), so the input tables'
    # row counts bound the broadcasts; they are taken in one job.
    kept = kept.withColumnRenamed("var", "variable")
    sides = [(pm, product_map), (cal, calendar), (rev, revenue), (kept, variable_map)]
    *found, kept = broadcast_each_if_small(sides)
    for side, keys in zip(found, (PRODUCT_KEYS, CALENDAR_KEYS, REVENUE_KEYS)):
        wide = null_safe_join(wide, side, keys)
    # A lookup too large to broadcast moves the rows away from their cells.
    moved = any(side is lookup for side, (lookup, _) in zip(found, sides))
    if cluster_by_cell and (moved or not repeats):
        wide = by_cell(wide, len(drivers), bound)
    return wide, kept


def by_cell(wide: DataFrame, drivers: int, bound: DataFrame) -> DataFrame:
    """Wide rows partitioned by ranges of models and geographies, so that a cell lies
    together with all of its weeks, unless a geography is too large for one task."""
    largest = largest_groups(bound, [*PLACE, *WITHIN_PLACE[:-1]], len(PLACE))
    split = [c for c, rows in zip(WITHIN_PLACE, largest) if rows * drivers > sizing.GROUP_ROWS]
    return wide.repartitionByRange(partitions_for(bound, drivers), *PLACE, *split)


def standardize(
    current: DataFrame,
    variable_map: DataFrame,
    product_map: DataFrame,
    calendar: DataFrame,
    revenue: DataFrame,
    labels: Labels = DEFAULT_LABELS,
    on_conflict: str = "quarantine",
    cluster_by_cell: bool = True,
    bound: DataFrame | None = None,
    repeats: bool = False,
) -> DataFrame:
    """The standard long table of every model in ``current``.

    ``current`` holds the current export rows (see ``attributable_exports``) of any
    number of models; lookups are scoped by ``model_id`` (the calendar is
    shared). Null keys match null keys in every join. Rows whose week text is
    not a date are left out here and reported by ``quarantined_rows``.
    ``on_conflict`` says what happens to lookup keys that map to two
    different rows (see ``mixcredit.operators.lookups``). ``bound`` is the stored
    table that ``current`` was taken from; without it, ``current`` is counted.
    With ``repeats``, ``current`` may repeat rows (see ``filled_exports``), which count
    once; they are found where a cell's rows meet, without a shuffle of their own.
    """
    wide, kept = priced_rows(current, variable_map, product_map, calendar, revenue, labels, on_conflict, cluster_by_cell, bound, repeats)
    long = unpivot_drivers(wide, WIDE_COLUMNS, kept_driver_names(driver_columns(current), labels))
    long = long.join(kept, ["model_id", "variable"], "inner")
    return valued(long, labels).select(*STANDARD_COLUMNS)


def quarantined_rows(current: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Current wide rows that standardization sets aside, with a ``reason``.

    ``bad_week``: the week text is not a month/day/year date. Total and null
    geography rows are dropped by design and not quarantined.
    """
    wide = parsed_weeks(current)
    keep = F.col("Geogname") != labels.total_geography
    return (
        wide.filter(keep & F.col("week").isNull())
        .drop("week")
        .withColumnRenamed("week_text", "week")
        .withColumn("reason", F.lit("bad_week"))
    )
