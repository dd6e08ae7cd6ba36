"""Jobs that describe and check the model exports and lookups."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from mixcredit.config import IDS
from mixcredit.operators import checks, lookups
from mixcredit.operators.calendar import prepare_calendar
from mixcredit.operators.prune import empty_driver_columns as empty_columns
from mixcredit.operators.standardize import (
    CALENDAR_KEYS,
    lookup_conflicts,
    revenue_lookup,
)
from mixcredit.operators.unpivot import unpivot_drivers as unpivot
from mixcredit.sources import exports
from mixcredit.sources.tables import Tables, driver_columns


def route_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every export file with its model, lock and current flags and row count."""
    return exports.route_models(Tables(spark, folder).decomp)


def current_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each model's latest non-lock export, once each, all columns unchanged."""
    return exports.current_exports(Tables(spark, folder).decomp)


def route_by_path_pattern(spark: SparkSession, folder: str, patterns: dict[str, str] | None = None) -> DataFrame:
    """The file each pattern finds by its full path; by default one pattern per model, its id."""
    decomp = Tables(spark, folder).decomp
    if patterns is None:
        patterns = {r["model_id"]: re.escape(r["model_id"]) for r in decomp.select("model_id").distinct().collect()}
    return exports.route_by_pattern(decomp, patterns)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks missing inside each product's weekly series per geography."""
    return checks.series_gaps(exports.current_rows(Tables(spark, folder).decomp))


def unpivot_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver column of the current rows as one long row per row and driver."""
    decomp = Tables(spark, folder).decomp
    return unpivot(exports.current_exports(decomp), ["model_id", *IDS], driver_columns(decomp))


def classify_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's driver columns with role, spend key, groups and status."""
    t = Tables(spark, folder)
    return checks.classify_drivers(t.decomp, driver_columns(t.decomp), t.variable_map)


def tracking_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking copies (current / previous period) each model drops."""
    decomp = Tables(spark, folder).decomp
    return checks.tracking_column_list(decomp, driver_columns(decomp))


def empty_driver_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Driver columns empty in all of a model's current rows, total rows included."""
    decomp = Tables(spark, folder).decomp
    return empty_columns(exports.current_exports(decomp), driver_columns(decomp))


def parse_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct week text of the four dated tables with its parsed date."""
    t = Tables(spark, folder)
    return checks.parse_weeks(t.decomp, t.revenue, t.calendar, t.spending)


def cross_model_driver_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Driver columns that different models map to different roles."""
    return checks.cross_model_driver_roles(Tables(spark, folder).variable_map)


def superseded_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each model's latest export revised its previous export's observed units."""
    return checks.superseded_export_changes(Tables(spark, folder).decomp)


def product_kind_check(spark: SparkSession, folder: str) -> DataFrame:
    """Product mappings of neither kind or with a label that contradicts the name."""
    t = Tables(spark, folder)
    return checks.product_kind_check(exports.current_exports(t.decomp), t.product_map)


def spend_line_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Spend lines that cannot be attached, per problem."""
    return checks.spend_line_issues(Tables(spark, folder).spending)


def lookup_conflict_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys that map to two different rows; standardization sets them aside."""
    t = Tables(spark, folder)
    return lookup_conflicts(t.variable_map, t.product_map, t.calendar, t.revenue)


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, counts of the input problems standardization drops, quarantines or rejects."""
    t = Tables(spark, folder)
    decomp = t.decomp
    current_all = exports.current_rows(decomp)
    rev = revenue_lookup(t.revenue)
    cal = lookups.resolve(prepare_calendar(t.calendar), CALENDAR_KEYS, "calendar", "quarantine")
    conflicts = lookup_conflicts(t.variable_map, t.product_map, t.calendar, t.revenue)
    return checks.validate_inputs(
        decomp, current_all, driver_columns(decomp), t.variable_map, t.product_map, rev, cal, conflicts
    )
