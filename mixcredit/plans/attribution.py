"""The attribution run: standard table, redistributed detail and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcredit.config import DEFAULT_LABELS, Labels
from mixcredit.functions.columns import sum0
from mixcredit.functions.sizing import broadcast_if_small
from mixcredit.operators import analysis, checks, prices, spend, steps
from mixcredit.operators.calendar import prepare_calendar as calendar_dimension
from mixcredit.operators.standardize import revenue_lookup
from mixcredit.operators.prune import kept_driver_names
from mixcredit.operators.redistribute import attribute_rows
from mixcredit.operators.reports import model_fit as fit_report
from mixcredit.operators.reports import period_summary as summary_report
from mixcredit.operators.reports import weekly_detail as detail_report
from mixcredit.operators.standardize import by_cell, priced_rows, standardize
from mixcredit.sources.exports import filled_exports, two_latest_exports
from mixcredit.sources.tables import Tables, driver_columns


def standard_table(tables: Tables, labels: Labels = DEFAULT_LABELS, **options) -> DataFrame:
    """Standard long table of every model's current export."""
    return standardize(
        filled_exports(tables.decomp, labels),
        tables.variable_map,
        tables.product_map,
        tables.calendar,
        tables.revenue,
        labels,
        bound=tables.decomp,
        repeats=True,
        **options,
    )


def redistributed_table(
    tables: Tables, labels: Labels = DEFAULT_LABELS, null_direct_as_zero: bool = False
) -> DataFrame:
    return attributed(filled_exports(tables.decomp, labels), tables, labels, null_direct_as_zero)


def attributed(current: DataFrame, tables: Tables, labels: Labels = DEFAULT_LABELS, null_direct_as_zero: bool = False,
               filled_prices: bool = False) -> DataFrame:
    """Redistributed rows of the exports ``current``, repeated rows once, with the lookups of ``tables``.
    With ``filled_prices``, missing prices come from neighbouring weeks."""
    wide, kept = priced_rows(current, tables.variable_map, tables.product_map, tables.calendar, tables.revenue, labels,
                             bound=tables.decomp, repeats=True)
    drivers = kept_driver_names(driver_columns(current), labels)
    if filled_prices:
        known = prices.known_prices(revenue_lookup(tables.revenue))
        side = broadcast_if_small(known)
        wide = prices.fill_from(wide, side, labels)
        if side is known:  # too large to broadcast, so the join moved the rows away from their cells
            wide = by_cell(wide, len(drivers), tables.decomp)
    return attribute_rows(wide, kept, drivers, labels, null_direct_as_zero=null_direct_as_zero)


def detail_table(tables: Tables, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    return detail_report(redistributed_table(tables, labels), labels)


def standardize_decomp(spark: SparkSession, folder: str) -> DataFrame:
    """Every model's wide weekly export as one long priced row per product,
    geography, week and driver."""
    return standard_table(Tables(spark, folder))


def redistribute_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Sales units explained by traffic credited back to marketing drivers."""
    return redistributed_table(Tables(spark, folder))


def weekly_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly attributed detail of all models, labelled by metric, in reporting order."""
    return detail_table(Tables(spark, folder))


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Season and annual-period totals per product, geography and driver."""
    return summary_report(detail_table(Tables(spark, folder)))


def model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted units and revenue per channel, geography, product and week."""
    return fit_report(detail_table(Tables(spark, folder)))


def redistribute_null_as_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Redistribution in which a missing direct sales effect counts as zero."""
    out = redistributed_table(Tables(spark, folder), null_direct_as_zero=True)
    return out.select(
        "model_id", "channel", "week", "Geogname", "Prodlvl", "geogkey", "Geoglvl",
        "prodkey", "variable", "decomp_unit_bump", "traffic_unit", "decomp_unit_adjust",
    )


# Steps of redistribution, each as a table.

def actual_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Observed traffic of every traffic series per week."""
    return steps.actual_traffic(standard_table(Tables(spark, folder)))


def traffic_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each traffic driver's share of the week's observed traffic."""
    return steps.traffic_shares(standard_table(Tables(spark, folder)))


def mediated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales units the sales model credits to traffic, per cell and week."""
    return steps.mediated_sales(standard_table(Tables(spark, folder)))


def indirect_units(spark: SparkSession, folder: str) -> DataFrame:
    """Sales units each marketing driver earns through traffic, per cell and week."""
    return steps.indirect_units(standard_table(Tables(spark, folder)))


def marketing_traffic_total(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-driven sales units of all marketing drivers per cell and week."""
    return steps.marketing_traffic_total(standard_table(Tables(spark, folder)))


def orphan_indirect_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Indirect-effect rows with no sales row to attach to."""
    return steps.orphan_indirect_rows(redistributed_table(Tables(spark, folder)))


def zero_traffic_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic series with zero or missing observed traffic, where nothing moves."""
    return steps.zero_traffic_cells(standard_table(Tables(spark, folder)))


def cell_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose structure would multiply rows in redistribution."""
    return steps.cell_key_conflicts(standard_table(Tables(spark, folder)))


def missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Standard sales rows without a price row, per model, channel and geography."""
    t = Tables(spark, folder)
    return steps.missing_prices(standard_table(t), revenue_lookup(t.revenue))


def prediction_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Product weeks whose driver contributions don't add up to the prediction."""
    return checks.prediction_gaps(standard_table(Tables(spark, folder), cluster_by_cell=False))


def refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How each model's newest export changed what its drivers are credited with."""
    t = Tables(spark, folder)
    new, old = (attributed(rows, t) for rows in two_latest_exports(t.decomp))
    return analysis.refresh_impact(new, old)


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks, geographies, products and drivers each model covers."""
    return checks.model_coverage(standard_table(Tables(spark, folder)))


def approx_distinct_series(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct traffic and sales series per channel."""
    return analysis.approx_distinct_series(standard_table(Tables(spark, folder)))


def approx_share_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of traffic shares per marketing role."""
    return analysis.approx_share_quantiles(steps.traffic_shares(standard_table(Tables(spark, folder))))


# Reports over the weekly detail.

def weekly_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly gross and net observed revenue per channel across models."""
    detail = detail_table(Tables(spark, folder))
    rows = detail.filter((F.col("metric") == DEFAULT_LABELS.sales_marker) & (F.col("variable") == "_Actual"))
    return rows.groupBy("channel", "week").agg(
        sum0("decomp_value").alias("gross"), sum0("decomp_NetRevenue").alias("net")
    )


def fit_error(spark: SparkSession, folder: str) -> DataFrame:
    """How well each model's prediction tracks actuals: MAPE and R²."""
    return analysis.fit_error(model_fit(spark, folder))


def fit_outlier_weeks(spark: SparkSession, folder: str, p: float = 0.2) -> DataFrame:
    """Weeks where the prediction misses actual units by more than ``p``."""
    return analysis.fit_outlier_weeks(model_fit(spark, folder), p)


def driver_yearly_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Units and net revenue each driver generated per channel and year."""
    return analysis.driver_yearly_contribution(detail_table(Tables(spark, folder)))


def base_vs_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales units per channel split into base and marketing-driven."""
    return analysis.base_vs_incremental(detail_table(Tables(spark, folder)))


def mat_over_mat(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's net revenue per annual period against the period before."""
    return analysis.mat_over_mat(period_summary(spark, folder), Tables(spark, folder).calendar)


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The five marketing drivers with the most attributed units per channel and year."""
    return analysis.top_drivers(driver_yearly_contribution(spark, folder))


def geography_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Geographies ranked by units earned through traffic per channel and year."""
    return analysis.geography_ranking(detail_table(Tables(spark, folder)))


def traffic_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic-driven sales units against observed traffic per cell."""
    std = standard_table(Tables(spark, folder))
    return analysis.traffic_conversion_rate(steps.mediated_sales(std), steps.actual_traffic(std))


def indirect_share(spark: SparkSession, folder: str) -> DataFrame:
    """Fraction of each marketing driver's units that comes through traffic."""
    return analysis.indirect_share(detail_table(Tables(spark, folder)))


def rolling_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's attributed units over the trailing 13 weeks."""
    return analysis.rolling_contribution(detail_table(Tables(spark, folder)))


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's attributed units against the previous week."""
    return analysis.week_over_week_change(detail_table(Tables(spark, folder)))


def unit_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell, sales units before and after redistribution and the loss."""
    return analysis.unit_conservation(redistributed_table(Tables(spark, folder)))


def summary_detail_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether period totals equal weekly detail totals for every measure."""
    detail = detail_table(Tables(spark, folder))
    return analysis.summary_detail_reconciliation(detail, summary_report(detail))


def contribution_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each role's share of a model-year's contributed sales units."""
    return analysis.contribution_share(detail_table(Tables(spark, folder)))


# Spend.

def prepare_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The week dimension with parsed dates and period labels."""
    return calendar_dimension(Tables(spark, folder).calendar)


def prepare_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly spend per market, driver and spend keys."""
    return spend.prepare_spend(Tables(spark, folder).spending)


def spend_weekly_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Total weekly spend, impressions and clicks per market group."""
    weekly = spend.prepare_spend(Tables(spark, folder).spending)
    return weekly.groupBy("mkt", "week").agg(
        sum0("actual_spending_rmb").alias("actual_spending_rmb"),
        sum0("impressions").alias("impressions"),
        sum0("clicks").alias("clicks"),
    )


def _each_level(build) -> DataFrame:
    frames = [build(level) for level in DEFAULT_LABELS.spend_key_levels]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def spend_by_channel_key(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly spend per market and spend key, at each of the four key levels."""
    weekly = spend.prepare_spend(Tables(spark, folder).spending)
    return _each_level(lambda level: spend.spend_by_channel_key(weekly, level))


def contributions_by_spend_key(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed contributions per product, geography, week and spend key."""
    return spend.contributions_by_spend_key(redistributed_table(Tables(spark, folder)))


def attach_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Contributions with their weekly spend, at each of the four key levels."""
    t = Tables(spark, folder)
    redistributed = redistributed_table(t)
    weekly = spend.prepare_spend(t.spending)
    return spend.attach_spend(redistributed, weekly, DEFAULT_LABELS.spend_key_levels, variable_map=t.variable_map)


def spend_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each model's keyed contributions that find spend, at each key level."""
    return spend.spend_key_coverage(attach_spend(spark, folder))


def unmatched_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend no contribution row receives, at each of the four key levels."""
    t = Tables(spark, folder)
    contributions = spend.contributions_by_spend_key(redistributed_table(t))
    weekly = spend.prepare_spend(t.spending)
    return _each_level(lambda level: spend.unmatched_spend(contributions, weekly, level))


def allocate_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly spend split over the products and geographies it supports, adding up to the amount spent."""
    t = Tables(spark, folder)
    return spend.allocate_spend(redistributed_table(t), spend.prepare_spend(t.spending), levels=t.decomp)


def spend_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed revenue per unit of media spend per market, spend key and year."""
    t = Tables(spark, folder)
    contributions = spend.contributions_by_spend_key(redistributed_table(t))
    weekly = spend.prepare_spend(t.spending)
    return spend.spend_return(contributions, weekly, "decomp_value_adjust", "revenue", "revenue_per_spend")


def cost_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Media cost of each attributed sales unit per market, spend key and year."""
    t = Tables(spark, folder)
    contributions = spend.contributions_by_spend_key(redistributed_table(t))
    weekly = spend.prepare_spend(t.spending)
    return spend.spend_return(contributions, weekly, "decomp_unit_adjust", "units", "cost_per_unit")


def spend_response(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly attributed revenue follows media spend, per model and spend key."""
    t = Tables(spark, folder)
    return spend.spend_response(redistributed_table(t), spend.prepare_spend(t.spending))


def revenue_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's yearly change in net revenue, split into units and price."""
    return analysis.revenue_change_causes(detail_table(Tables(spark, folder)))
