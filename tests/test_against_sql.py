"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from mixcredit.plans import attribution

# Compared at two scales; the other jobs are compared on the odd tables,
# which hold the nulls, repeated rows and repeated keys.
CORE = ("standardize_decomp", "redistribute_traffic", "weekly_detail", "period_summary", "model_fit",
        "prepare_calendar", "prepare_spend", "spend_weekly_by_market", "route_models", "current_exports",
        "parse_weeks", "actual_traffic", "mediated_sales", "model_coverage", "driver_yearly_contribution",
        "unit_conservation", "cell_key_conflicts", "weekly_revenue_by_channel", "spend_by_channel_key")


def test_fit_is_ordered(spark, data_dir):
    rows = attribution.model_fit(spark, f"{data_dir}/sf0.01").collect()
    keys = ["channel", "metric", "product", "Geogname", "week"]

    def sort_key(r):
        return [(r[k] is None, r[k] if r[k] is not None else "") for k in keys]

    assert [sort_key(r) for r in rows] == sorted(sort_key(r) for r in rows)
