"""Physical plans: what reaches the scan, what shuffles, what stays in the JVM."""

from mixcredit.plans import attribution


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_redistribution_shuffles_the_long_rows_only_once(spark, data_dir):
    plan = _plan(attribution.redistribute_traffic(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Exchanges: dedupe, cell partitioning, and the small per-model aggregates
    # (latest export, filled drivers, lookups' conflict checks). None sits
    # between the unpivot (Generate) and the windows.
    text = plan.split("\n")
    generate = [i for i, line in enumerate(text) if "Generate explode" in line]
    windows = [i for i, line in enumerate(text) if "Window " in line or line.strip().startswith("+- Window")]
    assert generate and windows
    first_window, last_generate = min(windows), max(generate)
    between = text[first_window:last_generate]
    assert not any("Exchange" in line and "Broadcast" not in line for line in between)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    from mixcredit.plans import inputs

    routed = _plan(inputs.route_models(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<source_path:string,exported_at:timestamp>" in routed
    standard = _plan(attribution.standardize_decomp(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in standard.split("\n") if "FileScan parquet" in line and "decomp_sheet" in line]
    assert any("Not(EqualTo(Geogname,TOTGC))" in line for line in scans)
