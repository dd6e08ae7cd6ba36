"""Properties of the attribution that hold for any input."""

from pyspark.sql import functions as F

from mixcredit import current_exports, redistribute, standardize
from mixcredit.operators.analysis import summary_detail_reconciliation, unit_conservation
from mixcredit.operators.reports import period_summary, weekly_detail
from mixcredit.plans.attribution import redistributed_table
from mixcredit.sources.tables import Tables
from tests.compare import rows_of_spark, same_rows


def _redistribute(t: Tables, decomp=None):
    decomp = t.decomp if decomp is None else decomp
    std = standardize(current_exports(decomp), t.variable_map, t.product_map, t.calendar, t.revenue)
    return redistribute(std)


def test_models_alone_equal_models_together(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    together = _redistribute(t)
    for m in [r["model_id"] for r in t.decomp.select("model_id").distinct().collect()]:
        alone = _redistribute(t, t.decomp.filter(F.col("model_id") == m))
        assert same_rows(rows_of_spark(alone), rows_of_spark(together.filter(F.col("model_id") == m))) is None


def test_result_does_not_depend_on_partition_count(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of_spark(_redistribute(t))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = rows_of_spark(_redistribute(t))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(three, seventeen) is None


def test_summary_totals_equal_detail_totals(spark, data_dir):
    detail = weekly_detail(redistributed_table(Tables(spark, f"{data_dir}/odd")))
    rows = summary_detail_reconciliation(detail, period_summary(detail)).collect()
    assert len(rows) == 9 and all(r["equal"] for r in rows)


def test_units_are_lost_only_where_a_direct_effect_is_null_or_the_mediator_has_a_share(spark, data_dir):
    out = redistributed_table(Tables(spark, f"{data_dir}/sf0.01"))
    conservation = unit_conservation(out)
    cells = ["model_id", "channel", "week", "Geogname", "Prodlvl", "geogkey", "Geoglvl"]
    # Cells where the mediator's traffic row has a value, or a sales direct effect is null.
    explained = out.filter(
        (F.col("product").contains("Sales Unit") & F.col("decomp_unit_bump").isNull())
        | (F.col("product").contains("Sales Unit") & (F.col("var_map") == "Traffic") & (F.col("traffic_unit") != 0))
    ).select(*cells).distinct()
    unexplained = conservation.filter(F.abs(F.col("lost")) > 1e-6).join(explained, cells, "left_anti")
    assert unexplained.count() == 0
    base = out.filter(F.col("product").contains("Sales Unit") & F.col("var_map").isin("Intercept", "Temperature"))
    assert base.filter(~F.col("decomp_unit_adjust").eqNullSafe(F.col("decomp_unit_bump"))).count() == 0
