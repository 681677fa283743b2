"""Plan checks: no Python in the hot path, no Cartesian products, filters reach the scan."""

import pytest

from marginlab.plans import allocation, ledger, line_measures, logistics, mixes, product_cost


def plan_text(df):
    """The formatted plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("fn", [logistics.allocate_haulage, mixes.mix_material, mixes.mix_full_case,
                                product_cost.cogs_absorption, ledger.ledger_pools])
def test_no_python_udf_or_cartesian(spark, small_dir, fn):
    text = plan_text(fn(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_ledger_filters_reach_the_scan(spark, small_dir):
    text = plan_text(ledger.ledger_local(spark, small_dir))
    assert "EqualTo(comp_code,4100)" in text and "EqualTo(ledger,L1)" in text


@pytest.mark.parametrize("fn", [allocation.allocate_marketing, allocation.allocate_marketing_curve, allocation.allocate_selling_tiers,
                                allocation.allocate_support_services])
def test_allocations_leave_sales_lines_in_place(spark, small_dir, fn):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as on large tables, only what is always small is broadcast
    try:
        text = plan_text(fn(spark, small_dir))
    finally:
        spark.conf.set(name, before)
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_line_cogs_removes_copies_from_the_ledger_once(spark, small_dir):
    assert "copa_lines.parquet" not in plan_text(line_measures.line_cogs(spark, small_dir))
