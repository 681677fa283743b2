"""Hand-computed cases and laws, on small rows built here (all values are made up for the tests)."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginlab.functions.columns import clean_invisible
from marginlab.operators.cascade import spread_tiers
from marginlab.plans.logistics import allocate_by_standard, reconcile_allocation
from marginlab.plans.reporting import dense_ytd
from marginlab.plans.sales import line_mix_frame
from marginlab.sources.sinks import DuplicateKeyError, guarded_write, replace_period_range


def D(x):
    return Decimal(str(x))


def test_line_mix_splits_by_volume_and_equally_on_zero(spark):
    rows = [(1, "2024001", "c1", "m1", D("30.000")), (2, "2024001", "c1", "m1", D("10.000")),
            (3, "2024001", "c2", "m1", D("5.000")), (4, "2024001", "c2", "m1", D("-5.000")),
            (5, "2024001", None, "m1", D("7.000"))]
    df = spark.createDataFrame(rows, "record_id bigint, fisc_per string, customer string, material string, "
                                     "mktg_vol_pc decimal(20,3)")
    got = {r.record_id: r.line_mix for r in line_mix_frame(df).collect()}
    assert got == {1: 0.75, 2: 0.25, 3: 0.5, 4: 0.5, 5: 1.0}


def test_clean_invisible_text(spark):
    df = spark.createDataFrame([("Hello​ World",), ("Example​ Text  ",), ("NoZeroWidthHere",)], "d string")
    got = [r[0] for r in df.select(clean_invisible("d")).collect()]
    assert got == ["Hello World", "Example Text", "NoZeroWidthHere"]
    twice = [r[0] for r in df.select(clean_invisible(clean_invisible("d"))).collect()]
    assert twice == got


def test_haulage_spread_by_standard(spark):
    lines = spark.createDataFrame([(1, "p1", D("10.000"), D("1.0000")), (2, "p1", D("20.000"), D("2.0000"))],
                                  "record_id bigint, fisc_per string, mktg_vol_pc decimal(20,3), rate decimal(20,4)")
    pool = spark.createDataFrame([("p1", D("100.00"))], "fisc_per string, pool decimal(38,5)")
    placed, missed = allocate_by_standard(lines, pool)
    got = {r.record_id: (r.std, r.total, r.under_over) for r in placed.collect()}
    assert got == {1: (10.0, 20.0, 10.0), 2: (40.0, 80.0, 40.0)}
    assert missed.count() == 0


def test_haulage_without_rates_is_unallocated(spark):
    lines = spark.createDataFrame([(1, "p1", D("10.000"), D("0.0000"))],
                                  "record_id bigint, fisc_per string, mktg_vol_pc decimal(20,3), rate decimal(20,4)")
    pool = spark.createDataFrame([("p1", D("100.00"))], "fisc_per string, pool decimal(38,5)")
    placed, missed = allocate_by_standard(lines, pool)
    assert [r.total for r in placed.collect()] == [0.0]
    assert [(r.record_id, r.total) for r in missed.collect()] == [(None, 100.0)]


def test_selling_tiers_example(spark):
    receivers = spark.createDataFrame(
        [("p", "B1", "T1", "G1", "a", "m", 10), ("p", "B1", "T1", "G1", "b", "m", 30), ("p", "B2", "T2", "G2", "c", "m", 60)],
        "fisc_per string, bus_type_ext string, trade_grp string, sales_grp string, customer string, material string, mktg_uc int")
    pools = spark.createDataFrame([("p", "B1", "T1", "G1", "g1", 40.0), ("p", "xx", "xx", "xx", "all", 100.0)],
                                  "fisc_per string, bus_type_ext string, trade_grp string, sales_grp string, "
                                  "label string, amount double")
    def assigned(c):
        return F.col(c).isNotNull() & (F.col(c) != "xx")

    cp, missed = spread_tiers(pools, receivers, [
        (assigned("sales_grp"), ["fisc_per", "sales_grp"]), (assigned("trade_grp"), ["fisc_per", "trade_grp"]),
        (assigned("bus_type_ext"), ["fisc_per", "bus_type_ext"]), (F.lit(True), ["fisc_per"])])
    got = {r.customer: round(r.s, 9) for r in cp.groupBy("customer").agg(F.sum("amount").alias("s")).collect()}
    assert got == {"a": 20.0, "b": 60.0, "c": 60.0}
    assert missed.count() == 0


def test_year_to_date_fills_missing_periods_and_restarts(spark):
    monthly = spark.createDataFrame([("c", "2023011", D("-10.00")), ("c", "2024001", D("5.00"))],
                                    "customer string, fisc_per string, v decimal(20,2)")
    out = dense_ytd(monthly, "customer", {"ytd": ("v", "decimal(30,2)")}, "2023011", "2024001")
    got = [(r.fisc_per, float(r.ytd)) for r in out.orderBy("fisc_per").collect()]
    assert got == [("2023011", -10.0), ("2023012", -10.0), ("2024001", 5.0)]


def test_replace_period_range_keeps_replaces_and_empties(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="replace-"), "t")
    schema = "k string, v int, fisc_per string"
    spark.createDataFrame([("a", 1, "p1"), ("b", 2, "p2"), ("c", 3, "p3")], schema).write.partitionBy(
        "fisc_per").parquet(path)
    new = spark.createDataFrame([("B", 20, "p2")], schema)
    out = replace_period_range(spark, new, path, "p2", "p3")
    assert sorted(tuple(r) for r in out.collect()) == [("B", 20, "p2"), ("a", 1, "p1")]
    again = replace_period_range(spark, new, path, "p2", "p3")
    assert sorted(tuple(r) for r in again.collect()) == [("B", 20, "p2"), ("a", 1, "p1")]


def test_guarded_write_refuses_repeated_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="guard-"), "t")
    schema = "fisc_per string, material string, v int"
    guarded_write(spark, spark.createDataFrame([("p1", "m1", 1)], schema), path, ["fisc_per", "material"])
    with pytest.raises(DuplicateKeyError, match="m2"):
        guarded_write(spark, spark.createDataFrame([("p1", "m2", 1), ("p1", "m2", 2)], schema), path,
                      ["fisc_per", "material"])
    with pytest.raises(DuplicateKeyError):
        guarded_write(spark, spark.createDataFrame([("p1", "m1", 5)], schema), path, ["fisc_per", "material"])
    stored = spark.read.schema(schema).parquet(path).select("fisc_per", "material", "v")
    assert [tuple(r) for r in stored.collect()] == [("p1", "m1", 1)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_haulage_ties_to_pool(spark, request, folder):
    rows = reconcile_allocation(spark, request.getfixturevalue(folder)).collect()
    assert rows
    for r in rows:
        assert abs(r.difference) <= 1e-6 * abs(r.source) + 0.01


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_active_outlets_within_five_percent(spark, request, folder):
    from marginlab.plans.reporting import approx_active_outlets
    path = request.getfixturevalue(folder)
    est = approx_active_outlets(spark, path)
    exact = (spark.read.parquet(f"{path}/copa_lines.parquet").where(F.col("customer").isNotNull())
             .groupBy("fisc_per", "sales_group").agg(F.count_distinct("customer").alias("exact")))
    rows = est.join(exact, ["fisc_per", "sales_group"], "full").collect()
    assert rows
    for r in rows:
        assert r.est_customers is not None and r.exact is not None
        assert abs(r.est_customers - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_allocations_tie_to_their_pools(spark, request, folder):
    from marginlab.plans.allocation import allocate_marketing, allocate_selling_tiers, marketing_pools, \
        selling_expense_pools
    from marginlab.sources.tables import tables
    path = request.getfixturevalue(folder)
    src = tables(spark, path)
    pools = {r.fisc_per: float(r.p) for r in marketing_pools(src).groupBy("fisc_per").agg(
        F.sum("pool").alias("p")).collect()}
    spread = {r.fisc_per: r.s for r in allocate_marketing(spark, path).groupBy("fisc_per").agg(
        F.sum(F.col("tme") + F.col("unallocated")).alias("s")).collect()}
    for period, pool in pools.items():
        assert abs(spread.get(period, 0.0) - pool) <= 1e-6 * abs(pool) + 0.01
    pools = {r.fisc_per: float(r.p) for r in selling_expense_pools(spark, path).groupBy("fisc_per").agg(
        F.sum("pool").alias("p")).collect()}
    spread = {r.fisc_per: r.s for r in allocate_selling_tiers(spark, path).groupBy("fisc_per").agg(
        F.sum(F.col("selling") + F.col("unallocated")).alias("s")).collect()}
    for period, pool in pools.items():
        assert abs(spread.get(period, 0.0) - pool) <= 1e-6 * abs(pool) + 0.01


def test_pools_reach_summed_receivers_at_the_same_rate(spark):
    from marginlab.operators.cascade import tier_rates
    pools = spark.createDataFrame([("2024001", "A", "A", 60.0), ("2024001", "xx", "xx", 10.0), ("2024001", "C", "C", 5.0)],
                                  "fisc_per string, grp string, label string, amount double")
    single = spark.createDataFrame([("2024001", "A", 1.0), ("2024001", "A", 2.0), ("2024001", "B", 7.0)], "fisc_per string, grp string, mktg_uc double")
    summed = single.groupBy("fisc_per", "grp").agg(F.sum("mktg_uc").alias("mktg_uc"))
    tiers = [(F.col("grp") != "xx", ["fisc_per", "grp"]), (F.lit(True), ["fisc_per"])]
    for receivers in (single, summed):
        rates, missed = tier_rates(pools, receivers, tiers)
        assert {(r.grp, round(r.rate, 9)) for r in rates.collect()} == {("A", 21.0), ("B", 1.0)}
        assert [(r.label, r.amount) for r in missed.collect()] == [("C", 5.0)]


def test_partitioned_writes_need_no_sort_of_their_rows(spark, tmp_path):
    from marginlab.sources.sinks import without_sorting, write_partitioned
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    rows = spark.range(100).selectExpr("id", "concat('202400', id % 7 + 1) as fisc_per")
    with without_sorting(spark, 3):  # fewer open files than periods
        write_partitioned(rows, str(tmp_path / "rows"))
    assert spark.conf.get(name) == before
    stored = spark.read.schema("id long, fisc_per string").parquet(str(tmp_path / "rows"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
