"""Laws and hand-computed cases of allocations, ledger coverage, the calendar and the profit reports."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marginlab.functions.columns import sum_decimals
from marginlab.operators.cascade import label_is_assigned, spread_tiers
from marginlab.plans import allocation, coverage, ledger
from marginlab.plans.calendar import fiscal_calendar, resolve_range, with_period_of
from marginlab.sources.tables import tables


def test_pool_of_a_group_under_two_trade_groups(spark):
    receivers = spark.createDataFrame([("2024001", "a", "m", "t1", "1", 10), ("2024001", "b", "m", "t2", "1", 30), ("2024001", "c", "m", "t2", "2", 60)],
                                      "fisc_per string, customer string, material string, trade_grp string, sales_grp string, mktg_uc int")
    pools = spark.createDataFrame([("2024001", "t1", "1", "p", 40), ("2024001", "xx", "xx", "q", 100), ("2024001", "t9", "xx", "r", 7)],
                                  "fisc_per string, trade_grp string, sales_grp string, label string, amount int")
    placed, missed = spread_tiers(pools, receivers, [(label_is_assigned("sales_grp"), ["fisc_per", "sales_grp"]),
                                                     (label_is_assigned("trade_grp"), ["fisc_per", "trade_grp"]), (F.lit(True), ["fisc_per"])])
    assert {x.customer: x.amount for x in placed.collect()} == pytest.approx({"a": 20, "b": 60, "c": 60})
    assert [tuple(x) for x in missed.collect()] == [("2024001", "r", 7.0)]


def _by_period(df, column):
    return {x[0]: float(x[1]) for x in df.groupBy("fisc_per").agg(F.sum(column)).collect() if x[1]}


def test_every_ledger_balance_has_its_place(spark, odd_dir):
    """Destinations sum to the ledger, and each allocation hands out exactly what the report says it takes."""
    report = coverage.ledger_coverage(spark, odd_dir).cache()
    src = tables(spark, odd_dir)
    assert _by_period(report, "balance") == pytest.approx(_by_period(ledger.merged_balances(src), "balance"))

    def taken(pool):
        return _by_period(report.where(F.array_contains(F.split("destination", r"\+"), pool)), "balance")

    assert report.where(F.col("destination").contains("overhead") & (F.col("n_takers") > 1)).isEmpty()
    support = allocation.allocate_support_services(spark, odd_dir).withColumn("all", F.col("support_services") + F.col("unallocated"))
    assert _by_period(support, "all") == pytest.approx(taken("overhead"), abs=1e-4)
    selling = allocation.allocate_selling_tiers(spark, odd_dir).withColumn("all", F.col("selling") + F.col("unallocated"))
    assert _by_period(selling, "all") == pytest.approx(taken("selling"), abs=1e-4)


def test_blank_bounds_mean_the_period_of_a_date(spark):
    assert resolve_range(spark, "", "2024005", "2024-02-29") == ("2024002", "2024005")
    assert resolve_range(spark, " ", "", datetime.date(2023, 12, 31)) == ("2023012", "2023012")
    assert resolve_range(spark, None, "2024005") == (None, "2024005")
    days = spark.createDataFrame([("2024-02-29 23:59:00",), ("2024-03-01",), ("1999-01-01",), (None,)], "day string")
    found = with_period_of(days, "day", fiscal_calendar(spark, 2024, 2024)).collect()
    assert {x.day: x.date_period for x in found} == {"2024-02-29 23:59:00": "2024002", "2024-03-01": "2024003", "1999-01-01": None, None: None}


def test_new_decimal_columns_are_summed_too(spark):
    rows = spark.range(3).select(F.lit("x").alias("k"), F.lit(None).cast("decimal(5,1)").alias("a"), F.col("id").cast("decimal(20,4)").alias("b"), "id")
    assert sum_decimals(rows, ["k"], "t").collect()[0].asDict() == SimpleNamespace(k="x", t_a=0, t_b=3).__dict__
