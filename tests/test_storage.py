"""Stored tables keep what a run does not replace, whatever the session's overwrite setting."""

import pytest
from pyspark.sql import functions as F

from marginlab.config import DEFAULT_CONFIG
from marginlab.plans import jobs
from marginlab.plans.reporting import side_feed_load
from marginlab.plans.sales import sales_line_base
from marginlab.sources.sinks import DuplicateKeyError, guarded_write, replace_period_range
from marginlab.sources.tables import Tables, derived, tables

MODE = "spark.sql.sources.partitionOverwriteMode"


@pytest.fixture(params=["static", "dynamic"])
def any_mode(request, spark):
    before = spark.conf.get(MODE)
    spark.conf.set(MODE, request.param)
    yield request.param
    spark.conf.set(MODE, before)


def _stored(df):
    return sorted(map(tuple, df.select("fisc_per", "amount").collect()))


def test_range_replacement_keeps_other_periods(spark, tmp_path, any_mode):
    path, schema = str(tmp_path / "t"), "fisc_per string, amount int"
    replace_period_range(spark, spark.createDataFrame([("2024001", 1), ("2024002", 2), ("2024003", 3)], schema), path)
    out = replace_period_range(spark, spark.createDataFrame([("2024003", 30), ("2024009", 9)], schema), path, "2024002", "2024003")
    assert _stored(out) == [("2024001", 1), ("2024003", 30)]


def test_feed_gone_from_the_uploads_goes(spark, tmp_path, any_mode, small_dir):
    source = tables(spark, small_dir)
    side_feed_load(spark, source, str(tmp_path))
    less = tmp_path / "less"
    source.side_feeds.where("feed <> 'ipp'").write.parquet(str(less))
    out = side_feed_load(spark, tables(spark, {**source.paths, "side_feeds": str(less)}), str(tmp_path))
    assert "ipp" not in {row[0] for row in out.select("feed").distinct().collect()}


def test_refusal_lists_every_repeated_key(spark, tmp_path):
    rows = spark.createDataFrame([("2024001", k % 20, k) for k in range(40)] + [("2024001", None, 1)], "fisc_per string, k int, v int")
    once = rows.where("v < 20")
    guarded_write(spark, once, str(tmp_path / "t"), ["fisc_per", "k"])
    with pytest.raises(DuplicateKeyError) as refused:
        guarded_write(spark, rows, str(tmp_path / "t"), ["fisc_per", "k"])
    listed = spark.read.parquet(str(refused.value).rsplit(" ", 1)[1])
    assert listed.count() == 21 and listed.where("k is null").count() == 1


def test_closing_a_second_month_and_late_data(spark, tmp_path, small_dir, monkeypatch):
    monkeypatch.setattr(jobs, "STAGES", ("vol_mix_custmat_job", "vol_mix_brand_ytd_job"))
    folder = str(tmp_path)
    jobs.month_end_close_run(spark, small_dir, "2024001", "2024001", out_dir=folder)
    log = jobs.month_end_close_run(spark, small_dir, "2024002", "2024002", out_dir=folder, stop_after="vol_mix_custmat_job")
    assert log.count() == 3
    assert jobs.month_end_close_run(spark, small_dir, "2024002", "2024002", out_dir=folder).count() == 4
    stored = spark.read.parquet(f"{folder}/vol_mix_custmat")
    rows = stored.groupBy(F.col("fisc_per").cast("string")).count().collect()
    assert {row[0] for row in rows} == {"2024001", "2024002"}
    jobs.month_end_close_run(spark, small_dir, "2024002", "2024002", out_dir=folder, again=True)
    again = spark.read.parquet(f"{folder}/vol_mix_custmat").groupBy(F.col("fisc_per").cast("string")).count().collect()
    assert sorted(again) == sorted(rows)


def test_a_stage_is_computed_once_whether_defaults_are_given_or_not(small_dir, spark):
    source = Tables(spark, small_dir)
    assert sales_line_base(source) is sales_line_base(source, None, end=None, cfg=DEFAULT_CONFIG)
    assert sales_line_base(source) is not sales_line_base(source, "2024001")


def test_wide_stages_are_plans_until_stored(small_dir, spark):
    calls = []

    @derived(store=False)
    def wide(src, start=None):
        calls.append(start)
        return src.products

    source = Tables(spark, small_dir, materialize=True)
    assert wide(source) is wide(source, None) is wide.plan(source) and calls == [None]
    assert wide(source).inputFiles() == source.products.inputFiles()
