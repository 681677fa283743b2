"""Totals of the sales-ledger stream: current after each micro-batch, right after late, repeated and replayed records."""

from decimal import Decimal

from marginlab.streaming import copa_stream

SCHEMA = "record_id string, fisc_per string, physical_case_qty decimal(18,3), revenue decimal(18,2)"
FIRST = [("a", "2024001", Decimal(1), Decimal(10)), ("b", "2024001", Decimal(2), None), ("c", "2024002", Decimal(4), Decimal(40))]
LATER = [FIRST[0], ("d", "2024001", Decimal(8), Decimal(80)), ("e", "2024003", None, Decimal(5)), ("e", "2024003", None, Decimal(5))]
AFTER_FIRST = {("2024001", 2, 3, 10), ("2024002", 1, 4, 40)}
AFTER_ALL = {("2024001", 3, 11, 90), ("2024002", 1, 4, 40), ("2024003", 1, 0, 5)}


def _totals(spark, folder):
    return {tuple(row) for row in copa_stream.current_totals(spark, folder).collect()}


def test_totals_follow_each_batch_and_survive_a_replay(spark, tmp_path):
    first, later = (spark.createDataFrame(rows, SCHEMA) for rows in (FIRST, LATER))
    write = copa_stream.batch_writer(str(tmp_path), first.schema)
    write(first, 0)
    assert _totals(spark, str(tmp_path)) == AFTER_FIRST
    for _ in range(2):
        write(later, 1)
        assert _totals(spark, str(tmp_path)) == AFTER_ALL
    write(first, 2)
    assert _totals(spark, str(tmp_path)) == AFTER_ALL


def test_stream_resumes_with_late_extracts(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for rows, expected in ((FIRST, AFTER_FIRST), (LATER, AFTER_ALL)):
        extract = spark.createDataFrame(rows, SCHEMA)
        extract.write.mode("append").parquet(landing)
        found = copa_stream.stream_period_volume(spark, landing, out, extract.schema)
        assert {tuple(row) for row in found.collect()} == expected
    assert copa_stream.clean_sales(spark, out, extract.schema).count() == 5
