from marginlab.plans.line_measures import PRICE_KEY, spread_over_documents


def test_document_amounts_meet_their_lines_in_one_shuffle(spark):
    lines = spark.createDataFrame([(1, 10, "A", 1, 1.0), (2, 10, "A", 2, 3.0), (3, 11, "A", None, 0.0), (4, 11, "A", None, 0.0), (5, None, "A", 1, 2.0),
                                   (6, 12, "A", 1, 2.0)], "record_id long, _doc long, _mat string, _item int, mktg_vol_pc double")
    prices = spark.createDataFrame([(10, "A", 1, 8.0), (11, "A", None, 6.0), (99, "A", 1, 5.0)], "_doc long, _mat string, _item int, price double")
    rebates = spark.createDataFrame([(10, "A", 4.0), (10, "B", 7.0)], "_doc long, _mat string, rebate double")
    out = spread_over_documents(lines, (prices, PRICE_KEY, ["price"]), (rebates, PRICE_KEY[:2], ["rebate"]))
    assert sorted(map(tuple, out.collect())) == [(1, 8.0, 1.0), (2, None, 3.0), (3, 3.0, None), (4, 3.0, None)]
    assert out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
