from marginlab.llm import mixing


def test_scarce_domains_do_not_thin_out_the_main_one(spark):
    rows = [(i, f"{'bad bad' if i % 50 == 0 else 'good good'} text number {i}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "bad" if i % 50 == 0 else "good") for i in range(1000)], "id long, domain string")
    found, _ = mixing.mixed(spark, docs, labelled, {"good": 0.8, "bad": 0.2}, ["doc_id"])
    assert all(row.copies == 1 for row in found.collect())
