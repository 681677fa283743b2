from marginlab.llm import quality


def test_small_languages_share_a_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_LANGUAGES", 2)
    rows = [(i, " ".join(f"{lang}{k}" for k in range(60 + i)), lang) for i, lang in enumerate(["aa", "bb", None, "cc"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality.language_references(docs)
    assert {row.lang for row in references.collect()} == {"*", "cc"}
    assert all(row.class_distance is not None for row in quality.quality_verdicts(docs, references).collect())
