"""All pipeline stages in turn, on a small made-up corpus with nulls, copies and column names that stages use themselves."""

import random

import pytest

import corpus_pipeline

WORDS = {
    "en": "the and of with house river winter bread letter garden morning silver window market summer gentle bridge story".split(),
    "de": "der und mit nicht haus fluss winterabend brot brief garten morgen silbern fenster markt sommer sanft schnee geschichte".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, ids string, col int, _ int, row int, all string, tokens int"


def _corpus():
    draw = random.Random(5)
    rows = []
    for i in range(240):
        lang = "en" if i % 2 else "de"
        text = ". ".join(" ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "s", "er"]) for _ in range(12)) for _ in range(6))
        text += " click offer" * (i % 12 == 0) + " vile insult" * (i % 12 == 1)
        rows.append((i, text, lang, "web", len(text), f"own {i}", i, -i, 1, None, 0))
    copy = rows[7]
    odd = [(900, None), (901, ""), (902, "12 34 !!"), (903, copy[1])]
    return rows + [copy] + [(i, text, None, None, None, None, None, None, None, None, None) for i, text in odd]


# Labels that the texts bear out: made-up junk and abuse carry words of their own.
@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, int(i % 12 != 0), int(i % 12 == 1)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(
        str(folder / "labels.parquet"))
    return str(folder)


def test_stages_keep_columns_and_clean_documents(spark, labels_dir, tmp_path):
    docs = before = spark.createDataFrame(_corpus(), SCHEMA)
    for number, (name, apply) in enumerate(corpus_pipeline.STAGES):
        apply(spark, docs, labels_dir).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if name != "token ids":
            assert docs.columns == before.columns, name
    assert dict(docs.dtypes)["ids"] == "array<int>" and "text" not in docs.columns
    found = {row.doc_id: row for row in docs.collect()}
    assert not {900, 901, 902, 903} & found.keys()
    assert {i for i in range(240) if i % 12 > 1} <= found.keys()
    assert all(row.ids and row.col == i and row["_"] == -i and row.row == 1 for i, row in found.items())


def test_stages_take_an_empty_table(spark, labels_dir, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    for number, (_, apply) in enumerate(corpus_pipeline.STAGES):
        apply(spark, docs, labels_dir).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
    assert docs.count() == 0
