"""Each text operator against a brute-force result or a public library, on small rows with nulls, empties and repeats."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from marginlab.llm import bpe, langid, mixing, passages, quality, simhash, token_store, topk, wrappers
from marginlab.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, words string"
LONG = " ".join(f"word{i} of the long text" for i in range(60))
TEXTS = [None, "", "  ", "One two", "one TWO", LONG, LONG, LONG.replace("word7 ", "word8 "), "it's  fine \n\n now 123 ***", "é" * 70, "a" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if text else None, "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


def _simhash(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", text)
    values = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in values) > len(values))


def test_simhash_fingerprints_and_groups(spark, docs):
    rows = simhash.simhash_components(spark, docs).collect()
    assert len(rows) == len(TEXTS) + 1
    prints = {i: _simhash(text) for i, text in enumerate(TEXTS)}
    assert all(row.fingerprint % (1 << 64) == prints[row.doc_id] for row in rows)
    groups = {row.doc_id: row.component_id for row in rows}
    assert groups[6] == groups[5] == 5 and groups[0] == groups[1] == groups[2] == 0 and groups[4] == groups[3] == 3


def test_trie_join_connects_what_brute_force_links():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, 1, dtype=np.uint64)[0]
    near = centre ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 60, (400, 5), dtype=np.uint64), axis=1)
    values = np.unique(np.append(near, rng.integers(0, 1 << 63, 300, dtype=np.uint64)))

    def labels(a, b):
        label = np.arange(len(values))
        for _ in range(len(values)):
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low), np.minimum.at(label, b, low)
            if (before == label).all():
                return label

    expected = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)
    assert (labels(*simhash.close_pairs(values, np.array([0, len(values)]), 4)) == labels(*expected)).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 5)], "x long, y long")
    found = dict(connected_components(spark, links).collect())
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_byte_pair_encoding_matches_tiktoken(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        own = bpe.BytePairEncoding.load(file.read())
    ranks = {token: rank for rank, token in enumerate(own.tokens.to_pylist()) if token}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.decode_column(spark, bpe.encode_column(spark, docs, path), path).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        assert row.ids == library.encode_ordinary(TEXTS[row.doc_id] or "") and row.words == "other"
        assert bytes(row.decoded) == (TEXTS[row.doc_id] or "").encode()


def test_token_files_round_trip_and_lookup(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = str(tmp_path / "ids")
    token_store.write_token_files(spark, docs, folder, path, end_id=2)
    library = Tokenizer.from_file(path)
    found = sorted((row.key, np.frombuffer(row.ids, "<u4").tolist()) for row in token_store.read_token_files(spark, folder).collect())
    expected = [(i, library.encode(text or "", add_special_tokens=False).ids + [2]) for i, text in enumerate(TEXTS)]
    assert found == sorted([*expected, expected[5]])
    assert [row.key for row in token_store.read_token_files(spark, folder, keys=[7, 999]).collect()] == [7]


def test_token_files_take_texts_in_small_batches(spark, tmp_path, monkeypatch):
    name, held = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    write = DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, path: (held.append(int(spark.conf.get(name))), write(self, path)))
    before = spark.conf.get(name)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_token_files(spark, spark.createDataFrame([(1, "a b")], "doc_id long, text string"), str(tmp_path / "tokens"), path, end_id=2)
    assert held == [1000] and spark.conf.get(name) == before


def test_token_spans_count_every_document_before(spark, tmp_path):
    """In key order, over several files, with missing and repeated keys."""
    rows = [(i * 7 % 50, f"text {i} " * (i % 9)) for i in range(50)] + [(None, "first of all"), (None, ""), (3, "again"), (3, "and again")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    left = {}
    for key, text in rows:
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4")
        left.setdefault(key, []).append((len(ids), zlib.crc32(ids.tobytes())))
    at = 0
    for row in token_store.token_spans(spark, str(tmp_path)).orderBy("start").collect():
        assert row.start == at and (row.doc_id is None or None not in left)
        left[row.doc_id].remove((row.n_tokens, row.ids_crc32))
        at += row.n_tokens
        left = {key: x for key, x in left.items() if x}
        assert row.doc_id is None or not any(key is None or key < row.doc_id for key in left)
    assert not left


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 5000, dtype=np.uint64)
    assert sorted(token_store.PerfectHash.build(np.unique(keys))(np.unique(keys))) == list(range(len(np.unique(keys))))


def test_scoring_words_takes_little_memory():
    model = langid.fit(["the cat and the dog are in the house " * 9, "der Hund und die Katze sind in dem Haus " * 9] * 8, ["en", "de"] * 8)
    texts = pa.array(["the dog and der Hund " * 500, "", "Katze"] * 400)
    tracemalloc.start()
    scores, first = langid._scored_texts(model, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    words = langid._lower_words(texts)
    assert np.array_equal(first, words.first) and np.array_equal(scores, langid._word_scores(model, words))
    assert peak < 30 * texts.nbytes


def test_known_languages_keep_whole_rows(spark):
    text = "the cat and the dog are in the house " * 9
    docs = spark.createDataFrame([(1, text, "en", 0.5), (2, None, "en", 1.0), (3, "12 34", None, 2.0), (4, text, None, None)],
                                 "doc_id long, text string, lang string, score double")
    found = langid.in_known_language(spark, docs, "")
    assert found.schema == docs.schema
    assert sorted(map(tuple, found.collect())) == [(1, text, "en", 0.5), (4, text, None, None)]


def test_languages_of_switching_text():
    model = langid.fit(["the cat and the dog are in the house " * 9, "der Hund und die Katze sind in dem Haus " * 9] * 8, ["en", "de"] * 8)
    words = langid._lower_words(pa.array(["the dog and the cat der Hund und die Katze", ""]))
    chance = langid.marginals(langid._word_scores(model, words), words.first, model.transitions)
    assert [model.languages[k] for k in chance.argmax(axis=1)] == ["en"] * 5 + ["de"] * 5


def test_quality_measures_match_brute_force(spark, docs):
    for row in quality.quality_verdicts(docs, quality.language_references(docs)).collect():
        text = row.row.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(twice))
        assert row.n_symbols == sum(text.count(x) for x in quality.SYMBOLS)


def test_rates_reach_the_targets(spark):
    rows = [(i, f"{'bad bad' if i % 2 else 'good good'} text number {i}") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "bad" if i % 2 else "good") for i in range(100)], "id long, domain string")
    found, domains = mixing.mixed(spark, docs, labelled, {"good": 0.8, "bad": 0.2}, ["doc_id"])
    totals = [sum(row.rate * row.tokens * row.chances[k] for row in found.collect()) for k in range(2)]
    assert domains == ["bad", "good"] and totals[0] / sum(totals) == pytest.approx(0.2, abs=0.02)


def test_passages_stay_in_the_first_document(spark):
    def prose(seed):
        return " ".join(f"{seed}a{i} {seed}b{i} {seed}c{i} {seed}d{i} {seed}e{i}." for i in range(12))

    shared = prose("s")
    rows = [(1, f"{prose('x')} {shared} {prose('y')}"), (2, f"{prose('z')} {shared}"), (3, prose("w")), (4, None), (5, "")]
    found = {row.row.doc_id: row for row in passages.cut_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].text for i in (1, 3, 4, 5)] == [rows[0][1], rows[2][1], None, ""]
    assert found[2].kept_in == [1] and found[2].text.startswith(prose("z")) and len(found[2].text) < len(rows[1][1]) - len(shared) // 2


def test_every_sentence_of_a_repeated_passage_goes(spark):
    """Whole sentences of 5 to 24 words, all of them in both documents, between sentences of their own."""
    def prose(seed, count):
        return " ".join(" ".join(f"{seed}{i}x{k}" for k in range(5 + i * 7 % 20)) + "." for i in range(count))

    rows = [(n, f"{prose(f'a{n}', 3)} {prose(f's{n // 2}', 5)} {prose(f'b{n}', 3)}") for n in range(40)]
    found = {row.row.doc_id: row.text for row in passages.cut_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {n: text if n % 2 == 0 else f"{prose(f'a{n}', 3)} {prose(f'b{n}', 3)}" for n, text in rows}


def test_cuts_meet_only_the_text_they_are_meant_for(spark):
    """Two rows share an id; only one of them repeats the first document."""
    def prose(seed):
        return " ".join(f"{seed}a{i} {seed}b{i} {seed}c{i} {seed}d{i} {seed}e{i}." for i in range(12))

    rows = [(1, prose("s")), (2, f"{prose('s')} {prose('z')}"), (2, prose("w"))]
    found = passages.cut_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.row.doc_id, row.text) for row in found) == sorted([rows[0], (2, prose("z")), rows[2]])


def test_passages_with_a_changed_word_go(spark):
    """The copy has one other word in every tenth sentence; most of these sentences go with the text around them."""
    def prose(seed, changed=""):
        return " ".join(" ".join(f"{seed}{i}x{k}{changed if i % 10 == 5 and k == 6 else ''}" for k in range(12)) + "." for i in range(200))

    rows = [(1, prose("s")), (2, prose("s", "new"))]
    found = {row.row.doc_id: row.text for row in passages.cut_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == rows[0][1] and found[2].count("new") <= 10


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 6)).round(2)
    vectors[100:140] = vectors[0]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(900, None), (1000, [1.0, None]), (1100, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_k(table, table.where("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for query in range(0, 500, 100):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != query][:5]
        expected += [(query, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert [tuple(row) for row in found] == expected


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><div class="cookie-notice">We use
cookies</div><nav><ul><li><a href="/">Home</a></ul></nav>%s<div id="comments"><p>First!</p></div><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("frame", ["<article>%s</article>", "<div class='content'>%s</div>"])
def test_main_text_without_the_rest(spark, frame):
    bodies = [f"<h1>Title {i}</h1><p>Some <b>bo</b>ld text &amp; more {'words ' * (5 + i)}<p>Next\n part<br>end" for i in range(4)]
    rows = [(i, "http://a.example/x", PAGE % (frame % body)) for i, body in enumerate(bodies)]
    table = spark.createDataFrame([*rows, (9, None, None)], "page_id long, url string, html string")
    found = {row.page_id: row.text for row in wrappers.extract(spark, table).collect()}
    assert found[9] == ""
    assert [found[i] for i in range(4)] == [f"Title {i} Some bold text & more {'words ' * (5 + i)}Next part end" for i in range(4)]


def test_article_keeps_its_headings_and_very_deep_text(spark):
    article = ("<article><h1 class='post-header'>Title</h1><p class='alert'>Take care</p><p>of <span class='search'>search</span> words</p>"
               "<div class='advert'>Buy!</div></article>")
    deep = "<article>" + "<div>" * 10_000 + "deep<p>down</p>here" + "</div>" * 10_000 + "<p>end</p></article>"
    table = spark.createDataFrame([(1, "http://a.example/1", PAGE % article), (2, "http://b.example/2", PAGE % deep)], "page_id long, url string, html string")
    found = {row.page_id: row.text for row in wrappers.extract(spark, table).collect()}
    assert found == {1: "Title Take care of search words", 2: "deep down here end"}
