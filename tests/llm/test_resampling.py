"""Importance resampling against a plain Python version, on small rows with nulls, empties, long texts and repeats."""

import hashlib
import math
import re
import zlib
from collections import Counter

from marginlab.llm.resampling import resample

TARGET = ["The price of sugar rose", "sugar and water, water and SUGAR", None, ""]
TEXTS = [None, "", " .,-", "one", "Sugar rose; sugar fell. " * 8, "the price of water " * 6, "été à la plage 2024 " * 9,
         " ".join(f"w{i % 97}" for i in range(60_000)), "x" * 300_000, "a-b_c d\x00e\x7ff " * 5, "the price of water " * 6]


def _features(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in runs]


def _expected(docs, target, percent):
    found = [(i, *_features(text)) for i, text in docs]
    source, wanted = Counter(b for *_, x in found for b in x), Counter(b for text in target for b in _features(text)[1])
    s, t = source.total() + 10_000, wanted.total() + 10_000

    def row(i, words, buckets):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in buckets)
        luck = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        return i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((luck + 0.5) / 4294967296))), words

    rows = [row(*x) for x in found]
    able = sorted((x for x in rows if x[4] >= 20), key=lambda x: (-x[3], x[0]))
    ranks = {x: n + 1 for n, x in enumerate(able[:len(able) * percent // 100])}
    return [(*x[:4], ranks.get(x)) for x in rows]


def _key(row):
    return tuple((x is not None, x or 0) for x in row)


def test_weights_and_draw_match_plain_python(spark):
    docs = [*enumerate(TEXTS), (None, "no id " * 15)]
    frame = spark.createDataFrame([(i, text, 7) for i, text in docs], "doc_id long, text string, runs int").repartition(5)
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    found = sorted((tuple(x) for x in resample(spark, frame, target, percent=60).collect()), key=_key)
    assert found == sorted(_expected(docs, TARGET, 60), key=_key)


def test_repeated_rows_stay_and_empty_tables_give_empty_results(spark):
    schema = "doc_id long, text string"
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    twice = spark.createDataFrame([(1, TEXTS[4]), (1, TEXTS[4])], schema)
    rows = resample(spark, twice, target, percent=100).collect()
    assert sorted(x.rank for x in rows) == [1, 2] and rows[0].score == rows[1].score
    assert resample(spark, twice.limit(0), target).count() == 0
    assert {x.rank for x in resample(spark, twice, target.limit(0)).collect()} == {None}
