"""Draws documents that look like a target text collection, by importance weights over hashed word runs.

Texts are cut by an untrained regular-expression split.  Windows over its
offsets give all runs of one to three words; a run's CRC picks its bucket.  How
much more often the target uses a bucket than the documents do is the bucket's
gain, and a document weighs the sum of the gains of its runs.  Adding Gumbel
noise to the weights and taking the highest scores draws without replacement
in proportion to the weights.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from marginlab.llm.words import column_bytes, text_slices
from marginlab.sources.sinks import stage

BUCKETS, LONGEST_RUN = 10_000, 3
#: ASCII characters other than digits and lower-case letters stand between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTE = np.arange(256)
_IN_WORD = (_BYTE >= 0x80) | (_BYTE >= 0x30) & (_BYTE <= 0x39) | (_BYTE >= 0x61) & (_BYTE <= 0x7A)
_BLOCK = 1 << 18


def word_offsets(data: np.ndarray) -> np.ndarray:
    """Offsets (start, end) of all words of a lower-case text, as rows; the text is split in blocks that end between words."""
    split = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
    gaps = np.append(np.flatnonzero(~_IN_WORD[data]), len(data))
    found, low = [np.zeros((0, 2), np.int64)], 0
    while low < len(data):
        high = int(gaps[np.searchsorted(gaps, min(low + _BLOCK, len(data)))])
        # One character for each byte, so that offsets count bytes; bytes of other than ASCII characters all belong to words.
        pieces = split.pre_tokenize_str(data[low:high].tobytes().decode("latin-1"))
        found.append(np.fromiter(chain.from_iterable(x[1] for x in pieces), np.int64, 2 * len(pieces)).reshape(-1, 2) + low)
        low = max(high, low + 1)
    return np.concatenate(found)


@functools.lru_cache(4096)
def _shift_table(size: int) -> np.ndarray:
    """What ``size`` more bytes do to a CRC, for each value of its four bytes."""
    zeros, table = bytes(size), np.zeros((4, 256), np.uint32)
    for bit in range(32):
        moved = zlib.crc32(zeros, (1 << bit) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
        table[bit // 8, (_BYTE >> bit % 8) & 1 == 1] ^= np.uint32(moved)
    return table


def run_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all word runs of a text column without nulls, where each text's runs begin, and its number of words."""
    data, rows = column_bytes(pc.ascii_lower(texts))
    # A line break after each text keeps its last word apart from the next text's first one.
    data, rows = np.insert(data, rows[1:], 10), rows + np.arange(len(rows))
    spans = word_offsets(data)
    first = np.searchsorted(spans[:, 0], rows)
    sizes = spans[:, 1] - spans[:, 0]
    places = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
    coded = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, places, pa.py_buffer(data[_IN_WORD[data]])]).dictionary_encode()
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    alone = np.array([zlib.crc32(x) for x in words], np.uint32)
    after = np.array([zlib.crc32(b" " + x) for x in words], np.uint32)[codes]
    lengths, kind = np.unique(np.array([len(x) for x in words], np.int64), return_inverse=True)
    tables, kind = np.array([_shift_table(int(x) + 1) for x in lengths], np.uint32).reshape(-1, 4, 256), kind[codes]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(codes))  # words to the end of the text
    runs, whole = np.zeros((len(codes), LONGEST_RUN), np.uint16), np.zeros((len(codes), LONGEST_RUN), bool)
    value = alone[codes] if len(codes) else np.zeros(0, np.uint32)
    for more in range(LONGEST_RUN):
        if more:
            value, next_kind = value[:-1], kind[more:]
            value = functools.reduce(np.bitwise_xor, (tables[next_kind, k, value >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)), after[more:])
        runs[:len(value), more], whole[:, more] = value % buckets, left > more
    return runs[whole], np.concatenate([[0], np.cumsum(whole.sum(axis=1))])[first], np.diff(first)


def _hashed(spark: SparkSession, texts: DataFrame, buckets: int) -> DataFrame:
    """(id, n_words, n_features, runs), with the bucket of every word run as two bytes of ``runs``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            runs, first, words = run_buckets(batch.column(1), buckets)
            packed = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer((first * 2).astype(np.int32)), pa.py_buffer(runs)])
            yield pa.record_batch([batch.column(0), pa.array(words), pa.array(np.diff(first)), packed], names=["id", "n_words", "n_features", "runs"])

    schema = texts.select("id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_features"), F.lit(b"").alias("runs")).schema
    return stage(spark, texts.mapInArrow(apply, schema), "word-runs")


def _totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; every task sends one row a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            sums += np.bincount(column_bytes(batch.column(0))[0].view(np.uint16), minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(sums)], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier the target is to use each bucket, rounded down; both counts start at one."""
    ratio = (target + 1.0) * (source.sum() + len(source)) / ((source + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _in_order(spark: SparkSession, rows: DataFrame, *order) -> DataFrame:
    """The rows with ``place``, their number from 1 in this order, without passing them through one task."""
    numbered = stage(spark, rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))  # one row a partition
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("part", before.alias("before"))
    return numbered.join(F.broadcast(sizes), part == F.col("part")).withColumn(
        "place", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 5, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Weight every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` words.

    Returns (``id_col``, n_features, weight, score, rank), one row per input
    row; documents that are not drawn have no rank.  Null texts have no words,
    and a document without words weighs 0.  Rows with the same id share their
    noise; a null id counts as an empty one.  Ties go to the smaller id.
    ``buckets`` may be at most 65,536.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    hashed = _hashed(spark, rows, buckets)
    wanted = _hashed(spark, target.select(F.lit(0).alias("id"), F.col(target_text_col).cast("string").alias("text")), buckets)
    gains = bucket_gains(_totals(hashed, buckets), _totals(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, first = column_bytes(batch.column(3))
            sums = np.concatenate([[0], np.cumsum(gains[runs.view(np.uint16)])])[first // 2]
            yield pa.record_batch([*batch.columns[:3], pa.array(np.diff(sums))], names=["id", "n_words", "n_features", "weight"])

    weighed = hashed.mapInArrow(weigh, hashed.drop("runs").withColumn("weight", F.lit(0).cast("long")).schema)
    luck = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((luck.cast("double") + 0.5) / 4294967296)))
    scored = weighed.select("id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("able"))
    ordered = _in_order(spark, scored, F.desc("able"), F.desc("score"), F.asc("id"))
    drawn = hashed.where(F.col("n_words") >= least_words).count() * percent // 100
    return ordered.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark texts, and the rank of the 5 % that are drawn."""
    return resample(spark, *(spark.read.parquet(os.path.join(source, f"{name}.parquet")) for name in ("documents", "benchmark")))
