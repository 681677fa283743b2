"""Removal of passages that repeat across documents: equal sentences, MinHash bands, exact Jaccard, components.

Repeated passages start and end anywhere in a line, so texts are cut by content
and two copies of a passage hold the same paragraphs wherever they stand:

- From every sentence to the one that completes LEAST_WORDS words, and back
  from every sentence likewise.  These find all whole sentences of equal copies.
  They are compared as a whole: a changed word leaves too few of their shingles equal.
- Longer paragraphs that follow each other without gaps.  One changed word
  leaves most of their shingles equal, so MinHash bands find copies that differ a little.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.llm.components import connected_components
from marginlab.llm.groups import link_within_groups
from marginlab.llm.words import find_words, hash_words, mix, range_hashes, run_hashes, text_slices
from marginlab.sources.sinks import stage

SHINGLE_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.98
LEAST_WORDS = 16
#: Longer paragraphs start at sentences whose hash is the least within this many words on either side, so they have as many
#: at least; below 50, a changed word in the middle takes the similarity under SIMILARITY.
REACH_WORDS = 50
_ROWS = 2
_ENDS = np.frombuffer(b".!?", np.uint8)
#: Bits of the map of repeated buckets that every task gets, 16 MB; a fuller map lets more paragraphs through, never fewer.
_MAP_BITS = 1 << 27


def bands_for(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = _ROWS) -> int:
    """Bands of ``rows`` MinHash values needed so that pairs of this similarity share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


class Paragraphs(NamedTuple):
    """Paragraphs of a text column: row, byte range within the row's text, and hash.

    The first ``len(same)`` have a key in ``same`` that equal ones share.  The others, numbered ``near``, have ``bands``, and
    their shingles are [first, last) of ``shingles``.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    same: np.ndarray
    near: np.ndarray
    bands: np.ndarray
    shingles: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _heads(own: np.ndarray, starts: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sentences that start a longer paragraph: the first of each row, and those with the least hash around."""
    place = starts + REACH_WORDS * (row + 1)  # rows do not see each other
    least = np.full(place[-1] + 2 * REACH_WORDS if len(place) else 0, np.iinfo(np.uint64).max, np.uint64)
    least[place] = own
    step = 1
    while step < REACH_WORDS and len(place):
        more = min(step, REACH_WORDS - step)
        least[:-more] = np.minimum(least[:-more], least[more:])
        step += more
    return np.flatnonzero((own == np.minimum(least[place], least[place - REACH_WORDS + 1])) | (np.diff(row, prepend=-1) != 0))


def cut(texts: pa.Array, bands: int) -> Paragraphs:
    words = find_words(texts)
    hashes, n = hash_words(words), len(words.starts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    after = words.data[np.minimum(words.ends, len(words.data) - 1)] if n else np.zeros(0, np.uint8)
    # Texts without sentences or lines still break, at words picked by their hash.
    stops = np.isin(words.data[words.ends - 1], _ENDS) | (after == 10) | (hashes % np.uint64(64) == 0)
    stops[words.first[1:][np.diff(words.first) > 0] - 1] = True
    ends = np.flatnonzero(stops)
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    own, of, number = range_hashes(hashes, starts, ends + 1), row[starts], np.arange(len(ends))
    full = np.searchsorted(ends, starts + LEAST_WORDS - 1)
    ahead = full < len(ends)
    ahead[ahead] = of[full[ahead]] == of[ahead]
    back = np.searchsorted(starts, ends + 1 - LEAST_WORDS, side="right") - 1
    behind = back >= 0
    behind[behind] = of[back[behind]] == of[behind]
    short = np.unique(np.concatenate([(number * len(ends) + full)[ahead], back[behind] * len(ends) + number[behind]]))
    opens, closes = np.divmod(short, max(1, len(ends)))
    heads = _heads(own, starts, of)
    tails = np.append(heads[1:], len(ends))[:len(heads)] - 1
    long = ends[tails] - starts[heads] + 1 >= LEAST_WORDS
    heads, tails = heads[long], tails[long]
    same = range_hashes(hashes, starts[opens], ends[closes] + 1)
    own = np.concatenate([same, range_hashes(hashes, starts[heads], ends[tails] + 1)])
    first, last = starts[np.concatenate([opens, heads])], ends[np.concatenate([closes, tails])] + 1
    near = len(short) + np.arange(len(heads))
    runs = run_hashes(hashes, SHINGLE_WORDS)
    pairs = np.stack([first[near], last[near] - SHINGLE_WORDS + 1], axis=1).ravel()
    keys = np.zeros((len(near), bands), np.uint64)
    for k in range(bands * _ROWS if len(near) else 0):
        values = np.append(mix(runs + np.uint64(k * 0x5851F42D4C957F2D % (1 << 64))), np.uint64(0))
        keys[:, k // _ROWS] = keys[:, k // _ROWS] * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(values, pairs)[::2] + np.uint64(k)
    base = words.rows[row[first]]
    return Paragraphs(row[first], words.starts[first] - base, words.ends[last - 1] - base, own, mix(same), near, mix(keys), runs,
                      first[near], last[near] - SHINGLE_WORDS + 1)


def _shingle_sets(found: Paragraphs, picked: np.ndarray) -> pa.ListArray:
    """Sorted distinct shingles of these places in ``near``."""
    sizes = (found.last - found.first)[picked]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    values = found.shingles[np.arange(offsets[-1]) + np.repeat(found.first[picked] - offsets[:-1], sizes)] >> np.uint64(32)
    owner = np.repeat(np.arange(len(picked)), sizes)
    order = np.lexsort((values, owner))
    values, owner = values[order].astype(np.uint32).view(np.int32), owner[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[:len(values)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(picked)))])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values[new]))


def _share_map(spark: SparkSession, values: DataFrame) -> Broadcast:
    """A bit for each value of the only column, modulo _MAP_BITS, for every task."""
    place = F.pmod(F.col(values.columns[0]), F.lit(_MAP_BITS))
    parts = values.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place % (1 << 15)).alias("bits")).collect()
    seen = np.zeros((_MAP_BITS >> 15, 4096), np.uint8)
    for part, bits in parts:
        seen[part] = np.frombuffer(bits, np.uint8)
    return spark.sparkContext.broadcast(seen.tobytes())


def _in_map(shared: Broadcast, values: np.ndarray) -> np.ndarray:
    at = (values % np.uint64(_MAP_BITS)).astype(np.int64)
    return (np.frombuffer(shared.value, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _similar(batch: pa.RecordBatch, first: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of rows whose shingle sets have this Jaccard similarity, enough to connect all that are linked.

    In every round one member of each group meets all others, for all groups at
    once; groups that hang together or have had every member drop out.
    """
    column = batch.column(batch.schema.get_field_index("shingles"))
    begins, values = column.offsets.to_numpy().astype(np.int64), column.values.to_numpy().astype(np.uint64)
    group = np.repeat(np.arange(len(first) - 1), np.diff(first))
    label, rows = np.arange(len(group)), np.flatnonzero(np.diff(first)[group] > 1)
    left, right, turn = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while len(rows):
        own = group[rows]
        sizes = np.diff(begins)[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(begins[rows] - starts, sizes)
        keys = mix(values[at] + np.repeat(own, sizes).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        pivot = first[own] + turn
        common = np.add.reduceat(np.isin(keys, keys[np.repeat(rows == pivot, sizes)]), starts, dtype=np.int64)
        near = (common >= similarity * (sizes + np.diff(begins)[pivot] - common)) & (label[rows] != label[pivot])
        left.append(pivot[near]), right.append(rows[near])
        joined = np.isin(label[rows], label[rows[near]])
        label[rows[joined]] = label[pivot[joined]]
        turn += 1
        edges = np.flatnonzero(np.diff(own, prepend=-1))
        whole = np.minimum.reduceat(label[rows], edges) == np.maximum.reduceat(label[rows], edges)
        whole |= np.diff(first)[own[edges]] - 1 <= turn
        rows = rows[~np.repeat(whole, np.diff(np.append(edges, len(rows))))]
    return np.concatenate(left), np.concatenate(right)


def repeated_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """Byte ranges to cut: (id, version, spans, kept_in), one row for each document with a repeated paragraph.

    Of each component of similar paragraphs those of the document with the
    smallest id stay, repeats within it included; ``kept_in`` lists such documents.  Rows without an id or a text
    take no part; of rows that share an id, ``version``, a hash of the text, tells which one is meant.
    """
    bands = bands_for(similarity)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).dropna().withColumn("version", F.xxhash64("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = cut(batch.column(1), bands)
            yield pa.record_batch([pa.array(np.concatenate([found.same, found.bands.ravel()]).view(np.int64))], names=["bucket"])

    twice = _share_map(spark, rows.mapInArrow(keys, "bucket long").groupBy("bucket").count().where("count > 1").select("bucket"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = cut(batch.column(1), bands)
            hits, sizes = _in_map(twice, found.bands), np.zeros(len(found.row), np.int32)
            sizes[found.near] = hits.sum(axis=1)
            kept = sizes > 0
            kept[:len(found.same)] |= _in_map(twice, found.same)
            yield pa.record_batch([
                batch.column(0).take(pa.array(found.row[kept])), batch.column(2).take(pa.array(found.row[kept])), pa.array(found.start[kept], pa.int32()), pa.array(found.end[kept], pa.int32()),
                pa.array(found.hash[kept].view(np.int64)),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes[kept])]).astype(np.int32), pa.array(found.bands[hits].view(np.int64)))],
                names=["id", "version", "start", "end", "paragraph", "buckets"])

    found = stage(spark, rows.mapInArrow(
        candidates, "id long, version long, start int, end int, paragraph long, buckets array<long>"), "paragraphs")
    # Equal paragraphs need no check; shingles are fetched only for those that share a bucket with a different one.
    # Similar paragraphs mostly share several buckets, so of the buckets with the same members one is enough.
    kinds = found.where(F.size("buckets") > 0).select("paragraph", "buckets").distinct().select("paragraph", F.explode("buckets").alias("bucket"))
    held = kinds.groupBy("bucket").agg(F.min("paragraph").alias("least"), F.max("paragraph").alias("most"),
                                       F.bit_xor("paragraph").alias("all"), F.count(F.lit(1)).alias("members"))
    mixed = held.where("least < most").groupBy("least", "most", "all", "members").agg(F.min("bucket").alias("bucket")).select("bucket")
    narrow = stage(spark, kinds.join(mixed, "bucket"), "members")
    wanted = _share_map(spark, narrow.select("paragraph"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = cut(batch.column(0), 0)
            own, at = np.unique(found.hash[found.near], return_index=True)
            kept = _in_map(wanted, own)
            yield pa.record_batch([pa.array(own[kept].view(np.int64)), _shingle_sets(found, at[kept])], names=["paragraph", "shingles"])

    texts = rows.select("text").mapInArrow(shingles, "paragraph long, shingles array<int>").distinct()
    links = link_within_groups(narrow.join(texts, "paragraph"), "paragraph", lambda batch, first: _similar(batch, first, similarity),
                               cap=2_000, sizes=narrow)
    named = connected_components(spark, links)
    own = found.select("id", "version", "start", "end", "paragraph").join(named, F.col("paragraph") == F.col("node"), "left").select(
        "id", "version", "start", "end", F.coalesce("component", "paragraph").alias("component"))
    # Stored, the components of several documents have a known size: Spark broadcasts few of them, and can split a common one's rows otherwise.
    first = stage(spark, own.groupBy(F.col("component").alias("of")).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "repeats")
    again = own.join(first.drop("last"), F.col("component") == F.col("of")).where(F.col("id") != F.col("first"))
    return again.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"), F.collect_set("first").alias("kept_in"))


def _without(text: str, spans: list[dict]) -> str:
    """The text without these byte ranges and the white space after each."""
    data, out, at = text.encode(), [], 0
    for start, end in [*sorted((x["start"], x["end"]) for x in spans), (len(data), 0)]:
        if start > at:
            part = data[at:start].decode()
            out.append(part.lstrip() if at else part)
        at = max(at, end)
    return "".join(out)


def cut_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows as struct ``row``, their text without repeated passages, and ``kept_in``, where these still stand.

    Texts without a repeated passage come out as they are, null ones included.
    """
    spans = stage(spark, repeated_passages(spark, docs, id_col, text_col), "spans").withColumnsRenamed({"id": "of", "version": "of_text"})
    others = F.struct(*(x for x in docs.columns if x != text_col))
    joined = docs.select(others.alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        spans, (F.col("id") == F.col("of")) & (F.xxhash64("text") == F.col("of_text")), "left").select("row", "text", "spans", "kept_in")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(text, spans) if spans else text
                     for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), batch.column(3)], names=["row", "text", "kept_in"])

    return joined.mapInArrow(apply, joined.select("row", "text", "kept_in").schema)


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and the documents that keep them."""
    docs = spark.read.parquet(os.path.join(source, "documents.parquet")).select("doc_id", "text")
    return cut_passages(spark, docs).select("row.doc_id", "text", F.coalesce("kept_in", F.array().cast("array<long>")).alias("kept_in"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents without repeated passages; those with nothing left go."""
    found = cut_passages(spark, docs).where(F.col("kept_in").isNull() | F.col("text").rlike(r"\S"))
    columns = {name: F.col(f"row.{name}") for name in docs.columns if name != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("kept_in").isNull(), columns["n_chars"]).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return found.select(*(columns[name].alias(name) for name in docs.columns))
