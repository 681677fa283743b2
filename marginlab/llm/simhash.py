"""SimHash near-duplicates: fingerprints of word shingles, joined with themselves over binary tries."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.llm.components import connected_components
from marginlab.llm.groups import link_within_groups
from marginlab.llm.words import IS_SPACE, find_words, text_slices
from marginlab.sources.sinks import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[IS_SPACE] = 32
_BLOCK = 1 << 17


def fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text of a column without nulls.

    A-Z are lower-cased and words joined by one space into shingles of ``size``
    words; a shorter text is one shingle, and a text without words gets zero.
    A bit is set if more than half the shingles' XXH64 values (seed 42) set it.
    """
    words = find_words(texts)
    inside = ~IS_SPACE[words.data]
    gaps = words.ends[words.ends < len(words.data)]
    inside[gaps] = True
    place = np.concatenate([[0], np.cumsum(inside)])
    joined = _LOWER[words.data[inside]].tobytes()
    starts, ends = place[words.starts], place[words.ends]
    n_words = np.diff(words.first)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    before = np.concatenate([[0], np.cumsum(n_shingles)])
    ones = np.zeros((len(texts), 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for low in range(0, before[-1], _BLOCK):
        number = np.arange(low, min(low + _BLOCK, before[-1]))
        row = np.searchsorted(before, number, side="right") - 1
        word = words.first[row] + number - before[row]
        last = np.minimum(word + size, words.first[row + 1]) - 1
        values = np.array([digest(joined[i:j], 42) for i, j in zip(starts[word].tolist(), ends[last].tolist())], np.uint64)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cuts = np.flatnonzero(np.diff(row, prepend=-1))
        ones[row[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    majority = (2 * ones > n_shingles[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def _tables(blocks: int, max_bits: int) -> list[list[tuple[int, int]]]:
    """Orders of the fingerprint's blocks, as (offset, width), each with other blocks in front."""
    cuts = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    parts = [(low, high - low) for low, high in zip(cuts, cuts[1:])]
    return [[*front, *(x for x in parts if x not in front)] for front in combinations(parts, blocks - max_bits)]


def _reordered(value: Column, order: list[tuple[int, int]]) -> Column:
    out, at = F.lit(0).cast("long"), 64
    for offset, width in order:
        at -= width
        field = F.shiftrightunsigned(value, offset).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        out = out.bitwiseOR(F.shiftleft(field, at))
    return out


def close_pairs(values: np.ndarray, first: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of rows at most ``max_bits`` apart within groups [first[i], first[i + 1]) of sorted values.

    Each group is a binary trie, whose nodes are ranges of the sorted values.
    Pairs of nodes go down together, a pair's count grows where their bits
    differ, and pairs beyond ``max_bits`` or already connected are left.
    """
    label = np.arange(len(values))
    found = [_pivot_links(values, label, low, high, max_bits) for low, high in zip(first, first[1:]) if high - low > 64]
    changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
    low, high = first[:-1][np.diff(first) > 1], first[1:][np.diff(first) > 1]
    stack = [(63, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        bit, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        joined = (label[a] == label[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        pairs = pairs[:, ~joined]
        small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= 64
        found.append(_compare(values, pairs[:, small], max_bits))
        pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > _BLOCK:
            stack += [(bit, part) for part in np.array_split(pairs, pairs.shape[1] // _BLOCK + 2, axis=1)]
            continue
        if bit < 0:  # equal values
            found.append((pairs[0], pairs[2]))
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a, a_end, b, b_end, apart = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, apart]), np.stack([a_mid, a_end, b_mid, b_end, apart]),
            np.stack([a, a_mid, b_mid, b_end, apart + 1]),
            np.stack([a_mid, a_end, b, b_mid, apart + 1])[:, ~same]], axis=1)
        stack.append((bit - 1, below[:, (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits)]))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _pivot_links(values, label, low, high, max_bits):
    """Connect most of a large group through a few of its members; ``label`` gets the group's components."""
    own, group = label[low:high], values[low:high]
    a, b = [], []
    for _ in range(64):
        sizes = np.bincount(own - low, minlength=high - low)
        rest = np.flatnonzero(own - low != sizes.argmax())
        if not len(rest):
            break
        pivot = rest[len(rest) // 2]
        near = np.flatnonzero(np.bitwise_count(group ^ group[pivot]) <= max_bits)
        _, one_each = np.unique(own[near], return_index=True)
        near = near[one_each]
        a.append(np.full(len(near), pivot + low)), b.append(near + low)
        own[np.isin(own, own[near])] = own[near].min()
    return np.concatenate([*a, np.zeros(0, int)]), np.concatenate([*b, np.zeros(0, int)])


def _compare(values, pairs, max_bits):
    a, a_end, b, b_end, _ = pairs
    width = b_end - b
    count = (a_end - a) * width
    pair = np.repeat(np.arange(len(a)), count)
    number = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    left, right = a[pair] + number // width[pair], b[pair] + number % width[pair]
    near = (left < right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
    return left[near], right[near]


def simhash_components(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = 6) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns (``id_col``, fingerprint, component_id), one row per input row;
    component_id is the smallest id reachable.  Null and empty texts have
    fingerprint zero and are linked like any other; rows that repeat an id each
    appear; a row with a null id belongs to its fingerprint's component, which
    is null if no member has an id.  Other columns are ignored.

    Equal fingerprints are one row before anything is joined.  Fingerprints up
    to ``max_bits`` apart agree in at least ``blocks`` - ``max_bits`` blocks, so
    each is dealt to one trie for every choice of that many blocks.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.record_batch([batch.column(0), pa.array(fingerprints(batch.column(1), size).view(np.int64))],
                                  names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = stage(spark, rows.mapInArrow(signed, "id long, fingerprint long"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    tries = F.array(*(F.struct(F.lit(k).alias("trie"), _reordered(F.col("fingerprint"), order).alias("value"),
                               F.shiftrightunsigned(_reordered(F.col("fingerprint"), order),
                                                    64 - sum(w for _, w in order[:blocks - max_bits])).alias("front"))
                      for k, order in enumerate(_tables(blocks, max_bits))))
    dealt = distinct.where(F.col("first").isNotNull()).select("first", F.explode(tries).alias("x")).select(
        (F.col("x.front") * 1024 + F.col("x.trie")).alias("bucket"), F.col("x.value").alias("value"), "first")

    def find(batch: pa.RecordBatch, first: np.ndarray):
        values = batch.column(batch.schema.get_field_index("value")).to_numpy().view(np.uint64)
        # Signed order puts a set top bit first; within a bucket the top bits are equal.
        return close_pairs(values, first, max_bits)

    links = link_within_groups(dealt, "first", find, order="value")
    groups = connected_components(spark, links)
    named = distinct.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("print")).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the documents table: each document's fingerprint and its group's smallest id."""
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    found = simhash_components(spark, docs)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat an id count as one document; rows without an id stay.
    """
    kept = simhash_components(spark, docs).where(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("kept_id")).distinct()
    first = docs.join(kept, docs.doc_id == kept.kept_id, "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where(F.col("doc_id").isNull()))
