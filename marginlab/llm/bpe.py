"""Byte-level BPE over whole batches: pieces of equal length class are rows of a matrix, merged side by side."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.llm.chunks import distinct_chunks, spread
from marginlab.llm.words import column_bytes, text_slices

#: Contractions, then letters, digits and other signs with an optional space in front, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int64(1) << 40
_ROWS = 1 << 15
_LONG = 1 << 10
#: Chunks that are a single piece.
_PLAIN = r"^ ?(?:\p{L}+|\p{N}+)$"


class PairRanks:
    """Merge ranks of token pairs in an open hash table that numpy probes for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right), merged.append(rank)
        self.ordered = all(merged_rank > max(pair >> 32, pair & 0xFFFFFFFF) or merged_rank < 256
                           for pair, merged_rank in zip(pairs, merged))
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NONE)
        left = np.arange(len(pairs))
        pairs, merged, self.probes = np.array(pairs, np.int64), np.array(merged, np.int64), 0
        while len(left):
            slot = self._slot(pairs[left], self.probes)
            free = self.keys[slot] == -1
            self.keys[slot[free]] = pairs[left[free]]
            placed = self.keys[slot] == pairs[left]
            self.ranks[slot[placed]] = merged[left[placed]]
            left, self.probes = left[~placed], self.probes + 1

    def _slot(self, pairs: np.ndarray, probe: int) -> np.ndarray:
        spot = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)
        return (spot.astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair merges to, or a number above all ranks."""
        pairs = left << 32 | right
        out = np.full(pairs.shape, _NONE)
        rest = np.flatnonzero((left >= 0) & (right >= 0))
        flat, pairs = out.reshape(-1), pairs.reshape(-1)
        for probe in range(self.probes):
            slot = self._slot(pairs[rest], probe)
            key = self.keys[slot]
            hit = key == pairs[rest]
            flat[rest[hit]] = self.ranks[slot[hit]]
            rest = rest[~hit & (key != -1)]
            if not len(rest):
                break
        return out


class BytePairEncoding:
    """Encoder and decoder for a table of token bytes and their ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.pairs = PairRanks(ranks)
        self.split = regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([x])] for x in range(256)], np.int64)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.ordered = self.pairs.ordered
        self.token_ends = np.concatenate([[0], np.cumsum([len(x) for x in tokens])])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    @classmethod
    def load(cls, rank_lines: bytes) -> BytePairEncoding:
        """From the lines of a rank file: base64 token bytes, a space, the rank."""
        lines = (line.split() for line in rank_lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces of a binary column in order, and where each piece's ids begin."""
        content, begins = column_bytes(pieces)
        sizes = np.diff(begins)
        ids = np.append(self.single[content], -1)
        kept = np.ones(len(content), bool)
        whole = pc.fill_null(pc.index_in(pieces, self.tokens), -1).to_numpy().astype(np.int64)
        whole[sizes < 2] = -1
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for width in np.unique(widths):
            members = np.flatnonzero((widths == width) & (whole < 0) & (sizes > 1))
            if width > _LONG and self.ordered:
                for row in members:
                    self._merge_long(ids, kept, begins[row], begins[row + 1])
                continue
            step = max(1, 8 * _ROWS // width)
            for low in range(0, len(members), step):
                self._merge(ids, kept, begins[members[low: low + step]], sizes[members[low: low + step]], width)
        kept[np.repeat(whole >= 0, sizes)] = False
        known = np.flatnonzero(whole >= 0)
        ids[begins[known]], kept[begins[known]] = whole[known], True
        return ids[:-1][kept], np.concatenate([[0], np.cumsum(kept)])[begins]

    def _merge_long(self, ids, kept, begin, end) -> None:
        """Merge all pairs of least rank at once in one very long piece.

        No merge can make a pair of lower rank where every token ranks above
        its parts, so the result is that of merging from left to right.
        """
        row = ids[begin:end]
        while len(row) > 1:
            ranks = self.pairs(row[:-1], row[1:])
            best = ranks.min()
            if best == _NONE:
                break
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            row = row.copy()
            row[at] = best
            row = np.delete(row, at + 1)
        ids[begin: begin + len(row)] = row
        kept[begin + len(row): end] = False

    def _merge(self, ids, kept, begins, sizes, width) -> None:
        """Merge each row's leftmost pair of least rank, round by round; rows without a pair leave the matrix."""
        column = np.arange(width)
        rows = np.where(column < sizes[:, None], ids[np.minimum(begins[:, None] + column, len(ids) - 1)], -1)
        owner, ranks = np.arange(len(rows)), self.pairs(rows[:, :-1], rows[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ranks)), at]
            done = best == _NONE
            if done.any():
                length = (rows[done] >= 0).sum(axis=1)
                spot = begins[owner[done]][:, None] + np.arange(rows.shape[1])
                own = np.arange(rows.shape[1]) < length[:, None]
                ids[spot[own]] = rows[done][own]
                ends = np.arange(width)[:, None]
                gone = (ends >= length) & (ends < sizes[owner[done]])
                kept[(begins[owner[done]] + ends)[gone]] = False
                rows, ranks, owner, at, best = (x[~done] for x in (rows, ranks, owner, at, best))
            if not len(rows):
                return
            line = np.arange(len(rows))
            shifted = np.arange(rows.shape[1] - 1) > at[:, None]
            rows[line, at] = best
            rows[:, :-1] = np.where(shifted, rows[:, 1:], rows[:, :-1])
            rows[:, -1] = -1
            ranks[:, :-1] = np.where(shifted[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            after = np.minimum(at, ranks.shape[1] - 1)
            ranks[line, after] = self.pairs(rows[line, after], rows[line, after + 1])
            before = np.maximum(at - 1, 0)
            ranks[line, before] = self.pairs(rows[line, before], rows[line, before + 1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column without nulls, and where each text's ids begin."""
        codes, first, chunks, _ = distinct_chunks(texts)
        plain = pc.match_substring_regex(chunks, _PLAIN)
        split = [self.split(chunk) for chunk in chunks.filter(pc.invert(plain)).to_pylist()]
        plain = plain.to_numpy(zero_copy_only=False)
        number: dict[str, int] = {}
        mixed = np.array([number.setdefault(x, len(number)) for own in split for x in own], np.int64)
        count = np.ones(len(chunks), np.int64)
        count[~plain] = [len(x) for x in split]
        piece_first = np.concatenate([[0], np.cumsum(count)])
        piece_codes = np.empty(piece_first[-1], np.int64)
        in_plain = np.repeat(plain, count)
        piece_codes[in_plain], piece_codes[~in_plain] = np.arange(plain.sum()), mixed + plain.sum()
        pieces = pa.concat_arrays([chunks.filter(pa.array(plain)), pa.array(list(number), pa.string())])
        ids, begins = self.encode_pieces(pieces.cast(pa.binary()))
        chunk_ids, chunk_starts = spread(piece_codes, begins, ids)
        out, starts = spread(codes, chunk_starts[piece_first], chunk_ids)
        return out, starts[first]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all id sequences, and where each sequence's bytes begin."""
        data, starts = spread(ids, self.token_ends, self.token_bytes)
        return data, starts[first]


def _shared(spark: SparkSession, ranks_path: str):
    with open(ranks_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


_LOADED: dict[int, BytePairEncoding] = {}


def _encoding(shared) -> BytePairEncoding:
    """The encoding of a broadcast rank file, built once per worker process."""
    key = hash(shared.value)
    if key not in _LOADED:
        _LOADED[key] = BytePairEncoding.load(shared.value)
    return _LOADED[key]


def encode_column(spark: SparkSession, rows: DataFrame, ranks_path: str, text_col: str = "text",
                  ids_col: str = "ids") -> DataFrame:
    """Replace ``text_col`` by the array of its token ids, ``ids_col``; a null or empty text has none.

    ``ranks_path`` is a rank file on the driver, whose content is broadcast.
    Other columns and repeated rows stay as they are; a column that has the name
    ``ids_col`` already gives way to the new one.
    """
    shared = _shared(spark, ranks_path)
    rest = [F.col(f"`{x}`") for x in rows.columns if x not in (text_col, ids_col)]
    packed = rows.select(F.col(text_col).cast("string").alias("text"), F.struct(*rest or [F.lit(0).alias("none")]).alias("rest"))
    schema = packed.select("rest", F.array(F.lit(0)).alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids, first = _encoding(shared).encode(batch.column(0))
            lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([batch.column(1), lists], names=["rest", "ids"])

    return packed.mapInArrow(run, schema).select(*["rest.*"] * bool(rest), F.col("ids").alias(ids_col))


def decode_column(spark: SparkSession, rows: DataFrame, ranks_path: str, ids_col: str = "ids",
                  bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the bytes that the ids in ``ids_col`` stand for; null ids give no bytes."""
    shared = _shared(spark, ranks_path)
    packed = rows.select(F.coalesce(ids_col, F.array().cast("array<int>")).alias("ids"), F.struct(*rows.columns).alias("rest"))
    schema = packed.select("rest", F.lit(b"").alias("data")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                lists = part.column(0)
                first = lists.offsets.to_numpy().astype(np.int64)
                ids = lists.values.to_numpy()[first[0]: first[-1]]
                data, starts = _encoding(shared).decode(ids, first - first[0])
                column = pa.Array.from_buffers(pa.binary(), len(lists), [
                    None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])
                yield pa.record_batch([part.column(1), column], names=["rest", "data"])

    return packed.mapInArrow(run, schema).select("rest.*", F.col("data").alias(bytes_col))


def encoded_documents(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet")).select("doc_id", "text")
    both = decode_column(spark, encode_column(spark, docs, ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def as_token_ids(spark: SparkSession, docs: DataFrame, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace the text of every document by its token ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_column(spark, docs, ranks)
