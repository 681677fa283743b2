"""Token ids as raw binary files, each with a minimal perfect hash index for keyed access.

A file holds the ids of its documents back to back as little-endian unsigned
integers, so a trainer can map it into memory, and after them a footer that
tells where each document lies:

    ids | sizes, bits, ranks, fingerprints, offsets, lengths, others (npy arrays) | footer size, id width, MAGIC | end id

``others`` lists documents that the index cannot: those without a key, and all but the first of a repeated key.
Files are in ascending key order, within and between them, documents without a key first.
"""

from __future__ import annotations

import io
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginlab.llm.chunks import distinct_chunks, spread
from marginlab.llm.words import column_bytes, mix, text_slices
from marginlab.session import fresh_folder
from marginlab.sources.sinks import setting, stage

MAGIC = b"TOKENS01"
_TAIL = struct.Struct("<QQ8s")
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)
_UNSCRAMBLE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1, with about three bits a key.

    On every level, keys alone in their place of a bit array take it and the
    rest go on to the next level.  A key's number is the count of bits before it.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, ranks: np.ndarray):
        self.sizes, self.bits, self.ranks = sizes, bits, ranks

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.array([level + 1], np.uint64) * _SCRAMBLE
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bits = [], [np.zeros(0, np.uint8)]
        while len(keys):
            size = (2 * len(keys) + 63) // 64 * 64
            place = cls._place(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size), bits.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[place]]
        bits = np.concatenate(bits)
        ranks = np.cumsum(np.bitwise_count(bits.view("<u8")), dtype=np.uint64)
        return cls(np.array(sizes, np.uint64), bits, np.concatenate([np.zeros(1, np.uint64), ranks]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a key that was not there gets -1 or the number of another key."""
        out, rest, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        lanes = self.bits.view("<u8")
        for level, size in enumerate(self.sizes.astype(int)):
            place = base + self._place(keys[rest], level, size)
            lane, shift = lanes[place >> 6], (place & 63).astype(np.uint64)
            taken = (lane >> shift) & np.uint64(1) == 1
            before = np.bitwise_count(lane & ((np.uint64(1) << shift) - np.uint64(1)))
            out[rest[taken]] = (self.ranks[place >> 6] + before)[taken]
            rest, base = rest[~taken], base + size
        return out


class TokenFile:
    """One file's content: ids by key, each found with a constant number of steps."""

    def __init__(self, content: bytes | pa.Buffer):
        content = memoryview(content)
        tail = len(content) - 64 + bytes(content[-64:]).rindex(MAGIC) + len(MAGIC) - _TAIL.size  # an end id follows
        size, width, _ = _TAIL.unpack_from(content, tail)
        footer = io.BytesIO(content[tail - size: tail])
        sizes, bits, ranks, self.fingerprints, self.offsets, self.lengths, self.others = (np.load(footer) for _ in range(7))
        self.hash = PerfectHash(sizes, bits, ranks)
        self.ids = np.frombuffer(content, f"<u{width}", (tail - size) // width)

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Key, offset and length of every document, in order; those without a key have a null."""
        keys = np.concatenate([(self.fingerprints * _UNSCRAMBLE).view(np.int64), self.others["key"]])
        missing = np.concatenate([np.zeros(len(self.offsets), bool), self.others["missing"]])
        offsets, lengths = (np.concatenate([own, self.others[name]]) for own, name in ((self.offsets, "offset"), (self.lengths, "length")))
        order = np.argsort(offsets)
        return pa.array(keys[order], mask=missing[order]), offsets[order], lengths[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and length of each key's ids; both are -1 where the fingerprint is not the key's."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        if not len(self.fingerprints):
            return np.full(len(keys), -1), np.full(len(keys), -1)
        slot = self.hash(keys)
        own = (slot >= 0) & (self.fingerprints[slot] == keys * _SCRAMBLE)
        return np.where(own, self.offsets[slot], -1), np.where(own, self.lengths[slot], -1)


def footer(keys: np.ndarray, lengths: np.ndarray, width: int) -> bytes:
    """Index of documents stored in this order, the last of which have ``keys``; of repeated keys it finds the first."""
    offsets, nulls = np.cumsum(lengths) - lengths, len(lengths) - len(keys)
    keys, first = np.unique(keys, return_index=True)
    listed = np.zeros(len(lengths), bool)
    listed[nulls + first] = True
    others = np.zeros(np.count_nonzero(~listed), [("key", "<i8"), ("missing", "?"), ("offset", "<i8"), ("length", "<i8")])
    place = np.flatnonzero(~listed)
    others["missing"], others["offset"], others["length"] = place < nulls, offsets[place], lengths[place]
    others["key"][place >= nulls] = keys[np.searchsorted(nulls + first, place[place >= nulls]) - 1] if len(keys) else 0
    offsets, lengths, keys = offsets[nulls:], lengths[nulls:], keys.view(np.uint64)
    index = PerfectHash.build(keys)
    order = np.argsort(index(keys))
    out = io.BytesIO()
    for part in (index.sizes, index.bits, index.ranks, (keys * _SCRAMBLE)[order], offsets[first][order], lengths[first][order], others):
        np.save(out, part)
    return out.getvalue() + _TAIL.pack(out.tell(), width, MAGIC)


class ChunkTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, which sees every distinct chunk once; it remembers about ``most`` chunks."""

    def __init__(self, definition: str, most: int = 1 << 19):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one character stands for one byte
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.begins = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        for low in range(0, len(texts), 50):
            for found in self.tokenizer.encode_batch_fast(texts[low: low + 50], add_special_tokens=False):
                yield found.ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column without nulls, and where each text's ids begin."""
        codes, first, chunks, spaced = distinct_chunks(texts)
        if len(self.known) > self.most:
            self._forget()
        place = pc.fill_null(pc.index_in(chunks, self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = len(self.known) + np.arange(len(new))
        self._learn(chunks.take(pa.array(new)), np.count_nonzero(new < spaced))
        out, starts = spread(place[codes], self.begins, self.ids)
        return out, starts[first]

    def _learn(self, chunks: pa.Array, spaced: int) -> None:
        values = chunks.to_pylist()
        # Chunks that start with a space can follow each other in one text; openings of texts cannot.
        joined = ["".join(values[low: min(low + 100, spaced)]) for low in range(0, spaced, 100)]
        ids = np.concatenate([np.zeros(0, np.int32), *(np.array(x, np.int32) for x in self._encode(joined + values[spaced:]))])
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        begins = np.searchsorted(ends, column_bytes(chunks)[1][1:])
        self.known = pa.concat_arrays([self.known, chunks])
        self.begins, self.ids = np.concatenate([self.begins, len(self.ids) + begins]), np.concatenate([self.ids, ids])


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      key_col: str = "doc_id", text_col: str = "text", file_text_bytes: int = 32 << 20, slice_bytes: int = 2 << 20) -> None:
    """Encode every text, append ``end_id`` and store the ids in new files below ``folder``, ordered by key.

    ``tokenizer_path`` is a definition of a byte-level BPE tokenizer on the
    driver.  Null texts are empty.  Keyed access finds no row without a key and
    the first of rows with the same key.  Spark's text writer commits the files: it ends every
    row with a separator, which here is the end id.
    """
    with open(tokenizer_path) as file:
        definition = spark.sparkContext.broadcast(file.read())
    total = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    rows = docs.select(F.col(key_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    dealt = rows.repartitionByRange(total // file_text_bytes + 1, "key").sortWithinPartitions("key")
    width = 2 if Tokenizer.from_str(definition.value).get_vocab_size() <= 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, keys, lengths = None, [], []
        for batch in text_slices(batches, "text", slice_bytes):
            tokenizer = tokenizer or ChunkTokenizer(definition.value)
            ids, first = tokenizer.encode(batch.column(1))
            keys.append(batch.column(0)), lengths.append(np.diff(first) + 1)
            yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(first) - 1, [
                None, pa.py_buffer((first * width).astype(np.int32)), pa.py_buffer(ids.astype(f"<u{width}"))])], names=["value"])
        if keys:
            known = pa.chunked_array(keys).drop_null().to_numpy()  # nulls come first
            ends = footer(known, np.concatenate(lengths), width)
            yield pa.record_batch([pa.array([ends], pa.binary())], names=["value"])
        del tokenizer
        pa.default_memory_pool().release_unused()  # the worker process lives on beside those of later tasks

    values = dealt.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    separator = end_id.to_bytes(width, "little").decode("latin-1")
    # Texts can be long, and a batch of them is held in memory by Spark as well as by its Python worker.
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1000):
        values.write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(folder)


def read_token_files(spark: SparkSession, folder: str, keys: list[int] | None = None, dtype: str = "<u4") -> DataFrame:
    """Documents of the files below ``folder``: file, key, place in the file, n_tokens and ids, as bytes of ``dtype``.

    With ``keys``, only these documents are looked up in every file's index.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                stored = TokenFile(content.as_buffer())
                if keys is None:
                    known, places, sizes = stored.documents()
                else:
                    places, sizes = stored.find(np.array(keys, np.int64))
                    known, places, sizes = pa.array(np.array(keys, np.int64)[places >= 0]), places[places >= 0], sizes[places >= 0]
                for low in range(0, len(known), 2000):
                    own, offsets, lengths = (x[low: low + 2000] for x in (known, places, sizes))
                    ids = [stored.ids[a: a + n].astype(dtype).tobytes() for a, n in zip(offsets.tolist(), lengths.tolist())]
                    yield pa.record_batch([pa.array([path] * len(own), pa.string()), own, pa.array(offsets),
                                           pa.array(lengths), pa.array(ids, pa.binary())],
                                          names=["file", "key", "place", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(read, "file string, key long, place long, n_tokens long, ids binary")


def token_spans(spark: SparkSession, source: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Store all documents as token files and report, from the files, each document's place, length and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_folder(spark, "tokens")
    write_token_files(spark, spark.read.parquet(os.path.join(source, "documents.parquet")), folder, tokenizer, end_id)
    found = read_token_files(spark, folder).select("file", "key", "place", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    spans = stage(spark, found, "spans")
    files = spans.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    # Names of a large folder's files do not sort by their numbers, which have at least five digits.
    number = F.regexp_extract("file", r"part-(\d+)-[^/]*$", 1).cast("long")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(F.col("file").alias("of"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return spans.join(files, F.col("file") == F.col("of")).select(
        F.col("key").alias("doc_id"), (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
