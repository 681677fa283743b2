"""Whole-batch scanning of text columns: bounded slices, word positions and word hashes as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes``; a longer text comes alone.

    Nulls in the column become empty texts.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """Words of a text column: bytes [starts, ends) of ``data``; row i has words [first[i], first[i + 1])."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column without nulls, and where each value begins and the last one ends."""
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets, content = texts.buffers()[1:]
    rows = np.frombuffer(offsets, width)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8)[rows[0]: rows[-1]] if content is not None else np.zeros(0, np.uint8)
    return data, rows - rows[0]


def find_words(texts: pa.Array) -> Words:
    """Maximal runs of bytes other than ASCII white space, found in one pass over the column without nulls."""
    data, rows = column_bytes(texts)
    inside = ~IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = rows[:-1][rows[:-1] < len(data)]
    opens[edges] = inside[edges]
    edges = rows[1:][rows[1:] > 0] - 1
    closes[edges] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, rows, starts, ends, np.searchsorted(starts, rows))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each range [starts, ends) of ``values``, from running sums over blocks; ``starts`` ascend.

    With ``codes``, the values are places in that table.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(out):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(starts, low + _BLOCK)))
        part = values[low: ends[at:stop].max()]
        part = part if codes is None else codes[part]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers(_BASE, len(part)), dtype=np.uint64)])
        first, last = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = (sums[last] - sums[first]) * powers(pow(_BASE, -1, 1 << 64), len(part))[first]
        at = stop
    return mix(out)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return range_hashes(words.data, words.starts, words.ends, _BYTE_CODES)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring values, in order."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k: k + count]
    return mix(out)
