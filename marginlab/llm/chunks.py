"""Texts as sequences of distinct chunks, so that a tokenizer meets each chunk of a batch once."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space after which white space goes on, or a last space after white space: such runs stay in one chunk.
_RUNS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}] "
_AFTER_TEXT = re.compile(r"(?<=\S) ")


def distinct_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, int]:
    """Cut texts before spaces that follow a visible character.

    Byte-level BPE patterns of the form `` ?letters``, `` ?digits`` and so on
    never match across such a place, so chunks can be tokenized on their own.
    Returns each chunk's number, each text's first chunk, the distinct chunks, and how
    many of these start with a space; the others open a text.
    """
    if pc.any(pc.match_substring_regex(texts, _RUNS)).as_py():
        parts = [_AFTER_TEXT.split(text) for text in texts.to_pylist()]
        first = np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)])
        flat = pa.array(chain.from_iterable(parts), pa.string())
    else:
        split = pc.split_pattern(texts, " ")
        first = split.offsets.to_numpy().astype(np.int64)
        flat = split.values.slice(first[0], first[-1] - first[0])
        first = first - first[0]
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    # Only a text's first chunk lacks the space in front.
    opening, place = np.unique(codes[first[:-1]], return_inverse=True)
    codes[first[:-1]] = len(coded.dictionary) + place
    spaced = pc.binary_join_element_wise(" ", coded.dictionary, "")
    return codes, first, pa.concat_arrays([spaced, coded.dictionary.take(pa.array(opening))]), len(spaced)


def spread(codes: np.ndarray, begins: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate items[begins[c]: begins[c + 1]] for every code c; also where each code's items start."""
    sizes = np.diff(begins)[codes]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return items[np.arange(starts[-1]) + np.repeat(begins[codes] - starts[:-1], sizes)], starts
