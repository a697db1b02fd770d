"""Array helpers used within a task: ragged arrays, size-bounded slicing and word tokenization."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values in a non-empty array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values.ravel())
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all rows, each totaling at most ``limit``. Oversized rows get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int, bytes_per_row: int = 16
) -> Iterator[slice]:
    """Batch whole texts into size-bounded slices, for steps whose memory usage is many times their input size."""
    return bounded_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + bytes_per_row, max_bytes
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: ``codes`` index into ``keys``, the 64-bit hashes of the distinct words."""

    codes: np.ndarray
    keys: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = pc.dictionary_encode(tokens.values.filter(is_word))
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    offsets = tokens.offsets.to_numpy()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        hashes,
        np.diff(offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)),
    )
