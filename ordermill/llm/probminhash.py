"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions" (2018),
and Ertl, "ProbMinHash" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.arrays import lengths_to_offsets, lengths_to_run_ids, split_words
from ordermill.llm.draws import GOLDEN_GAMMA, mix64

# The shingles of one text: their hash keys in ascending order, and their weights.
Bag = tuple[np.ndarray, np.ndarray]

# Approximate number of Poisson arrivals sampled per pass across all active shingles, with at least one per shingle.
_ARRIVALS_PER_PASS = 1 << 15


@dataclass(frozen=True)
class Shingles:
    """The concatenated shingle bags of a batch of texts. Every bag is non-empty."""

    keys: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def __iter__(self) -> Iterator[Bag]:
        for start, stop in pairwise(lengths_to_offsets(self.sizes).tolist()):
            yield self.keys[start:stop], self.weights[start:stop]


def extract_shingles(texts: pa.Array, width: int) -> Shingles:
    """Extract hashed shingles of ``width`` lowercase words. A shorter or empty text yields a single shingle.

    A shingle that occurs ``n`` times has weight ``1 + ln n``, so that a frequently repeated line does not dominate.
    """
    words = split_words(pc.utf8_lower(texts))
    padding = np.maximum(width - words.per_text, 0)
    padded = np.insert(
        words.keys[words.codes],
        np.repeat(lengths_to_offsets(words.per_text)[1:], padding),
        0,
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[offset : offset + len(window_hashes)]
        )
    counts = words.per_text + padding - width + 1
    keys = mix64(
        window_hashes[
            np.arange(counts.sum()) + (width - 1) * lengths_to_run_ids(counts)
        ]
    )

    bounds = lengths_to_offsets(counts)
    for start, stop in pairwise(bounds.tolist()):
        keys[start:stop].sort()
    is_run_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        keys[run_starts[:-1]],
        1 + np.log(np.diff(run_starts)),
        np.diff(np.searchsorted(run_starts, bounds)),
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature of each text, as a row of shingle keys.

    The chance that two signatures match in a register equals the texts' probability Jaccard similarity.

    Each shingle generates arrivals at random registers, as a Poisson process with its weight as the rate, and each
    register keeps the earliest. A shingle stops once its arrival time exceeds the latest time in its text's
    registers, so a long text costs little more than one arrival per shingle.
    """
    min_times = np.full((len(shingles.sizes), num_registers), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    keys = shingles.keys
    rates = shingles.weights
    text_idx = lengths_to_run_ids(shingles.sizes).astype(np.int64)
    elapsed, num_drawn = np.zeros(len(keys)), 0
    while len(keys):
        batch_size = min(max(_ARRIVALS_PER_PASS // len(keys), 1), num_drawn + 1)
        bits = mix64(
            keys
            + GOLDEN_GAMMA
            * np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
        )
        times = (
            elapsed - np.cumsum(np.log(((bits >> 24) + 0.5) * 2.0**-40), axis=0) / rates
        )
        flat_idx = (
            text_idx * num_registers
            + ((bits & 0xFFFFFF) * num_registers >> 24).view(np.int64)
        ).ravel()
        np.minimum.at(min_times.ravel(), flat_idx, times.ravel())
        min_idx = np.flatnonzero(min_times.ravel()[flat_idx] == times.ravel())
        signatures.ravel()[flat_idx[min_idx]] = keys[min_idx % len(keys)]
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
        keys = keys[active]
        rates = rates[active]
        text_idx = text_idx[active]
        elapsed = times[-1, active]
        num_drawn = num_drawn + batch_size
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of registers to one key. Each band uses a different seed, so their keys are unrelated."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for registers in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys + registers)
    return keys.view(np.int64)


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Return the sum, over shared shingles ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    With equal weights this is the Jaccard similarity of the two sets.
    """
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    # Sorted by weight ratio, the max is the left term for j <= i and the right term for j > i.
    order = np.argsort(right[1][right_idx] / left[1][left_idx])
    x = left[1][left_idx[order]]
    y = right[1][right_idx[order]]
    return float(
        np.sum(
            1
            / (
                (left[1].sum() - x.sum() + x.cumsum()) / x
                + (right[1].sum() - y.cumsum()) / y
            )
        )
    )
