"""Deterministic random number generation from keys.

The same key yields the same value in every task, including retries, without coordination. Results are therefore
independent of partitioning.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit keys. Distinct keys never collide."""
    mixed = (keys ^ (keys >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def derive_keys(keys: np.ndarray, *namespace: str | int) -> np.ndarray:
    """Derive keys for an independent random stream identified by ``namespace``."""
    return mix64(
        keys ^ np.uint64(xxh3_64_intdigest("/".join(map(str, namespace)).encode()))
    )


def uniform(keys: np.ndarray) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1)."""
    return ((mix64(keys) >> 12) + 0.5) * 2.0**-52


def normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(uniform(keys))) * np.cos(
        2 * np.pi * uniform(keys + GOLDEN_GAMMA)
    )


def gamma(keys: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Sample gamma variates with scale 1 using Marsaglia-Tsang rejection sampling. Shapes must be at least 1."""
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    while len(pending):
        base = shapes[pending] - 1 / 3
        deviate = normal(keys)
        cube = np.maximum(1 + deviate / np.sqrt(9 * base), 1e-100) ** 3
        rejected = np.log(
            uniform(derive_keys(keys, "accept"))
        ) >= deviate**2 / 2 + base * (1 - cube + np.log(cube))
        samples[pending] = base * cube
        pending = pending[rejected]
        keys = derive_keys(keys[rejected], "again")
    return samples


def poisson(keys: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Sample Poisson variates by counting unit-rate arrivals within ``means``. Runtime grows with the mean."""
    counts = np.zeros(len(keys), np.int64)
    pending = np.arange(len(keys))
    remaining_time = means
    while len(pending):
        remaining_time = remaining_time + np.log(uniform(keys))
        arrived = remaining_time > 0
        pending = pending[arrived]
        keys = keys[arrived] + GOLDEN_GAMMA
        remaining_time = remaining_time[arrived]
        counts[pending] += 1
    return counts
