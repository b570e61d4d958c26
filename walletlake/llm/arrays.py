"""NumPy helpers for hashing and for finding runs of equal values."""

import numpy as np

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers so that every bit of the unsigned result depends on all input bits."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed ^= mixed >> 32
        mixed *= HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and each one that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def get_run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each element."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
