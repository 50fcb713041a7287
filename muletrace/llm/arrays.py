"""NumPy helpers for hashing and for ragged arrays (variable-length lists flattened into one array)."""

from __future__ import annotations

import numpy as np

# Odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans, returning 0 for an empty list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's value count and a mask marking duplicates after the first occurrence."""
    sort_indices = np.argsort(values)
    sorted_values = values[sort_indices]
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(values))
    counts = np.empty(len(values), np.int64)
    is_duplicate = np.ones(len(values), bool)
    counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    is_duplicate[np.minimum.reduceat(sort_indices, run_starts)] = False
    return counts, is_duplicate
