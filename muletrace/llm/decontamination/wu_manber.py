"""Wu-Manber multi-pattern search (1994), applied to words instead of characters.

The block of words ending at the cursor is looked up in a shift table, which gives how far the cursor can
advance without missing a match. When the shift is zero, the same hash selects the bucket of patterns ending
in that block. Candidates are filtered by prefix hash, then verified by direct comparison.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from muletrace.llm.arrays import MULTIPLIER

# Words per lane. Each lane has its own cursor, so NumPy can advance all cursors in one vectorized step.
_LANE_WORDS = 128
_LONGEST_BLOCK = 3
_SLOTS_PER_PATTERN = 16


class WuManber:
    """Matcher for distinct, equal-length patterns, given as rows of word IDs and word hashes."""

    def __init__(self, word_ids: np.ndarray, word_hashes: np.ndarray) -> None:
        n_patterns, self.length = word_ids.shape
        self.block = min(_LONGEST_BLOCK, (self.length + 1) // 2)
        self._patterns = word_ids
        self._slot_bits = max(16, (n_patterns * _SLOTS_PER_PATTERN).bit_length())

        hashes = word_hashes.ravel()
        starts = np.arange(n_patterns) * self.length
        max_offset = self.length - self.block
        self._shifts = np.full(
            1 << self._slot_bits, max_offset + 1, np.min_scalar_type(max_offset + 1)
        )
        for offset in range(max_offset + 1):
            self._shifts[self._slots(hashes, starts + offset)] = max_offset - offset

        keys = self._bucket_keys(hashes, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(
        self, hashes: np.ndarray, lookup_ids: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in a word sequence.

        ``lookup_ids`` maps positions to exact word IDs. It is only called on positions whose hashes match.
        """
        starts = self.stops(hashes)
        keys = self._bucket_keys(hashes, starts)
        bucket_start = np.searchsorted(self._keys, keys)
        bucket_end = np.searchsorted(self._keys, keys, "right")
        has_bucket = bucket_start < bucket_end
        starts = starts[has_bucket]
        bucket_pos = bucket_start[has_bucket]
        bucket_end = bucket_end[has_bucket]

        candidates = lookup_ids(starts[:, None] + np.arange(self.length))
        matches = np.full(len(starts), -1)
        pending = np.arange(len(starts))
        while len(pending):
            pattern_ids = self._by_bucket[bucket_pos[pending]]
            is_match = (candidates[pending] == self._patterns[pattern_ids]).all(axis=1)
            matches[pending[is_match]] = pattern_ids[is_match]
            bucket_pos[pending] += 1
            pending = pending[~is_match & (bucket_pos[pending] < bucket_end[pending])]
        return starts[matches >= 0], matches[matches >= 0]

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        limit = len(hashes) - self.length + 1
        cursors = np.arange(0, limit, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, limit)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(hashes, cursors + (self.length - self.block))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        block_hashes = hashes[starts]
        for offset in range(1, self.block):
            block_hashes = block_hashes * MULTIPLIER + hashes[starts + offset]
        return block_hashes >> (64 - self._slot_bits)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix = self._slots(hashes, starts + (self.length - self.block))
        prefix = self._slots(hashes, starts)
        return suffix << self._slot_bits | prefix
