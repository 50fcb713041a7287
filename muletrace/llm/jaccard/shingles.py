"""Convert texts to token sets, where a token is the 64-bit hash of a word shingle."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from muletrace.llm.arrays import MULTIPLIER, lengths_to_offsets, splitmix64
from muletrace.llm.texts import TextBuffer

_NUM_ANCHORS = 6
_HASHES_PER_ANCHOR = 2


@dataclass(frozen=True)
class Similarity:
    """Match criteria: a Jaccard similarity of at least ``percent`` percent over shingles of length ``words``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 100 percent"
            )

    def reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes sharing ``overlap`` tokens meet the threshold, using exact integer arithmetic."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


class ShingleSets:
    """The sorted, distinct tokens of each text, in a flat array with offsets. A text shorter than a shingle has one token."""

    def __init__(self, column: pa.Array, shingle_size: int) -> None:
        texts = TextBuffer(column, lower_ascii=True)
        words = texts.words()
        word_hashes = np.append(texts.hashes(words), np.zeros(shingle_size, np.uint64))
        remaining_words = words.offsets[1:][words.owners] - np.arange(len(words))
        shingles = word_hashes[: len(words)].copy()
        for step in range(1, shingle_size):
            shingles *= MULTIPLIER
            shingles += word_hashes[step : step + len(words)] * (remaining_words > step)
        valid_mask = remaining_words >= shingle_size
        valid_mask[words.offsets[:-1][words.counts > 0]] = True
        tokens = shingles[valid_mask].view(np.int64)
        offsets = lengths_to_offsets(valid_mask)[words.offsets]

        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        distinct_mask = np.ones(len(tokens), bool)
        distinct_mask[1:] = tokens[1:] != tokens[:-1]
        distinct_mask[offsets[:-1][words.counts > 0]] = True
        self.tokens = tokens[distinct_mask]
        self.offsets = lengths_to_offsets(distinct_mask)[offsets]

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [
            hashlib.sha256(self.tokens[start:end]).digest()[:16]
            for start, end in pairwise(self.offsets.tolist())
        ]

    def anchors(self) -> np.ndarray:
        """Return one row of MinHash signatures per set. Similar sets match in most positions."""
        signatures = np.zeros((len(self.offsets) - 1, _NUM_ANCHORS), np.uint64)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        multipliers = (
            splitmix64(np.arange(1, _NUM_ANCHORS * _HASHES_PER_ANCHOR + 1)) | 1
        )
        for i, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                self.tokens.view(np.uint64) * multiplier, self.offsets[non_empty]
            )
            signatures[non_empty, i % _NUM_ANCHORS] += splitmix64(min_hashes)
        return signatures.view(np.int64)
