"""Line features for the classifier: shape, neighbour shape and hashed words, all derived from the text alone."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from muletrace.llm.arrays import (
    list_sums,
    count_occurrences,
    parent_indices,
    splitmix64,
)
from muletrace.llm.repetition import find_repeated_ngrams, flag_duplicate_lines
from muletrace.llm.texts import Spans, TextBuffer, byte_class

WORD_BUCKETS = 1 << 15
_UPPER = byte_class(rb"[A-Z]")
_SENTENCE_END = byte_class(rb"[.?!]")
_COUNTED_BYTES = (
    _UPPER,
    *map(byte_class, (rb"[0-9]", rb"[.,;:]", rb"[!?]", rb"[#$%&*+<=>@\\^_`|~{}\[\]]")),
)
NUM_SHAPE_FEATURES = 2 * (2 * len(_COUNTED_BYTES) + 11)


@dataclass(frozen=True)
class LineFeatures:
    """Concatenated features and word hash buckets for the non-blank lines in a batch of texts."""

    lines_per_text: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray
    words_per_line: np.ndarray
    word_buckets: np.ndarray


def extract_line_features(column: pa.Array) -> LineFeatures:
    """Extract ``NUM_SHAPE_FEATURES`` features per line, each scaled to roughly [0, 1].

    The first half describe the line itself. The second half are the maximum of each feature over the line and
    its two neighbours, because low-quality text nearby is a strong signal, while clean text nearby is a weak one.
    """
    texts = TextBuffer(column)
    words = texts.words()
    lines = texts.lines(words)
    word_offsets = np.append(np.searchsorted(words.starts, lines.starts), len(words))
    word_counts = np.diff(word_offsets)
    word_sizes = words.ends - words.starts
    hashes = texts.hashes(words)
    lengths = (
        texts.code_points_before[lines.ends] - texts.code_points_before[lines.starts]
    )

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return list_sums(mask, word_offsets) / word_counts

    def compute_class_fractions(table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's fraction of characters in the byte class and fraction of words containing any."""
        matches_per_word = np.add.reduceat(
            texts.matching(table), words.starts, dtype=np.int32
        )
        return list_sums(
            matches_per_word, word_offsets
        ) / lengths, compute_word_fraction(matches_per_word > 0)

    line_salted_hashes = hashes + splitmix64(parent_indices(word_counts))
    repeats_previous_word = np.zeros(len(words), bool)
    starts_repeated_trigram = np.zeros(len(words), bool)
    repeats_previous_word[1:] = line_salted_hashes[1:] == line_salted_hashes[:-1]
    starts_repeated_trigram[next(find_repeated_ngrams(words, hashes, 3, 3)).starts] = (
        True
    )
    is_capitalised = np.frombuffer(_UPPER, bool)[texts.bytes[words.starts]]
    ends_sentence = np.frombuffer(_SENTENCE_END, bool)[texts.bytes[words.ends - 1]]
    shapes = [
        *(
            fraction
            for table in _COUNTED_BYTES
            for fraction in compute_class_fractions(table)
        ),
        np.log1p(word_counts) / 5,
        1 / word_counts,
        np.log(list_sums(word_sizes, word_offsets) / word_counts) / 3,
        compute_word_fraction(word_sizes == 1),
        compute_word_fraction(word_sizes <= 3),
        compute_word_fraction(is_capitalised),
        compute_word_fraction(ends_sentence),
        compute_word_fraction(repeats_previous_word),
        compute_word_fraction(count_occurrences(line_salted_hashes)[1]),
        compute_word_fraction(starts_repeated_trigram),
        flag_duplicate_lines(texts, lines),
    ]
    buckets = (hashes % WORD_BUCKETS).astype(np.int16)
    return LineFeatures(
        lines.counts,
        lengths,
        _with_neighbour_features(np.column_stack(shapes), lines),
        word_counts,
        buckets,
    )


def _with_neighbour_features(shapes: np.ndarray, lines: Spans) -> np.ndarray:
    indices = np.arange(len(lines))
    prev_indices = np.maximum(indices - 1, lines.offsets[lines.owners])
    next_indices = np.minimum(indices + 1, lines.offsets[lines.owners + 1] - 1)
    return np.hstack(
        [
            shapes,
            np.maximum(shapes, np.maximum(shapes[prev_indices], shapes[next_indices])),
        ]
    )
