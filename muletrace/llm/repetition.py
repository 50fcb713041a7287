"""Repetition quality rules, based on the fraction of a text covered by repeated word n-grams and lines.

Each n-gram gets a rolling hash that extends the hash of its first n - 1 words. Only a repeated n-gram can be
the prefix of a longer repeated one, so candidate positions are pruned at each length. Within a text, equal
64-bit hashes are treated as equal words, without checking for collisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from muletrace.llm.arrays import (
    MULTIPLIER,
    list_sums,
    count_occurrences,
    lengths_to_offsets,
    splitmix64,
)
from muletrace.llm.texts import Spans, TextBuffer, with_arrow_columns, byte_class

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. The character fractions follow Rae et al., "Scaling Language Models" (2021)."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_line_share: float = 0.20
    max_top_shares: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    max_duplicate_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    @property
    def share_limits(self) -> dict[str, float]:
        """The maximum allowed value for each ``*_share`` column."""
        return {
            "dup_line_share": self.max_line_share,
            **{f"top_{n}gram_share": limit for n, limit in self.max_top_shares.items()},
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.max_duplicate_shares.items()
            },
        }


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics for each row's full ``text`` and the results of checking them against ``rules``.

    Words are split on ASCII whitespace and compared without normalization. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in any window of ``repeat_window`` words
    that occurs more than once). The shares are fractions of ``word_chars``, with no character counted twice:

    - ``dup_line_share``: in lines that duplicate an earlier line;
    - ``dup_<n>gram_share``: in n-grams that duplicate an earlier n-gram;
    - ``top_<n>gram_share``: in the most frequent n-gram, if any is repeated. Ties are broken by first occurrence.

    ``base_failed`` flags texts with too few words or too many repeated words, ``broken_rules`` lists the share
    columns that exceed their limits, and ``kept`` is true when both checks pass.

    Null or empty text gets 0 for every metric and fails the minimum word count. Rows are evaluated independently,
    including duplicates, and empty input gives empty output. Other columns pass through unless an output column
    has the same name.
    """
    limits = rules.share_limits
    metrics_schema = ", ".join(
        [f"{name} long" for name in COUNT_COLUMNS]
        + [f"{name} double" for name in limits]
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    violated_rules = array_compact(
        array(*(when(col(name) > limit, name) for name, limit in limits.items()))
    )
    return with_arrow_columns(
        docs, partial(_compute_metrics, rules), metrics_schema, "text"
    ).withColumns(
        {
            "base_failed": base_failed,
            "broken_rules": violated_rules,
            "kept": ~base_failed & (size(violated_rules) == 0),
        }
    )


class RepeatedNgrams(NamedTuple):
    """N-grams of a single length that occur more than once in their text, identified by starting word index."""

    length: int
    starts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    seen_before: np.ndarray


def find_repeated_ngrams(
    words: Spans, word_hashes: np.ndarray, min_length: int, max_length: int
) -> Iterator[RepeatedNgrams]:
    """Yield the repeated n-grams of each length from ``min_length`` to ``max_length``, inclusive."""
    text_ends = words.offsets[1:][words.owners]
    starts = np.arange(len(words))
    hashes = splitmix64(words.owners)
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * MULTIPLIER + word_hashes[starts + (length - 1)]
        if length >= min_length:
            counts, seen_before = count_occurrences(hashes)
            repeated = np.flatnonzero(counts > 1)
            starts = starts[repeated]
            hashes = hashes[repeated]
            yield RepeatedNgrams(
                length, starts, hashes, counts[repeated], seen_before[repeated]
            )


def flag_duplicate_lines(texts: TextBuffer, lines: Spans) -> np.ndarray:
    """Return a boolean mask of the lines that duplicate an earlier line in the same text."""
    return count_occurrences(texts.hashes(lines) + splitmix64(lines.owners))[1]


def _compute_metrics(rules: RepetitionRules, column: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBuffer(column)
    words = texts.words()
    cumulative_chars = lengths_to_offsets(
        texts.code_points_before[words.ends] - texts.code_points_before[words.starts]
    )
    word_chars = np.diff(cumulative_chars[words.offsets])

    def compute_char_fraction(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _covered_weight(words, starts, ends, cumulative_chars) / np.maximum(
            word_chars, 1
        )

    lines = texts.lines(words)
    is_duplicate = flag_duplicate_lines(texts, lines)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(texts.matching(_SYMBOLS)), texts.offsets)
        ),
        "n_dup_lines": list_sums(is_duplicate, lines.offsets),
        "dup_line_share": compute_char_fraction(
            *np.searchsorted(
                words.starts, [lines.starts[is_duplicate], lines.ends[is_duplicate]]
            )
        ),
    }
    ngram_lengths = [
        rules.repeat_window,
        *rules.max_top_shares,
        *rules.max_duplicate_shares,
    ]
    for ngrams in find_repeated_ngrams(
        words, texts.hashes(words), min(ngram_lengths), max(ngram_lengths)
    ):
        n = ngrams.length
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = _covered_weight(
                words, ngrams.starts, ngrams.starts + n, np.arange(len(words) + 1)
            )
        if n in rules.max_top_shares:
            top_starts = _top_ngram_starts(words, ngrams)
            metrics[f"top_{n}gram_share"] = compute_char_fraction(
                top_starts, top_starts + n
            )
        if n in rules.max_duplicate_shares:
            duplicate_starts = ngrams.starts[ngrams.seen_before]
            metrics[f"dup_{n}gram_share"] = compute_char_fraction(
                duplicate_starts, duplicate_starts + n
            )
    return metrics


def _covered_weight(
    words: Spans, starts: np.ndarray, ends: np.ndarray, cumulative_weights: np.ndarray
) -> np.ndarray:
    """Sum word weights per text over the union of the ranges, which must be sorted and may overlap."""
    clipped_ends = np.minimum(ends, np.append(starts, len(words))[1:])
    return list_sums(
        cumulative_weights[clipped_ends] - cumulative_weights[starts],
        np.searchsorted(starts, words.offsets),
    )


def _top_ngram_starts(words: Spans, ngrams: RepeatedNgrams) -> np.ndarray:
    """Return the start index of every occurrence of each text's most frequent n-gram."""
    text_indices = words.owners[ngrams.starts]
    sort_order = np.lexsort((-ngrams.counts, text_indices))
    top_indices = sort_order[np.searchsorted(text_indices, text_indices)]
    return ngrams.starts[ngrams.hashes == ngrams.hashes[top_indices]]
