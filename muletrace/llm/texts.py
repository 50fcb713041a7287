"""Vectorized word and line tokenization over batches of text packed into a single byte buffer."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from muletrace.llm.arrays import (
    MULTIPLIER,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

# Approximate input size per kernel call. Bounds memory use, as kernels need tens of bytes per byte of text.
SLICE_BYTES = 1 << 20


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
_UTF8_START_BYTES = byte_class(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a buffer. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return parent_indices(self.counts)


class TextBuffer:
    """The UTF-8 bytes of a column, with a newline before and after every text. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array, lower_ascii: bool = False) -> None:
        values = column.cast(pa.large_binary()).fill_null(b"")
        # Pad with trailing spaces so that an 8-byte read from any text position stays in bounds.
        joined = b"\n".join([b"", *values.to_pylist(), b" " * 8])
        self.raw = joined.lower() if lower_ascii else joined
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.offsets = lengths_to_offsets(pc.binary_length(values).to_numpy() + 1) + 1

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def matching(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(table), bool)

    def words(self, table: bytes = NOT_SPACE) -> Spans:
        """Return the maximal runs of bytes in the given ``byte_class``, which must exclude whitespace."""
        in_word = self.matching(table)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        return self._spans(boundaries[0::2] + 1, boundaries[1::2] + 1)

    def lines(self, words: Spans) -> Spans:
        """Return the spans of the lines that contain any of ``words``, excluding newlines."""
        newlines = np.flatnonzero(self.bytes == ord("\n"))
        has_words = np.diff(np.searchsorted(words.starts, newlines)) > 0
        return self._spans(newlines[:-1][has_words] + 1, newlines[1:][has_words])

    @cached_property
    def code_points_before(self) -> np.ndarray:
        """The number of code points preceding each byte position in the buffer."""
        return lengths_to_offsets(self.matching(_UTF8_START_BYTES))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        lengths = spans.ends - spans.starts
        hashes = self._piece_hashes(spans.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = self._piece_hashes(
            spans.starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def _piece_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Hash each chunk of up to 8 bytes together with its distance from the end of its span."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        remaining = remaining_bytes.astype(np.uint64)
        return splitmix64(
            (uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * MULTIPLIER
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def with_arrow_columns(
    df: DataFrame,
    kernel: Callable[..., Mapping[str, Any]],
    ddl: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``kernel`` to Arrow slices of ``text`` and ``extra_cols``.

    ``kernel`` returns a mapping from column name to values. Existing columns with those names are replaced.
    The remaining columns stay in the JVM, and no shuffle is needed.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def text_kernel(*inputs: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[row_slice] for column in inputs))
            for row_slice in _iter_slices(inputs[0])
        )
        typed_results = (
            [pa.array(result[field.name], field.type) for field in fields]
            for result in results
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, fields=fields)
                for arrays in typed_results
            ]
        )

    result_struct = text_kernel(
        (col(text) if isinstance(text, str) else text).cast("string"), *extra_cols
    )
    return df.withColumns({name: result_struct[name] for name in schema.names})


def _iter_slices(column: pa.Array) -> Iterator[slice]:
    """Split a column into row slices whose texts start within ``SLICE_BYTES`` of each other."""
    starts = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(column)])
    )
