"""Scan documents for word n-grams that appear in a benchmark.

The benchmark is split into size-bounded chunks. Each chunk is indexed, broadcast and matched against the whole
corpus in one pass without a shuffle. Most benchmarks fit in one chunk. Otherwise, hits from earlier passes are
materialized, keyed by text hash, and merged in during the final pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    sha2,
    struct,
)

from muletrace.llm.arrays import list_sums, concat_ranges
from muletrace.llm.decontamination.wu_manber import WuManber
from muletrace.llm.frames import (
    broadcast_with_code,
    unique_column_name,
    with_running_total,
)
from muletrace.llm.texts import (
    Spans,
    TextBuffer,
    with_arrow_columns,
    byte_class,
    list_column,
)
from muletrace.operators.relational import union_all
from muletrace.sources.scratch import materialize, materialize_with_metrics

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_HITS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_SCHEMA}"
)
WINDOW_WORDS = 10
PART_BYTES = 8 << 20


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the overlap between each full ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item is split into
    n-grams of ``window`` words; a shorter item is a single n-gram. Every word in a matching n-gram counts as a
    hit. Adds ``n_words``, ``n_hit``, ``item_ids`` (IDs of the matched items, as sorted strings) and ``spans``
    (end-exclusive word and code point offsets for each run of consecutive hits).
    At most ``part_bytes`` of benchmark text, plus one item, is indexed at a time.

    Null or empty text has no words, in both documents and items. Item IDs are deduplicated; an item with a null
    ID still produces hits but is omitted from ``item_ids``. An empty benchmark matches nothing. Each document row
    is scanned independently, including duplicates, and empty input produces empty output. Other columns pass
    through unless overwritten by a new column of the same name.
    """
    return _scan_documents(docs, benchmark, window, part_bytes, _HITS_SCHEMA)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``mark_contamination`` finds no hits, with all columns unchanged."""
    packed = docs.select("text", struct("*").alias("document"))
    return (
        _scan_documents(packed, benchmark, window, part_bytes, "n_hit long")
        .filter("n_hit = 0")
        .select("document.*")
    )


class BenchmarkIndex:
    """N-gram index of benchmark items, with one matcher per length so short items don't slow down the rest."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.item_ids = items["item_id"].to_pylist()
        texts = TextBuffer(items["text"].combine_chunks(), lower_ascii=True)
        words = texts.words(_WORD_BYTES)
        tokens = _extract_words(texts, words, np.arange(len(words)))
        self._vocabulary = {
            word: word_id for word_id, word in enumerate(dict.fromkeys(tokens))
        }
        ids = np.array([self._vocabulary[word] for word in tokens], np.int32)
        hashes = texts.hashes(words)

        self._tables = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            word_idx = concat_ranges(
                words.offsets[item_idx], words.counts[item_idx] - length + 1
            )[:, None] + np.arange(length)
            patterns, first_idx, pattern_ids = np.unique(
                ids[word_idx], axis=0, return_index=True, return_inverse=True
            )
            order = np.argsort(pattern_ids)
            item_offsets = np.searchsorted(
                pattern_ids[order], np.arange(len(patterns) + 1)
            )
            matcher = WuManber(patterns, hashes[word_idx[first_idx]])
            self._tables.append(
                (matcher, item_offsets, words.owners[word_idx[order, 0]])
            )

    def find(
        self, texts: TextBuffer, words: Spans
    ) -> tuple[np.ndarray, list[set[str | None]]]:
        """Return a per-word hit mask and the matched item IDs for each text."""
        hashes = texts.hashes(words)
        lookup_ids = partial(self._identify, texts, words)
        hit_mask = np.zeros(len(words), bool)
        item_ids = [set() for _ in range(len(texts))]
        for matcher, item_offsets, postings in self._tables:
            starts, pattern_ids = matcher.search(hashes, lookup_ids)
            in_same_text = (
                words.owners[starts] == words.owners[starts + (matcher.length - 1)]
            )
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            hit_mask[starts[:, None] + np.arange(matcher.length)] = True
            for text_idx, matched in _distinct_by_key(
                words.owners[starts], pattern_ids
            ):
                item_idx = postings[
                    concat_ranges(
                        item_offsets[matched],
                        item_offsets[matched + 1] - item_offsets[matched],
                    )
                ]
                item_ids[text_idx].update(
                    self.item_ids[i] for i in np.unique(item_idx).tolist()
                )
        return hit_mask, item_ids

    def _identify(
        self, texts: TextBuffer, words: Spans, word_idx: np.ndarray
    ) -> np.ndarray:
        unique_idx, inverse = np.unique(word_idx, return_inverse=True)
        ids = np.array(
            [
                self._vocabulary.get(word, -1)
                for word in _extract_words(texts, words, unique_idx)
            ],
            np.int32,
        )
        return ids[inverse].reshape(word_idx.shape)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int, schema: str
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")

    def broadcast_index(chunk: DataFrame) -> Broadcast:
        return broadcast_with_code(
            docs.sparkSession, BenchmarkIndex(chunk.toArrow(), window)
        )

    *earlier_chunks, last_chunk = _split_benchmark(benchmark, part_bytes)
    no_hits = array().cast(_SPANS_SCHEMA), array().cast("array<string>")
    if not earlier_chunks:
        return with_arrow_columns(
            docs,
            partial(_find_hits, broadcast_index(last_chunk)),
            schema,
            "text",
            *no_hits,
        )

    chunk_hits = []
    for chunk in earlier_chunks:
        index = broadcast_index(chunk)
        hits = with_arrow_columns(
            docs.select("text"),
            partial(_find_hits, index),
            _HITS_SCHEMA,
            "text",
            *no_hits,
        ).filter("n_hit > 0")
        chunk_hits.append(
            materialize(
                hits.select(
                    _text_digest(hits).alias("digest"), "spans", "item_ids"
                ).distinct(),
                "hits",
            )
        )
        index.destroy()
    digest_col, spans_col, items_col = (
        unique_column_name(docs, f"earlier_{name}")
        for name in ("digest", "spans", "items")
    )
    earlier_hits = union_all(chunk_hits).groupBy(col("digest").alias(digest_col))
    earlier_hits = earlier_hits.agg(
        flatten(collect_list("spans")).alias(spans_col),
        flatten(collect_list("item_ids")).alias(items_col),
    )
    joined = docs.join(
        materialize(earlier_hits, "earlier-hits"),
        _text_digest(docs) == col(digest_col),
        "left",
    )
    scanned = with_arrow_columns(
        joined,
        partial(_find_hits, broadcast_index(last_chunk)),
        schema,
        "text",
        spans_col,
        items_col,
    )
    return scanned.drop(digest_col, spans_col, items_col)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).filter("text != ''")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    items, metrics = materialize_with_metrics(
        items.distinct(), "benchmark", size=coalesce(F.sum(item_bytes), lit(0))
    )
    if metrics["size"] <= part_bytes:
        return [items]
    with_offsets = materialize(
        with_running_total(items, ["item_id", "text"], item_bytes, "start"),
        "benchmark-parts",
    )
    starts = range(0, metrics["size"], part_bytes)
    return [
        with_offsets.filter(col("start").between(start, start + part_bytes - 1))
        for start in starts
    ]


def _text_digest(df: DataFrame) -> Column:
    return sha2(df["text"].cast("string"), 256)


def _find_hits(
    index: Broadcast, column: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array
) -> dict[str, object]:
    texts = TextBuffer(column, lower_ascii=True)
    words = texts.words(_WORD_BYTES)
    hit_mask, item_ids = index.value.find(texts, words)

    starts, ends = (
        earlier_spans.flatten().field(name).to_numpy()
        for name in ("first_word", "end_word")
    )
    hit_mask[
        concat_ranges(
            words.offsets[pc.list_parent_indices(earlier_spans).to_numpy()] + starts,
            ends - starts,
        )
    ] = True
    merged_ids = (
        ids.union(earlier or ()) - {None}
        for ids, earlier in zip(item_ids, earlier_items.to_pylist(), strict=True)
    )
    return {
        "n_words": words.counts,
        "n_hit": list_sums(hit_mask, words.offsets),
        "item_ids": [sorted(ids) for ids in merged_ids],
        "spans": _build_hit_spans(texts, words, np.flatnonzero(hit_mask)),
    }


def _build_hit_spans(
    texts: TextBuffer, words: Spans, hit_idx: np.ndarray
) -> pa.ListArray:
    """Merge consecutive matched words into spans for each text."""
    # Offset by the text index so that runs never cross a text boundary.
    shifted = hit_idx + words.owners[hit_idx]
    first = hit_idx[np.diff(shifted, prepend=-2) != 1]
    last = hit_idx[np.diff(shifted, append=-2) != 1]
    text_idx = words.owners[first]
    word_base = words.offsets[text_idx]
    char_base = texts.code_points_before[texts.offsets[text_idx]]
    fields = {
        "first_word": first - word_base,
        "end_word": last + 1 - word_base,
        "start": texts.code_points_before[words.starts[first]] - char_base,
        "end": texts.code_points_before[words.ends[last]] - char_base,
    }
    return list_column(
        np.searchsorted(first, words.offsets), pa.record_batch(fields).to_struct_array()
    )


def _extract_words(
    texts: TextBuffer, words: Spans, word_idx: np.ndarray
) -> list[bytes]:
    bounds = zip(
        words.starts[word_idx].tolist(), words.ends[word_idx].tolist(), strict=True
    )
    return [texts.raw[start:end] for start, end in bounds]


def _distinct_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(
        unique_keys.tolist(),
        map(np.unique, np.split(values[order], starts)[1:]),
        strict=True,
    )
