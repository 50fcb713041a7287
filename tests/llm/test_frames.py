import random
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from muletrace.llm import frames
from muletrace.llm.texts import SLICE_BYTES, TextBuffer, with_arrow_columns
from tests.llm.support import create_documents_df, get_physical_plan, split_words
from tests.support import configured


@given(st.lists(st.none() | st.text("ab\x00é😀 \n\t", max_size=60), max_size=6))
def test_words_split_on_whitespace_and_hashes_match_only_for_equal_words(values):
    text_buffer = TextBuffer(pa.array(values, pa.string()))
    word_spans = text_buffer.words()
    words = [
        text_buffer.raw[start:end].decode()
        for start, end in zip(word_spans.starts, word_spans.ends, strict=True)
    ]
    assert words == [word for value in values for word in split_words(value)]
    assert word_spans.counts.tolist() == [len(split_words(value)) for value in values]
    hashes = text_buffer.hashes(word_spans).tolist()
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words, strict=True)))
    )


def test_arrow_kernel_runs_once_on_size_bounded_slices(spark):
    def measure_sizes(column):
        return {
            "own": [len(text) for text in column.to_pylist()],
            "seen": [column.nbytes] * len(column),
        }

    result_df = with_arrow_columns(
        create_documents_df(spark, ["x" * 300_000] * 20).coalesce(1),
        measure_sizes,
        "own long, seen long",
        "text",
    )
    rows = result_df.select("own", "seen").collect()
    assert [row.own for row in rows] == [300_000] * 20
    assert max(row.seen for row in rows) < SLICE_BYTES + 301_000
    assert get_physical_plan(result_df).count("text_kernel(") == 1


def test_running_totals_continue_across_partitions(spark):
    amounts = [random.Random(key).randrange(9) for key in range(500)]
    amounts_df = frames.create_local_df(
        spark, list(enumerate(amounts))[::-1], "key long, amount long"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = frames.with_running_total(
            amounts_df, ["key"], col("amount"), "before"
        ).collect()
    assert [row.before for row in sorted(rows)] == [0, *accumulate(amounts)][:-1]


def test_lookup_is_broadcast_only_up_to_row_threshold(spark):
    def get_join_plan(row_count):
        return get_physical_plan(
            spark.range(9).join(
                frames.hint_lookup_join(spark.range(5), row_count), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(frames.BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(frames.BROADCAST_ROWS + 1)
