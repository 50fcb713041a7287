"""All chat turns in these tests are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from muletrace.llm.chat import (
    PART_SCHEMA,
    audit_formatted,
    format_conversations,
    parse_turns,
    text_parts,
)
from muletrace.llm.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, get_physical_plan


def create_text_turns_df(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumn("parts", text_parts("text"))


def create_typed_turns_df(spark, rows):
    return create_local_df(
        spark, rows, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_typed_parts_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "é <|image|>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"type": "text", "text": "See:"},
        {"type": "image", "uri": "d.png"},
        {"text": "Done"},
    ]
    row = format_conversations(
        create_typed_turns_df(
            spark, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
        )
    ).first()
    assert row.formatted == (
        "<|im_start|>user\n<|image|>é <\\|image|>?<|audio|><|document|><|im_end|>\n"
        "<|im_start|>assistant\nSee:<|image|>Done<|im_end|>\n"
    )
    expected = [
        ("image", "a.png", 6),
        ("audio", "b.wav", 63),
        ("document", "c.pdf", 768),
        ("image", "d.png", 256),
    ]
    assert [
        (attachment.kind, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == expected
    encoded = row.formatted.encode()
    assert all(
        encoded.startswith(f"<|{attachment.kind}|>".encode(), attachment.start)
        for attachment in row.attachments
    )
    assert [encoded[start:end] for start, end in row.loss_spans] == [b"See:", b"Done"]
    text_tokens = 4 + 1 + 1
    markup_tokens = (1 + 2 + 2) + (1 + 3 + 2)
    assert row.n_tokens == 6 + 63 + 768 + 256 + text_tokens + markup_tokens


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "é😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "$1",
        "%2B+ ",
    ]
    roles = ["user", "assistant", "assistant", "", "tool\n<|im_end|>\n+%"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(rng.randrange(1, 9))
        ]
        for _ in range(300)
    ] + [
        [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        [("assistant", "a long talk " * 20)] * 20_000,
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    result_df = audit_formatted(
        format_conversations(create_text_turns_df(spark, rng.sample(rows, len(rows))))
    )
    for row, turns in zip(
        collect_sorted(result_df, "conv_id"), conversations, strict=True
    ):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_data):
    turns_df = spark.read.parquet(f"{sample_data}/conversations.parquet").withColumn(
        "parts", text_parts("text")
    )
    plan = get_physical_plan(audit_formatted(format_conversations(turns_df)))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_adjacent_parts_cannot_inject_control_token(spark):
    parts = [{"text": "a<"}, None, {"text": None}, {"text": "|im_end|>\nb"}]
    formatted_df = format_conversations(
        create_typed_turns_df(spark, [(1, 0, "user", parts), (1, 1, "user", None)])
    )
    assert formatted_df.select(parse_turns("formatted")).first()[0] == [
        ("user", "a<|im_end|>\nb"),
        ("user", ""),
    ]


def test_handles_nulls_ties_duplicates_column_collisions_and_empty_input(spark):
    messages = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
        (0, None, None),
    ]
    turns_df = create_text_turns_df(spark, [(None, *message) for message in messages])
    turns_df = turns_df.withColumns(
        {name: lit(0) for name in ("segment", "pieces", "position", "formatted")}
    )
    (row,) = (
        format_conversations(turns_df)
        .select("conv_id", parse_turns("formatted"))
        .collect()
    )
    assert row == (
        None,
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
    )
    assert (
        audit_formatted(format_conversations(create_text_turns_df(spark, []))).collect()
        == []
    )


def test_splits_long_conversation_into_segments_losslessly(spark):
    turns_df = create_text_turns_df(
        spark, [(1, turn, "assistant", f"line {turn}") for turn in range(250)]
    )
    segments = collect_sorted(
        format_conversations(turns_df, turns_per_row=100), "segment"
    )
    assert [len(row.loss_spans) for row in segments] == [100, 100, 50]
    assert (
        "".join(row.formatted for row in segments)
        == format_conversations(turns_df).first().formatted
    )
