"""Format multimodal conversations for training using only built-in DataFrame functions.

Each turn is rendered as ``<|im_start|>role\\n...<|im_end|>\\n``. Text parts are escaped, and image, audio and
document parts are replaced with placeholders such as ``<|image|>``. Every special token starts with ``<|``,
which never appears in escaped text, so input text cannot inject a turn or an attachment.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    instr,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Insert a backslash after every ``<`` that is followed by ``|``, a backslash or the end of the string.

    A trailing ``<`` is escaped because the next part may begin with ``|``.
    """
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` on a single escaped string or a concatenation of them."""
    return replace(text, lit("<\\"), lit("<"))


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count at four bytes per token, the usual heuristic for byte-level vocabularies."""
    return ceil(octet_length(text) / 4)


@dataclass(frozen=True)
class PartVisitor:
    """Converts a content part to a piece of formatted text and its expanded token count.

    Attachments with a null or non-positive size default to ``unsized_tokens``. Override the ``visit_`` methods
    to support other models.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unsized_tokens: int = 256
    text_tokens: Callable[[Column], Column] = estimated_tokens

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's ``type``. A null or unknown type is treated as text."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        text = escape(coalesce(part["text"], lit("")))
        return _make_piece("text", text, self.text_tokens(text))

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            greatest(ceil(part[dim] / self.patch_pixels), lit(0))
            for dim in ("width", "height")
        )
        return self._placeholder("image", part, n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio",
            part,
            ceil(part["seconds"] * self.tokens_per_second).try_cast("int"),
        )

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def _placeholder(self, kind: str, part: Column, n_tokens: Column) -> Column:
        effective_tokens = when(n_tokens > 0, n_tokens).otherwise(self.unsized_tokens)
        return _make_piece(kind, lit(f"<|{kind}|>"), effective_tokens, part["uri"])


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``: an array of ``PART_SCHEMA``) with one shuffle.

    Returns ``conv_id``, ``segment``, ``formatted``, ``loss_spans`` (end-exclusive UTF-8 byte ranges of the text
    parts of ``trained_role``), ``attachments`` (``kind``, ``uri``, ``tokens`` and the ``start`` byte offset of
    each placeholder, in order) and ``n_tokens`` (with the placeholders expanded).

    By default, each conversation must fit in a single row (segment 0). For very long logs, set ``turns_per_row``
    to split it into segments spanning that many turn numbers, which can be formatted by separate tasks.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role, then content. Duplicate rows produce
    duplicate turns. A null role, text, part or parts array is treated as empty. Rows with a null ``conv_id`` form
    one conversation. Empty input produces empty output, and other columns are ignored.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    # Percent-encode the role so it cannot contain newlines or special tokens.
    header = concat(url_encode(role), lit("\n"))
    pieces = concat(
        array(
            _make_piece(
                "markup",
                concat(lit(TURN_START), header),
                visitor.text_tokens(header) + 1,
            )
        ),
        coalesce(transform("parts", lambda part: visitor.visit(part)), array()),
        array(_make_piece("markup", lit(TURN_END), lit(2))),
    )
    segment = (
        floor(col("turn") / turns_per_row) if turns_per_row else lit(0).cast("long")
    )
    rendered = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        role.alias("role"),
        pieces.alias("pieces"),
    )

    segment_window = Window.partitionBy("conv_id", "segment")
    position = row_number().over(
        segment_window.orderBy(col("turn").asc_nulls_last(), "role", "pieces")
    )
    exploded = rendered.withColumn("position", position).select(
        "*", posexplode("pieces").alias("place", "piece")
    )
    end_offset = F.sum(octet_length("piece.text")).over(
        segment_window.orderBy("position", "place")
    )
    with_offsets = exploded.select(
        "conv_id",
        "segment",
        "piece.*",
        (end_offset - octet_length("piece.text")).alias("start"),
        end_offset.alias("end"),
        ((col("role") == trained_role) & (col("piece.kind") == "text")).alias(
            "trained"
        ),
    )
    is_attachment = ~col("kind").isin("text", "markup")
    return with_offsets.groupBy("conv_id", "segment").agg(
        array_join(_collect_ordered(lit(True), "text")["text"], "").alias("formatted"),
        _collect_ordered(expr("trained AND end > start"), "end").alias("loss_spans"),
        _collect_ordered(is_attachment, "kind", "uri", "tokens").alias("attachments"),
        F.sum("tokens").alias("n_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of ``role`` and unescaped ``text`` structs, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = instr(turn, "\n")
        role = substring(turn, len(TURN_START) + 1, newline_pos - len(TURN_START) - 1)
        return struct(
            url_decode(role).alias("role"),
            unescape(substr(turn, newline_pos + 1)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def slice_spans(encoded: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(encoded, span.start + 1, span.end - span.start),
        )

    # Wrap the bytes in an array so the text is encoded once instead of once per span.
    span_bytes = transform(array(formatted.cast("binary")), slice_spans)[0]
    return unescape(array_join(span_bytes.cast("array<string>"), ""))


def audit_formatted(conversations: DataFrame) -> DataFrame:
    """Compute counts and checksums from formatted conversations for reconciliation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text
    covered by the loss mask. Lengths are in code points.
    """
    parsed = conversations.select(
        "conv_id",
        parse_turns("formatted").alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _make_piece(
    kind: str, text: Column, n_tokens: Column, uri: Column | None = None
) -> Column:
    return struct(
        text.alias("text"),
        lit(kind).alias("kind"),
        lit(uri).cast("string").alias("uri"),
        n_tokens.cast("long").alias("tokens"),
    )


def _collect_ordered(condition: Column, *fields: str) -> Column:
    """Collect ``start`` and ``fields`` for the pieces matching ``condition``, sorted by start offset."""
    return sort_array(collect_list(when(condition, struct("start", *fields))))
