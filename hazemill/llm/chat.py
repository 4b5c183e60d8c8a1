"""Format conversations as training text with a loss mask, using only native Spark expressions.

The chat template merges consecutive turns with the same role into parts of a single message:

    <|start|>user<|message|>Hello<|part|>Anyone there?<|end|><|start|>assistant<|message|>Yes<|end|>

Control strings inside a role or text are escaped with a backslash after their first character, even
if they already have backslashes there. Escaping is reversible and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.tables import empty_if_null
from hazemill.operators.skew import broadcast_if_small
from hazemill.validation import require_between, require_columns

START = "<|start|>"
MESSAGE = "<|message|>"
PART = "<|part|>"
END = "<|end|>"

# The prefix of this template's special tokens, plus the special tokens of other common templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

_CONTROL_PREFIX_PATTERN = "|".join(
    rf"\{text[0]}(?=\\*{re.escape(text[1:])})" for text in CONTROL_STRINGS
)


def escape_control_strings(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_PREFIX_PATTERN, r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_CONTROL_PREFIX_PATTERN})\\", "$1")


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_segment: int = 1024
) -> DataFrame:
    """Apply the chat template, returning `conv_id`, `segment`, `text` and `loss_spans`.

    Each span gives the zero-based `start` and the `length`, in code points, of the text of one
    `loss_role` turn. Segment n starts at turn n * `turns_per_segment`, so a typical conversation
    produces one row, while a very long one is split across rows and tasks.

    Null roles and texts are treated as empty, and texts are never truncated. Turns with a null
    number sort last in segment 0, and ties are broken by role and text. Duplicate rows produce
    duplicate turns, and rows with a null `conv_id` form one conversation. Empty input returns no
    rows, and extra columns are ignored.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"])
    require_between("turns_per_segment", turns_per_segment, 1, 2**20)
    segment = F.coalesce(F.floor(F.col("turn") / turns_per_segment), F.lit(0))
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    )
    return (
        turns.select("conv_id", segment.alias("segment"), turn.alias("turn"))
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("messages", _merge_turns(F.col("turns"), loss_role))
        .select(
            "conv_id",
            "segment",
            _concat_texts(F.transform("messages", _render_message)).alias("text"),
            _compute_loss_spans(F.col("messages")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_message(message: Column) -> Column:
        role = unescape_control_strings(
            F.substring_index(F.substring_index(message, MESSAGE, 1), START, -1)
        )
        parts = F.split(F.substring_index(message, MESSAGE, -1), re.escape(PART))
        return F.transform(
            parts,
            lambda part: F.struct(
                role.alias("role"), unescape_control_strings(part).alias("text")
            ),
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(text, re.escape(END)), ""), parse_message)
    )


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and digests for reconciling formatted conversations with their source.

    `turns_sha256` covers each turn's role and text, both followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. Hashing needs the full text in one
    row, so multi-segment conversations are shuffled to reassemble them; all others skip that step.
    """
    text = F.col("text")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: unescape_control_strings(text.substr(span.start + 1, span.length)),
    )

    def parse_segments(segments_df: DataFrame) -> DataFrame:
        return segments_df.withColumn("turns", parse_turns(text)).select(
            "conv_id",
            "segment",
            F.size("turns").cast("long").alias("n_turns"),
            _concat_texts(lines).alias("lines"),
            _concat_texts(loss_texts).alias("masked"),
            F.length(text).cast("long").alias("formatted_chars"),
        )

    def concat_in_segment_order(name: str) -> Column:
        return _concat_texts(
            F.sort_array(F.collect_list(F.struct("segment", name)))[name]
        ).alias(name)

    multi_segment_ids = (
        formatted_df.filter("segment <> 0")
        .select(F.col("conv_id").alias("long_id"))
        .distinct()
    )
    multi_segment_ids = broadcast_if_small(multi_segment_ids)
    join_condition = F.expr("conv_id <=> long_id")
    single_segment_df = parse_segments(
        formatted_df.join(multi_segment_ids, join_condition, "left_anti")
    ).drop("segment")
    multi_segment_df = (
        parse_segments(
            formatted_df.join(multi_segment_ids, join_condition, "left_semi")
        )
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
            *map(concat_in_segment_order, ("lines", "masked")),
        )
    )
    return single_segment_df.unionByName(multi_segment_df).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _concat_texts(texts: Column) -> Column:
    return F.array_join(texts, "")


def _merge_turns(turns: Column, loss_role: str) -> Column:
    """Merge consecutive same-role turns into messages, escaping roles and texts. Expects sorted turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        role = escape_control_strings(turn.role)
        part = turn.text
        merged_message = last_message.withField(
            "parts", F.array_append(last_message.parts, escape_control_strings(part))
        )
        new_message = F.struct(
            role.alias("role"),
            (turn.role == loss_role).alias("trained"),
            F.array(escape_control_strings(part)).alias("parts"),
        )
        return F.when(
            last_message.role == role,
            F.array_append(F.slice(messages, 1, F.size(messages) - 1), merged_message),
        ).otherwise(F.array_append(messages, new_message))

    empty_messages = F.array().cast(
        "array<struct<role: string, trained: boolean, parts: array<string>>>"
    )
    return F.aggregate(turns, empty_messages, append_turn)


def _render_message(message: Column) -> Column:
    body = F.array_join(message.parts, PART)
    return F.concat(F.lit(START), message.role, F.lit(MESSAGE), body, F.lit(END))


def _compute_loss_spans(messages: Column) -> Column:
    """Compute the spans of the parts to train on, using a running offset into the rendered text."""

    def advance_offset(acc: Column, num_chars: Column | int) -> Column:
        return acc.withField("at", acc["at"] + num_chars)

    def accumulate_message(acc: Column, message: Column) -> Column:
        def accumulate_part(acc: Column, part: Column) -> Column:
            span = F.struct(acc["at"].alias("start"), F.length(part).alias("length"))
            spans = F.when(message.trained, F.array_append(acc.spans, span)).otherwise(
                acc.spans
            )
            return advance_offset(
                acc.withField("spans", spans), F.length(part) + len(PART)
            )

        after_header = advance_offset(
            acc, F.length(message.role) + len(START + MESSAGE)
        )
        return F.aggregate(
            message.parts,
            after_header,
            accumulate_part,
            lambda acc: advance_offset(acc, len(END) - len(PART)),
        )

    acc_type = "struct<at: int, spans: array<struct<start: int, length: int>>>"
    return F.aggregate(
        messages, F.struct(F.lit(0), F.array()).cast(acc_type), accumulate_message
    ).spans
