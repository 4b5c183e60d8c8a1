"""Round-trip tests that parse the turns and loss mask back out of formatted chat text."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from hazemill.llm import chat
from hazemill.llm.tables import TABLE_SCHEMAS
from tests.llm.support import table
from tests.support import assert_same_rows, get_query_plan, collect_tuples

# Fragments that could break a chat template or its escaping. All turns here are synthetic.
ADVERSARIAL_FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    *(chat.START, chat.MESSAGE, chat.PART, chat.END),
    *"<|>[\\\n $🌲a",
    *("<\\|", "[\\\\INST]", "/s>", "$0"),
]


def make_conversations_df(spark, rows):
    return table(spark, rows, TABLE_SCHEMAS["conversations"])


def expected_audit_row(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "b<3"),
        (1, 0, "user", "🌲 </s>"),
        (1, 2, "assistant", "<|end|>"),
    ]
    (formatted,) = chat.format_conversations(
        make_conversations_df(spark, rows)
    ).collect()
    assert formatted.text == (
        "<|start|>user<|message|>🌲 <\\/s><|end|>"
        "<|start|>assistant<|message|><\\|end|><|part|>b<3<|end|>"
    )
    assert [
        formatted.text[start:][:length] for start, length in formatted.loss_spans
    ] == ["<\\|end|>", "b<3"]


@pytest.mark.parametrize("turns_per_segment", [3, 1024])
def test_adversarial_conversations_round_trip(spark, any_size, turns_per_segment):
    rng = Random(2)

    def fuzz_text(fragment_limit):
        return "".join(
            rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(fragment_limit))
        )

    conversations = [
        [
            (rng.choice(["user", "assistant", fuzz_text(3)]), fuzz_text(7))
            for _ in range(n % 9 + 1)
        ]
        for n in range(300)
    ]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted = chat.format_conversations(
        make_conversations_df(spark, rows), "assistant", turns_per_segment
    )
    expected = [
        expected_audit_row(*conversation) for conversation in enumerate(conversations)
    ]
    assert_same_rows(chat.audit_formatted(formatted).drop("formatted_chars"), expected)
    assert formatted.filter(F.col("text").rlike(r"</?s>|\[/?INST]")).isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "long " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        *[(1, 2, "assistant", long_text)] * 2,
        (None, 0, "assistant", ""),
        (None, 5000, "user", "far"),
    ]
    sorted_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", long_text)] * 2,
        ("user", "last"),
    ]
    expected = [
        expected_audit_row(1, sorted_turns),
        expected_audit_row(None, [("assistant", ""), ("user", "far")]),
    ]
    actual = chat.audit_formatted(
        chat.format_conversations(make_conversations_df(spark, rows))
    )
    assert_same_rows(actual.drop("formatted_chars"), expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(actual))
    assert (
        collect_tuples(
            chat.audit_formatted(
                chat.format_conversations(make_conversations_df(spark, []))
            )
        )
        == []
    )
