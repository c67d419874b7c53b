import re

from pyspark.sql.functions import col, lit

from fitwright.llm.chat import (
    PART_SCHEMA,
    DEFAULT_VISITOR,
    format_conversations,
    parse_turns,
    placeholder,
    text_parts,
    trained_text,
)
from tests.llm.corpus import random_words, table
from tests.support.compare import get_physical_plan

# All turns in these tests are synthetic.
TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def parse_formatted(formatted):
    trained_col = trained_text(col("formatted"), col("loss_spans"))
    return formatted.withColumns(
        {"turns": parse_turns("formatted"), "trained": trained_col}
    ).collect()


def test_attachments_become_ordered_placeholders(spark):
    user_parts = [
        *make_text_parts("Qué es?"),
        {"type": "image", "uri": "a.png", "width": 100, "height": 56},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "audio", "seconds": float("inf")},
        {"type": "hologram", "uri": "d"},
        {"type": "video", "uri": "e.mp4", "seconds": 3.0},
    ]
    visitor = DEFAULT_VISITOR | {
        "video": lambda part: placeholder("video", part["uri"], part["seconds"] * 100)
    }
    turns = table(
        spark,
        [(1, 1, "assistant", make_text_parts("A cat.")), (1, 0, "user", user_parts)],
        TURNS_SCHEMA,
    )
    result = format_conversations(turns, visitor=visitor)
    [row] = parse_formatted(result)
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>Qué es?<|image|><|audio|><|document|><|audio|><|attachment|><|video|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>A cat.<|im_end|>\n"
    )
    expected_token_counts = [
        ("a.png", 8),
        ("b.wav", 38),
        ("c.pdf", 512),
        (None, 1),
        ("d", 1),
        ("e.mp4", 300),
    ]
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ] == expected_token_counts
    for attachment in row.attachments:
        assert row.formatted.encode().startswith(
            f"<|{attachment.type}|>".encode(), attachment.start
        )
    assert (row.n_turns, row.trained, row.n_tokens) == (
        2,
        "A cat.",
        860 + 2 * 5 + 2 + 2,
    )
    assert not re.search("Python|Arrow", get_physical_plan(result))


def test_round_trip_preserves_adversarial_text(spark):
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "|im_sep|>",
        "<|image|>",
        "é😀",
        "$1",
    ]

    def make_random_text(*seed):
        return "".join(random_words(str(seed), sum(seed) % 5, fragments))

    def make_turn(conv_id, turn_index):
        return (
            "assistant" if turn_index % 2 else make_random_text(conv_id, turn_index)
        ), [
            make_random_text(conv_id, turn_index, part_index) for part_index in range(3)
        ]

    conversations = {
        conv_id: [make_turn(conv_id, turn_index) for turn_index in range(4)]
        for conv_id in range(150)
    }
    indexed_turns = (
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    )
    rows = [
        (conv_id, turn_index, role, make_text_parts(*texts))
        for conv_id, turn_index, role, texts in indexed_turns
    ]
    for row in parse_formatted(format_conversations(table(spark, rows, TURNS_SCHEMA))):
        expected_turns = [
            (role, "".join(texts)) for role, texts in conversations.pop(row.conv_id)
        ]
        assert (
            row.turns == expected_turns
            and row.attachments == []
            and row.formatted.count("<|") == 3 * len(expected_turns)
        )
        assert row.trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
    assert not conversations


def test_handles_edge_case_rows_and_segmentation(spark):
    long_text = "word " * 300_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (1, 2, "assistant", long_text),
        (1, 3, "assistant", ""),
        (1, None, "assistant", "late"),
    ]
    rows += [(None, 0, "user", "nobody's")]
    turns = table(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    turns = turns.withColumn("parts", text_parts("text"))
    actual_rows = parse_formatted(
        format_conversations(
            turns.withColumn("segment", lit("extra")), turns_per_segment=2
        )
    )
    assert {
        (row.conv_id, row.segment): (row.turns, row.trained) for row in actual_rows
    } == {
        (1, 0): ([("user", "a"), ("user", "a"), ("user", "b"), ("", "")], ""),
        (1, 1): ([("assistant", long_text), ("assistant", "")], long_text),
        (1, None): ([("assistant", "late")], "late"),
        (None, 0): ([("user", "nobody's")], ""),
    }
    assert parse_formatted(
        format_conversations(table(spark, [(1, 0, "user", None)], TURNS_SCHEMA))
    )[0].turns == [("user", "")]
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).count() == 0
