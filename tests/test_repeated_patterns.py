"""Test intent jobs on many examples with few distinct patterns.

A job may collect the final model to the driver once, but never the per-pass aggregates.
"""

from math import log

import pytest

from fitwright.plans import intents
from tests.support.tables import CUTOFF, EARLY, Tables, make_catalog_json

# Synthetic test data: a greeting, a phrase that occurs under both tags, and a farewell.
HELLO, EITHER, BYE = PHRASES = "hello there", "good day", "bye now"


@pytest.fixture(scope="module")
def repetitive(tmp_path_factory) -> Tables:
    """Create a catalogue of 33,000 repeated phrases, a small later catalogue, and one message per phrase."""
    greet_intent = "greet", [HELLO] * 12_000 + [EITHER] * 6_000, ["Hi!"]
    leave_intent = "leave", [BYE] * 12_000 + [EITHER] * 3_000, ["Bye!"]
    holdout_json = make_catalog_json(
        ("greet", [HELLO], []), ("leave", [BYE, EITHER], [])
    )
    tables = Tables(tmp_path_factory.mktemp("repetitive"))
    tables.add(
        "intent_catalogs",
        [
            (1, "1.json", EARLY, make_catalog_json(greet_intent, leave_intent)),
            (2, "2.json", CUTOFF, holdout_json),
        ],
    )
    return tables.add(
        "chat_messages", [(n, n, 0, 1, EARLY, text) for n, text in enumerate(PHRASES)]
    )


def test_training_does_not_collect_aggregates(
    spark, repetitive, fetched_bytes, tmp_path
):
    for row in repetitive.rows("intent_catalogs"):
        (tmp_path / row["file_name"]).write_text(row["body"])
    actual = intents.intent_train(spark, str(tmp_path)).collect()
    counts = {row.tag: (row.examples, row.terms, row.correct) for row in actual}
    assert counts == {"greet": (18_001, 4, 18_001), "leave": (15_002, 4, 12_001)}
    assert len(fetched_bytes) == 1


def test_predict_without_saved_model_does_not_collect_aggregates(
    spark, repetitive, fetched_bytes
):
    actual = sorted(intents.intent_predict(spark, repetitive).collect())
    assert [row.tag for row in actual] == ["greet", "greet", "leave"]
    # Regularisation is negligible with this many examples, so a phrase's score approximates the log odds of its tags.
    assert actual[1].score == pytest.approx(log(6_000 / 3_001), abs=0.01)
    assert len(fetched_bytes) == 1


def test_label_decode_without_saved_model_does_not_collect_aggregates(
    spark, repetitive, fetched_bytes
):
    assert sorted(intents.label_decode(spark, repetitive).collect()) == [
        (0, "greet", 2),
        (1, "leave", 1),
    ]
    assert len(fetched_bytes) == 1


def test_respond_without_saved_model_does_not_collect_aggregates(
    spark, repetitive, fetched_bytes
):
    replies = sorted(intents.intent_respond(spark, repetitive).collect())
    assert [row.reply for row in replies] == ["Hi!", "Hi!", "Bye!"]
    assert len(fetched_bytes) == 1


def test_holdout_evaluation_does_not_collect_aggregates(
    spark, repetitive, fetched_bytes
):
    actual = sorted(intents.intent_holdout_eval(spark, repetitive).collect())
    assert actual == [
        ("greet", 18_000, 1, 2, 1, 2 / 3),
        ("leave", 15_000, 2, 1, 1, 2 / 3),
    ]
    assert len(fetched_bytes) == 1
