import pytest
from pyspark import RDD

from fitwright.functions.text import term_counts
from fitwright.operators import term_weights, text_scoring
from fitwright.plans import intents
from fitwright.streaming import chat
from fitwright.workspace import local_table
from tests.support.compare import index_by_key
from tests.support.tables import CUTOFF, EARLY, Tables, make_catalog_json

# Size threshold in bytes. The classifier trained on the catalogs below is more than four times this size.
SMALL = 2**20


def make_long_word(index: int) -> str:
    # Synthetic test data: very long words produce a large model that is quick to train.
    return f"w{index}".ljust(1000, "_")


@pytest.fixture(scope="module")
def wordy(tmp_path_factory) -> Tables:
    """Build tables with words tagged even or odd, plus a later catalog that flips the tags of the first two words."""
    initial = [
        (tag, [make_long_word(n) for n in range(parity, 4500, 2)], [f"{tag}!"])
        for parity, tag in enumerate(["even", "odd"])
    ]
    updates = ("even", [make_long_word(1)] * 5 + [make_long_word(2)], []), (
        "odd",
        [make_long_word(0)] * 5 + [make_long_word(3)],
        [],
    )
    tables = Tables(tmp_path_factory.mktemp("wordy"))
    tables.add(
        "intent_catalogs",
        [
            (1, "1.json", EARLY, make_catalog_json(*initial)),
            (2, "2.json", CUTOFF, make_catalog_json(*updates)),
        ],
    )
    return tables.add(
        "chat_messages", [(n, n, 0, 1, EARLY, make_long_word(n)) for n in range(5)]
    )


@pytest.fixture(scope="module")
def saved(spark, wordy, tmp_path_factory) -> str:
    model_path = str(tmp_path_factory.mktemp("model"))
    intents.intent_fit(spark, wordy, model_path)
    return model_path


def test_blockwise_scoring_matches_broadcast_scoring(
    spark, monkeypatch, broadcasts_off
):
    terms = [(f"w{n}", 1 + n / 7, [n / 3, 1 - n / 5, n % 3 / 2]) for n in range(9)]
    model_df = local_table(
        spark, terms, "term string, idf double, weights array<double>"
    )
    rows = [
        (None, None),
        (None, ""),
        (1, "unheard"),
        *((n % 4, f"w{n % 11} w{n % 3} w0") for n in range(20)),
    ] * 2
    texts_df = local_table(spark, rows, "id int, text string").withColumn(
        "terms", term_counts("text")
    )

    def score_texts(df):
        return sorted(
            text_scoring.with_best_output(df, model_df, [0.1, 0.3, 0.3]).collect(),
            key=repr,
        )

    expected = score_texts(texts_df)
    monkeypatch.setattr(text_scoring, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(text_scoring, "BLOCK_ENTRIES", 4)
    assert len(expected) == len(rows) and score_texts(texts_df) == expected
    assert score_texts(texts_df.filter("id IS NULL")) == [
        row for row in expected if row.id is None
    ]
    assert score_texts(texts_df.filter("id < 0")) == []


def test_retraining_does_not_collect_either_model(spark, wordy, fetched_bytes):
    assert sorted(intents.intent_retrain(spark, wordy).collect()) == [
        (0, "even", "odd", True),
        (1, "odd", "even", True),
        (2, "even", "even", False),
        (3, "odd", "odd", False),
        (4, "even", "even", False),
    ]
    assert max(fetched_bytes) < SMALL


def test_training_reports_metrics_without_collecting_model(
    spark, wordy, fetched_bytes, tmp_path
):
    for row in wordy.rows("intent_catalogs"):
        (tmp_path / row["file_name"]).write_text(row["body"])
    summary = index_by_key(intents.intent_train(spark, str(tmp_path)), "tag")
    counts = {
        tag: (row["examples"], row["terms"], row["correct"])
        for tag, row in summary.items()
    }
    assert counts == {"even": (2256, 2251, 2255), "odd": (2256, 2251, 2255)}
    assert max(fetched_bytes) < SMALL


def test_prediction_does_not_collect_model(spark, wordy, saved, fetched_bytes):
    predictions = sorted(intents.intent_predict(spark, wordy, saved).collect())
    assert [row.tag for row in predictions] == ["odd", "even", "even", "odd", "even"]
    # For a word with a single training example, the weight w solves w = 1 / (1 + exp(w)).
    assert predictions[4].score == pytest.approx(0.401, abs=0.03)
    assert not fetched_bytes


def test_counting_messages_by_class_does_not_collect_model(
    spark, wordy, saved, fetched_bytes
):
    assert sorted(intents.label_decode(spark, wordy, saved).collect()) == [
        (0, "even", 3),
        (1, "odd", 2),
    ]
    assert not fetched_bytes


def test_shard_results_are_aggregated_on_executors(spark, monkeypatch):
    original_collect = RDD.collect
    collected_counts = []

    def collect_and_count(rdd):
        rows = original_collect(rdd)
        collected_counts.append(len(rows))
        return rows

    monkeypatch.setattr(term_weights, "SHARD_CELLS", 1)
    monkeypatch.setattr(term_weights, "MAX_BROADCAST_CELLS", 0)
    vectors_df = spark.range(0, 40, 1, 1).selectExpr(
        "array(struct(id AS term_index, 1D AS weight)) AS vector"
    )
    with term_weights.fitting_weights(
        vectors_df, 40, 40, 1, lambda terms: terms[None] / 2
    ) as model:
        monkeypatch.setattr(RDD, "collect", collect_and_count)
        total = model.update(
            lambda state, _: (state["weights"].sum(), [state["first_term"]])
        )
    assert total == (390, list(range(40)))
    assert collected_counts == [2]


def test_responding_does_not_collect_model(spark, wordy, saved, fetched_bytes):
    replies = sorted(intents.intent_respond(spark, wordy, model=saved).collect())
    assert [row.reply for row in replies] == ["odd!", "even!", "even!", "odd!", "even!"]
    assert not fetched_bytes


@pytest.mark.parametrize("broadcast", [False, True])
def test_stream_collects_model_at_most_once(
    spark, wordy, saved, own_tables, fetched_bytes, monkeypatch, broadcast
):
    if broadcast:
        monkeypatch.setattr(text_scoring, "MAX_BROADCAST_BYTES", 8 * SMALL)
    monkeypatch.setattr("fitwright.sources.tables._MAX_BATCH_BYTES", 1)
    own_tables.add("intent_catalogs", wordy.rows("intent_catalogs"))
    messages = wordy.rows("chat_messages")
    own_tables.add("chat_messages", messages[:3]).add("chat_messages", messages[2:])
    replies = sorted(
        chat.intent_respond_stream(spark, own_tables, model=saved).collect()
    )
    assert [row.reply for row in replies] == ["odd!", "even!", "even!", "odd!", "even!"]
    assert len(fetched_bytes) == int(broadcast)


def test_holdout_evaluation_does_not_collect_model(spark, wordy, fetched_bytes):
    metrics = sorted(intents.intent_holdout_eval(spark, wordy).collect())
    assert metrics == [("even", 2250, 6, 6, 1, 1 / 6), ("odd", 2250, 6, 6, 1, 1 / 6)]
    assert max(fetched_bytes) < SMALL
