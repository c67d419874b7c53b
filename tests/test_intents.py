from collections import Counter

import numpy as np
import pytest

from fitwright.errors import NotEnoughData
from fitwright.functions.text import term_counts
from fitwright.operators import term_weights, text_scoring
from fitwright.operators.intents import (
    IntentClassifier,
    train_classifier,
    prepare_training_examples,
)
from fitwright.operators.replies import (
    FALLBACK_REPLY,
    FAREWELL_REPLY,
    build_response_lookup,
    with_reply,
)
from fitwright.plans import intents
from fitwright.sources.releases import get_latest_release, releases
from fitwright.workspace import local_table
from tests.support import language
from tests.support.compare import assert_same, index_by_key
from tests.support.folders import export_to_folder
from tests.support.language import ExactClassifier
from tests.support.tables import CUTOFF, EARLY, make_catalog_json


@pytest.fixture(scope="module")
def catalogs(tables):
    return tables.rows("intent_catalogs")


@pytest.fixture(scope="module")
def all_intents(catalogs) -> list[dict]:
    records = []
    for row in catalogs:
        parsed_intents = language.parse_catalog(row["body"])[1]
        for position, intent in enumerate(parsed_intents):
            is_first = all(
                earlier["tag"] != intent["tag"] for earlier in parsed_intents[:position]
            )
            fields = {name: intent[name] for name in ("tag", "patterns", "responses")}
            records.append(
                {
                    "catalog_id": row["catalog_id"],
                    "intent_pos": position,
                    **fields,
                    "answers": is_first,
                }
            )
    return records


@pytest.fixture(scope="module")
def classes(all_intents, catalogs) -> dict[str, dict]:
    counts = Counter(tag for tag, _ in language.examples(catalogs))
    tags = sorted({row["tag"] for row in all_intents})
    return {
        tag: {"tag": tag, "class_index": index, "examples": counts[tag]}
        for index, tag in enumerate(tags)
    }


@pytest.fixture(scope="module")
def replies(all_intents):
    lookup = {
        (row["catalog_id"], row["tag"]): row["responses"]
        for row in all_intents
        if row["answers"]
    }
    return lambda catalog_id, tag: lookup.get((catalog_id, tag)) or [FALLBACK_REPLY]


@pytest.fixture(scope="module")
def exact(catalogs):
    return ExactClassifier(language.examples(catalogs))


@pytest.fixture(scope="module")
def exact_earlier(catalogs):
    return ExactClassifier(
        language.examples([row for row in catalogs if row["added_at"] < CUTOFF])
    )


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    return export_to_folder(
        spark,
        tables,
        "intent_catalogs",
        "catalog_id",
        "body",
        tmp_path_factory.mktemp("catalogs"),
    )


def test_validates_catalogs_and_quarantines_invalid_ones(
    spark, tables, catalogs, output
):
    expected = []
    for row in catalogs:
        status, parsed_intents = language.parse_catalog(row["body"])
        counts = {
            "intents": len(parsed_intents),
            "distinct_tags": len({intent["tag"] for intent in parsed_intents}),
        }
        counts |= {
            name: sum(len(intent[name]) for intent in parsed_intents)
            for name in ("patterns", "responses")
        }
        counts = counts if status == "ok" else dict.fromkeys(counts)
        expected.append({"catalog_id": row["catalog_id"], "status": status, **counts})
    assert_same(
        intents.intent_catalog_check(spark, tables, output), expected, "catalog_id"
    )
    quarantined = index_by_key(
        get_latest_release(spark, output).read_table("quarantine"),
        "catalog_id",
        "status",
    )
    assert quarantined.keys() == {
        (row["catalog_id"], row["status"]) for row in expected if row["status"] != "ok"
    }


def test_scan_reads_intents_from_folder(spark, folder, all_intents):
    assert_same(
        intents.intents_scan(spark, **folder), all_intents, "catalog_id", "intent_pos"
    )


def test_valid_catalog_with_edge_case_json_yields_intents(spark, own_tables):
    intent = r'{"tag": "t", "patterns": ["half \ud800 a pair"], "responses": []}'
    unused_values = ["9" * 1100, "[" * 1500 + "]" * 1500]
    bodies = [
        f'{{"unused": {value}, "intents": [], "intents": [{intent}, {intent}]}}'
        for value in unused_values
    ]
    own_tables.add(
        "intent_catalogs",
        [(catalog_id, "c.json", EARLY, body) for catalog_id, body in enumerate(bodies)],
    )
    assert sorted(intents.intent_catalog_check(spark, own_tables).collect()) == [
        (n, "ok", 2, 1, 2, 0) for n in (0, 1)
    ]
    assert [
        row.pattern for row in intents.intent_patterns(spark, own_tables).collect()
    ] == ["half ? a pair"] * 4


def test_catalogs_get_unique_ids_without_manifest(spark, tmp_path, output):
    (folder := tmp_path / "bots").mkdir()
    for name in ("shop_1", "bank_1", "desk_2", "100% no number"):
        (folder / f"{name}.json").write_text(make_catalog_json((name, ["hi"], [])))
    (folder / "empty one_3.json").touch()
    ids = {
        row.tag: row.catalog_id
        for row in intents.intents_scan(spark, str(folder)).collect()
    }
    assert len(set(ids.values())) == 4 and ids["desk_2"] == 2
    assert intents.intent_train(spark, str(folder), output).count() == 4
    assert get_latest_release(spark, output).read_table("rejected").collect() == [
        (3, "empty one_3.json", "not_json")
    ]


def test_patterns_and_tags_get_class_indexes_and_one_hot_labels(
    spark, tables, all_intents, classes
):
    labels = {
        tag: {
            "tag": tag,
            "class_index": row["class_index"],
            "one_hot": [int(other == tag) for other in classes],
        }
        for tag, row in classes.items()
    }
    expected = [
        {
            "catalog_id": row["catalog_id"],
            "intent_pos": row["intent_pos"],
            "pattern_pos": position,
            "pattern": text,
        }
        | labels[row["tag"]]
        for row in all_intents
        for position, text in enumerate(row["patterns"])
    ]
    assert_same(
        intents.intent_patterns(spark, tables),
        expected,
        "catalog_id",
        "intent_pos",
        "pattern_pos",
    )
    assert_same(intents.label_index(spark, tables), classes.values(), "tag")
    assert_same(intents.label_one_hot(spark, tables), labels.values(), "tag")


def test_model_trained_from_files_answers_messages(
    spark, tables, folder, catalogs, classes, exact, replies, output
):
    summary = index_by_key(intents.intent_train(spark, output=output, **folder), "tag")
    examples = language.examples(catalogs)
    assert summary.keys() == classes.keys()
    for tag, row in summary.items():
        tag_patterns = [text for label, text in examples if label == tag]
        acceptable_tags = [exact.acceptable(text) for text in tag_patterns]
        assert (
            acceptable_tags.count({tag})
            <= row.pop("correct")
            <= sum(tag in tags for tags in acceptable_tags)
        )
        assert row.pop("terms") == len(
            language.compute_document_frequencies(tag_patterns)
        )
    expected = [
        row | {"intercept": exact.scores("").get(tag)} for tag, row in classes.items()
    ]
    assert_same(summary.values(), expected, "tag", tolerance=0.02)
    assert_same(intents.model_store(spark, tables, output), summary.values(), "tag")
    rejected_count = get_latest_release(spark, output).read_table("rejected").count()
    assert rejected_count == sum(
        language.parse_catalog(row["body"])[0] != "ok" for row in catalogs
    )

    responses = index_by_key(
        intents.intent_respond(spark, tables, model=output), "message_id"
    )
    predictions = index_by_key(
        intents.intent_predict(spark, tables, output), "message_id"
    )
    messages = language.distinct_messages(tables)
    assert len(responses) == len(predictions) == len(messages)
    for message in messages:
        response = responses[message["message_id"]]
        prediction = predictions[message["message_id"]]
        assert (
            prediction["tag"] in exact.acceptable(message["text"])
            and response["conv_id"] == message["conv_id"]
        )
        assert prediction["score"] == pytest.approx(
            exact.scores(message["text"])[prediction["tag"]], abs=0.03
        )
        if (message["text"] or "").lower() == "quit":
            assert (response["is_quit"], response["tag"], response["reply"]) == (
                True,
                None,
                FAREWELL_REPLY,
            )
        else:
            assert (response["is_quit"], response["tag"]) == (False, prediction["tag"])
            assert response["reply"] in replies(message["catalog_id"], response["tag"])
    counts = Counter(row["tag"] for row in predictions.values())
    decoded = [
        {"class_index": row["class_index"], "tag": tag, "messages": counts[tag]}
        for tag, row in classes.items()
    ]
    assert_same(intents.label_decode(spark, tables, output), decoded, "tag")


def assert_optimal(coefficients, exact: ExactClassifier) -> None:
    actual = index_by_key(coefficients, "tag", "term")
    assert len(actual) == exact.weights.size
    for tag, optimum in zip(exact.tags, exact.weights):
        weights = np.array([actual[tag, term]["weight"] for term in exact.columns])
        assert np.linalg.norm(weights - optimum) <= 0.02
        assert exact.objective(tag, weights) <= 1.001 * exact.objective(tag, optimum)


def test_coefficients_are_optimal(spark, tables, exact):
    assert_optimal(intents.intent_fit(spark, tables), exact)


def test_vocabulary_above_broadcast_limit_gives_same_model_and_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(term_weights, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(term_weights, "SHARD_CELLS", 12)
    monkeypatch.setattr(text_scoring, "MAX_BROADCAST_BYTES", 0)
    rng = np.random.default_rng(3)
    examples = [
        (
            "abc"[n % 3],
            " ".join(f"w{n % 3 * 3 + word}" for word in rng.integers(0, 5, n % 4)),
        )
        for n in range(40)
    ]
    exact = ExactClassifier(examples)
    df = local_table(spark, examples, "tag string, pattern string")
    classifier = train_classifier(prepare_training_examples(df))
    assert_optimal(classifier.coefficients(intents.INTERCEPT), exact)
    rows = classifier.predict(
        df.select("pattern", term_counts("pattern").alias("terms")), score="score"
    ).collect()
    assert len(rows) == 40
    for row in rows:
        assert row.tag in exact.acceptable(row.pattern)
        assert row.score == pytest.approx(exact.scores(row.pattern)[row.tag], abs=0.03)


def test_training_on_many_texts_does_not_collect_sums_to_driver(spark, fetched_bytes):
    # The ID's digits are single-character tokens, so they make the patterns distinct without adding terms.
    pattern_expr = (
        "concat('w', id % 2 + id % 3, regexp_replace(string(id), '', ' ')) AS pattern"
    )
    df = spark.range(33_000).selectExpr("string(id % 2) AS tag", pattern_expr)
    classifier = train_classifier(prepare_training_examples(df))
    assert not fetched_bytes
    weights = {
        (row.tag, row.term): row.weight
        for row in classifier.coefficients("bias").collect()
    }
    scores = [weights["1", f"w{word}"] + weights["1", "bias"] for word in range(4)]
    assert (
        scores[0] < -5
        and scores[3] > 5
        and scores[1:3] == pytest.approx([0, 0], abs=0.05)
    )


def test_replies_are_sampled_uniformly(spark):
    schema = "catalog_id bigint, tag string, responses array<string>, answers boolean"
    lookup = build_response_lookup(
        local_table(
            spark,
            [(1, "t", ["a", "b", "c"], True), (1, "t", ["shadowed"], False)],
            schema,
        )
    )
    replies_df = with_reply(
        spark.range(3000).selectExpr("id", "1L AS catalog_id", "'t' AS tag"),
        lookup,
        "id",
    )
    assert Counter(row.reply for row in replies_df.collect()) == pytest.approx(
        dict.fromkeys("abc", 1000), abs=100
    )


def test_reply_previews(spark, tables, all_intents, replies):
    previews = intents.response_lookup(spark, tables).collect()
    assert len(previews) == len(all_intents) and all(
        row.reply in replies(row.catalog_id, row.tag) for row in previews
    )


def test_retraining_replaces_model_and_reports_changed_predictions(
    spark, tables, exact, exact_earlier, output
):
    actual = index_by_key(intents.intent_retrain(spark, tables, output), "message_id")
    messages = language.distinct_messages(tables)
    assert len(actual) == len(messages)
    for message in messages:
        row = actual[message["message_id"]]
        assert row["old_tag"] in exact_earlier.acceptable(message["text"])
        assert row["new_tag"] in exact.acceptable(message["text"])
        assert row["changed"] == (row["old_tag"] != row["new_tag"])
    vocab_sizes = [
        IntentClassifier.load(release).terms.count()
        for release in releases(spark, output)
    ]
    assert vocab_sizes == [len(exact_earlier.vocabulary), len(exact.vocabulary)]


def test_trains_optimal_model_per_catalog(spark, tables, catalogs, output, monkeypatch):
    monkeypatch.setattr("fitwright.operators.intents.MESSAGES_PER_TILE", 100)
    models = {
        row["catalog_id"]: ExactClassifier(examples)
        for row in catalogs
        if (examples := language.examples([row]))
    }
    actual = index_by_key(
        intents.intent_train_per_catalog(spark, tables, output), "message_id"
    )
    messages = language.distinct_messages(tables)
    assert len(actual) == len(messages)
    for message in messages:
        row = actual[message["message_id"]]
        model = models.get(message["catalog_id"])
        assert (row["catalog_id"], row["has_model"]) == (
            message["catalog_id"],
            model is not None,
        )
        assert row["tag"] in (
            model.acceptable(message["text"], 0.02) if model else {None}
        )
        assert row["score"] == (
            model
            and pytest.approx(model.scores(message["text"])[row["tag"]], abs=0.005)
        )
    saved_df = (
        get_latest_release(spark, output).read_table("models").select("catalog_id")
    )
    assert index_by_key(saved_df, "catalog_id").keys() == models.keys()
    assert (
        intents.load_catalog_model(spark, output, max(models)).first().tags
        == models[max(models)].tags
    )


def test_holdout_evaluation_reports_metrics_per_tag(
    spark, tables, catalogs, exact_earlier
):
    train_counts = Counter(
        tag
        for tag, _ in language.examples(
            [row for row in catalogs if row["added_at"] < CUTOFF]
        )
    )
    test_examples = language.examples(
        [row for row in catalogs if row["added_at"] >= CUTOFF]
    )
    reference_predictions = [
        (tag, exact_earlier.acceptable(text)) for tag, text in test_examples
    ]
    metrics = index_by_key(intents.intent_holdout_eval(spark, tables), "tag")
    assert metrics.keys() == train_counts.keys() | dict(test_examples).keys()
    assert sum(row["predicted"] for row in metrics.values()) == len(test_examples)
    for tag, row in metrics.items():
        all_predictions = [tags for _, tags in reference_predictions]
        class_predictions = [
            tags for label, tags in reference_predictions if label == tag
        ]
        assert (row["train_examples"], row["test_examples"]) == (
            train_counts[tag],
            len(class_predictions),
        )
        for column, acceptable_tags in (
            ("predicted", all_predictions),
            ("correct", class_predictions),
        ):
            assert (
                acceptable_tags.count({tag})
                <= row[column]
                <= sum(tag in tags for tags in acceptable_tags)
            )
        assert row["f1"] == (
            2 * row["correct"] / denom
            if (denom := len(class_predictions) + row["predicted"])
            else None
        )


def test_training_requires_two_tags_but_accepts_patterns_without_terms(
    spark, own_tables
):
    # The catalogs and message are synthetic test data.
    own_tables.add(
        "intent_catalogs",
        [(1, "a.json", EARLY, make_catalog_json(("a", ["?"], []), ("b", [], [])))],
    )
    own_tables.add("chat_messages", [(1, 1, 0, 1, EARLY, "hello")])
    for job in (intents.intent_fit, intents.intent_holdout_eval):
        with pytest.raises(NotEnoughData):
            job(spark, own_tables)
    own_tables.add(
        "intent_catalogs",
        [(2, "b.json", CUTOFF, make_catalog_json(("b", ["", "!"], [])))],
    )
    assert intents.intent_retrain(spark, own_tables).collect() == [(1, None, "b", True)]
