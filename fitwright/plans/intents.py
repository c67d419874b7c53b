"""Jobs that train a text classifier on intent catalogs and use it to reply to messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fitwright.errors import NotEnoughData
from fitwright.functions.text import term_counts
from fitwright.operators.intents import (
    IntentClassifier,
    predict_per_catalog,
    train_classifier,
    train_per_catalog,
    prepare_training_examples,
)
from fitwright.operators.joins import Sized, balanced_join
from fitwright.operators.ranking import materialize_with_row_index
from fitwright.operators.replies import (
    answer_messages,
    build_response_lookup,
    with_reply,
)
from fitwright.plans.inputs import read_catalogs, read_messages
from fitwright.plans.periods import DEFAULT_CUTOFF, is_before
from fitwright.sources.catalogs import (
    explode_intents,
    parse_catalogs,
    explode_patterns,
    read_catalog_folder,
)
from fitwright.sources.releases import get_latest_release, publish_table, publishing
from fitwright.workspace import (
    checkpoint,
    checkpoint_and_measure,
    local_table,
    new_folder_path,
)

# Term name used for the intercept in the coefficients table.
INTERCEPT = "(intercept)"
_TAGS_SCHEMA = "tag string, class_index int, examples bigint, intercept double"


def _read_message_terms(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return read_messages(spark, tables, *columns).select(
        "message_id", *columns, term_counts("text").alias("terms")
    )


def _train_and_publish(examples: DataFrame, location: str | None) -> IntentClassifier:
    with publishing(examples.sparkSession, location) as release:
        return train_classifier(examples).save(release)


def load_or_train_classifier(
    spark: SparkSession, tables: str, model: str | None
) -> IntentClassifier:
    """Load the classifier saved at ``model``, running ``intent_fit`` first if ``model`` is None."""
    if model is None:
        intent_fit(spark, tables, model := new_folder_path(spark))
    return IntentClassifier.load(get_latest_release(spark, model))


def intent_catalog_check(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate the catalogs before training, quarantine invalid ones, and return summary counts per catalog."""
    validated_catalogs = checkpoint(
        read_catalogs(spark, tables).selectExpr(
            "catalog_id",
            "status",
            "array_size(intents) AS intents",
            "array_size(array_distinct(intents.tag)) AS distinct_tags",
            "array_size(flatten(intents.patterns)) AS patterns",
            "array_size(flatten(intents.responses)) AS responses",
            "if(status = 'ok', NULL, struct(file_name, body)) AS rejected",
        )
    )
    publish_table(
        validated_catalogs.filter("status != 'ok'").select(
            "catalog_id", "status", "rejected.*"
        ),
        output,
        "quarantine",
    )
    return validated_catalogs.drop("rejected")


def intents_scan(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read a folder of JSON catalogs into one row per intent, flagging the intent that supplies each tag's replies."""
    return explode_intents(parse_catalogs(read_catalog_folder(spark, folder, manifest)))


def _classes(patterns: DataFrame) -> Sized:
    tag_counts = patterns.groupBy("tag").agg(count("pattern").alias("examples"))
    indexed_tags = materialize_with_row_index(tag_counts, ["tag"], "class_index")
    return indexed_tags.subset(
        lambda rows: rows.selectExpr(
            "tag", "int(class_index) AS class_index", "examples"
        )
    )


def label_index(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each distinct tag a class index in code point order and count its examples."""
    return _classes(explode_patterns(read_catalogs(spark, tables))).table


def _with_one_hot(rows: DataFrame, classes: int) -> DataFrame:
    one_hot_expr = f"concat(array_repeat(0, class_index), array(1), array_repeat(0, {classes - 1} - class_index))"
    return rows.withColumn("one_hot", expr(one_hot_expr))


def label_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Return each tag's class index and one-hot vector, for tools that expect encoded labels."""
    classes = _classes(explode_patterns(read_catalogs(spark, tables)))
    return _with_one_hot(classes.table.drop("examples"), classes.rows)


def intent_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the catalogs into labelled training examples, with class index and one-hot label."""
    patterns = checkpoint(explode_patterns(read_catalogs(spark, tables)))
    classes = _classes(patterns)
    labelled_patterns = balanced_join(
        patterns.filter("pattern IS NOT NULL"), classes, ["tag"]
    )
    columns = "catalog_id", "intent_pos", "pattern_pos", "pattern", "tag", "class_index"
    return _with_one_hot(labelled_patterns.select(*columns), classes.rows)


def intent_train(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Train the classifier on a folder of JSON catalogs, save it, and return per-tag training metrics.

    Malformed catalogs are quarantined in the release's ``rejected`` table. Metrics are computed with the
    classifier reloaded from storage.
    """
    catalogs, counts = checkpoint_and_measure(
        parse_catalogs(read_catalog_folder(spark, folder, manifest)).drop("body"),
        rejected=expr("count_if(status != 'ok')"),
    )
    examples = prepare_training_examples(explode_patterns(catalogs))
    with publishing(spark, output) as release:
        release.report(
            "catalogs", {"read": counts["rows"], "rejected": counts["rejected"]}
        )
        release.write_table(
            "rejected", catalogs.filter("status != 'ok'").drop("intents")
        )
        classifier = train_classifier(examples).save(release)

    exploded_terms = classifier.predict(examples, "predicted").selectExpr(
        "*", "posexplode_outer(terms.term) AS (at, term)"
    )
    tag_metrics = exploded_terms.groupBy("tag").agg(
        expr("count(DISTINCT term) AS terms"),
        expr("sum(if(predicted = tag AND coalesce(at, 0) = 0, copies, 0)) AS correct"),
    )
    summary = tag_metrics.join(local_table(spark, classifier.tags, _TAGS_SCHEMA), "tag")
    return summary.select(
        "tag", "class_index", "examples", "terms", "intercept", "correct"
    )


def intent_fit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the classifier on the catalog table, save it, and return the term coefficients for each tag."""
    examples = prepare_training_examples(explode_patterns(read_catalogs(spark, tables)))
    return _train_and_publish(examples, output).coefficients(INTERCEPT)


def model_store(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Return a saved classifier's tags with their class index, example count and intercept."""
    return local_table(
        spark, load_or_train_classifier(spark, tables, model).tags, _TAGS_SCHEMA
    )


def intent_predict(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Return the highest-scoring tag and its confidence score for each message."""
    return (
        load_or_train_classifier(spark, tables, model)
        .predict(_read_message_terms(spark, tables), score="score")
        .drop("terms")
    )


def label_decode(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Map the saved classifier's class indices to tags and count the messages predicted for each class."""
    classifier = load_or_train_classifier(spark, tables, model)
    counts = (
        classifier.predict(_read_message_terms(spark, tables)).groupBy("tag").count()
    )
    tags_with_counts = local_table(spark, classifier.tags, _TAGS_SCHEMA).join(
        counts, "tag", "left"
    )
    return tags_with_counts.selectExpr(
        "class_index", "tag", "coalesce(count, 0) AS messages"
    )


def response_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Return a sample reply for every intent of every bot, looked up by the intent's tag."""
    intents = checkpoint(explode_intents(read_catalogs(spark, tables)).drop("patterns"))
    keyed_intents = intents.selectExpr(
        "catalog_id", "intent_pos", "tag", "xxhash64(catalog_id, intent_pos) AS key"
    )
    return with_reply(keyed_intents, build_response_lookup(intents), "key").select(
        "catalog_id", "intent_pos", "tag", "reply"
    )


def intent_respond(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Assign each message an intent tag and a reply, using the classifier saved at ``model``.

    The catalogs are reloaded on every run, so responses can change without retraining.
    """
    classifier = load_or_train_classifier(spark, tables, model)
    responses = build_response_lookup(explode_intents(read_catalogs(spark, tables)))
    replies = answer_messages(
        read_messages(spark, tables, "conv_id", "catalog_id"), classifier, responses
    )
    return publish_table(replies, output, "replies")


def intent_retrain(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on catalogs added before ``cutoff``, retrain on all catalogs, and flag messages whose tag changes.

    Both models are published as releases of ``output``, so the old one stays active until the new one is complete.
    A training set with fewer than two tags produces no model and null predictions.
    """
    output = output or new_folder_path(spark)
    catalogs = read_catalogs(spark, tables).withColumn(
        "is_old", is_before("added_at", cutoff)
    )
    examples = prepare_training_examples(explode_patterns(catalogs, "is_old"), "is_old")
    messages = _read_message_terms(spark, tables)
    for tag_col, train_df in (
        ("old_tag", examples.filter("is_old")),
        ("new_tag", examples),
    ):
        try:
            messages = _train_and_publish(train_df, output).predict(messages, tag_col)
        except NotEnoughData:
            messages = messages.withColumn(tag_col, lit(None).cast("string"))
    return messages.selectExpr(
        "message_id",
        "old_tag",
        "new_tag",
        "old_tag IS DISTINCT FROM new_tag AS changed",
    )


def intent_train_per_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train one classifier per bot on its own catalog and use it to tag that bot's messages.

    The models are saved as a table with one row per ``catalog_id``; see ``load_catalog_model``.
    """
    models = publish_table(
        train_per_catalog(explode_patterns(read_catalogs(spark, tables))),
        output,
        "models",
    )
    predictions = predict_per_catalog(
        _read_message_terms(spark, tables, "catalog_id"), models
    )
    return predictions.selectExpr(
        "message_id", "catalog_id", "tag IS NOT NULL AS has_model", "tag", "score"
    )


def load_catalog_model(
    spark: SparkSession, location: str, catalog_id: int
) -> DataFrame:
    """Load one bot's saved model for ``predict_per_catalog``. Files are sorted by ID, which enables data skipping."""
    return (
        get_latest_release(spark, location)
        .read_table("models")
        .filter(col("catalog_id") == catalog_id)
    )


def intent_holdout_eval(
    spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on catalogs added before ``cutoff`` and compute per-tag metrics on patterns from later catalogs."""
    catalogs = read_catalogs(spark, tables).withColumn(
        "is_train", is_before("added_at", cutoff)
    )
    examples = prepare_training_examples(
        explode_patterns(catalogs, "is_train"), "is_train"
    ).filter("copies > 0")
    train_df = examples.filter("is_train")
    predictions = train_classifier(train_df).predict(
        examples.filter("NOT is_train"), "guess"
    )
    # Count each test pattern once under its true tag and once under its predicted tag.
    test_counts = predictions.selectExpr(
        "stack(2, tag, 0L, copies, 0L, if(guess = tag, copies, 0), guess, 0L, 0L, copies, 0L)"
    )
    count_cols = "train_examples", "test_examples", "predicted", "correct"
    counts = test_counts.union(
        train_df.selectExpr("tag", "copies", "0L", "0L", "0L")
    ).toDF("tag", *count_cols)
    totals = counts.groupBy("tag").agg(
        *(F.sum(column).alias(column) for column in count_cols)
    )
    return totals.withColumn(
        "f1", expr("try_divide(2 * correct, test_examples + predicted)")
    )


JOBS = (
    intent_catalog_check,
    intents_scan,
    label_index,
    label_one_hot,
    intent_patterns,
    intent_train,
    intent_fit,
    model_store,
    intent_predict,
    label_decode,
    response_lookup,
    intent_respond,
    intent_retrain,
    intent_train_per_catalog,
    intent_holdout_eval,
)
