"""Streaming jobs for chat messages and intent catalogues."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, bool_or, col, count, explode, expr

from fitwright.functions.text import term_counts
from fitwright.operators.joins import balanced_join
from fitwright.operators.replies import (
    REPLIES_SCHEMA,
    answer_messages,
    is_quit,
    build_response_lookup,
)
from fitwright.operators.tfidf import inverse_document_frequency
from fitwright.plans.inputs import read_catalogs
from fitwright.plans.intents import intent_fit, load_or_train_classifier
from fitwright.sources.catalogs import explode_intents, parse_catalogs, explode_patterns
from fitwright.sources.keyed_table import KeyedTable
from fitwright.sources.tables import stream_table
from fitwright.streaming.runner import (
    append_batch_results,
    detach_batch,
    deduplicate_stream,
    ensure_stream_model,
    run_batches,
)
from fitwright.workspace import checkpoint, new_folder_path

TURNS_SCHEMA = "conv_id bigint, turn bigint, messages bigint, quits boolean"
SESSIONS_SCHEMA = "conv_id bigint, messages bigint, quit_turn bigint, before_quit bigint, after_quit bigint"
# Sentinel term whose row holds the total document count. The empty string is never a real term.
_EVERY_TEXT = ""


def intent_respond_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Reply to each message exactly once, using the classifier saved at ``model`` and the catalogues as of startup.

    A quit message gets the farewell response and does not stop the stream.
    """
    output = output or new_folder_path(spark)
    classifier = load_or_train_classifier(
        spark,
        tables,
        model or ensure_stream_model(spark, output, partial(intent_fit, spark, tables)),
    )
    response_lookup = build_response_lookup(
        explode_intents(read_catalogs(spark, tables))
    )
    messages = stream_table(spark, tables, "chat_messages").select(
        "message_id", "conv_id", "catalog_id", "text"
    )
    answer_batch = partial(answer_messages, classifier=classifier, book=response_lookup)
    return append_batch_results(
        deduplicate_stream(messages, "message_id"),
        f"{output}/replies",
        answer_batch,
        REPLIES_SCHEMA,
        poll_seconds,
    )


def _aggregate_sessions(turns: DataFrame) -> DataFrame:
    first_quits = (
        turns.filter("quits").groupBy("conv_id").agg(F.min("turn").alias("quit_turn"))
    )
    return (
        balanced_join(turns, first_quits, ["conv_id"], "left")
        .groupBy("conv_id")
        .agg(
            expr("sum(messages) AS messages"),
            expr("min(quit_turn) AS quit_turn"),
            expr(
                "sum(if(quit_turn IS NULL OR turn < quit_turn, messages, 0)) AS before_quit"
            ),
            expr("sum(if(turn > quit_turn, messages, 0)) AS after_quit"),
        )
    )


def chat_session_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track each conversation's first quit turn and count the messages before and after it.

    A late-arriving quit changes earlier counts, so per-turn counts are retained. That state is keyed by turn rather
    than by conversation, so very long conversations do not cause skew. Each micro-batch reads only the buckets of
    the affected conversations.
    """
    output = output or new_folder_path(spark)
    turns_table = KeyedTable(
        spark, f"{output}/turns", TURNS_SCHEMA, ["conv_id", "turn"], bucket_by="conv_id"
    )
    sessions_table = KeyedTable(
        spark, f"{output}/sessions", SESSIONS_SCHEMA, ["conv_id"]
    )

    def upsert_sessions(changed_turns: DataFrame, label: str) -> None:
        turn_history = checkpoint(
            turns_table.read_for(
                turns_table.upsert(detach_batch(spark, changed_turns), label)
            )
        )
        sessions_table.upsert(_aggregate_sessions(turn_history), label)

    messages = stream_table(spark, tables, "chat_messages").withColumn(
        "quit", is_quit()
    )
    turn_counts = (
        deduplicate_stream(
            messages.select("message_id", "conv_id", "turn", "quit"), "message_id"
        )
        .groupBy("conv_id", "turn")
        .agg(count("*").alias("messages"), bool_or("quit").alias("quits"))
    )
    run_batches(turn_counts, sessions_table.location, upsert_sessions, poll_seconds)
    return sessions_table.read()


def tfidf_fit_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update document frequencies as catalogues arrive.

    Only counts are stored. IDF depends on the total document count, so it is computed at read time.
    """
    frequencies_table = KeyedTable(
        spark,
        f"{output or new_folder_path(spark)}/frequencies",
        "term string, df bigint",
        ["term"],
    )
    patterns = explode_patterns(
        parse_catalogs(stream_table(spark, tables, "intent_catalogs"))
    ).filter("pattern IS NOT NULL")
    documents = patterns.select(term_counts("pattern").alias("terms"))
    terms = documents.select(
        explode(array_append("terms.term", _EVERY_TEXT)).alias("term")
    )
    run_batches(
        terms.groupBy("term").agg(count("*").alias("df")),
        frequencies_table.location,
        frequencies_table.upsert,
        poll_seconds,
    )

    frequencies = frequencies_table.read()
    total_row = frequencies.filter(col("term") == _EVERY_TEXT).first()
    return frequencies.filter(col("term") != _EVERY_TEXT).withColumn(
        "idf", inverse_document_frequency(total_row.df if total_row else 0)
    )


JOBS = (intent_respond_stream, chat_session_stream, tfidf_fit_stream)
