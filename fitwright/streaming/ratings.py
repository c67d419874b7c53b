"""Streaming jobs for ratings and recommendation requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitwright.operators.ratings import get_latest_log_entries, is_rated
from fitwright.plans.recommender import (
    answer_requests,
    open_rating_store,
    read_rating_matrix,
    read_titles,
)
from fitwright.sources.tables import stream_table
from fitwright.streaming.runner import (
    append_batch_results,
    deduplicate_stream,
    run_batches,
)
from fitwright.workspace import checkpoint, new_folder_path

ANSWERS_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, votes int, recommendation string"


def ratings_upsert_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert ratings into the rating matrix, handling late arrivals, duplicates and retractions.

    The stored matrix resolves conflicts by event time, so the stream needs no state and no watermark.
    """
    store = open_rating_store(spark, f"{output or new_folder_path(spark)}/matrix")
    rating_log = stream_table(spark, tables, "movie_ratings")
    run_batches(
        rating_log,
        store.location,
        lambda batch, label: store.upsert(get_latest_log_entries(batch), label),
        poll_seconds,
    )
    return (
        store.read()
        .filter(is_rated())
        .select("user_id", "movie_id", "rating", "rating_id")
    )


def movie_recommend_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    neighbours: int = 2,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Answer each recommendation request exactly once, using a snapshot of the ratings taken at startup."""
    matrix = read_rating_matrix(spark, tables)
    titles = checkpoint(read_titles(spark, tables))
    requests = stream_table(spark, tables, "recommend_requests").select(
        "request_id", "user_id"
    )
    answer_batch = partial(
        answer_requests, matrix=matrix, titles=titles, neighbours=neighbours
    )
    location = f"{output or new_folder_path(spark)}/answers"
    return append_batch_results(
        deduplicate_stream(requests, "request_id"),
        location,
        answer_batch,
        ANSWERS_SCHEMA,
        poll_seconds,
    )


JOBS = (ratings_upsert_stream, movie_recommend_stream)
