"""Input table readers. Each table is a Parquet file or folder named ``<name>.parquet`` with an explicit schema."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.filesystem import content_size, is_file
from fitwright.workspace import local_table

SCHEMAS = {
    "raster_files": (
        "file_id bigint, scene_id bigint, layer string, file_name string, produced_at timestamp, content binary"
    ),
    "radar_pixels": "scene_id bigint, y int, x int, backscatter double",
    "optical_pixels": "scene_id bigint, band int, y int, x int, reflectance int",
    "mask_pixels": "scene_id bigint, y int, x int, flooded int",
    "movies": "movie_id bigint, shelf_id bigint, slot int, title string",
    "rating_lists": "user_id bigint, shelf_id bigint, ratings array<int>",
    "movie_ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating int, rated_at timestamp",
    "recommend_requests": "request_id bigint, user_id bigint, requested_at timestamp",
    "intent_catalogs": "catalog_id bigint, file_name string, added_at timestamp, body string",
    "chat_messages": (
        "message_id bigint, conv_id bigint, turn bigint, catalog_id bigint, sent_at timestamp, text string"
    ),
    "exam_results": (
        "student_id bigint, course_id bigint, hours_studied double, attended_review int, score double, passed int,"
        " recorded_at timestamp"
    ),
    "feature_points": "point_id bigint, features array<double>, label int",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Cap the micro-batch size to limit how much of a large backlog is reprocessed after a failure.
_MAX_BATCH_BYTES = 256 * 2**30
_MIN_TASK_BYTES = 2**18


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a whole table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process and whose first column is the row key.

    A table with too few splits to use every core is repartitioned by that key. Larger tables are never shuffled.
    """
    df = read_table(spark, tables_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    _, size_bytes = content_size(spark, f"{tables_dir}/{name}.parquet")
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return df.repartition(num_partitions, df.columns[0]) if num_partitions > 1 else df


def read_table_files(spark: SparkSession, name: str, uris: Sequence[str]) -> DataFrame:
    """Read specific files of a table, given their URIs as reported by ``_metadata.file_path``."""
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.schema(SCHEMAS[name]).parquet(*paths)
        if paths
        else local_table(spark, [], SCHEMAS[name])
    )


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    location = f"{tables_dir}/{name}.parquet"
    if is_file(spark, location):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        location = f"{tables_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
        .parquet(location)
    )
