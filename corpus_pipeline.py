"""Corpus pipeline: language filtering, near-duplicate removal, substring deduplication, decontamination and packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. Empty input produces empty output at every stage, and texts are never truncated,
regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, struct, to_json

from fitwright.llm.decontamination import drop_contaminated, find_contamination
from fitwright.llm.frames import materialize
from fitwright.llm.jobs import read_table
from fitwright.llm.language_id import fit_language_model, identify_languages
from fitwright.llm.packing import pack_tokens
from fitwright.llm.similarity_join import similarity_join
from fitwright.llm.substring_dedup import remove_repeats
from fitwright.llm.tokens import padding_id, read_vocabulary, tokenize
from fitwright.sources.releases import publishing

MIN_LANGUAGE_SCORE = 0.6


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all columns in a ``row`` struct to avoid operator name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_rows(packed_df: DataFrame, **overrides: str) -> DataFrame:
    """Flatten the ``row`` struct, restoring the current text and applying SQL ``overrides`` to existing fields."""
    row = col("row")
    field_names = packed_df.schema["row"].dataType.names
    for name, expression in {"text": "text", **overrides}.items():
        row = row.withField(name, expr(expression)) if name in field_names else row
    return packed_df.select(row.alias("row")).select("row.*")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language and set ``lang`` to the predicted language.

    The model is trained on documents that have a ``lang`` label. Texts that are null, contain no letters or are too
    mixed are dropped. If no document is labelled, the input is returned unchanged. Duplicate rows get the same
    prediction.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    predictions_df = identify_languages(_pack_rows(docs), model, keep=["text", "row"])
    return _unpack_rows(
        predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE), lang="lang_pred"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Blank texts never match.

    Output ids are unique: null ids are dropped, and for duplicate ids the row whose text sorts last is used.
    """
    keyed_df = docs.filter("doc_id IS NOT NULL")
    if not keyed_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        row_num = row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("text"), to_json("row"))
        )
        keyed_df = materialize(
            _unpack_rows(
                _pack_rows(keyed_df).withColumn("number", row_num).filter("number = 1")
            )
        )
    duplicates_df = similarity_join(keyed_df).membership.filter(
        "doc_id != component_id"
    )
    deduplicated_df = _pack_rows(keyed_df).join(
        materialize(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    return _unpack_rows(deduplicated_df)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 50 or more words that occurs more than once, and update ``n_chars``.

    Documents with no words left are dropped, including null and blank ones. Duplicate rows count as repeats of each
    other, and no occurrence is retained.
    """
    cleaned_df = remove_repeats(_pack_rows(docs), keep=["row"])
    return _unpack_rows(
        cleaned_df.filter("n_removed < n_words"), n_chars="bigint(length(text))"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts into padded sequences, each with a length bucket, a batch and a slot.

    Null and empty texts produce no sequence. Duplicate rows produce separate sequences in adjacent slots.
    """
    return pack_tokens(tokenize(docs), padding_id())


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    The last two results, the cleaned ``documents`` and their ``batches``, are published together at ``output``.
    Returns the batches.
    """
    read_vocabulary()  # Fail fast on a missing vocabulary, rather than after four stages
    docs = read_table(spark, sf_dir, "documents")
    output_tables = {"decontamination": "documents", "packing": "batches"}
    with publishing(spark, output) as release:
        for name, stage in STAGES:
            result_df = stage(spark, docs, sf_dir)
            docs = materialize(
                result_df,
                location=(
                    release.path(output_tables[name]) if name in output_tables else None
                ),
            )
    return docs
