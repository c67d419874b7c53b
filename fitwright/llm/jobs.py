"""Jobs that run the corpus operators on a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    crc32,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from fitwright.llm.capture_index import index_archives, read_payloads
from fitwright.llm.chat import format_conversations, text_parts
from fitwright.llm.decontamination import find_contamination
from fitwright.llm.fingerprints import fingerprint_documents, locate_edits
from fitwright.llm.frames import materialize
from fitwright.llm.language_id import fit_language_model, identify_languages
from fitwright.llm.language_model import score_corpus
from fitwright.llm.license_rules import RULES
from fitwright.llm.licenses import scan_licenses
from fitwright.llm.packing import pack_tokens
from fitwright.llm.quality import document_statistics, fit_quality_model, score_quality
from fitwright.llm.similarity_join import similarity_join
from fitwright.llm.spelling import group_spellings, letter_runs
from fitwright.llm.substring_dedup import remove_repeats
from fitwright.llm.tokens import padding_id, tokenize
from fitwright.llm.warc import write_archives
from fitwright.llm.whitening import fit_whitening, identity_error, is_finite_embedding
from fitwright.sources.folders import scan_folder
from fitwright.sources.releases import get_latest_release, publishing
from fitwright.workspace import create_temp_folder

# Generic license names. Every mention is reported, even within a more specific match.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out() -> Column:
    """Flag a deterministic 25% holdout set, excluded from training. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def benchmark_contamination(
    spark: SparkSession, tables: str, min_similarity: float = 0.5
) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and the best alignment."""
    docs, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, min_similarity=min_similarity)


def backoff_scores(spark: SparkSession, tables: str, order: int = 3) -> DataFrame:
    """Compute each document's leave-one-out perplexity under a stupid-backoff language model."""
    return score_corpus(read_table(spark, tables, "documents"), order)


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, tables, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", size("spans").alias("n_spans")
    )


def length_bucket_batches(
    spark: SparkSession,
    tables: str,
    vocabulary: str | None = None,
    max_length: int = 4096,
    batch_tokens: int = 2**16,
) -> DataFrame:
    """Tokenize documents into padded sequences and assign each a length bucket, a batch and a slot in that batch."""
    tokens = tokenize(read_table(spark, tables, "documents"), vocabulary)
    return pack_tokens(
        tokens, padding_id(vocabulary), max_length, batch_tokens=batch_tokens
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Label each document with the licenses it mentions, and count mentions of the three most common licenses."""
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    scanned = scan_licenses(read_table(spark, tables, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def similar_document_groups(
    spark: SparkSession, tables: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group documents into connected components based on the Jaccard similarity of their shingles."""
    return similarity_join(
        read_table(spark, tables, "documents"), shingle_words, threshold
    ).membership


def quality_predictions(
    spark: SparkSession, tables: str, min_score: float = 0.7
) -> DataFrame:
    """Score each document's quality with a model fitted on the labels of the training split."""
    statistics = materialize(
        document_statistics(read_table(spark, tables, "documents"))
    )
    model = fit_quality_model(
        statistics, read_table(spark, tables, "labels").filter(~held_out())
    )
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return score_quality(statistics, model).select(
        "doc_id", held_out(), "score", predicted
    )


def texts_without_repeats(
    spark: SparkSession, tables: str, window: int = 35
) -> DataFrame:
    """Remove duplicate passages from every document."""
    return remove_repeats(read_table(spark, tables, "documents"), window)


def repeated_passage_report(
    spark: SparkSession, tables: str, window: int = 35
) -> DataFrame:
    """Count the words removed from each document by passage deduplication, and hash the remaining words."""
    deduplicated = texts_without_repeats(spark, tables, window)
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's Merkle tree and root fingerprint."""
    return fingerprint_documents(read_table(spark, tables, "documents"))


def document_edits(spark: SparkSession, tables: str, earlier_tables: str) -> DataFrame:
    """List the paragraphs in which documents differ from their earlier versions."""
    return locate_edits(
        document_fingerprints(spark, earlier_tables),
        document_fingerprints(spark, tables),
    )


def chat_transcripts(spark: SparkSession, tables: str) -> DataFrame:
    """Format each conversation for training, using the ``parts`` column if present and ``text`` otherwise."""
    turns = read_table(spark, tables, "conversations")
    return format_conversations(
        turns
        if "parts" in turns.columns
        else turns.withColumn("parts", text_parts("text"))
    )


def spelling_variants(
    spark: SparkSession, tables: str, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Map each word in the documents to a much more frequent spelling at edit distance 1, if one exists."""
    return group_spellings(
        letter_runs(read_table(spark, tables, "documents"), min_length),
        min_length,
        min_count,
    )


def archive_pages(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Publish the pages as WARC ``archives`` with a sorted ``index``, and return the captures read back from them."""
    with publishing(spark, output or create_temp_folder(spark)) as release:
        folder = release.path("archives")
        files = write_archives(
            read_table(spark, tables, "pages"), folder, min_revisit_bytes
        )
        index = release.write_table(
            "index", index_archives(release.write_table("files", files), folder)
        )
    history_cols = "url_key", "visit", "position"
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *history_cols,
    )


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Index a folder of ``.warc.gz`` files, returning all captures sorted by URL key and time."""
    return index_archives(scan_folder(spark, folder, "*.warc.gz"), folder)


def archived_pages(
    spark: SparkSession, archive: str, key_prefix: str = ""
) -> DataFrame:
    """Read pages from the output of ``archive_pages``, filtered by a URL key prefix such as ``org,example``."""
    release = get_latest_release(spark, archive)
    captures = release.read_table("index").filter(col("url_key").startswith(key_prefix))
    return read_payloads(captures, release.path("archives")).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )


def whitened_embeddings(
    spark: SparkSession, tables: str, components: int | None = None
) -> DataFrame:
    """Whiten each embedding using all components or only the leading ones. Invalid vectors produce null."""
    df = read_table(spark, tables, "embeddings")
    return df.select(
        "vec_id",
        fit_whitening(df, "embedding", components)
        .whitened("embedding")
        .alias("embedding"),
    )


def whitening_report(
    spark: SparkSession, tables: str, components: int = 4, grid: int = 256
) -> DataFrame:
    """List each finite embedding's leading whitened coordinates, with metrics for validating the whitening.

    Values are quantized by rounding down to multiples of 1 / ``grid``. The model is fitted on the ``n`` distinct
    quantized vectors so that duplicates do not bias the components. ``deviation`` is exactly ``n`` squared times the
    squared distance from their mean, or null on 64-bit overflow. Both ``deviation`` and ``whitened`` are null for
    vectors whose dimension differs from the most common one.
    """
    finite_embeddings = read_table(spark, tables, "embeddings").filter(
        is_finite_embedding("embedding")
    )
    points = finite_embeddings.selectExpr(
        "vec_id",
        f"transform(embedding, entry -> floor({grid} * double(entry))) AS point",
    )
    unique_points = materialize(points.select("point").distinct())
    model = fit_whitening(unique_points, "point", components)

    n = lit(model.rows).cast("bigint")
    has_expected_dim = size("point") == len(model.mean)
    sums = (
        unique_points.filter(has_expected_dim)
        .select(posexplode("point"))
        .groupBy("pos")
        .agg(try_sum("col"))
    )
    sums = lit([total for _, total in sorted(sums.collect())]).cast("array<bigint>")
    scaled_diffs = zip_with(
        "point", sums, lambda value, total: try_subtract(try_multiply(n, value), total)
    )
    deviation = aggregate(
        scaled_diffs,
        expr("0L"),
        lambda total, diff: try_add(total, try_multiply(diff, diff)),
    )

    variance_ratios = lit(
        (model.variances / (model.total_variance or 1)).tolist()
    ).cast("array<double>")
    null_coordinates = array_repeat(expr("double(NULL)"), len(model.variances))
    projected = points.select(
        "vec_id",
        when(has_expected_dim, deviation).alias("deviation"),
        coalesce(model.whitened("point"), null_coordinates).alias("coordinates"),
    )
    return projected.select(
        "vec_id", "deviation", posexplode("coordinates").alias("at", "whitened")
    ).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(variance_ratios, "at").alias("explained"),
        lit(identity_error(unique_points, model, "point")).alias("identity_error"),
    )


JOBS = (
    benchmark_contamination,
    backoff_scores,
    language_predictions,
    length_bucket_batches,
    license_report,
    similar_document_groups,
    quality_predictions,
    texts_without_repeats,
    repeated_passage_report,
    document_fingerprints,
    document_edits,
    chat_transcripts,
    spelling_variants,
    archive_pages,
    capture_histories,
    archived_pages,
    whitened_embeddings,
    whitening_report,
)
