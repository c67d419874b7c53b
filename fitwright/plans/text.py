"""Tokenisation, stemming and TF-IDF jobs for messages, training patterns and a document corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    posexplode,
)

from fitwright.functions.text import clean_tokens, stems, term_counts, tokens, words
from fitwright.operators.joins import balanced_join
from fitwright.operators.ranking import with_row_index
from fitwright.operators.tfidf import (
    document_frequencies,
    fit_vocabulary,
    compute_tfidf_weights,
)
from fitwright.operators.topics import fit_topics
from fitwright.plans.inputs import read_catalogs, read_messages
from fitwright.sources.catalogs import explode_patterns
from fitwright.sources.releases import get_latest_release, publish_table, publishing
from fitwright.sources.tables import read_repartitioned
from fitwright.workspace import checkpoint, checkpoint_and_measure, new_folder_path

# A HyperLogLog sketch with 2 ** 16 registers estimates a distinct count with a standard error of 0.4%.
_SKETCH_BITS = 16


def _read_patterns(spark: SparkSession, tables: str) -> DataFrame:
    return explode_patterns(read_catalogs(spark, tables)).filter("pattern IS NOT NULL")


def text_tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Split every message into word and punctuation tokens."""
    return read_messages(spark, tables).select(
        "message_id", posexplode(tokens("text")).alias("token_pos", "token")
    )


def token_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Return each message's lowercase, unstemmed tokens with sentence punctuation removed."""
    return read_messages(spark, tables).select(
        "message_id", clean_tokens("text").alias("tokens")
    )


def text_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Clean, lowercase and stem every message to produce the classifier's input."""
    stemmed = read_messages(spark, tables).select(
        "message_id", stems(clean_tokens("text")).alias("stems")
    )
    return stemmed.selectExpr(
        "message_id", "array_join(stems, ' ') AS normalized", "size(stems) AS tokens"
    )


def corpus_stem(spark: SparkSession, tables: str) -> DataFrame:
    """Build a word-to-stem lookup table with occurrence and document counts. Each distinct word is stemmed once."""
    tokenized = read_repartitioned(spark, tables, "documents").select(
        words("text").alias("words")
    )
    # Emit each word once per occurrence and once more per document, so a single aggregation computes both counts.
    exploded = tokenized.selectExpr(
        "size(words) AS uses",
        "posexplode(concat(words, array_distinct(words))) AS (at, word)",
    )
    word_counts = exploded.groupBy("word").agg(
        expr("count_if(at < uses) AS occurrences"),
        expr("count_if(at >= uses) AS documents"),
    )
    return word_counts.select(
        "word", stems(array("word"))[0].alias("stem"), "occurrences", "documents"
    )


def stem_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """List the sorted, distinct stems of all training patterns, with their counts."""
    token_counts = (
        _read_patterns(spark, tables)
        .select(explode(clean_tokens("pattern")).alias("token"))
        .groupBy("token")
        .count()
    )
    stemmed = token_counts.select(stems(array("token"))[0].alias("stem"), "count")
    stem_counts = checkpoint(
        stemmed.groupBy("stem").agg(F.sum("count").alias("occurrences"))
    )
    return with_row_index(stem_counts, ["stem"], "stem_index").select(
        "stem", "stem_index", "occurrences"
    )


def tfidf_fit(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Fit and save the vocabulary and inverse document frequencies of the training patterns."""
    pattern_terms, stats = checkpoint_and_measure(
        _read_patterns(spark, tables).select(term_counts("pattern").alias("terms"))
    )
    return publish_table(fit_vocabulary(pattern_terms, stats["rows"]), output, "terms")


def tfidf_transform(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Compute message TF-IDF weights from the vocabulary saved at ``model``. If omitted, ``tfidf_fit`` runs first."""
    if model is None:
        tfidf_fit(spark, tables, model := new_folder_path(spark))
    vocabulary = get_latest_release(spark, model).read_table(
        "terms", "term string, term_index bigint, idf double"
    )
    message_terms = read_messages(spark, tables).select(
        "message_id", term_counts("text").alias("terms")
    )
    return compute_tfidf_weights(message_terms, ["message_id"], vocabulary).select(
        "message_id", "term", "term_index", "weight"
    )


def corpus_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and apply TF-IDF to the corpus, tokenising each document only once."""
    documents = read_repartitioned(spark, tables, "documents")
    doc_terms, stats = checkpoint_and_measure(
        documents.select("doc_id", term_counts("text").alias("terms"))
    )
    weights = compute_tfidf_weights(
        doc_terms, ["doc_id"], document_frequencies(doc_terms, stats["rows"]).drop("df")
    )
    return weights.select("doc_id", "term", "occurrences", "weight")


def unknown_term_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report out-of-vocabulary message terms (absent from all training patterns) to find catalogue coverage gaps."""
    known_terms = (
        _read_patterns(spark, tables)
        .select(term_counts("pattern").alias("terms"))
        .select(inline("terms"))
    )
    messages = read_messages(spark, tables, "conv_id").withColumn(
        "terms", term_counts("text")
    )
    message_terms = messages.select("message_id", "conv_id", inline("terms"))
    unknown_terms = balanced_join(
        message_terms,
        known_terms.select("term").distinct(),
        ["term"],
        "left_anti",
        costly_left=True,
    )
    return unknown_terms.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("messages"),
        count_distinct("conv_id").alias("conversations"),
    )


def vocabulary_size_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the corpus's TF-IDF vocabulary size per language, shuffling only HyperLogLog sketches."""
    documents = read_repartitioned(spark, tables, "documents")
    doc_terms = documents.select(
        expr("coalesce(lang, 'unknown') AS lang"), term_counts("text").alias("terms")
    )
    return (
        doc_terms.selectExpr("lang", "posexplode_outer(terms) AS (at, entry)")
        .groupBy("lang")
        .agg(
            expr("count_if(coalesce(at, 0) = 0) AS documents"),
            expr("coalesce(sum(entry.occurrences), 0) AS total_terms"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(entry.term, {_SKETCH_BITS})) AS distinct_terms"
            ),
        )
    )


def message_topic_clusters(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clusters: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Cluster messages by TF-IDF vector, and report each cluster's highest-weighted terms as a candidate intent."""
    messages = read_messages(spark, tables)
    topic_model = fit_topics(messages, "text", clusters, seed)
    with publishing(spark, output) as release:
        release.report("topics", topic_model.describe() if topic_model else [])
    if topic_model is None:
        return messages.selectExpr(
            "message_id", "int(NULL) AS cluster", "double(NULL) AS sq_distance"
        )
    return topic_model.assign(
        messages.select("message_id", term_counts("text").alias("terms"))
    ).drop("terms")


JOBS = (
    text_tokenize,
    token_clean,
    text_normalize,
    corpus_stem,
    stem_vocabulary,
    tfidf_fit,
    tfidf_transform,
    corpus_tfidf,
    unknown_term_report,
    vocabulary_size_approx,
    message_topic_clusters,
)
