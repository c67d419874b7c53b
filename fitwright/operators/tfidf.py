"""TF-IDF using joins and aggregations. Input texts need a ``terms`` column from ``functions.text.term_counts``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, inline_outer, lit, sqrt

from fitwright.operators.joins import Sized, balanced_join
from fitwright.operators.ranking import with_row_index


def inverse_document_frequency(num_texts: int) -> Column:
    """Return the smoothed inverse document frequency of the ``df`` column for a corpus of ``num_texts`` texts."""
    return expr(f"ln({1 + num_texts}D / (1 + df)) + 1")


def document_frequencies(
    texts: DataFrame, num_texts: int, count_col: str | None = None
) -> DataFrame:
    """Return ``(term, df, idf)`` for a corpus of ``num_texts`` texts.

    ``count_col`` optionally names a column with the number of texts that each row represents.
    """
    exploded = texts.select(
        (col(count_col) if count_col else lit(1)).alias("copies"), inline("terms")
    )
    return (
        exploded.groupBy("term")
        .agg(F.sum("copies").alias("df"))
        .withColumn("idf", inverse_document_frequency(num_texts))
    )


def fit_vocabulary(
    texts: DataFrame, num_texts: int, count_col: str | None = None
) -> DataFrame:
    """Return ``(term, term_index, df, idf)``, with terms indexed from 0 in code point order."""
    indexed = with_row_index(
        document_frequencies(texts, num_texts, count_col), ["term"], "term_index"
    )
    return indexed.select("term", "term_index", "df", "idf")


def compute_tfidf_weights(
    texts: DataFrame,
    keys: Sequence[str],
    vocabulary: DataFrame | Sized,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per text and in-vocabulary term, with ``weight`` as count times IDF, L2-normalized per text.

    ``keys`` identify a text. The vocabulary's columns and the term's ``occurrences`` are retained. With
    ``keep_empty``, out-of-vocabulary terms and texts without terms produce rows with a null weight.
    """
    exploded = texts.select(*keys, (inline_outer if keep_empty else inline)("terms"))
    joined = balanced_join(
        exploded, vocabulary, ["term"], "left" if keep_empty else "inner"
    )
    tfidf = col("occurrences") * col("idf")
    return joined.withColumn(
        "weight", tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*keys)))
    )
