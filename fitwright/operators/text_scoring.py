"""Score texts with a linear model over TF-IDF features."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from fitwright.operators.blocks import to_matrix
from fitwright.operators.joins import balanced_join
from fitwright.operators.term_weights import SparseRows
from fitwright.parallelism import task_count
from fitwright.workspace import checkpoint_and_measure

# Models larger than this stay distributed instead of being broadcast.
MAX_BROADCAST_BYTES = 2**22
# Approximate per-block limits for distributed models: entries (texts plus their terms) and weights received.
BLOCK_ENTRIES = 2**18
_BLOCK_CELLS = 2**23
_LEAST_BLOCK_ENTRIES = 2**15
_BEST_OUTPUT_SCHEMA = "output int, score double"


def compute_tfidf_block(
    counts: pa.Array | pa.ChunkedArray, terms: pa.Array, idf: np.ndarray
) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors from a column of term counts and an in-memory vocabulary."""
    entries = pc.list_flatten(counts)
    term_ids = (
        pc.index_in(pc.struct_field(entries, "term"), terms).fill_null(-1).to_numpy()
    )
    in_vocabulary = term_ids >= 0
    rows = np.repeat(np.arange(len(counts)), pc.list_value_length(counts).to_numpy())[
        in_vocabulary
    ]
    values = (
        pc.struct_field(entries, "occurrences").to_numpy()[in_vocabulary]
        * idf[term_ids[in_vocabulary]]
    )
    norms = np.sqrt(np.bincount(rows, values**2, len(counts)))
    return SparseRows(
        len(counts),
        np.arange(len(terms)),
        rows,
        term_ids[in_vocabulary],
        values / norms[rows],
    )


def predict_block(
    vectors: SparseRows, weights: np.ndarray, intercepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's highest-scoring output and its score. Ties go to the lowest output index."""
    scores = np.concatenate(
        [
            vectors.dot(weights[output_slice])
            for output_slice in vectors.output_slices(len(weights))
        ]
    )
    scores = scores + intercepts[:, None]
    return scores.argmax(axis=0), scores.max(axis=0)


def _unpack_model(
    model: pa.Table, num_outputs: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the model's terms, their IDF values and a weight matrix with one row per output."""
    weights = (
        np.ascontiguousarray(to_matrix(model["weights"]).T)
        if model.num_rows
        else np.empty((num_outputs, 0))
    )
    return model["term"].combine_chunks(), model["idf"].to_numpy(), weights


def _predict_from_counts(
    counts: pa.Array | pa.ChunkedArray, model: tuple, intercepts: list[float]
) -> pa.Array:
    terms, idf, weights = model
    outputs, scores = predict_block(
        compute_tfidf_block(counts, terms, idf), weights, np.array(intercepts)
    )
    return pa.StructArray.from_arrays(
        [outputs.astype(np.int32), scores], ["output", "score"]
    )


def with_best_output(
    texts: DataFrame, model: DataFrame, intercepts: list[float]
) -> DataFrame:
    """Add a ``best`` struct column with each text's highest-scoring ``output`` and its ``score``.

    Outputs are indexed from 0, and ties go to the lowest index. ``model`` has one row of ``term``, ``idf`` and
    ``weights`` per term, and ``intercepts`` is added to the scores. Small models are broadcast to avoid a shuffle.
    """
    return make_text_scorer(model, intercepts)(texts)


def make_text_scorer(
    model: DataFrame, intercepts: list[float]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``with_best_output``, e.g. for micro-batches. The model is broadcast at most once."""
    model = model.select("term", "idf", "weights")
    [size_bytes] = model.selectExpr(
        f"sum(octet_length(term) + {8 * len(intercepts) + 16}L)"
    ).first()
    if (size_bytes or 0) > MAX_BROADCAST_BYTES:
        return lambda texts: _score_by_blocks(texts, model, intercepts)
    broadcast_model = model.sparkSession.sparkContext.broadcast(
        _unpack_model(model.toArrow(), len(intercepts))
    )

    def score(counts: pa.Array) -> pa.Array:
        return _predict_from_counts(counts, broadcast_model.value, intercepts)

    return lambda texts: texts.withColumn(
        "best", arrow_udf(score, _BEST_OUTPUT_SCHEMA).asNondeterministic()("terms")
    )


def _score_by_blocks(
    texts: DataFrame, model: DataFrame, intercepts: list[float]
) -> DataFrame:
    """Hash the texts into blocks and score them, sending each block the weights for only its distinct terms."""

    def score(block: pa.Table, block_model: pa.Table) -> pa.Table:
        best = _predict_from_counts(
            block["terms"], _unpack_model(block_model, len(intercepts)), intercepts
        )
        return block.drop_columns("_block").append_column("best", best)

    texts_with_id, metrics = checkpoint_and_measure(
        texts.withColumn("_text", monotonically_increasing_id()),
        uses=F.sum(array_size("terms")),
    )
    max_entries = max(min(BLOCK_ENTRIES, _BLOCK_CELLS // len(intercepts)), 1)
    num_blocks = task_count(
        texts.sparkSession,
        metrics["rows"] + (metrics["uses"] or 0),
        _LEAST_BLOCK_ENTRIES,
        max_entries,
    )
    block_texts = texts_with_id.withColumn(
        "_block", pmod(xxhash64("_text"), lit(num_blocks))
    ).drop("_text")
    block_terms = block_texts.select(
        "_block", explode("terms.term").alias("term")
    ).distinct()
    block_weights = balanced_join(model, block_terms, ["term"])
    # Both sides derive from the texts, so re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns).groupBy("_block")
        for side in (block_texts, block_weights)
    )
    schema = StructType(
        [*texts.schema, StructField("best", StructType.fromDDL(_BEST_OUTPUT_SCHEMA))]
    )
    return left.cogroup(right).applyInArrow(score, schema)
