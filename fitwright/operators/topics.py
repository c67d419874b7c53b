"""k-means on TF-IDF vectors.

For a unit vector x, the squared distance to a centroid c is 1 - 2 (x.c - |c|^2 / 2). Finding the nearest centroid is
therefore the same as applying a linear model, and the vectors can stay sparse.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from fitwright.functions.numeric import seeded_hash
from fitwright.functions.text import term_counts
from fitwright.operators.blocks import Blocks
from fitwright.operators.joins import Sized, materialize_with_stats
from fitwright.operators.kmeans import MAX_ITERATIONS
from fitwright.operators.ranking import top_n_per_group
from fitwright.operators.seeding import choose_seeds, draw_candidates
from fitwright.operators.term_weights import (
    InMemoryWeights,
    SparseRows,
    TermWeights,
    fitting_weights,
    build_sparse_vectors,
)
from fitwright.operators.text_scoring import predict_block, with_best_output
from fitwright.operators.tfidf import fit_vocabulary
from fitwright.workspace import checkpoint, checkpoint_and_measure

# The fit has converged when an iteration lowers the cost by less than this fraction.
TOLERANCE = 5e-4
_CANDIDATES_PER_CLUSTER = 16
_CANDIDATES_PER_BATCH = 64
# Upper bound on the squared distance that floating-point error can produce between identical vectors.
_DISTANCE_EPSILON = 1e-10
_INIT_ATTEMPTS = 3


@dataclass(frozen=True)
class Topics:
    """Centroids as a table of ``term``, ``idf`` and one weight per cluster, with squared norms and cluster sizes."""

    terms: DataFrame
    squared_lengths: list[float]
    sizes: list[int]

    def assign(self, texts: DataFrame) -> DataFrame:
        """Add each document's nearest ``cluster`` and ``sq_distance``. Both are null if its ``terms`` are empty."""
        scored_df = with_best_output(
            texts, self.terms, [-sq_norm / 2 for sq_norm in self.squared_lengths]
        )
        return scored_df.selectExpr(
            "*",
            "if(size(terms) > 0, best.output, NULL) AS cluster",
            "if(size(terms) > 0, greatest(1 - 2 * best.score, 0D), NULL) AS sq_distance",
        ).drop("best")

    def describe(self, terms: int = 10) -> list[dict]:
        """Return each cluster's size and top terms by weight."""
        weights_df = self.terms.selectExpr(
            "term", "posexplode(weights) AS (cluster, weight)"
        ).filter("weight > 0")
        top_terms = top_n_per_group(
            weights_df, ["cluster"], [desc("weight"), "term"], terms, "place"
        ).collect()
        summaries = [
            {"cluster": cluster, "size": size, "terms": []}
            for cluster, size in enumerate(self.sizes)
        ]
        for row in sorted(top_terms, key=lambda row: row.place):
            summaries[row.cluster]["terms"].append(row.term)
        return summaries


def _compute_iteration_stats(
    vectors: SparseRows, centroids: np.ndarray, copies: np.ndarray, lengths: np.ndarray
) -> tuple:
    clusters, scores = predict_block(vectors, centroids, -lengths / 2)
    flat_indices = clusters[vectors.rows] * len(vectors.terms) + vectors.columns
    sums = np.bincount(
        flat_indices, copies[vectors.rows] * vectors.values, centroids.size
    ).reshape(centroids.shape)
    return (
        np.append(
            np.bincount(clusters, copies, len(centroids)), copies @ (1 - 2 * scores)
        ),
        sums,
    )


def _squared_norms(state: dict, _=None) -> tuple:
    return (np.square(state["weights"]).sum(axis=1),)


def _update_centroids(state: dict, sums: np.ndarray, sizes: np.ndarray) -> tuple:
    state["previous"] = state["weights"]
    state["weights"] = np.divide(
        sums, sizes[:, None], out=state["weights"].copy(), where=sizes[:, None] > 0
    )
    return _squared_norms(state)


def _restore_centroids(state: dict, _) -> tuple:
    state["weights"] = state["previous"]
    return _squared_norms(state)


def _run_lloyd(model: TermWeights) -> tuple[float, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until an update improves the cost by less than the tolerance, then revert that update."""
    (sq_norms,) = model.update(_squared_norms)
    cost = np.inf
    sizes = None
    for _ in range(MAX_ITERATIONS):
        totals = model.sweep(partial(_compute_iteration_stats, lengths=sq_norms))
        if cost - totals[-1] <= TOLERANCE * abs(totals[-1]):
            break
        sizes, cost = totals[:-1], totals[-1]
        (sq_norms,) = model.update(partial(_update_centroids, sizes=sizes))
    return cost, sizes, model.update(_restore_centroids)[0]


def _to_sparse_rows(candidates: list[tuple]) -> SparseRows:
    """Convert vectors given as tuples of (term index, weight) pairs to ``SparseRows``."""
    term_indices, weights = zip(*(entry for vector in candidates for entry in vector))
    terms, columns = np.unique(term_indices, return_inverse=True)
    rows = np.repeat(np.arange(len(candidates)), list(map(len, candidates)))
    return SparseRows(len(candidates), terms, rows, columns, np.array(weights))


def _extract_vector(block: tuple, row: int) -> tuple:
    vectors = SparseRows(*block)
    row_slice = slice(*np.searchsorted(vectors.rows, [row, row + 1]))
    return tuple(
        sorted(
            zip(
                vectors.terms[vectors.columns[row_slice]].tolist(),
                vectors.values[row_slice].round(14).tolist(),
            )
        )
    )


def _squared_distances(vectors: SparseRows, others: SparseRows) -> np.ndarray:
    """Compute pairwise squared distances between unit vectors and a small set of others, using only shared terms."""
    term_order = np.argsort(others.columns, kind="stable")
    sorted_terms = others.terms[others.columns[term_order]]
    starts, ends = (
        np.searchsorted(sorted_terms, vectors.terms, side)[vectors.columns]
        for side in ("left", "right")
    )
    left_idx = np.repeat(np.arange(len(starts)), ends - starts)
    right_idx = term_order[
        np.arange(len(left_idx)) + (ends - np.cumsum(ends - starts))[left_idx]
    ]
    flat_indices = vectors.rows[left_idx] * others.size + others.rows[right_idx]
    distances = 2 - 2 * np.bincount(
        flat_indices,
        vectors.values[left_idx] * others.values[right_idx],
        vectors.size * others.size,
    )
    return np.where(distances > _DISTANCE_EPSILON, distances, 0.0).reshape(
        vectors.size, others.size
    )


def _nearest_candidates(
    block: tuple, candidates: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's squared distance to its nearest candidate, and that candidate's index."""
    vectors = SparseRows(*block)
    min_distances = np.full(vectors.size, np.inf)
    nearest = np.zeros(vectors.size, np.int64)
    for offset in range(0, len(candidates), _CANDIDATES_PER_BATCH):
        distances = _squared_distances(
            vectors,
            _to_sparse_rows(candidates[offset : offset + _CANDIDATES_PER_BATCH]),
        )
        nearest = np.where(
            distances.min(axis=1) < min_distances,
            offset + distances.argmin(axis=1),
            nearest,
        )
        min_distances = np.minimum(min_distances, distances.min(axis=1))
    return min_distances, nearest


def _fit_candidates(
    candidates: list[tuple], copies: np.ndarray, count: int, rng: np.random.Generator
) -> tuple:
    """Fit k-means++ to the candidates once. Return the cost and the centroids, restricted to the candidates' terms."""
    rows = _to_sparse_rows(candidates)
    seeds = choose_seeds(
        lambda indices: _squared_distances(
            rows, _to_sparse_rows([candidates[i] for i in indices])
        ).T,
        copies,
        count,
        rng,
    )
    centroids = rows.column_sums((rows.rows == np.array(seeds)[:, None]) * rows.values)
    model = InMemoryWeights(
        centroids, (rows._replace(terms=np.arange(len(rows.terms))), [copies])
    )
    return _run_lloyd(model)[0], model.state["weights"]


def _seed_centroids(
    vectors: DataFrame, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return initial centroids and their term indices, fitted to candidates sampled and weighted over all documents."""

    def to_block(batch) -> tuple:
        return (
            tuple(SparseRows.of(batch["vector"])),
            batch["copies"].to_numpy(),
            batch["draw"].to_numpy(),
        )

    def compute_candidate_weights(block: tuple, sampled: list[tuple]) -> tuple:
        return (
            np.bincount(
                _nearest_candidates(block[0], sampled)[1], block[1], len(sampled)
            ),
        )

    def compute_min_distances(block: tuple, sampled: list[tuple]) -> np.ndarray:
        return _nearest_candidates(block, sampled)[0]

    with Blocks(vectors, to_block) as blocks:
        candidates = draw_candidates(
            blocks,
            compute_min_distances,
            _extract_vector,
            _CANDIDATES_PER_CLUSTER * count,
            count,
        )
        (candidate_weights,) = blocks.fold(compute_candidate_weights, candidates)
    rng = np.random.default_rng(seed)
    fits = (
        _fit_candidates(candidates, candidate_weights, count, rng)
        for _ in range(_INIT_ATTEMPTS)
    )
    return min(fits, key=lambda fit: fit[0])[1], _to_sparse_rows(candidates).terms


def _align_to_terms(
    terms: np.ndarray, centroids: np.ndarray, own_terms: np.ndarray
) -> np.ndarray:
    aligned = np.zeros((len(centroids), len(terms)))
    aligned[:, np.isin(terms, own_terms)] = centroids[:, np.isin(own_terms, terms)]
    return aligned


def _reseed_cluster(state: dict, _, cluster: int, vector: SparseRows) -> tuple:
    terms = state["first_term"] + np.arange(state["weights"].shape[1])
    state["weights"][cluster] = _align_to_terms(
        terms, vector.column_sums(vector.values[None]), vector.terms
    )
    return _squared_norms(state)


def _fit_with_reseeding(
    model: TermWeights, texts: DataFrame, vocabulary: Sized
) -> Topics:
    """Run Lloyd's algorithm, reseeding any empty cluster with the document farthest from its assigned centroid."""
    while True:
        _, sizes, sq_norms = _run_lloyd(model)
        terms_df = checkpoint(
            model.table(texts.sparkSession).join(vocabulary.table, "term_index")
        )
        topics = Topics(
            terms_df, sq_norms.tolist(), np.rint(sizes).astype(int).tolist()
        )
        if all(topics.sizes):
            return topics
        candidates_df = topics.assign(texts).filter(
            col("sq_distance") > _DISTANCE_EPSILON
        )
        farthest = build_sparse_vectors(
            candidates_df.orderBy(desc("sq_distance"), "draw").limit(1), 1, vocabulary
        ).toArrow()
        if not farthest.num_rows:
            return topics
        model.update(
            partial(
                _reseed_cluster,
                cluster=topics.sizes.index(0),
                vector=SparseRows.of(farthest["vector"]),
            )
        )


def fit_topics(
    texts: DataFrame, text: str, count: int, seed: int = 42
) -> Topics | None:
    """Cluster documents with at least one term, fitting IDF on all documents. Return None if no document has terms.

    Seeds are sampled from the whole corpus. Returns fewer than ``count`` clusters only if there are fewer distinct vectors.
    """
    distinct_df = texts.groupBy(text).agg(F.count("*").alias("copies"))
    term_counts_df = distinct_df.select(
        "copies",
        seeded_hash(seed, text).alias("draw"),
        term_counts(text).alias("terms"),
    )
    documents_df, stats = checkpoint_and_measure(
        term_counts_df.withColumn("text_id", monotonically_increasing_id()),
        texts=F.sum("copies"),
        worded=expr("count_if(size(terms) > 0)"),
    )
    if not stats["worded"]:
        return None
    non_empty_df = documents_df.filter("size(terms) > 0")
    vocabulary = materialize_with_stats(
        fit_vocabulary(non_empty_df, stats["texts"], "copies")
    )
    vectors_df = checkpoint(
        build_sparse_vectors(
            non_empty_df, stats["worded"], vocabulary, "copies", "draw"
        )
    )
    initial_centroids, initial_terms = _seed_centroids(vectors_df, count, seed)
    init_weights = partial(
        _align_to_terms, centroids=initial_centroids, own_terms=initial_terms
    )
    with fitting_weights(
        vectors_df.drop("draw"),
        stats["worded"],
        vocabulary.rows,
        len(initial_centroids),
        init_weights,
    ) as model:
        return _fit_with_reseeding(model, non_empty_df, vocabulary)
