"""Intent classification with TF-IDF features and one-vs-rest logistic regression, using shared or per-bot models."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
)

from fitwright.errors import NotEnoughData
from fitwright.functions.text import term_counts
from fitwright.operators.blocks import map_small_groups
from fitwright.operators.joins import cogroup_in_tiles
from fitwright.operators.one_vs_rest import fit_one_vs_rest, count_terms_to_decorrelate
from fitwright.operators.ranking import materialize_with_row_index
from fitwright.operators.term_weights import (
    InMemoryWeights,
    fitting_weights,
    build_sparse_vectors,
)
from fitwright.operators.text_scoring import (
    predict_block,
    make_text_scorer,
    compute_tfidf_block,
)
from fitwright.operators.tfidf import document_frequencies
from fitwright.parallelism import shuffle_partition_count
from fitwright.sources.releases import Release
from fitwright.workspace import checkpoint, local_table

# Maximum Euclidean distance between the fitted and optimal weights, for the shared and per-bot models respectively.
TOLERANCE = 0.02
SMALL_MODEL_TOLERANCE = 0.002
# Each tag requires a logistic regression over all examples, so input with more tags is rejected as invalid.
MAX_TAGS = 100_000
MESSAGES_PER_TILE = 50_000

_TERMS_SCHEMA = "term string, df bigint, idf double, weights array<double>"
_SMALL_MODELS_SCHEMA = (
    "catalog_id bigint, tags array<string>, intercepts array<double>, terms array<string>, idf array<double>,"
    " weights array<double>"
)


class Tag(NamedTuple):
    """A class label. A tag without training examples has no intercept and is never predicted."""

    tag: str
    class_index: int
    examples: int
    intercept: float | None


@dataclass(frozen=True)
class IntentClassifier:
    """A fitted model: tags in code point order, and a table of terms with their IDF and one weight per trained tag."""

    tags: list[Tag]
    terms: DataFrame

    @classmethod
    def load(cls, release: Release) -> "IntentClassifier":
        """Load a classifier from a release written by ``save``."""
        return cls(
            [Tag(**tag) for tag in release.read_json("tags")],
            release.read_table("terms", _TERMS_SCHEMA),
        )

    def save(self, release: Release) -> "IntentClassifier":
        """Write the tags, vocabulary and weights to a release, and return the reloaded classifier."""
        release.write_json("tags", [tag._asdict() for tag in self.tags])
        release.write_table("terms", self.terms)
        return self.load(release)

    @property
    def trained_tags(self) -> list[Tag]:
        """The tags that have training examples and can therefore be predicted."""
        return [tag for tag in self.tags if tag.examples]

    @cached_property
    def _score(self) -> Callable[[DataFrame], DataFrame]:
        return make_text_scorer(
            self.terms, [tag.intercept for tag in self.trained_tags]
        )

    def predict(
        self, texts: DataFrame, tag_col: str = "tag", score: str | None = None
    ) -> DataFrame:
        """Add the top-scoring tag, and optionally its score, to texts with ``terms``. No threshold is applied."""
        scored_df = self._score(texts)
        output_cols = {
            tag_col: lit([tag.tag for tag in self.trained_tags])[col("best.output")]
        }
        return scored_df.withColumns(
            output_cols | ({score: col("best.score")} if score else {})
        ).drop("best")

    def coefficients(self, intercept_name: str) -> DataFrame:
        """Return ``(tag, term, weight)`` rows for each trained tag, with the intercept as an additional term."""
        tag_names = lit([tag.tag for tag in self.trained_tags])
        weights_df = self.terms.selectExpr(
            "term", "posexplode(weights) AS (position, weight)"
        )
        intercept_rows = [
            (tag.tag, intercept_name, tag.intercept) for tag in self.trained_tags
        ]
        return weights_df.select(
            tag_names[col("position")].alias("tag"), "term", "weight"
        ).union(
            local_table(
                self.terms.sparkSession,
                intercept_rows,
                "tag string, term string, weight double",
            )
        )


def prepare_training_examples(patterns: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate and tokenize ``(tag, pattern)`` rows, and checkpoint them as ``(text_id, tag, copies, terms)``.

    A null pattern only declares its tag, so its ``copies`` count is 0.
    """
    deduplicated_df = patterns.groupBy(*extra_cols, "tag", "pattern").agg(
        count("pattern").alias("copies")
    )
    tokenized_df = deduplicated_df.select(
        *extra_cols, "tag", "copies", term_counts("pattern").alias("terms")
    )
    return checkpoint(tokenized_df.withColumn("text_id", monotonically_increasing_id()))


def train_classifier(examples: DataFrame) -> IntentClassifier:
    """Train a classifier on the output of ``prepare_training_examples``."""
    spark = examples.sparkSession
    tag_stats = sorted(
        examples.groupBy("tag").agg(F.sum("copies"), count("*")).take(MAX_TAGS + 1)
    )
    if len(tag_stats) > MAX_TAGS:
        raise ValueError(f"The examples have more than {MAX_TAGS} different tags.")
    tag_counts = {tag: copies for tag, copies, _ in tag_stats if copies}
    if len(tag_counts) < 2:
        raise NotEnoughData(
            f"A classifier needs two tags with examples, but there are {len(tag_counts)}."
        )

    texts = examples.filter("copies > 0")
    num_examples = sum(tag_counts.values())
    frequencies = document_frequencies(texts, num_examples, "copies")
    vocabulary = materialize_with_row_index(
        frequencies, [desc("df"), "term"], "term_index"
    )
    labeled_df = texts.withColumn(
        "label", array_position(lit(list(tag_counts)), col("tag")) - 1
    )
    num_rows = sum(distinct_count for _, _, distinct_count in tag_stats)
    vectors = build_sparse_vectors(labeled_df, num_rows, vocabulary, "label", "copies")
    num_classes = len(tag_counts)
    class_sizes = np.array(list(tag_counts.values()))
    num_frequent_terms = count_terms_to_decorrelate(vocabulary.rows, class_sizes)
    with fitting_weights(
        vectors,
        num_examples,
        vocabulary.rows,
        num_classes,
        lambda term_indices: np.zeros((num_classes, len(term_indices))),
    ) as model:
        intercepts = dict(
            zip(
                tag_counts,
                fit_one_vs_rest(
                    model, class_sizes, TOLERANCE, num_frequent_terms
                ).tolist(),
            )
        )
        terms = model.table(spark).join(vocabulary.table, "term_index")
    tags = [
        Tag(tag, index, copies, intercepts.get(tag))
        for index, (tag, copies, _) in enumerate(tag_stats)
    ]
    return IntentClassifier(tags, terms.select("term", "df", "idf", "weights"))


def train_per_catalog(patterns: DataFrame) -> DataFrame:
    """Train one classifier per ``catalog_id`` and return one row per model.

    Each catalog is a single document that was already parsed in one task, so it can also be fitted in one task.
    """
    examples = patterns.filter("pattern IS NOT NULL").select(
        "catalog_id", "tag", term_counts("pattern").alias("terms")
    )
    return map_small_groups(
        examples,
        ["catalog_id"],
        _train_catalog_batch,
        _SMALL_MODELS_SCHEMA,
        shuffle_partition_count(patterns.sparkSession),
    )


def _train_catalog_batch(examples: pa.Table, starts: np.ndarray) -> pa.Table:
    lengths = np.diff(starts, append=examples.num_rows)
    models = [
        _train_small_model(examples.slice(start, length))
        for start, length in zip(starts, lengths)
    ]
    element_types = {
        "tags": pa.string(),
        "intercepts": pa.float64(),
        "terms": pa.string(),
    }
    columns = {
        name: pa.array(
            [model[name] for model in models],
            pa.list_(element_types.get(name, pa.float64())),
        )
        for name in models[0]
    }
    return pa.table({"catalog_id": examples["catalog_id"].take(starts), **columns})


def _train_small_model(examples: pa.Table) -> dict:
    tags, labels, class_sizes = np.unique(
        examples["tag"].to_numpy(), return_inverse=True, return_counts=True
    )
    terms, frequencies = pc.value_counts(
        pc.struct_field(pc.list_flatten(examples["terms"]), "term")
    ).flatten()
    idf = np.log((1 + examples.num_rows) / (1 + frequencies.to_numpy())) + 1
    block = compute_tfidf_block(examples["terms"], terms, idf), [
        labels,
        np.ones(len(labels)),
    ]
    model = InMemoryWeights(np.zeros((len(tags), len(terms))), block)
    intercepts = fit_one_vs_rest(model, class_sizes, SMALL_MODEL_TOLERANCE)
    weights = model.state["weights"].ravel()
    return {
        "tags": tags,
        "intercepts": intercepts,
        "terms": terms.to_pylist(),
        "idf": idf,
        "weights": weights,
    }


def predict_per_catalog(texts: DataFrame, models: DataFrame) -> DataFrame:
    """Replace ``terms`` with the ``tag`` and ``score`` from each ``catalog_id``'s model, or nulls if it has none."""
    schema = f"{texts.drop('terms').schema.toDDL()}, tag string, score double"
    return cogroup_in_tiles(
        texts, models, ["catalog_id"], _predict_tile, schema, MESSAGES_PER_TILE
    )


def _predict_tile(texts: pa.Table, models: pa.Table) -> pa.Table:
    tags = pa.nulls(texts.num_rows, pa.string())
    scores = pa.nulls(texts.num_rows, pa.float64())
    if texts.num_rows and models.num_rows:
        model = {
            name: models[name][0].values
            for name in ("tags", "intercepts", "terms", "idf", "weights")
        }
        weights = (
            model["weights"].to_numpy().reshape(len(model["tags"]), len(model["terms"]))
        )
        vectors = compute_tfidf_block(
            texts["terms"], model["terms"], model["idf"].to_numpy()
        )
        best_indices, best_scores = predict_block(
            vectors, weights, model["intercepts"].to_numpy()
        )
        tags = model["tags"].take(best_indices)
        scores = pa.array(best_scores)
    return (
        texts.drop_columns("terms")
        .append_column("tag", tags)
        .append_column("score", scores)
    )
