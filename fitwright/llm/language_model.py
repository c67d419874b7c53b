"""Document scoring with a Stupid Backoff n-gram language model (Brants et al., 2007).

The model consists of one hash-partitioned table of ``key`` and ``count`` per order, and grows with the training corpus.
Documents are exploded into n-grams and joined to those tables. Each word backs off to its longest known n-gram, and the
log scores are summed per document. Text is lowercased and tokenized on ASCII whitespace.

To limit skew, n-grams are pre-aggregated within bundles of a few megabytes of text, so even a hot key reaches its
partition only once per bundle. Shuffling one row per distinct n-gram would still move several times the size of the
text. N-grams and their matched counts are therefore shuffled as arrays and exploded only in the partition that joins
them, one order at a time.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    log10,
    lower,
    posexplode_outer,
    struct,
    try_divide,
)

from fitwright.llm.frames import materialize, select_texts
from fitwright.llm.tallies import (
    Bundles,
    bundle_documents,
    serialize_bundle,
    expand_counts,
    deserialize_bundle,
)
from fitwright.llm.words import (
    to_list_array,
    ngram_keys,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    split_words,
)
from fitwright.parallelism import shuffle_partition_count

# A join holds an entire model partition in memory. A corpus self-join holds only the counts shared between bundles.
MODEL_BYTES_PER_PARTITION = 4 * 2**20
TEXT_BYTES_PER_PARTITION = 16 * 2**20
# Disable Spark's fallback to sort-based aggregation above 128 groups, since a partition's matches fit in memory.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**31 - 1)
}
_SHARDED_NGRAMS_SCHEMA = "shard int, bundle bigint, first_slot int, keys array<bigint>, occurrences array<int>"


class BackoffModel(NamedTuple):
    """Count tables (``key``, ``count``) for unigrams, bigrams and so on, plus the size of the training corpus."""

    tables: tuple[DataFrame, ...]
    n_words: int
    n_bytes: int


def fit_backoff_model(
    corpus: DataFrame, order: int = 3, min_count: int = 1
) -> BackoffModel:
    """Count all n-grams up to ``order``, dropping multi-word n-grams with fewer than ``min_count`` occurrences."""
    _validate_params(order=order)
    bundles, tables = _bundle_lowercased(corpus), []
    for width in range(1, order + 1):
        ngrams = _explode_ngrams(_shard_ngrams(bundles, width, _shards(bundles)))
        counts = ngrams.groupBy("shard", "key").agg(F.sum("n").alias("count"))
        tables.append(
            materialize(
                counts.filter(col("count") >= (min_count if width > 1 else 1)).drop(
                    "shard"
                )
            )
        )
    return BackoffModel(
        tuple(tables), tables[0].agg(F.sum("count")).first()[0] or 0, bundles.n_bytes
    )


def score_documents(
    docs: DataFrame, model: BackoffModel, backoff: float = 0.4
) -> DataFrame:
    """Score every row of ``docs`` with a model trained on another corpus.

    A word's score is count(context and word) / count(context) for the longest context the model has seen it with,
    multiplied by ``backoff`` for each context word dropped. Contexts do not cross document boundaries. An
    out-of-vocabulary word gets a count of 1 and one additional ``backoff`` factor.

    Returns ``doc_id``, ``n_words``, ``n_backed_off`` (words that backed off or are out of vocabulary), ``n_unseen``,
    ``log10_score`` (summed over the words) and ``perplexity``. Null or empty text has score 0 and null perplexity, and
    long text is not truncated. Rows with duplicate or null IDs are scored independently, other columns are ignored,
    and empty input returns no rows.
    """
    _validate_params(backoff=backoff)
    bundles = _bundle_lowercased(docs)
    order = len(model.tables)
    matches = []
    n_shards = _shards(bundles, model.n_bytes)
    shard_id = expr(
        f"int(shiftright((shiftright(key, 32) + {2**31}) * {n_shards}, 32))"
    )
    for width, table in enumerate(model.tables, 1):
        counts = table.withColumn("shard", shard_id).repartitionById(n_shards, "shard")
        matches.append(
            _materialize_bundle_counts(
                _join_ngram_counts(
                    _explode_ngrams(_shard_ngrams(bundles, width, n_shards)), counts
                ),
                width,
            )
        )
    words = _compute_backoff_scores(bundles, matches, order, leave_one_out=False)
    return _aggregate_document_scores(words, backoff, lit(model.n_words))


def score_corpus(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Like ``score_documents``, but score each row with a leave-one-out model trained on all other rows.

    A document's own n-grams are subtracted from the counts to prevent leakage. Duplicates still predict each other.
    """
    _validate_params(order, backoff)
    bundles, matches = _bundle_lowercased(docs), []
    for width in range(1, order + 1):
        matches.append(
            _materialize_bundle_counts(count_in_other_bundles(bundles, width), width)
        )
    words = materialize(
        _compute_backoff_scores(bundles, matches, order, leave_one_out=True)
    )
    corpus_word_count = words.filter("reach > 0").agg(F.sum("n")).first()[0] or 0
    return _aggregate_document_scores(
        words, backoff, lit(corpus_word_count) - col("n_words")
    )


def count_in_other_bundles(bundles: Bundles, width: int) -> DataFrame:
    """Join each bundle's n-grams to the corpus totals to compute their ``count`` in all other bundles.

    Multi-word n-grams with a count of 0 are dropped. All unigrams are kept so that they sum to the corpus word count.
    """

    def sum_shard_counts(shard: pa.Array) -> dict:
        keys, occurrences = (
            pc.list_flatten(pc.struct_field(shard, name)).to_numpy()
            for name in ("keys", "occurrences")
        )
        unique_keys, totals = np.unique(keys, return_counts=True)
        keep_mask = totals >= min(width, 2)
        is_repeated = occurrences > 1
        np.add.at(
            totals,
            np.searchsorted(unique_keys, keys[is_repeated]),
            occurrences[is_repeated].astype(np.int64) - 1,
        )
        return {"keys": unique_keys[keep_mask], "totals": totals[keep_mask]}

    sharded_ngrams = _shard_ngrams(bundles, width, _shards(bundles))
    sum_counts_udf = arrow_udf(
        sum_shard_counts, "keys array<bigint>, totals array<bigint>"
    )
    # The aggregation reads every n-gram column, so both sides of the join reuse the same shuffle.
    shard_totals = (
        sharded_ngrams.groupBy("shard")
        .agg(sum_counts_udf(struct("*")).alias("sums"))
        .select("shard", "sums.*")
    )
    counts = _explode_keys(shard_totals).selectExpr(
        "shard", "key", "totals[place] AS total"
    )
    return _join_ngram_counts(_explode_ngrams(sharded_ngrams), counts).withColumn(
        "count", col("total") - col("n")
    )


def _validate_params(order: int = 1, backoff: float = 1.0) -> None:
    if order < 1:
        raise ValueError("order must be at least 1.")
    if not 0 < backoff <= 1:
        raise ValueError("backoff must be above 0 and at most 1.")


def _bundle_lowercased(docs: DataFrame) -> Bundles:
    return bundle_documents(select_texts(docs).withColumn("text", lower("text")))


def _shards(bundles: Bundles, model_bytes: int = 0) -> int:
    """Return the number of shards, scaled with text and model size to keep each count table partition bounded."""
    required_shards = (
        bundles.n_bytes // TEXT_BYTES_PER_PARTITION,
        model_bytes // MODEL_BYTES_PER_PARTITION,
    )
    return max(shuffle_partition_count(bundles.rows.sparkSession), *required_shards)


def _shard_ngrams(bundles: Bundles, width: int, n_shards: int) -> DataFrame:
    """Pre-aggregate n-grams into one row of ``keys`` and ``occurrences`` per bundle and shard, partitioned by shard.

    Shards are equal-sized key ranges. A slot is a key's rank within its bundle and identifies it in half the bytes.
    """

    def preaggregate_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, serialized_docs in zip(batch["bundle"], batch["documents"]):
                words = split_words(deserialize_bundle(serialized_docs)["text"])
                starts, _ = words.ngram_starts(width)
                keys, occurrences = np.unique(
                    ngram_keys(words.keys(), width)[starts].view(np.int64),
                    return_counts=True,
                )
                shard_ids = (((keys >> 32) + 2**31) * n_shards >> 32).astype(np.int32)
                first_slots, shard_sizes = find_runs(shard_ids)
                columns = {
                    "shard": shard_ids[first_slots],
                    "bundle": pa.repeat(bundle_id, len(shard_sizes)),
                }
                columns |= {
                    "first_slot": first_slots.astype(np.int32),
                    "keys": to_list_array(shard_sizes, keys),
                }
                yield pa.record_batch(
                    columns
                    | {
                        "occurrences": to_list_array(
                            shard_sizes, occurrences.astype(np.int32)
                        )
                    }
                )

    return bundles.rows.mapInArrow(
        preaggregate_ngrams, _SHARDED_NGRAMS_SCHEMA
    ).repartitionById(n_shards, "shard")


def _explode_keys(rows: DataFrame) -> DataFrame:
    """Explode ``keys``. The outer variant stops Spark from filtering one side of a join before the shared shuffle."""
    return rows.select("*", posexplode_outer("keys").alias("place", "key"))


def _explode_ngrams(sharded_ngrams: DataFrame) -> DataFrame:
    """Return one row per pre-aggregated n-gram, with its ``key``, ``slot`` and occurrence count (``n``)."""
    columns = (
        "shard",
        "key",
        "bundle",
        "first_slot + place AS slot",
        "occurrences[place] AS n",
    )
    return _explode_keys(sharded_ngrams).selectExpr(*columns)


def _join_ngram_counts(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Hash join n-grams to their counts. Both sides are co-partitioned by shard, so no shuffle or sort is needed."""
    return ngrams.join(counts.hint("shuffle_hash"), ["shard", "key"])


def _materialize_bundle_counts(joined: DataFrame, width: int) -> DataFrame:
    """Materialize each bundle's ``counts`` as one compressed column indexed by slot, with at most one entry per word.

    Matches are collected per shard, in the partition that produces them. Collecting per bundle would put the matches
    for all of a task's bundles on the heap at once, as one object each.
    """

    def serialize_counts(rows: pa.Table) -> pa.Table:
        slots, counts = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("slots", "counts")
        )
        counts_by_slot = np.zeros(slots.max() + 1, np.min_scalar_type(counts.max()))
        counts_by_slot[slots] = counts
        return pa.table(
            {
                "bundle": rows["bundle"][:1],
                "counts": [
                    serialize_bundle(pa.record_batch({"count": counts_by_slot}))
                ],
            }
        )

    agg_exprs = collect_list("slot").alias("slots"), collect_list("count").alias(
        "counts"
    )
    grouped_matches = (
        joined.groupBy("shard", "bundle")
        .agg(*agg_exprs)
        .drop("shard")
        .groupBy("bundle")
    )
    bundle_counts = materialize(
        grouped_matches.applyInArrow(serialize_counts, "bundle bigint, counts binary"),
        settings=_HASH_AGGREGATE_CONF,
    )
    return bundle_counts.withColumn("width", lit(width))


def _compute_backoff_scores(
    bundles: Bundles, matches: list[DataFrame], order: int, leave_one_out: bool
) -> DataFrame:
    """Score words and aggregate them by document, ``reach`` and ``known``, with each group's word count in ``n``.

    ``reach`` is the width of the longest n-gram ending at a word, and ``known`` is that of the longest with a nonzero
    count. ``score`` sums log10(n-gram count / context count). A document with no words has a single row with reach 0.
    """
    schema = "bundle bigint, number int, doc_id bigint, reach int, known int, n bigint, score double"
    cogroup_inputs = bundles.rows, reduce(DataFrame.unionByName, matches)
    grouped_bundles, grouped_matches = (
        df.repartition(_shards(bundles), "bundle").groupBy("bundle")
        for df in cogroup_inputs
    )
    return grouped_bundles.cogroup(grouped_matches).applyInArrow(
        lambda bundle, bundle_matches: _score_bundle(
            bundle, bundle_matches, order, leave_one_out
        ),
        schema,
    )


def _score_bundle(
    bundle: pa.Table, matches: pa.Table, order: int, leave_one_out: bool
) -> pa.Table:
    """Map each distinct n-gram's count to all its occurrences in the bundle, then compute the backoff scores."""
    docs = deserialize_bundle(bundle["documents"][0])
    words = split_words(docs["text"])
    word_keys = words.keys()
    padded_lengths = np.maximum(words.counts, 1)
    doc_indices = counts_to_group_ids(padded_lengths)
    padding_offsets = counts_to_offsets(padded_lengths)[:-1] - words.first
    max_widths = np.minimum(
        concat_ranges(1, padded_lengths), np.minimum(words.counts, order)[doc_indices]
    )
    matches_by_width = dict(zip(matches["width"].to_pylist(), matches["counts"]))
    counts = np.zeros((order, len(doc_indices) + 1), np.int64)
    for width in range(1, order + 1):
        starts, ngram_doc_indices = words.ngram_starts(width)
        counts_by_slot = (
            deserialize_bundle(matches_by_width[width])["count"].to_numpy()
            if width in matches_by_width
            else np.zeros(0)
        )
        ngram_counts = expand_counts(
            ngram_keys(word_keys, width)[starts],
            ngram_doc_indices,
            counts_by_slot.astype(np.int64),
            add_local=leave_one_out,
        )
        counts[width - 1, starts + padding_offsets[ngram_doc_indices] + width] = (
            ngram_counts.total - leave_one_out * ngram_counts.own
        )
    known_widths, scores = _apply_backoff(counts)
    shape = len(padded_lengths), order + 1, order + 1
    group_ids = np.ravel_multi_index((doc_indices, max_widths, known_widths), shape)
    nonempty_groups = np.flatnonzero(group_sizes := np.bincount(group_ids))
    doc_indices, max_widths, known_widths = np.int32(
        np.unravel_index(nonempty_groups, shape)
    )
    columns = {
        "bundle": pa.repeat(bundle["bundle"][0], len(nonempty_groups)),
        "number": doc_indices,
    }
    columns |= {
        "doc_id": docs["doc_id"].take(doc_indices),
        "reach": max_widths,
        "known": known_widths,
    }
    return pa.table(
        columns
        | {
            "n": group_sizes[nonempty_groups],
            "score": np.bincount(group_ids, scores)[nonempty_groups],
        }
    )


def _apply_backoff(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the width and log score of each word's longest known n-gram.

    ``counts`` has one row per width and a padding column before the first word.
    """
    known_widths = np.int32(counts[0, 1:] > 0)
    ngram_counts = np.maximum(counts[0, 1:], 1)
    context_counts = 1
    for width in range(2, len(counts) + 1):
        is_known = counts[width - 1, 1:] > 0
        known_widths = np.where(is_known, width, known_widths)
        ngram_counts = np.where(is_known, counts[width - 1, 1:], ngram_counts)
        context_counts = np.where(is_known, counts[width - 2, :-1], context_counts)
    return known_widths, np.log10(ngram_counts / np.maximum(context_counts, 1))


def _aggregate_document_scores(
    words: DataFrame, backoff: float, corpus_word_count: Column
) -> DataFrame:
    """Apply the backoff penalty for each dropped context word and sum the scores per document.

    Counts of words with no known context are normalized by ``corpus_word_count``, which may depend on the document's
    ``n_words``.
    """
    doc_totals = words.groupBy("bundle", "number", "doc_id").agg(
        expr("sum(if(reach > 0, n, 0)) AS n_words"),
        expr("sum(if(known < reach, n, 0)) AS n_backed_off"),
        expr("sum(if(reach > 0 AND known = 0, n, 0)) AS n_unseen"),
        expr("sum(if(reach > 0 AND known < 2, n, 0)) AS n_without_context"),
        F.sum(col("score") + expr("n * (reach - known)") * math.log10(backoff)).alias(
            "score"
        ),
    )
    score = col("score") - col("n_without_context") * log10(
        greatest(corpus_word_count, lit(1))
    )
    scores = doc_totals.select(
        "doc_id", "n_words", "n_backed_off", "n_unseen", score.alias("log10_score")
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )
