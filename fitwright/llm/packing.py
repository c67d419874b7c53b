"""Length-bucketed sequence batching, with bucket boundaries chosen to minimize padding."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    lit,
    row_number,
    shiftright,
    size,
    xxhash64,
)

from fitwright.llm.frames import materialize, materialize_with_ids
from fitwright.parallelism import shuffle_partition_count

_SEQUENCES_PER_HASH_RANGE = 2**20


def optimal_buckets(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` padded lengths that minimize padding for a histogram of ascending ``lengths``.

    Dynamic programming adds one bucket per iteration. The optimal start of the last bucket is non-decreasing in its
    end, so each iteration takes O(n log n) using divide and conquer. Ties go to the earliest start.
    """
    cum_counts = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    min_costs = cum_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_costs = np.zeros_like(min_costs)
        best_starts = np.zeros(len(min_costs), np.int64)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                costs = (
                    min_costs[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                best_starts[end], next_costs[end] = (
                    min_start + costs.argmin(),
                    costs.min(),
                )
                stack += [
                    (low, end - 1, min_start, best_starts[end]),
                    (end + 1, high, best_starts[end], max_start),
                ]
        min_costs = next_costs
        backpointers.append(best_starts)
    ends = [len(lengths)]
    for best_starts in reversed(backpointers):
        ends.append(best_starts[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def batch_by_length(
    sizes: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 2**16,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches of at most ``batch_tokens`` tokens, including padding.

    Long documents are split into sequences of ``max_length`` plus a remainder. Returns one row per sequence:
    ``doc_id``, ``first_token``, ``n_tokens``, ``padded_length`` (its bucket), ``batch_id`` and ``slot``. Batch IDs and
    slots are consecutive from 0. Only the last batch of a bucket can be partial. Sequences are shuffled
    deterministically by hash.

    Rows with a null, zero or negative token count are dropped. Duplicate rows and null IDs are batched like any other
    row, and empty input returns no rows.
    """
    doc_lengths = sizes.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS total"
    ).filter("total > 0")
    return _plan_batches(materialize(doc_lengths), max_length, n_buckets, batch_tokens)


def pack_tokens(
    tokens: DataFrame,
    pad_id: int,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 2**16,
) -> DataFrame:
    """Batch the output of ``tokenize`` as in ``batch_by_length`` and add each sequence's padded ``input_ids``."""
    indexed_tokens = materialize_with_ids(
        tokens.select("doc_id", "n_tokens", "tokens").filter("n_tokens > 0"), "row"
    )
    plan = _plan_batches(
        indexed_tokens.selectExpr("doc_id", "row", "n_tokens AS total"),
        max_length,
        n_buckets,
        batch_tokens,
    )
    return fill_batches(materialize(plan), indexed_tokens, pad_id, "row").drop("row")


def _plan_batches(
    sizes: DataFrame, max_length: int, n_buckets: int, batch_tokens: int
) -> DataFrame:
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to batch_tokens, and n_buckets at least 1."
        )
    sequences = sizes.selectExpr(
        "*", f"explode(sequence(0L, total - 1, {max_length}L)) AS first_token"
    ).selectExpr(
        "* EXCEPT (total)", f"int(least(total - first_token, {max_length})) AS n_tokens"
    )
    histogram = np.array(
        sorted(sequences.groupBy("n_tokens").count().collect()), np.int64
    ).reshape(-1, 2)
    lengths, counts = histogram.T
    buckets = np.array(optimal_buckets(lengths, counts, n_buckets), np.int64)
    bucket_counts = np.bincount(np.searchsorted(buckets, lengths), counts).astype(
        np.int64
    )
    n_batches = -(-bucket_counts // (batch_tokens // buckets))

    padded_lengths, batch_offsets = (
        lit(values.tolist()).cast("array<bigint>")
        for values in (buckets, np.cumsum(n_batches) - n_batches)
    )
    bucket = size(F.filter(padded_lengths, lambda length: length < col("n_tokens")))
    n_hash_ranges = max(
        shuffle_partition_count(sizes.sparkSession),
        int(bucket_counts.max(initial=0)) // _SEQUENCES_PER_HASH_RANGE,
    )
    ranked = _rank_in_bucket(sequences.withColumn("bucket", bucket), n_hash_ranges)
    bucketed = ranked.withColumns(
        {
            "padded": padded_lengths[ranked.bucket],
            "first_batch": batch_offsets[ranked.bucket],
        }
    )
    return bucketed.selectExpr(
        *sequences.columns,
        "int(padded) AS padded_length",
        f"first_batch + rank div ({batch_tokens} div padded) AS batch_id",
        f"int(rank % ({batch_tokens} div padded)) AS slot",
    )


def _rank_in_bucket(sequences: DataFrame, n_hash_ranges: int) -> DataFrame:
    """Rank each bucket's sequences by hash. Hash ranges are sorted separately and offset by the preceding row count."""
    hashed = sequences.withColumn("draw", xxhash64("doc_id", "first_token", "n_tokens"))
    hashed = hashed.withColumn(
        "lane", shiftright("draw", 64 - n_hash_ranges.bit_length())
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("lane")
    ) - col("count")
    range_offsets = (
        hashed.groupBy("bucket", "lane").count().withColumn("earlier", preceding_count)
    )
    rank_window = Window.partitionBy("bucket", "lane").orderBy(
        "draw", "doc_id", "first_token"
    )
    ranked = hashed.withColumn("rank", row_number().over(rank_window) - 1)
    return ranked.join(range_offsets, ["bucket", "lane"]).withColumn(
        "rank", col("earlier") + col("rank")
    )


def fill_batches(
    plan: DataFrame, tokens: DataFrame, pad_id: int, key: str = "doc_id"
) -> DataFrame:
    """Add padded ``input_ids`` to each sequence in ``plan``. ``tokens`` must have one row per non-null join key."""
    token_slice = F.slice("tokens", col("first_token") + 1, col("n_tokens"))
    padding = array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    joined = plan.join(tokens.select(key, "tokens"), key)
    return joined.select(*plan.columns, concat(token_slice, padding).alias("input_ids"))
