"""Detect benchmark items in training documents, whether copied, edited or loosely paraphrased.

Uses seed-and-extend matching. An item's seeds are its n-grams that are unlikely to occur in the corpus by chance.
Passages around seed hits are joined to the items and verified with word-level Smith-Waterman alignment. Rarity is
estimated from unigram frequencies rather than the n-gram's own frequency, so an item that leaked into a third of the
corpus still keeps its seeds.

Boilerplate shared by many items, such as an instruction, does not identify any of them. It is excluded from seeding
and scoring, so a passage is only aligned with the few items whose distinctive words it contains.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    product,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from fitwright.llm.frames import materialize, materialize_with_ids, select_texts
from fitwright.llm.words import (
    Words,
    interval_mask,
    to_list_array,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    slice_batches,
    split_words,
    make_ngram_hasher,
)

MATCH, MISMATCH, GAP = 2, -1, -1
MAX_SIEVE_BITS = 24

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}]"
)
_UNSPACED_LETTER = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"
_BLOOM_HASH_SHIFTS = (0, 13, 26, 39)
_BLOOM_SLOTS_PER_KEY = 128
_MIN_SEEDS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    max_seed_probability: float = 1e-8,
    min_similarity: float = 0.5,
    sufficient_match_words: int = 13,
    min_item_words: int = 6,
    max_items_per_ngram: int = 5,
) -> DataFrame:
    """Return one row for each document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Case and punctuation are ignored. A seed's probability is the product of its words' relative frequencies in the
    corpus. Every item keeps its four rarest seeds regardless of probability. An alignment is a match if it reaches
    ``min_similarity`` of the item's maximum score, or the score of ``sufficient_match_words`` consecutive matching
    words. Only distinctive words are scored: those in no n-gram shared by more than ``max_items_per_ngram`` distinct
    items.

    An item with fewer than ``min_item_words`` distinctive words must match in full, including boilerplate. Such a
    match is ignored if it is likely coincidental: its probability exceeds ``max_seed_probability`` and it is expected
    to occur in the corpus by chance.

    Returns ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity``, ``first_word`` and ``last_word``
    (zero-based; ties go to the earliest alignment). Null and empty texts never match, and long texts are not
    truncated. Rows with the same id, including null, are reported as one. The result is empty if either input is
    empty.
    """
    texts = select_texts(docs)
    benchmark_items = _prepare_benchmark_items(benchmark, seed_words)
    unique_items = benchmark_items.drop("item_id").dropDuplicates(["item"])
    words = _compute_word_weights(
        unique_items,
        texts,
        seed_words,
        max_items_per_ngram,
        max(min_item_words, seed_words),
    )
    seeds = _select_rare_seeds(words, max_seed_probability)
    sorted_words = words.groupBy("item").agg(
        sort_array(collect_list(struct("at", "key", "scores"))).alias("entries")
    )
    items = sorted_words.selectExpr("item", "entries.key AS words", "entries.scores")

    # A qualifying match is at most twice as long as its item.
    bloom_entries = seeds.selectExpr(
        "seed AS key", "ceil(log2(2 * item_words)) AS value"
    )
    full_match_seeds = seeds.filter("seed = item").join(unique_items, "item")
    bloom_filter = _build_bloom_filter(
        bloom_entries.union(full_match_seeds.selectExpr("opening", "1"))
    )
    lengths = sorted(
        length
        for (length,) in full_match_seeds.select("item_words").distinct().collect()
    )
    schema = "doc_id bigint, start bigint, words array<bigint>, hits array<struct<seed: bigint, at: bigint>>"
    extract_passages = partial(
        _extract_candidate_passages,
        reach=bloom_filter,
        width=seed_words,
        whole_lengths=lengths,
    )
    passages = materialize_with_ids(
        texts.mapInArrow(extract_passages, schema), "passage"
    )

    hits = passages.select("passage", inline("hits")).join(seeds, "seed")
    pairs = hits.groupBy("passage", "item").agg(
        expr("greatest(min(at - 2 * item_words), 0) AS low"),
        expr("max(at + 2 * item_words) AS high"),
    )
    trimmed_passages = pairs.join(passages, "passage").selectExpr(
        "doc_id",
        "item",
        "start + low AS start",
        "slice(words, low + 1, high - low) AS passage",
    )
    alignments = trimmed_passages.join(items, "item").mapInArrow(
        _align_pairs,
        "doc_id bigint, item bigint, score bigint, similarity double, first_word bigint, last_word bigint",
    )
    matches = alignments.filter(
        (col("similarity") >= min_similarity)
        | (col("score") >= MATCH * sufficient_match_words)
    )
    matches = matches.join(benchmark_items.select("item", "item_id"), "item")
    best_match = F.min(
        struct(-col("score"), "first_word", "last_word", "similarity", "score")
    ).alias("best")
    result_cols = (
        f"best.{name}" for name in ("score", "similarity", "first_word", "last_word")
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", *result_cols)
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id appears in ``matches``, keeping all columns. The join is null-safe."""
    ids = materialize(matches.select("doc_id").distinct())
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, score_mask: np.ndarray | None = None
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first and last positions in the passage.

    Item words where ``score_mask`` is false get no match reward and no gap penalty. Each cell packs its score and the
    alignment's start column into one integer, ordered by score. Gaps within a row are computed as a running maximum.
    """
    scale = len(passage) + 1
    zero_cells = np.arange(scale)
    gap_penalties = GAP * scale * zero_cells
    row, best = zero_cells, zero_cells.copy()
    for word, weight in zip(
        item, np.full(len(item), scale) if score_mask is None else scale * score_mask
    ):
        cells = np.maximum(zero_cells, row + GAP * weight)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH * weight, MISMATCH * scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end - 1


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
    spaced = pc.replace_substring_regex(
        texts, f"{_OTHER_PUNCTUATION}|({_UNSPACED_LETTER})", r" \1 "
    )
    return split_words(pc.utf8_lower(spaced), _SEPARATORS)


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Tokenize and hash each distinct (id, text) pair in the benchmark.

    Returns hashes of its ``words``, n-grams (``seeds``), full text (``item``) and prefix (``opening``).
    """

    def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _split_normalized_words(batch["text"])
            keys, (starts, row_indices) = words.keys(), words.ngram_starts(width)
            hash_ngrams = make_ngram_hasher(keys)
            yield pa.record_batch(
                {
                    "item_id": batch["doc_id"],
                    "item": hash_ngrams(words.first, words.counts).view(np.int64),
                    "opening": mix64(
                        hash_ngrams(words.first, np.minimum(words.counts, width))
                    ).view(np.int64),
                    "words": to_list_array(words.counts, keys.view(np.int64)),
                    "seeds": to_list_array(
                        np.bincount(row_indices, minlength=len(batch)),
                        hash_ngrams(starts, width).view(np.int64),
                    ),
                }
            )

    texts = select_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    schema = "item_id bigint, item bigint, opening bigint, words array<bigint>, seeds array<bigint>"
    return materialize(texts.mapInArrow(hash_words, schema).filter(F.size("words") > 0))


def _build_bloom_filter(entries: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter over ``key`` whose slots store the maximum ``value``, a small positive number.

    The size is capped at 2 ** ``MAX_SIEVE_BITS`` bytes. Saturating it only sends more false positives to the joins.
    """
    size = 2 ** min(
        MAX_SIEVE_BITS, (entries.count() * _BLOOM_SLOTS_PER_KEY).bit_length()
    )
    slots = array(
        *(
            shiftrightunsigned("key", shift).bitwiseAND(size - 1)
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    slot_values = entries.select(
        explode(slots.cast("array<int>")).alias("slot"), "value"
    ).groupBy("slot")
    slot_values = slot_values.agg(
        F.max("value").cast("tinyint").alias("value")
    ).toArrow()
    table = np.zeros(size, np.int8)
    table[slot_values["slot"].to_numpy()] = slot_values["value"].to_numpy()
    return entries.sparkSession.sparkContext.broadcast(table)


def _probe_bloom_filter(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys that may be in the Bloom filter, and an upper bound on each key's value."""
    indices = np.arange(len(keys))
    values = np.iinfo(np.int8).max
    for shift in _BLOOM_HASH_SHIFTS:
        values = np.minimum(
            values, table[(keys >> np.uint64(shift)).view(np.int64) & (len(table) - 1)]
        )
        nonzero = np.flatnonzero(values)
        indices = indices[nonzero]
        keys = keys[nonzero]
        values = values[nonzero]
    return indices, values.astype(np.int64)


def _compute_word_weights(
    items: DataFrame,
    texts: DataFrame,
    width: int,
    max_items_per_ngram: int,
    min_distinctive_words: int,
) -> DataFrame:
    """Return one row per item word with its scoring flag, the seed starting at it and that seed's probability.

    These are the ``scores``, ``seed`` and ``chance`` columns. Word frequencies are counted over the entire corpus. An
    item that must match in full (``whole``) uses its full-text hash as its only seed.
    """
    item_words = items.select(
        "item", posexplode(arrays_zip("words", "seeds")).alias("at", "entry")
    ).selectExpr("item", "at", "entry.words AS key", "entry.seeds AS seed")
    vocab_filter = _build_bloom_filter(item_words.select("key", lit(1).alias("value")))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys = _split_normalized_words(batch["text"]).keys()
            matched_keys, counts = np.unique(
                keys[_probe_bloom_filter(vocab_filter.value, keys)[0]],
                return_counts=True,
            )
            yield pa.record_batch({"key": matched_keys.view(np.int64), "count": counts})
            yield pa.record_batch(
                {"key": pa.nulls(1, pa.int64()), "count": [len(keys)]}
            )

    counts = texts.select("text").mapInArrow(count_words, "key bigint, count bigint")
    counts = materialize(counts.groupBy("key").agg(F.sum("count").alias("count")))
    total_words = counts.filter("key IS NULL").agg(F.sum("count")).first()[0] or 0

    word_prob = (coalesce("count", lit(0)) + 1) / (total_words + 1)
    item_window = Window.partitionBy("item")
    items_per_seed = (
        item_words.filter("seed IS NOT NULL")
        .groupBy("seed")
        .agg(count_distinct("item").alias("items"))
    )
    common_seeds = materialize(
        items_per_seed.filter(col("items") > max_items_per_ngram)
    )
    ordered_window = item_window.orderBy("at")
    is_distinctive = count("items").over(ordered_window.rowsBetween(1 - width, 0)) == 0
    flagged_words = (
        item_words.join(counts, "key", "left")
        .join(common_seeds, "seed", "left")
        .withColumn("is_own", is_distinctive)
    )
    needs_full_match = col("whole")
    probabilities = product(word_prob).over(item_window), product(word_prob).over(
        ordered_window.rowsBetween(0, width - 1)
    )
    weighted_words = flagged_words.withColumn(
        "whole", count_if("is_own").over(item_window) < min_distinctive_words
    ).select(
        *("item", "at", "key", "whole"),
        expr("whole OR is_own AS scores"),
        expr(
            "CASE WHEN whole THEN if(at = 0, item, NULL) WHEN items IS NULL THEN seed END AS seed"
        ),
        count("*").over(item_window).alias("item_words"),
        when(needs_full_match, probabilities[0])
        .otherwise(probabilities[1])
        .alias("chance"),
    )
    return materialize(
        weighted_words.withColumn("expected", col("chance") * (total_words + 1))
    )


def _select_rare_seeds(words: DataFrame, max_probability: float) -> DataFrame:
    """Return each item's rare seeds as distinct rows of ``seed``, ``item`` and ``item_words``."""
    rank = dense_rank().over(Window.partitionBy("item").orderBy("chance", "seed"))
    ranked = words.filter("seed IS NOT NULL").withColumn("rank", rank)
    rare_seeds = ranked.filter(
        (col("chance") <= max_probability)
        | expr(f"if(whole, expected < 1, rank <= {_MIN_SEEDS})")
    )
    return materialize(rare_seeds.select("seed", "item", "item_words").distinct())


def _find_candidate_seeds(
    words: Words,
    keys: np.ndarray,
    bloom_filter: np.ndarray,
    width: int,
    whole_lengths: list[int],
) -> tuple:
    """Return the position, hash and log2 search radius of each n-gram that passes the Bloom filter.

    Full-match items longer than ``width`` are only probed at positions where a prefix passes the filter.
    """
    hash_ngrams = make_ngram_hasher(keys)
    text_ends = words.first + words.counts
    starts, doc_indices = words.ngram_starts(width)
    ngrams = hash_ngrams(starts, width)
    prefix_hits = (
        _probe_bloom_filter(bloom_filter, mix64(ngrams))[0] if whole_lengths else None
    )

    def filter_candidates(positions: np.ndarray, candidates: np.ndarray) -> tuple:
        hit_indices, log_radii = _probe_bloom_filter(bloom_filter, candidates)
        return positions[hit_indices], candidates[hit_indices], log_radii

    hits = [filter_candidates(starts, ngrams)]
    for length in set(whole_lengths) - {width}:
        prefix_starts = starts[prefix_hits][
            starts[prefix_hits] + length <= text_ends[doc_indices[prefix_hits]]
        ]
        positions = prefix_starts if length > width else words.ngram_starts(length)[0]
        hits.append(filter_candidates(positions, hash_ngrams(positions, length)))
    hit_positions, seeds, log_radii = map(np.concatenate, zip(*hits))
    order = np.argsort(hit_positions, kind="stable")
    return hit_positions[order], seeds[order], log_radii[order]


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch],
    reach: Broadcast,
    width: int,
    whole_lengths: list[int],
) -> Iterator[pa.RecordBatch]:
    """Yield the passages within the search radius of a candidate seed, each with its seed hits and their offsets."""
    for batch in slice_batches(batches):
        words = _split_normalized_words(batch["text"])
        keys = words.keys()
        word_to_doc = counts_to_group_ids(words.counts)
        positions, seeds, log_radii = _find_candidate_seeds(
            words, keys, reach.value, width, whole_lengths
        )
        doc_starts = words.first[word_to_doc[positions]]
        doc_ends = (words.first + words.counts)[word_to_doc[positions]]
        passage_mask = interval_mask(
            len(keys),
            np.maximum(positions - 2**log_radii, doc_starts),
            np.minimum(positions + 2**log_radii, doc_ends),
        )

        starts, lengths = find_runs(passage_mask, word_to_doc)
        starts, lengths = starts[passage_mask[starts]], lengths[passage_mask[starts]]
        doc_indices = word_to_doc[starts]
        hit_to_passage = np.searchsorted(starts, positions, "right") - 1
        hits = pa.StructArray.from_arrays(
            [seeds.view(np.int64), positions - starts[hit_to_passage]], ["seed", "at"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts - words.first[doc_indices],
                "words": to_list_array(
                    lengths, keys[concat_ranges(starts, lengths)].view(np.int64)
                ),
                "hits": to_list_array(
                    np.bincount(hit_to_passage, minlength=len(starts)), hits
                ),
            }
        )


def _align_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=256)
    def align(item: bytes, passage: bytes, mask_bytes: bytes) -> tuple:
        """Align an item with a passage. Cached to avoid realigning duplicates of the same leaked passage."""
        score_mask = np.frombuffer(mask_bytes, bool)
        return (
            *smith_waterman(
                np.frombuffer(item, np.int64),
                np.frombuffer(passage, np.int64),
                score_mask,
            ),
            score_mask.sum(),
        )

    for batch in batches:
        rows = zip(batch["words"], batch["passage"], batch["scores"])
        alignments = [
            align(
                *(
                    field.values.to_numpy(zero_copy_only=False).tobytes()
                    for field in row
                )
            )
            for row in rows
        ]
        scores, first, last, scored_word_counts = (
            np.array(alignments, np.int64).reshape(-1, 4).T
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "item")},
                "score": scores,
                "similarity": scores / (MATCH * scored_word_counts),
                "first_word": batch["start"].to_numpy() + first,
                "last_word": batch["start"].to_numpy() + last,
            }
        )
