"""An exact self-join of documents on the Jaccard similarity of their word shingles, and its connected components.

Candidates are texts that share a PartEnum signature. Large groups of near-duplicates avoid all-pairs comparison:

1. The members of each bucket are compared with a single pivot, which finds most components.
2. Oversized buckets that still span multiple components are split by their members' deviations from a consensus set.
3. Members of different components are compared, with more pivots each round, until no bucket could merge two components.

Each bucket member has a ``demand`` and an ``allowance``. A pair needs comparing in that bucket only if neither member's
``demand`` exceeds the other's ``allowance``. Initially these are the set's size and the maximum size of a matching set.
Texts are fetched only for pairs that also pass a bitmap filter (Sandes, Teodoro and Melo, 2020), at most once per pair.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sha2,
    shiftrightunsigned,
    size,
    unhex,
    xxhash64,
)

from fitwright.llm import partenum
from fitwright.llm.frames import (
    materialize,
    materialize_with_ids,
    scratch_folder,
    select_texts,
)
from fitwright.llm.tallies import (
    bundle_documents,
    count_table,
    join_counts,
    map_with_counts,
    expand_counts,
)
from fitwright.llm.words import (
    to_list_array,
    ngram_keys,
    counts_to_group_ids,
    concat_ranges,
    slice_batches,
    split_words,
)
from fitwright.operators.components import connected_components
from fitwright.operators.ranking import top_n_per_group

# Tuning parameters; none of them affects the result.
_CROWD = 16
_CONSENSUS_SAMPLE_SIZE = 15
_PIVOT_GROWTH = 64
_BITMAP_WORDS = 8

_PROFILE_SCHEMA = (
    "digest binary, first_id bigint, copies bigint, size bigint, private bigint, allowance bigint,"
    " signatures array<bigint>, bitmap array<bigint>, text string"
)


class SimilarityJoin(NamedTuple):
    """The result of ``similarity_join``."""

    # One row per input row: doc_id, n_shingles, component_id (the component's smallest doc_id) and component_size.
    membership: DataFrame
    # Enough links to connect each component: doc_id, other_id and jaccard. A text is identified by its smallest doc_id.
    links: DataFrame


def similarity_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarityJoin:
    """Group documents connected by a Jaccard similarity of at least ``threshold``, with no false negatives.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles, compared
    by 64-bit hash, or its whole word sequence if that is shorter than a shingle. A null or blank text has an empty set
    and forms a singleton component. Duplicate rows are linked like any other identical texts. A null ``doc_id`` never
    identifies a component, so ``component_id`` is null only if no member has an id. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    docs = select_texts(docs)
    profiles = _profile_texts(docs, shingle_words, ratio)
    links, roots = _link_candidates(
        profiles.filter(size("signatures") > 0), shingle_words, ratio
    )

    texts = _with_roots(
        profiles.select("node", "digest", "first_id", "copies", "size"), roots
    )
    components = texts.groupBy("root").agg(
        F.min("first_id").alias("smallest_id"), F.sum("copies").alias("members")
    )
    doc_components = docs.select("doc_id", _text_digest()).join(
        texts.join(materialize(components), "root"), "digest"
    )
    membership = doc_components.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size > 0, smallest_id, doc_id) AS component_id",
        "if(size > 0, members, 1) AS component_size",
    )
    doc_ids = profiles.select("node", "first_id")
    doc_links = links.join(doc_ids.toDF("node", "doc_id"), "node").join(
        doc_ids.toDF("pivot", "other_id"), "pivot"
    )
    return SimilarityJoin(membership, doc_links.select("doc_id", "other_id", "jaccard"))


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle. Padding gives one shingle for a text shorter than ``width``."""
    words = split_words(pc.ascii_lower(texts))
    offsets = words.first + (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + (width - 1) * len(texts), np.uint64)
    padded[concat_ranges(offsets, words.counts)] = words.keys()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return ngram_keys(padded, width)[
        concat_ranges(offsets, counts)
    ], counts_to_group_ids(counts)


def _shingle_sets(texts: pa.Array, width: int) -> list[set[int]]:
    keys, text_ids = _hash_shingles(texts, width)
    return [
        set(shingles.tolist())
        for shingles in np.split(
            keys.view(np.int64), np.searchsorted(text_ids, range(1, len(texts)))
        )
    ]


def _profile_texts(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize one profile per distinct text, keyed by ``node``. Only texts that could match get signatures."""
    texts = docs.groupBy("text").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    shingle_fn = partial(_hash_shingles, width=width)
    profile_fn = partial(_profile_batch, width=width, threshold=threshold)
    with scratch_folder(docs.sparkSession) as scratch:
        bundles = bundle_documents(texts.select("*", _text_digest()), scratch)
        counts = join_counts(
            bundles,
            shingle_fn,
            count_table(bundles, shingle_fn, min_count=2, scratch=scratch),
            scratch,
        )
        return materialize_with_ids(
            map_with_counts(bundles, [counts], profile_fn, _PROFILE_SCHEMA), "node"
        )


def _profile_batch(
    texts: pa.RecordBatch, counts: list[np.ndarray], width: int, threshold: Fraction
) -> pa.Table:
    """Compute the ``_PROFILE_SCHEMA`` columns for a batch of texts.

    Shingles unique to a text (``private``) bound its overlap with any other text, and hence the size of any match.
    """
    keys, text_ids = _hash_shingles(texts["text"], width)
    key_counts = expand_counts(keys, text_ids, counts[0])
    frequencies = np.where(key_counts.total > key_counts.own, key_counts.total, 0)
    sizes = np.bincount(text_ids[key_counts.is_first], minlength=len(texts))
    max_overlap = np.bincount(
        text_ids[key_counts.is_first & (frequencies > 0)], minlength=len(texts)
    )
    is_candidate = (sizes > 0) & (
        max_overlap * threshold.denominator >= sizes * threshold.numerator
    )

    mask = key_counts.is_first & is_candidate[text_ids]
    n_signatures = np.zeros(len(texts), np.int64)
    signatures, n_signatures[is_candidate] = partenum.compute_signatures(
        keys[mask], frequencies[mask], sizes[is_candidate], threshold
    )
    bitmaps = np.zeros((len(texts), _BITMAP_WORDS), np.uint64)
    bits = keys[mask] % (64 * _BITMAP_WORDS)
    np.bitwise_xor.at(
        bitmaps.ravel(),
        text_ids[mask] * _BITMAP_WORDS + (bits // 64).astype(np.int64),
        1 << bits % 64,
    )
    return pa.table(
        {
            **{name: texts[name] for name in ("digest", "first_id", "copies")},
            "size": sizes,
            "private": sizes - max_overlap,
            "allowance": max_overlap
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - sizes,
            "signatures": to_list_array(n_signatures, signatures),
            "bitmap": to_list_array(
                is_candidate * _BITMAP_WORDS,
                bitmaps[is_candidate].ravel().view(np.int64),
            ),
            "text": pc.if_else(is_candidate, texts["text"], None).cast(pa.string()),
        }
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _link_candidates(
    candidates: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Compare candidates until all components are resolved. Return the links found and each linked node's root."""
    texts = candidates.select("node", "text")
    bitmaps = candidates.select("node", "size", "bitmap")
    initial_pairs = _first_pairs(candidates).join(bitmaps, "node")
    initial_pairs = initial_pairs.join(
        bitmaps.toDF("pivot", "pivot_size", "pivot_bitmap"), "pivot"
    )
    compared = _compare(
        _filter_by_bitmap(initial_pairs, threshold), texts, width, threshold
    )
    roots = connected_components(
        compared.filter("linked").select("node", "pivot"), materialize
    )

    nodes = _with_roots(
        candidates.selectExpr("node", "size AS demand", "allowance", "signatures"),
        roots,
    )
    unresolved = _find_unresolved_members(_explode_signatures(nodes))
    is_oversized = col("members") > _CROWD
    if not unresolved.filter(is_oversized).isEmpty():
        rebucketed = _rebucket_by_deviation(
            unresolved.filter(is_oversized), texts, width, threshold
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(
            _find_unresolved_members(rebucketed)
        )

    pivots_per_bucket = 1.0
    while True:
        pivots_per_bucket *= _PIVOT_GROWTH
        flagged = _with_pivots(unresolved, pivots_per_bucket)
        pairs = _pivot_pairs(flagged.join(bitmaps, "node"), threshold)
        seen_pairs = compared.selectExpr(
            "stack(2, node, pivot, pivot, node) AS (node, pivot)"
        )
        newly_compared = _compare(
            pairs.join(seen_pairs, ["node", "pivot"], "left_anti"),
            texts,
            width,
            threshold,
        )
        compared = compared.union(newly_compared)
        if not (
            new_links := newly_compared.filter("linked").select("node", "pivot")
        ).isEmpty():
            roots = connected_components(roots.union(new_links), materialize)
        if flagged.filter("root != largest_group AND NOT is_pivot").isEmpty():
            return compared.filter("linked"), roots
        remaining = flagged.filter("NOT is_pivot").select(
            "node", "demand", "allowance", "signature"
        )
        unresolved = _find_unresolved_members(_with_roots(remaining, roots))


def _explode_signatures(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("signature", explode("signatures")).drop("signatures")


def _first_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each member of a bucket with that bucket's pivot.

    The pivot has the lowest fraction of private shingles, so the others are most likely to be its near-duplicates.
    """
    uniqueness = expr(
        "shiftleft(1000 * private div size, 48) + shiftrightunsigned(xxhash64(digest), 16)"
    )
    members = _explode_signatures(
        candidates.select(
            "node", "allowance", "size", uniqueness.alias("oddness"), "signatures"
        )
    )
    pivots = members.groupBy("signature").agg(
        min_by("node", "oddness").alias("pivot"),
        min_by("size", "oddness").alias("pivot_size"),
        F.count("*").alias("members"),
    )
    pairs = members.join(
        materialize(pivots.filter("members > 1").drop("members")), "signature"
    )
    return (
        pairs.filter("node != pivot AND pivot_size <= allowance")
        .select("node", "pivot")
        .distinct()
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets that could have a match in the bucket, with bucket statistics."""
    # In any matching pair, the member with the lower demand satisfies demand <= allowance.
    component_stats = members.groupBy("signature", "root").agg(
        F.count("*").alias("members"),
        expr("min(if(demand <= allowance, demand, NULL)) AS least_demand"),
        F.max("allowance").alias("most_allowed"),
    )
    bucket_stats = component_stats.groupBy("signature").agg(
        max_by("root", "members").alias("largest_group"),
        F.sum("members").alias("members"),
        expr("sum(members) - max(members) AS outsiders"),
        F.min("least_demand").alias("least_demand"),
        F.max("most_allowed").alias("most_allowed"),
    )
    unresolved = members.join(
        materialize(bucket_stats.filter("outsiders > 0 AND least_demand IS NOT NULL")),
        "signature",
    )
    return materialize(
        unresolved.filter("allowance >= least_demand AND demand <= most_allowed")
    )


def _rebucket_by_deviation(
    oversized: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Rebucket the members of oversized buckets by their deviations from a consensus shingle set.

    Buckets with the same ``largest_group`` form a cluster with one consensus. A member's deviations are the symmetric
    difference between its shingles and that consensus. Two members differ in exactly the deviations they do not share,
    so members far from the consensus must share some to match. There is one bucket per deviation, plus a final one for
    pairs that need no shared deviation. The first bucket two members share bounds their overlap, which determines
    their ``allowance`` in that bucket. This is correct for any consensus; a good one only reduces work.
    """
    clusters = materialize(
        oversized.select("largest_group", "node", "root").distinct().join(texts, "node")
    )
    sample = top_n_per_group(
        clusters, ["largest_group"], [xxhash64("text")], _CONSENSUS_SAMPLE_SIZE, "seat"
    )
    scale = threshold.denominator + threshold.numerator
    slack = threshold.denominator - threshold.numerator

    def compute_consensus(group: pa.Table) -> pa.Table:
        doc_freqs = Counter(
            key
            for shingles in _shingle_sets(group["text"].combine_chunks(), width)
            for key in shingles
        )
        majority_keys = np.array(
            [key for key, count in doc_freqs.items() if 2 * count > len(group)],
            np.int64,
        )
        return pa.table(
            {
                "largest_group": group["largest_group"][:1],
                "consensus": to_list_array([len(majority_keys)], majority_keys),
            }
        )

    def explode_deviations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = _shingle_sets(batch["text"], width)
            consensus_sets = (
                set(keys.values.to_numpy().tolist()) for keys in batch["consensus"]
            )
            # Order added shingles first, since they are shared by fewer members than missing shingles are.
            deviations = [
                [*sorted(shingles - common), *sorted(common - shingles), None]
                for shingles, common in zip(shingle_sets, consensus_sets)
            ]
            counts, sizes = (
                np.fromiter(map(len, items), np.int64)
                for items in (deviations, shingle_sets)
            )
            text_ids = counts_to_group_ids(counts)
            demand = (scale * (counts - 1) - slack * sizes)[text_ids]
            max_overlap = counts[text_ids] - concat_ranges(1, counts)
            columns = {
                name: batch[name].take(text_ids)
                for name in ("largest_group", "node", "root")
            }
            columns["deviation"] = pa.array(
                (key for text_keys in deviations for key in text_keys), pa.int64()
            )
            yield pa.record_batch(
                columns
                | {"demand": demand, "allowance": 2 * scale * max_overlap - demand}
            )

    consensus = sample.groupBy("largest_group").applyInArrow(
        compute_consensus, "largest_group bigint, consensus array<bigint>"
    )
    members = clusters.join(materialize(consensus), "largest_group").mapInArrow(
        explode_deviations,
        "largest_group bigint, node bigint, root bigint, deviation bigint, demand bigint, allowance bigint",
    )
    signature = xxhash64("largest_group", "deviation").alias("signature")
    return materialize(members.select("node", "root", "demand", "allowance", signature))


def _with_pivots(unresolved: DataFrame, pivots_per_bucket: float) -> DataFrame:
    """Flag about ``pivots_per_bucket`` members outside each bucket's largest component, or all if there are fewer.

    Any link between two components in a bucket has an endpoint outside the largest component.
    """
    uniform_hash = (
        shiftrightunsigned(xxhash64("node", lit(pivots_per_bucket)), 11) / 2.0**53
    )
    return unresolved.withColumn(
        "is_pivot",
        expr("root != largest_group")
        & (uniform_hash * col("outsiders") < pivots_per_bucket),
    )


def _pivot_pairs(flagged: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each pivot with its potential matches from other components in the same bucket."""
    pivot_columns = (
        f"{name} AS pivot_{name}"
        for name in ("root", "demand", "allowance", "size", "bitmap")
    )
    pivots = flagged.filter("is_pivot").selectExpr(
        "signature", "node AS pivot", *pivot_columns
    )
    can_match = (
        "root != pivot_root AND demand <= pivot_allowance AND pivot_demand <= allowance"
    )
    pairs = (
        flagged.join(pivots, "signature")
        .filter(can_match)
        .filter("NOT is_pivot OR pivot < node")
    )
    return _filter_by_bitmap(pairs, threshold)


def _filter_by_bitmap(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that pass the bitmap filter, deduplicated regardless of direction.

    Every shingle flips one bit of its set's bitmap, so the Hamming distance is a lower bound on differing shingles.
    """
    hamming_sql = " + ".join(
        f"bit_count(bitmap[{word}] ^ pivot_bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    scale = threshold.denominator + threshold.numerator
    slack = threshold.denominator - threshold.numerator
    filtered = pairs.filter(
        f"{scale}L * ({hamming_sql}) <= {slack} * (size + pivot_size)"
    )
    grouped = filtered.groupBy(
        least("node", "pivot").alias("low"), greatest("node", "pivot").alias("high")
    )
    return grouped.agg(F.min("pivot").alias("pivot")).selectExpr(
        "if(pivot = low, high, low) AS node", "pivot"
    )


def _compare(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair and whether it meets the threshold."""

    def compute_jaccard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = (
                _shingle_sets(batch[column], width) for column in ("text", "pivot_text")
            )
            overlap, size_sum = np.array(
                [(len(a & b), len(a) + len(b)) for a, b in zip(*shingle_sets)]
            ).T
            linked = (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "pivot": batch["pivot"],
                    "jaccard": overlap / (size_sum - overlap),
                    "linked": linked,
                }
            )

    # A pivot may be a hot key. Join on it last, when its rows are large enough for AQE to split the skewed partition.
    with_texts = pairs.join(texts, "node").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return materialize(
        with_texts.mapInArrow(
            compute_jaccard, "node bigint, pivot bigint, jaccard double, linked boolean"
        )
    )
