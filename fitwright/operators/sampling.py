"""Seeded splits and synthetic samples that are deterministic regardless of partitioning or row order."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, struct

from fitwright.functions.numeric import seeded_hash, seeded_normal
from fitwright.operators.joins import Sized, balanced_join, materialize_with_stats
from fitwright.operators.ranking import with_row_index

# Maximum number of rows ranked in a single task.
MAX_RANKED_ROWS = 1_000_000
_BITS_PER_PASS = 10


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    train_fraction: float = 0.1,
    seed: int = 42,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_train``, true for exactly ``floor(n * train_fraction)`` random rows per group, stratified by label.

    ``keys`` uniquely identify a row, and their hash defines a random order within each class. To avoid a full sort,
    rows are bucketed by hash prefix, and the search narrows to the bucket containing the training cutoff. Only that
    bucket is ranked. ``rows`` is scanned several times but never fully shuffled, so checkpoint it if it is expensive.
    Rows with a null label are not counted and are never selected for training.
    """
    strata = [*groups, label]
    hashed = rows.withColumn(
        "_ticket", struct(seeded_hash(seed, *keys).alias("hash"), *keys)
    )
    sort_keys = hashed.dropna(subset=strata).select(*strata, "_ticket")
    cutoffs = _find_training_cutoffs(
        sort_keys,
        list(groups),
        label,
        Fraction(train_fraction).limit_denominator(10**6),
    )
    joined = balanced_join(hashed, cutoffs, strata, "left")
    return joined.select(
        *rows.columns, expr("coalesce(_ticket <= _last, false) AS is_train")
    )


def _with_quotas(
    buckets: DataFrame, groups: list[str], label: str, share: Fraction
) -> DataFrame:
    """Add each class's training row quota (``_wanted``), allocated by the largest remainder method."""
    classes = buckets.groupBy(*groups, label).agg(
        expr("CAST(sum(count) AS decimal(18, 0)) AS _size"),
        expr("collect_list(struct(_bucket, count)) AS _buckets"),
    )
    train_size_sql = (
        f"CAST(_all * {share.numerator} div {share.denominator} AS decimal(18, 0))"
    )
    quota_sql = "struct(-(_places * c._size % _all) AS rest, c.label, _places * c._size div _all AS whole, c._buckets)"
    return (
        classes.groupBy(*groups)
        .agg(
            expr("CAST(sum(_size) AS decimal(18, 0)) AS _all"),
            expr(
                f"collect_list(struct(`{label}` AS label, _size, _buckets)) AS _classes"
            ),
        )
        .withColumn("_places", expr(train_size_sql))
        .withColumn(
            "_claims", expr(f"sort_array(transform(_classes, c -> {quota_sql}))")
        )
        .withColumn(
            "_spare",
            expr(
                "_places - aggregate(_claims.whole, 0L, (total, whole) -> total + whole)"
            ),
        )
        .selectExpr(*groups, "_spare", "posexplode(_claims) AS (_turn, _claim)")
        .selectExpr(
            *groups,
            f"_claim.label AS `{label}`",
            "_claim.whole + int(_turn < _spare) AS _wanted",
            "inline(_claim._buckets)",
        )
    )


def _find_cutoff_buckets(buckets: DataFrame, strata: list[str]) -> Sized:
    """Return the bucket in which each class reaches its quota, with the number of rows to take from that bucket."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*strata).orderBy("_bucket")
    ) - col("count")
    cutoff_buckets = buckets.withColumn(
        "_wanted", col("_wanted") - preceding_count
    ).filter("_wanted BETWEEN 1 AND count")
    return materialize_with_stats(cutoff_buckets, largest=F.max("count"))


def _find_training_cutoffs(
    sort_keys: DataFrame, groups: list[str], label: str, share: Fraction
) -> DataFrame:
    strata = [*groups, label]
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        sort_keys = sort_keys.withColumn("_bucket", shiftright("_ticket.hash", shift))
        if "_wanted" in sort_keys.columns:
            buckets = sort_keys.groupBy(*strata, "_wanted", "_bucket").count()
        else:
            buckets = _with_quotas(
                sort_keys.groupBy(*strata, "_bucket").count(), groups, label, share
            )
        cutoff_buckets = _find_cutoff_buckets(buckets, strata)
        sort_keys = balanced_join(
            sort_keys.drop("_wanted"), cutoff_buckets, [*strata, "_bucket"]
        ).drop("count")
        if (cutoff_buckets.figures["largest"] or 0) <= MAX_RANKED_ROWS:
            break
    rank = row_number().over(Window.partitionBy(*strata).orderBy("_ticket"))
    return (
        sort_keys.withColumn("_place", rank)
        .filter("_place = _wanted")
        .select(*strata, expr("_ticket AS _last"))
    )


def generate_gaussian_blobs(
    ids: DataFrame,
    key: str,
    num_clusters: int = 3,
    width: int = 3,
    cluster_std: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Assign each distinct key a cluster ``label`` and Gaussian coordinates ``x1``, ``x2``, ... around its centre.

    Centres are sampled uniformly between -10 and 10, and cluster sizes differ by at most one.
    """
    centres = np.random.default_rng(seed).uniform(-10, 10, (width, num_clusters))
    labelled = with_row_index(ids.select(key), [seeded_hash(seed, key), key], "label")
    coordinates = (
        (
            lit(axis.tolist())[col("label")]
            + cluster_std * seeded_normal(seed, key, lit(index))
        ).alias(f"x{index}")
        for index, axis in enumerate(centres, start=1)
    )
    return labelled.withColumn("label", expr(f"int(label % {num_clusters})")).select(
        key, "label", *coordinates
    )
