"""Group rare spellings under much more frequent words at edit distance 1.

Neighbours are the word pairs accepted by the composition of the vocabulary's minimal acceptor, a one-edit transducer
and that acceptor again. No single automaton holds the whole vocabulary. A path only copies its input before the edit,
so paths are partitioned by the state that a copied prefix reaches from the initial state. Paths that edit before that
state copy the rest of the word instead, and are partitioned by that suffix. Each task composes and enumerates only the
sub-automaton that starts at its own state, and oversized partitions are split recursively in the same way.
"""

import string
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from fitwright.llm.automata import (
    accepted_pairs,
    compose_with_one_edit,
    minimal_acceptor,
)
from fitwright.llm.frames import materialize, select_texts
from fitwright.operators.blocks import map_small_groups
from fitwright.parallelism import shuffle_partition_count

# Limits the size of the automata that a task builds; does not affect the result.
MAX_PARTITION_WORDS = 8_192

_LETTER = r"[A-Za-zÀ-ÿ]"
# A partition pairs words of ``length`` letters with words of the same length or one letter longer.
_PARTITION_KEYS = ["length", "prefix", "suffix"]
_MIDDLE_LENGTH_SQL = "length - length(prefix) - length(suffix)"
_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "other": pa.string(), "other_n": pa.int64()}
)


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Null and empty texts produce no rows, and duplicate input rows produce duplicate output.
    """
    runs = regexp_extract_all("text", lit(f"{_LETTER}{{{min_length},}}+"), 0)
    translated = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(F.length("run") == octet_length("run"), lower("run")).otherwise(
        translated
    )
    return (
        select_texts(docs)
        .select("doc_id", explode(runs).alias("run"))
        .select("doc_id", word.alias("word"))
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. The columns are
    ``word``; ``form``, its most frequent neighbour (the smallest on ties) if that is at least ``dominance`` times as
    frequent, else null; ``root``, the end of the ``form`` chain; and the counts ``n``, ``n_near`` and ``form_n``.

    Every row is an occurrence, so duplicate rows are counted. Null and empty words are ignored, words are compared in
    full regardless of length, other columns are ignored, and empty input returns no rows.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError("min_length must be at least 1, and dominance above 1.")
    word_counts = (
        occurrences.select("word")
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .count()
    )
    vocabulary = materialize(
        word_counts.toDF("word", "n").filter(col("n") >= min_count)
    )

    neighbours = find_one_edit_pairs(vocabulary).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    top_neighbour = F.min(struct(-col("near_n"), "near", "near_n")).alias("best")
    word_stats = vocabulary.join(
        neighbours.groupBy("word").agg(count("*").alias("n_near"), top_neighbour),
        "word",
        "left",
    )
    form = when(col("best.near_n") >= dominance * col("n"), col("best"))
    forms = word_stats.select(
        "word",
        form["near"].alias("form"),
        "n",
        "n_near",
        form["near_n"].alias("form_n"),
    )
    forms = materialize(forms.fillna(0, ["n_near"]))
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``vocabulary`` must contain distinct, non-empty ``word`` values and their counts ``n``.
    """
    n_tasks = shuffle_partition_count(vocabulary.sparkSession)
    schema = "word string, n bigint, other string, other_n bigint"
    return map_small_groups(
        _partition_vocabulary(vocabulary),
        _PARTITION_KEYS,
        _enumerate_partition_pairs,
        schema,
        n_tasks,
    )


def _partition_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Assign each word to every partition that needs it, with its ``middle`` for that partition.

    A partition is split until it is small enough or its middle is one letter long, when the alphabet bounds its size.
    """
    lengths_sql = "explode(array(length(word) - 1, length(word))) AS length"
    members = vocabulary.selectExpr(
        lengths_sql, "'' AS prefix", "word AS middle", "'' AS suffix", "n"
    )
    completed = []
    while True:
        members = _split_partitions(members)
        sizes = (
            members.filter(f"{_MIDDLE_LENGTH_SQL} > 1")
            .groupBy(*_PARTITION_KEYS)
            .count()
        )
        oversized = materialize(
            sizes.filter(col("count") > MAX_PARTITION_WORDS).select(*_PARTITION_KEYS)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, members)
        completed.append(members.join(oversized, _PARTITION_KEYS, "left_anti"))
        members = materialize(members.join(oversized, _PARTITION_KEYS, "left_semi"))


def _split_partitions(members: DataFrame) -> DataFrame:
    """Split partitions by moving either the first half of ``middle`` to ``prefix`` or the rest to ``suffix``.

    A single edit in ``middle`` leaves one of the two halves unchanged, so no pair is lost.
    """
    halves_sql = """array(
        (concat(prefix, left(middle, half)) AS prefix, substr(middle, half + 1) AS middle, suffix AS suffix),
        (prefix AS prefix, left(middle, length(middle) - rest) AS middle, concat(right(middle, rest), suffix) AS suffix)
    )"""
    with_lengths = members.selectExpr(
        "*",
        f"int(({_MIDDLE_LENGTH_SQL}) div 2) half",
        f"int(({_MIDDLE_LENGTH_SQL} + 1) div 2) rest",
    )
    return with_lengths.selectExpr(
        "length",
        f"inline(if(half > 0, {halves_sql}, array(struct(prefix, middle, suffix))))",
        "n",
    )


def _enumerate_partition_pairs(members: pa.Table, starts: np.ndarray) -> pa.Table:
    middles = members["middle"].to_pylist()
    counts = members["n"].to_pylist()
    pairs = []
    keys = zip(*(members[name].take(starts).to_pylist() for name in _PARTITION_KEYS))
    for (length, prefix, suffix), start, end in zip(
        keys, starts, [*starts[1:], len(members)]
    ):
        if end - start == 1:
            continue
        count_by_middle = dict(zip(middles[start:end], counts[start:end]))
        for source, target in accepted_pairs(
            compose_with_one_edit(minimal_acceptor(count_by_middle))
        ):
            word = prefix + source + suffix
            other = prefix + target + suffix
            # An insertion right before the suffix is handled by the partition that copies up to that position.
            if len(word) == length and not (suffix and target.startswith(source)):
                pairs.append(
                    (word, count_by_middle[source], other, count_by_middle[target])
                )
    return pa.Table.from_struct_array(pa.array(pairs, pa.struct(_PAIR_SCHEMA)))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a ``form``, using pointer jumping.

    Chains are short because counts grow geometrically along them, and each iteration halves the remaining length.
    """
    links = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = materialize(
            links.join(links.toDF("root", "onward"), "root", "left")
        )
        links = next_hops.selectExpr("word", "coalesce(onward, root) AS root")
        if next_hops.filter("onward IS NOT NULL").isEmpty():
            return links
