"""Merkle trees of texts as column expressions: equal roots prove equality, and differing branches locate edits.

Each line is a paragraph, and a blank line or Markdown heading starts a section. Paragraphs are split with
content-defined chunking: boundaries depend only on adjacent characters, so an edit changes only the chunks it touches.
These chunks (``pieces``) are the leaves. A leaf's digest is the SHA-256 of its text, and an internal node's digest is
the SHA-256 of its children's digests.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from fitwright.llm.frames import bind, materialize, select_texts

_SECTION_BREAK = r"\n(?=\r?\n|#{1,6} )"
# Match a space after a sentence or between two equal characters. The latter splits unpunctuated text every few dozen
# words. The character range is restricted because lookbehind operates on single UTF-16 code units.
_PIECE_BREAK = r" (?:(?<=[.!?。] )|(?<=([!-퟿]) )(?=\1))"


def _leaf_node(text: Column) -> Column:
    return struct(sha2(text, 256).alias("digest"), octet_length(text).alias("size"))


def _paragraph_node(text: Column) -> Column:
    chunks = split(replace(text, lit("。"), lit("。 ")), _PIECE_BREAK)
    return _branch_node(
        transform(chunks, _leaf_node), "pieces", length(text).alias("n_chars")
    )


def _branch_node(children: Column, name: str, *extra_fields: Column) -> Column:
    def build_node(child_nodes: Column) -> Column:
        return struct(
            sha2(array_join(child_nodes["digest"], ""), 256).alias("digest"),
            *extra_fields,
            child_nodes.alias(name)
        )

    return bind(children, build_node)


def _section_node(text: Column) -> Column:
    return _branch_node(transform(split(text, "\n"), _paragraph_node), "paragraphs")


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: a root ``digest`` with nested ``sections``, ``paragraphs`` and ``pieces``.

    Null is treated as an empty string.
    """
    return _branch_node(
        transform(split(coalesce(text, lit("")), _SECTION_BREAK), _section_node),
        "sections",
    )


def _flatten_paragraphs(tree: Column) -> Column:
    return flatten(tree["sections"]["paragraphs"])


def likeness(tree: Column, other: Column) -> Column:
    """Return the byte-weighted Dice similarity of two trees' leaf chunks, from 0 to 1.

    A chunk repeated within a text counts once, and each chunk is weighted by its full size, however long.
    """

    def get_leaf_keys(root: Column) -> Column:
        # Use string keys: Spark intersects strings by hashing, but compares structs pairwise.
        return transform(
            flatten(_flatten_paragraphs(root)["pieces"]),
            lambda leaf: concat(leaf["digest"], leaf["size"]),
        )

    def sum_bytes(keys: Column) -> Column:
        return aggregate(
            keys,
            expr("0L"),
            lambda total, key: total + substring(key, 65, 10).cast("bigint"),
        )

    def dice_similarity(key_sets: Column) -> Column:
        return try_divide(
            2 * sum_bytes(array_intersect(key_sets[0], key_sets[1])),
            sum_bytes(key_sets[0]) + sum_bytes(key_sets[1]),
        )

    similarity = bind(
        array(*(array_distinct(get_leaf_keys(root)) for root in (tree, other))),
        dice_similarity,
    )
    return when(tree["digest"] == other["digest"], 1.0).otherwise(
        coalesce(similarity, lit(0.0))
    )


def first_edit(tree: Column, other: Column) -> Column:
    """Return the number of leading paragraphs two trees have in common, or null if their roots are equal.

    Only the first differing section is compared paragraph by paragraph.
    """

    def common_prefix_length(left_nodes: Column, right_nodes: Column) -> Column:
        digest_matches = zip_with(
            left_nodes["digest"],
            right_nodes["digest"],
            lambda left, right: left.eqNullSafe(right),
        )
        return (array_position(digest_matches, False) - 1).cast("int")

    def count_prefix_paragraphs(section_index: Column) -> Column:
        section_offset = size(
            flatten(F.slice(tree["sections"], 1, section_index)["paragraphs"])
        )
        prefix_length = common_prefix_length(
            *(
                get(root["sections"], section_index)["paragraphs"]
                for root in (tree, other)
            )
        )
        return section_offset + coalesce(prefix_length, lit(0))

    first_changed_section = common_prefix_length(tree["sections"], other["sections"])
    return when(
        tree["digest"] != other["digest"],
        bind(first_changed_section, count_prefix_paragraphs),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the hex root digest) and ``tree`` for every row, without a shuffle.

    Null and empty texts have the same fingerprint. Duplicate rows are preserved, and empty input returns no rows.
    """
    trees = select_texts(docs).select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", col("tree.digest").alias("fingerprint"), "tree")


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` by paragraph, for the non-null ids present in both.

    Only trees with different roots are expanded, and within them only sections missing from the other version. Returns
    ``doc_id``, ``change``, ``section`` and ``paragraph`` (zero-based within the document), and ``start`` and
    ``n_chars`` in code points. Positions refer to the old text for ``removed`` paragraphs and to the new text for
    ``added`` ones. If paragraphs were only reordered or repeated, the first one out of position is reported as
    ``moved``. Rows with the same id are deduplicated by keeping the greatest root digest.
    """
    max_tree = F.max("tree")
    old, new = (
        df.groupBy("doc_id").agg(max_tree.alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    changed_docs = materialize(
        old.join(new, "doc_id").filter("old.digest != new.digest")
    )
    unpivoted = changed_docs.repartition("doc_id").selectExpr(
        "doc_id", "stack(2, 'removed', old, 'added', new) (change, tree)"
    )

    sections = unpivoted.selectExpr(
        "doc_id", "change", "posexplode(tree.sections) AS (section, node)"
    )
    doc_window = Window.partitionBy("doc_id", "change").orderBy("section")
    paragraphs = col("node.paragraphs")
    offset_cols = {
        "paragraph": _exclusive_running_sum(size(paragraphs), doc_window),
        "start": _exclusive_running_sum(_extent(paragraphs), doc_window),
    }
    changed_sections = _filter_changed_nodes(sections.withColumns(offset_cols))

    paragraph_nodes = changed_sections.selectExpr(
        "doc_id",
        "change",
        "section",
        *offset_cols,
        "posexplode(node.paragraphs) AS (at, node)"
    )
    section_window = Window.partitionBy("doc_id", "change", "section").orderBy("at")
    start = col("start") + _exclusive_running_sum(
        col("node.n_chars") + 1, section_window
    )
    edits = _filter_changed_nodes(paragraph_nodes.withColumn("start", start))
    edits = edits.selectExpr(
        "doc_id",
        "change",
        "section",
        "paragraph + at AS paragraph",
        "start",
        "node.n_chars",
    )
    edits = materialize(edits)
    return edits.union(
        _find_first_moved_paragraph(changed_docs.join(edits, "doc_id", "left_anti"))
    )


def _extent(paragraphs: Column) -> Column:
    """Return the total length of the paragraphs in code points, including a line break after each."""
    return aggregate(
        paragraphs["n_chars"],
        lit(0).cast("bigint"),
        lambda total, n_chars: total + n_chars + 1,
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value


def _filter_changed_nodes(nodes: DataFrame) -> DataFrame:
    digest_window = Window.partitionBy("doc_id", "node.digest")
    return nodes.withColumn(
        "differs",
        F.min("change").over(digest_window) == F.max("change").over(digest_window),
    ).filter("differs")


def _find_first_moved_paragraph(changed_docs: DataFrame) -> DataFrame:
    old = _flatten_paragraphs(col("old"))
    new = _flatten_paragraphs(col("new"))
    digest_matches = zip_with(
        old["digest"], new["digest"], lambda left, right: left.eqNullSafe(right)
    )
    section_indices = flatten(
        transform(
            "new.sections", lambda node, i: array_repeat(i, size(node["paragraphs"]))
        )
    )
    first_mismatches = changed_docs.withColumn(
        "at", (least(array_position(digest_matches, False), size(new)) - 1).cast("int")
    )
    index = col("at")
    return first_mismatches.select(
        "doc_id",
        lit("moved"),
        section_indices[index],
        index,
        _extent(F.slice(new, 1, index)),
        new[index]["n_chars"],
    )
