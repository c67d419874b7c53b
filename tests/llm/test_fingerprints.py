from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from fitwright.llm.fingerprints import (
    fingerprint_documents,
    first_edit,
    likeness,
    locate_edits,
    merkle_tree,
)
from fitwright.workspace import local_table
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, random_words, table
from tests.support.compare import get_physical_plan

TEXT = "Título\nFirst. Second.\n\nThird 😀\nFourth\n# Heading\nFifth"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def split_paragraph(paragraph: str) -> list[str]:
    first, *words = paragraph.replace("。", "。 ").split(" ")
    chunks = [first]
    for previous, word in zip([first, *words], words):
        if "!" <= previous[-1:] < "\ud7ff" and previous[-1] in (*".!?。", word[:1]):
            chunks.append(word)
        else:
            chunks[-1] += f" {word}"
    return chunks


def reference_similarity(*texts: str) -> float:
    left, right = (
        {chunk.encode() for line in text.split("\n") for chunk in split_paragraph(line)}
        for text in texts
    )
    return (
        1
        if texts[0] == texts[1]
        else 2 * sum(map(len, left & right)) / (sum(map(len, [*left, *right])) or 1)
    )


def compare_pairs(spark, pairs, compare_fn) -> list:
    pairs_df = local_table(spark, pairs, "a string, b string")
    trees_df = pairs_df.select(merkle_tree("a").alias("a"), merkle_tree("b").alias("b"))
    return [
        value for (value,) in trees_df.select(compare_fn(col("a"), col("b"))).collect()
    ]


def test_merkle_root_hashes_sections_paragraphs_and_chunks(spark):
    sections = [
        ["Título", "First. Second."],
        ["", "Third 😀", "Fourth"],
        ["# Heading", "Fifth"],
    ]
    expected = digest(
        *(
            digest(*(digest(*map(digest, split_paragraph(line))) for line in lines))
            for lines in sections
        )
    )
    result_df = fingerprint_documents(
        local_table(spark, [(1, TEXT)], "doc_id bigint, text string")
    )
    assert result_df.first().fingerprint == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_fingerprints_match_iff_texts_match(spark):
    long_text = ".\n".join(random_words("long", 50_000))
    texts = [
        "\n",
        "\n\n",
        "a\nb",
        "a\n\nb",
        "b\na",
        "ab",
        "a\r\n\r\nb",
        long_text,
        long_text + "!",
    ]
    texts += [text for _, text in EDGE_CASE_ROWS]
    results = (
        fingerprint_documents(table(spark, list(enumerate(texts))))
        .select("doc_id", "fingerprint")
        .collect()
    )
    pairs = {(texts[doc_id] or "", fingerprint) for doc_id, fingerprint in results}
    assert (
        len(pairs)
        == len({text or "" for text in texts})
        == len({fingerprint for _, fingerprint in results})
    )
    assert [
        fingerprint_documents(table(spark, rows)).count()
        for rows in ([], EDGE_CASE_ROWS)
    ] == [0, len(EDGE_CASE_ROWS)]


def test_similarity_is_fraction_of_text_in_shared_sentences(spark):
    pairs = [(None, ""), (TEXT, TEXT), ("a", ""), ("\n", "")]
    pairs += [("One. Two. Six.", "One. Two. Ten."), ("One. Two.", "Six.\nTwo.")]
    result_df = local_table(spark, pairs, "a string, b string").select(
        likeness(merkle_tree("a"), merkle_tree("b"))
    )
    assert [similarity for (similarity,) in result_df.collect()] == pytest.approx(
        [1, 1, 0, 0, 2 / 3, 1 / 2]
    )


def test_similarity_is_scale_invariant_and_handles_unpunctuated_text(spark):
    pairs = [
        (f"{'a' * 9 * size}. {'b' * size}", f"{'a' * 9 * size}. {'c' * size}")
        for size in (10**3, 10**6)
    ]
    text = " ".join(random_words("unpunctuated", 3_000))
    pairs.append((text, f"one more {text}"))
    assert compare_pairs(spark, pairs, likeness) == pytest.approx(
        [0.9, 0.9, 0.99], abs=0.01
    )


def test_similarity_matches_reference(spark, documents):
    texts = [doc["text"] or "" for doc in documents[:200]] + [
        "一。二。 三",
        "一。三",
        "a  a 😀 😀 b. ",
        "a  a 😀 😀",
    ]
    pairs = [
        pair
        for a, b in zip(texts, texts[1:])
        for pair in ((a, b), (a, a[: len(a) // 2] + b))
    ]
    assert compare_pairs(spark, pairs, likeness) == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )


def test_first_edit_returns_index_of_first_changed_paragraph(spark):
    variants = [
        TEXT,
        "x" + TEXT,
        TEXT.replace("Fourth", "4th"),
        TEXT + "\nSixth",
        TEXT + "\n\nSixth",
        "Título",
        None,
    ]
    assert compare_pairs(
        spark, [(TEXT, variant) for variant in variants], first_edit
    ) == [None, 0, 4, 7, 7, 1, 0]


def test_locates_added_removed_and_moved_paragraphs(spark):
    before = [
        (1, TEXT),
        (2, TEXT),
        (3, "a\nb\nc"),
        (4, None),
        (5, "a\na"),
        (6, "only before"),
        *EDGE_CASE_ROWS,
    ]
    after = [
        (1, TEXT),
        (2, "New\n" + TEXT.replace("Fourth", "4th")),
        (3, "a\nc\nb"),
        (4, "x"),
        (5, "a"),
        *EDGE_CASE_ROWS,
    ]
    old_df, new_df = (
        fingerprint_documents(table(spark, rows)) for rows in (before, after)
    )
    assert sort_rows(locate_edits(old_df, new_df).collect()) == [
        (2, "added", 0, 0, 0, 3),
        (2, "added", 1, 5, 4 + TEXT.index("Fourth"), 3),
        (2, "removed", 1, 4, TEXT.index("Fourth"), 6),
        (3, "moved", 0, 1, 2, 1),
        (4, "added", 0, 0, 0, 1),
        (4, "removed", 0, 0, 0, 0),
        (5, "moved", 0, 0, 0, 1),
    ]
    assert locate_edits(old_df, new_df.limit(0)).count() == 0
