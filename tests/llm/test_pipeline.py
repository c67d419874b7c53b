import pytest

import corpus_pipeline
from fitwright.llm.frames import materialize
from fitwright.sources.releases import get_latest_release
from fitwright.workspace import local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    sort_rows,
    random_words,
    table,
    vocabulary,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOREIGN_WORDS = vocabulary("абвгдежзик", 300)
ITEM = random_words("item", 30)
PASSAGE = random_words("passage", 60)


def make_document(doc_id, text, lang="aa") -> tuple:
    text = " ".join(text) if isinstance(text, list) else text
    return doc_id, text, lang, None if doc_id == 2 else "web", text and len(text) or 0


# Synthetic documents, including cases for each cleaning stage to filter out.
CLEAN_DOCUMENTS = [make_document(i, random_words(i, 200)) for i in range(10)] + [
    make_document(10, random_words(10, 200, FOREIGN_WORDS), "bb")
]
DIRTY_DOCUMENTS = [
    make_document(20, random_words(20, 50) + random_words(20, 50, FOREIGN_WORDS), None),
    make_document(21, "12 34"),
    make_document(22, None),
    make_document(30, random_words(1, 200)),
    make_document(31, apply_random_edits(random_words(2, 200), 1, 2)),
    CLEAN_DOCUMENTS[3],
    make_document(None, random_words(32, 200)),
    make_document(40, random_words(40, 100) + PASSAGE),
    make_document(41, PASSAGE + random_words(41, 100), None),
    make_document(42, PASSAGE),
    make_document(50, random_words(50, 100) + apply_random_edits(ITEM, 1, 3)),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    local_table(
        spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS, DOCUMENTS_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = local_table(
        spark, [(1, " ".join(ITEM))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, folder):
    docs_df = table(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS, DOCUMENTS_SCHEMA)
    remaining_ids = [row[0] for row in CLEAN_DOCUMENTS + DIRTY_DOCUMENTS]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(20, 21, 22), (30, 31, 3, None), (42,), (50,)]
    ):
        filtered_df = materialize(stage(spark, docs_df, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
            zip(remaining_ids)
        )
        docs_df = filtered_df
    trimmed = [
        make_document(40, " ".join(random_words(40, 100)) + " "),
        make_document(41, random_words(41, 100)),
    ]
    assert sort_rows(row[:5] for row in docs_df.collect()) == CLEAN_DOCUMENTS + trimmed


def test_pipeline_publishes_batches_that_decode_to_cleaned_documents(
    spark, folder, output, tokenizer
):
    batches = corpus_pipeline.run(spark, folder, output).collect()
    assert {row.doc_id for row in batches} == {*range(11), 40, 41}
    release = get_latest_release(spark, output)
    assert sorted(release.read_table("batches").collect()) == sorted(batches)
    cleaned_texts = dict(
        release.read_table("documents").select("doc_id", "text").collect()
    )
    assert {
        row.doc_id: tokenizer.decode(row.input_ids[: row.n_tokens]) for row in batches
    } == cleaned_texts
    assert cleaned_texts[41] == " ".join(random_words(41, 100))


@pytest.mark.parametrize(
    "name, n_left",
    [
        ("language_id", 12),
        ("near_duplicates", 7),
        ("substring_dedup", 8),
        ("decontamination", 12),
        ("packing", 8 + 49),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, n_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (*row, None, None, None)
        for row in [*EDGE_CASE_ROWS, (1, "start" + " word" * 200_000)]
    ]
    assert [
        stage(spark, table(spark, input_rows, DOCUMENTS_SCHEMA), folder).count()
        for input_rows in (rows, [])
    ] == [n_left, 0]
