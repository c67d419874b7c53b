from collections import Counter

import numpy as np
import pytest

from fitwright.functions.porter import stem
from fitwright.functions.text import term_counts
from fitwright.operators import term_weights, topics
from fitwright.operators.tfidf import fit_vocabulary, compute_tfidf_weights
from fitwright.plans import text
from fitwright.sources.releases import get_latest_release
from fitwright.workspace import local_table
from tests.support import language
from tests.support.compare import assert_same, index_by_key, get_physical_plan
from tests.support.numbers import assert_good_clustering
from tests.support.tables import EARLY


@pytest.fixture(scope="module")
def messages(tables):
    return language.distinct_messages(tables)


@pytest.fixture(scope="module")
def patterns(tables):
    return [pattern for _, pattern in language.examples(tables.rows("intent_catalogs"))]


def test_normalize_and_tokenize_match_known_output(spark, own_tables):
    # Synthetic test messages.
    own_tables.add(
        "chat_messages",
        [
            (1, 1, 0, 1, EARLY, "Ponies aren't hopping!"),
            (2, 1, 1, 1, EARLY, "can't 3.50"),
        ],
    )
    normalized = sorted(text.text_normalize(spark, own_tables).collect())
    assert normalized == [(1, "poni ar n't hop", 4), (2, "ca n't 3 50", 4)]
    token_rows = sorted(
        text.text_tokenize(spark, own_tables).filter("message_id = 2").collect()
    )
    assert [row.token for row in token_rows] == ["ca", "n't", "3", ".", "50"]


def test_tfidf_matches_hand_computed_weights(spark):
    texts_df = local_table(
        spark, [(1, "aa bb"), (2, "aa c")], "id int, text string"
    ).withColumn("terms", term_counts("text"))
    weights = index_by_key(
        compute_tfidf_weights(texts_df, ["id"], fit_vocabulary(texts_df, 2)),
        "id",
        "term",
    )
    expected = {(1, "aa"): 0.579739, (1, "bb"): 0.814802, (2, "aa"): 1}
    assert {key: row["weight"] for key, row in weights.items()} == pytest.approx(
        expected, abs=1e-6
    )


def test_tokenize_clean_and_normalize_match_reference(spark, tables, messages):
    tokenized, cleaned, normalized = [], [], []
    for row in messages:
        key = {"message_id": row["message_id"]}
        clean_tokens = language.clean_tokens(row["text"])
        tokenized += [
            key | {"token_pos": pos, "token": token}
            for pos, token in enumerate(language.tokens(row["text"]))
        ]
        cleaned.append(key | {"tokens": clean_tokens})
        normalized.append(
            key
            | {
                "normalized": " ".join(map(stem, clean_tokens)),
                "tokens": len(clean_tokens),
            }
        )
    assert_same(text.text_tokenize(spark, tables), tokenized, "message_id", "token_pos")
    assert_same(text.token_clean(spark, tables), cleaned, "message_id")
    assert_same(text.text_normalize(spark, tables), normalized, "message_id")


def test_corpus_and_pattern_stems_match_reference(spark, tables, patterns):
    documents = [language.split_words(row["text"]) for row in tables.rows("documents")]
    term_freq, doc_freq = (
        Counter(word for words in documents for word in convert(words))
        for convert in (list, set)
    )
    expected_stems = [
        {
            "word": word,
            "stem": stem(word),
            "occurrences": term_freq[word],
            "documents": doc_freq[word],
        }
        for word in term_freq
    ]
    assert_same(text.corpus_stem(spark, tables), expected_stems, "word")

    stem_counts = Counter(
        stem(token) for pattern in patterns for token in language.clean_tokens(pattern)
    )
    expected_vocabulary = [
        {"stem": term, "stem_index": i, "occurrences": stem_counts[term]}
        for i, term in enumerate(sorted(stem_counts))
    ]
    assert_same(text.stem_vocabulary(spark, tables), expected_vocabulary, "stem")


def test_vocabulary_is_saved_and_applied_to_messages(
    spark, tables, patterns, messages, output
):
    vocabulary = {
        term: row | {"term": term, "term_index": index}
        for index, (term, row) in enumerate(
            language.compute_document_frequencies(patterns).items()
        )
    }
    assert_same(text.tfidf_fit(spark, tables, output), vocabulary.values(), "term")
    expected_weights = [
        {
            "message_id": row["message_id"],
            "term": term,
            "term_index": vocabulary[term]["term_index"],
            "weight": weight,
        }
        for row in messages
        for term, weight in language.tfidf_vector(row["text"], vocabulary).items()
    ]
    transformed_df = text.tfidf_transform(spark, tables, output)
    assert get_physical_plan(transformed_df).count("ArrowEvalPython") == 1
    assert_same(transformed_df, expected_weights, "message_id", "term")


def test_corpus_tfidf_and_vocabulary_sizes_match_reference(spark, tables):
    documents = tables.rows("documents")
    vocabulary = language.compute_document_frequencies(
        [row["text"] for row in documents]
    )
    weights = []
    counts_by_lang = {}
    for row in documents:
        counts = language.terms(row["text"])
        counts_by_lang.setdefault(
            "unknown" if row["lang"] is None else row["lang"], []
        ).append(counts)
        for term, weight in language.tfidf_vector(row["text"], vocabulary).items():
            weights.append(
                {
                    "doc_id": row["doc_id"],
                    "term": term,
                    "occurrences": counts[term],
                    "weight": weight,
                }
            )
    assert_same(text.corpus_tfidf(spark, tables), weights, "doc_id", "term")

    sizes = index_by_key(text.vocabulary_size_approx(spark, tables), "lang")
    assert sizes.keys() == counts_by_lang.keys()
    for lang, docs in counts_by_lang.items():
        assert (sizes[lang]["documents"], sizes[lang]["total_terms"]) == (
            len(docs),
            sum(map(Counter.total, docs)),
        )
        assert sizes[lang]["distinct_terms"] == pytest.approx(
            len(set().union(*docs)), rel=0.02
        )


def test_reports_out_of_vocabulary_terms(spark, tables, patterns, messages):
    vocabulary = language.compute_document_frequencies(patterns)
    postings_by_term = {}
    for row in messages:
        for term, count in language.terms(row["text"]).items():
            postings_by_term.setdefault(term, []).append((row["conv_id"], count))
    expected = [
        {
            "term": term,
            "occurrences": sum(count for _, count in postings),
            "messages": len(postings),
            "conversations": len(dict(postings)),
        }
        for term, postings in postings_by_term.items()
        if term not in vocabulary
    ]
    assert_same(text.unknown_term_report(spark, tables), expected, "term")


def dense_vectors(texts: list) -> np.ndarray:
    vocabulary = language.compute_document_frequencies(texts)
    term_to_index = {term: index for index, term in enumerate(vocabulary)}
    vectors = np.zeros((len(texts), len(vocabulary)))
    for vector, content in zip(vectors, texts):
        for term, weight in language.tfidf_vector(content, vocabulary).items():
            vector[term_to_index[term]] = weight
    return vectors


def test_topic_clustering_converges_and_writes_report(spark, tables, messages, output):
    assignments = index_by_key(
        text.message_topic_clusters(spark, tables, output), "message_id"
    )
    rows = [assignments.pop(row["message_id"]) for row in messages]
    vectors = dense_vectors([row["text"] for row in messages])
    assert (
        not assignments
        and [row["cluster"] is not None for row in rows] == vectors.any(axis=1).tolist()
    )
    clustered_rows = [row for row in rows if row["sq_distance"] is not None]
    assert_good_clustering(vectors[vectors.any(axis=1)], clustered_rows, 20, fits=3)
    report = get_latest_release(spark, output).read_json("topics")
    assert {topic["cluster"]: topic["size"] for topic in report} == Counter(
        row["cluster"] for row in clustered_rows
    )
    assert all(topic["terms"] for topic in report)


def test_fit_topics_handles_vocabulary_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(term_weights, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(term_weights, "SHARD_CELLS", 15)
    rng = np.random.default_rng(6)
    texts = [
        " ".join(f"w{5 * (index % 3) + offset}" for offset in rng.integers(0, 5, 6))
        for index in range(90)
    ]
    df = local_table(spark, enumerate(texts), "id int, text string")
    assignments = index_by_key(
        topics.fit_topics(df, "text", 3).assign(
            df.withColumn("terms", term_counts("text"))
        ),
        "id",
    )
    assert_good_clustering(
        dense_vectors(texts), [assignments[index] for index in range(90)], 3
    )


def test_rare_messages_get_separate_topics_among_many_near_duplicates(spark):
    common_text_expr = "concat(elt(int(id % 3) + 1, 'hello', 'thanks', 'help'), translate(bin(id), '01', '?!'))"
    df = spark.range(60_017).selectExpr(
        f"if(id < 17, concat('rare', id), {common_text_expr}) AS text"
    )
    model = topics.fit_topics(df, "text", 20)
    [cost] = (
        model.assign(df.withColumn("terms", term_counts("text")))
        .selectExpr("sum(sq_distance)")
        .first()
    )
    assert sorted(model.sizes) == [1] * 17 + [20_000] * 3 and cost == pytest.approx(
        0, abs=1e-6
    )


def test_empty_topic_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        topics,
        "_seed_centroids",
        lambda *_: (np.array([[0.5], [9.0], [9.0]]), np.array([0])),
    )
    df = local_table(
        spark, [(word,) for word in ["aa"] * 3 + ["bb"] * 2 + ["cc"]], "text string"
    )
    assert sorted(topics.fit_topics(df, "text", 3).sizes) == [1, 2, 3]


@pytest.mark.parametrize(
    ("texts", "clusters"),
    [([None, "?"], {None}), (["", "same", "SAME", "other"], {None, 0, 1})],
)
def test_fewer_distinct_messages_than_topics(spark, own_tables, texts, clusters):
    own_tables.add(
        "chat_messages",
        [(index, 1, index, 1, EARLY, content) for index, content in enumerate(texts)],
    )
    assert {
        row.cluster for row in text.message_topic_clusters(spark, own_tables).collect()
    } == clusters
