import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.jobs import license_report
from fitwright.llm.license_rules import RULES, parse_rules
from fitwright.llm.licenses import scan_licenses
from fitwright.workspace import local_table
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, sort_rows, random_words, table
from tests.support.compare import get_physical_plan

# Synthetic license notices and their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License, Version 2.0; see http://www.apache.org/licenses/LICENSE-2.0": [
        "apache-2.0"
    ],
    "Lesser General Public\n * License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License": ["agpl"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Dual-licensed: GPLv3 or the 3-clause BSD licence": [
        "bsd-3-clause",
        "dual-license",
        "gpl-3.0",
    ],
    "This is not released under the MIT License.": ["denied"],
    "Copyright (c) 2020 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Please submit licenses to the general public. Mit freundlichen Grüßen, ÉMIT license": [],
}


def split_words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(text) -> list[tuple]:
    """Match every rule against the text without the keyword prefilter."""
    normalized = " " + " ".join(split_words(text))
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" ({rule.pattern})(?![^ ])", normalized)
    )


@pytest.mark.parametrize("first", range(0, len(RULES), 25))
@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_every_match_contains_a_rule_keyword(first, data):
    for rule in RULES[first : first + 25]:
        assert set(rule.keywords) & set(
            data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
        ), rule


def test_specific_detections_suppress_nested_matches(spark):
    result_df = scan_licenses(
        local_table(spark, enumerate(NOTICES), "doc_id bigint, text string")
    )
    assert [row.labels for row in result_df.collect()] == list(NOTICES.values())
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_priority_resolves_partial_overlaps_and_ties(spark):
    rules = parse_rules(
        "[0.9]\nfirst b b c\nsame b b c\n[0.5]\nleft a a b\nright d c d\nouter x x a b c d\nlast e d e"
    )
    rows = scan_licenses(
        table(spark, [(1, "a b c d e"), (2, "x a b c d"), (3, "a b a b")]), rules
    ).collect()
    assert [
        ([detection[3] for detection in row.detections], row.score)
        for row in sorted(rows)
    ] == [
        (["first", "last"], 0.9),
        (["outer"], 0.5),
        (["left", "left"], 0.5),
    ]


def test_keyword_prefilter_preserves_all_matches(spark):
    rows = [
        (seed, " ".join(random_words(seed, 6, [*NOTICES, "é", "--"])))
        for seed in range(40)
    ] + EDGE_CASE_ROWS
    rows += [(99, " ".join(random_words("long", 40_000)) + " MIT license," * 300)]
    results = scan_licenses(table(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_words, sorted(match[:3] for match in row.matches))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(split_words(text)), reference_matches(text))
        for doc_id, text in rows
    )
    assert scan_licenses(table(spark, [])).count() == 0


def test_handles_document_with_many_repeated_notices(spark):
    result_df = scan_licenses(
        spark.range(1).selectExpr(
            "id AS doc_id", "repeat('Apache License 2.0; ', 50000) AS text"
        )
    )
    counts_df = result_df.selectExpr("size(matches)", "size(detections)", "labels")
    assert counts_df.first() == (100_000, 50_000, ["apache-2.0"])


def test_job_counts_all_literal_license_mentions(spark, corpus, documents):
    phrases = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    report_by_id = {row.doc_id: row for row in license_report(spark, corpus).collect()}
    for doc in documents:
        words, row = tuple(split_words(doc["text"])), report_by_id[doc["doc_id"]]
        mentions = [(i, phrase) for phrase in phrases for i in range(len(words))]
        mentions = {
            i: phrases[phrase]
            for i, phrase in mentions
            if words[i : i + len(phrase)] == phrase
        }
        labels = sorted(set(mentions.values()))
        first = min(mentions, default=None)
        last = max(mentions, default=None)
        assert row[1:6] == (len(words), len(mentions), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
