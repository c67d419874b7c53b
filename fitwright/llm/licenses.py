"""Rule-based license detection using column expressions, without a shuffle.

Text is normalized to lowercase words separated by single spaces. A rule's regex runs only if the text contains one of
its keywords. Overlaps are then resolved in a single pass: a match contained in another is suppressed, and for partial
overlaps the earlier rule takes priority.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    array_prepend,
    array_remove,
    arrays_overlap,
    col,
    concat,
    flatten,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from fitwright.llm.frames import bind, select_texts
from fitwright.llm.license_rules import RULES, Rule

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Markers for the start and end of a match. Both are separators, so they never occur inside a word.
_OPEN, _CLOSE = "<", ">"
_RULE_SCHEMA = "struct<rule: int, label: string, keywords: array<string>, pattern: string, confidence: double>"
_DETECTIONS_SCHEMA = "array<struct<first_word: bigint, last_word: bigint, rule: int, label: string, confidence: double>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect license statements in each document.

    Returns ``doc_id``, ``n_words``, all ``matches``, the ``detections`` left after overlap resolution, their sorted
    distinct ``labels``, and ``score`` (their highest confidence, or 0). Each match has zero-based ``first_word`` and
    ``last_word`` positions, a ``rule`` index, a ``label`` and a ``confidence``. Words are runs of ASCII letters, digits
    and non-ASCII characters; only A-Z are lowercased.

    Null or empty texts have no words or matches. If two matches have the same span, the earlier rule takes priority.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    normalized_text = translate(
        "text", _CAPITALS + _SEPARATORS, _CAPITALS.lower() + " " * len(_SEPARATORS)
    )

    def scan_words(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            _match_rules(words, rules).alias("matches"),
        )

    # Use a generator so that Spark scans each text once, no matter how often the results are referenced.
    scan_expr = inline(
        transform(array(array_remove(split(normalized_text, " "), "")), scan_words)
    )
    scanned = select_texts(docs).select("doc_id", scan_expr)
    return scanned.withColumn(
        "detections", _resolve_overlaps(col("matches"))
    ).selectExpr(
        "*",
        "array_sort(array_distinct(detections.label)) AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    rule_records = [
        rule._asdict() | {"rule": index, "pattern": f" ({rule.pattern})(?![^ ])"}
        for index, rule in enumerate(rules)
    ]
    all_rules = from_json(lit(json.dumps(rule_records)), f"array<{_RULE_SCHEMA}>")
    all_keywords = split(
        lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))), " "
    )

    def apply_rules(keywords: Column) -> Column:
        candidate_rules = F.filter(
            all_rules, lambda rule: arrays_overlap(rule["keywords"], keywords)
        )
        normalized_text = concat(lit(" "), array_join(words, " "))
        matches = bind(
            normalized_text,
            lambda text: flatten(
                transform(candidate_rules, lambda rule: _find_match_spans(text, rule))
            ),
        )
        return when(size(keywords) > 0, matches.cast(_DETECTIONS_SCHEMA)).otherwise(
            array().cast(_DETECTIONS_SCHEMA)
        )

    return bind(array_intersect(words, all_keywords), apply_rules)


def _find_match_spans(text: Column, rule: Column) -> Column:
    """Find the word spans that match a rule by wrapping each match in markers and locating the marked words."""

    def extract_spans(words: Column) -> Column:
        starts = array_compact(
            transform(words, lambda word, i: when(word.startswith(_OPEN), i - 1))
        )
        ends = array_compact(
            transform(words, lambda word, i: when(word.endswith(_CLOSE), i - 1))
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(
                start, end, rule["rule"], rule["label"], rule["confidence"]
            ),
        )

    def parse_markers(marked_text: Column) -> Column:
        return when(
            marked_text.contains(_OPEN), bind(split(marked_text, " "), extract_spans)
        ).otherwise(array())

    return bind(
        regexp_replace(text, rule["pattern"], lit(f" {_OPEN}$1{_CLOSE}")), parse_markers
    )


def _sweep_overlaps(overlapping: Column) -> Column:
    """Resolve overlaps left to right, longest first. Accepted matches are disjoint, so only the last can conflict."""

    def merge_match(acc: Column, match: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        should_replace = (match["last_word"] > last["last_word"]) & (
            match["rule"] < last["rule"]
        )
        return (
            when(
                last.isNull() | (match["first_word"] > last["last_word"]),
                array_append(acc, match),
            )
            .when(should_replace, array_append(F.slice(acc, 1, size(acc) - 1), match))
            .otherwise(acc)
        )

    return aggregate(overlapping, array().cast(_DETECTIONS_SCHEMA), merge_match)


def _cluster_overlapping_matches(matches: Column) -> Column:
    """Split sorted matches into disjoint clusters wherever a match starts after all previous matches have ended."""

    def find_boundaries(ends: Column) -> Column:
        boundaries = transform(
            matches, lambda match, i: when(get(ends, i - 1) < match["first_word"], i)
        )
        return array_compact(boundaries)

    def split_matches(boundaries: Column) -> Column:
        starts = array_prepend(boundaries, 0)
        ends = array_append(boundaries, size(matches))
        return zip_with(
            starts, ends, lambda start, end: F.slice(matches, start + 1, end - start)
        )

    return bind(bind(sort_array(matches["last_word"]), find_boundaries), split_matches)


def _resolve_overlaps(matches: Column) -> Column:
    """Return non-overlapping detections, resolved per cluster because Spark copies the accumulator at every step."""
    keyed_matches = transform(
        matches,
        lambda match: struct(
            match["first_word"],
            -match["last_word"],
            match["rule"],
            match.alias("match"),
        ),
    )
    return flatten(
        transform(
            bind(sort_array(keyed_matches)["match"], _cluster_overlapping_matches),
            _sweep_overlaps,
        )
    )
