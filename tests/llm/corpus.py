"""Synthetic corpora for testing the corpus operators."""

import random
import re
import string

from fitwright.workspace import local_table

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null and duplicate IDs, duplicate rows, and texts that are null, empty, whitespace-only or hard to tokenize.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "twice the very same row of words"),
    (9006, "twice the very same row of words"),
    (9006, "the same id with another text"),
    (None, "a text that has no id at all"),
    (None, None),
    (-7, "no break É é İ 😀 \x00 nul\x00 nul\n\n\n123 ..."),
]
CONFLICTING_COLUMNS = [
    "count",
    "node",
    "root",
    "size",
    "digest",
    "bundle",
    "row",
    "row_id",
    "unique",
    "score",
    "a.b",
    "carried",
]


def table(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns whose names collide with operators' internal columns."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        local_table(spark, rows, schema).repartition(3).selectExpr("*", *extra_columns)
    )


def vocabulary(alphabet: str, size: int) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(size)]


WORDS = vocabulary("abcdefghijklmnoprstuvwé", 3000)


def random_words(seed, n_words: int, words=WORDS) -> list[str]:
    return random.Random(seed).choices(words, k=n_words)


def apply_random_edits(words: list[str], seed, n_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(WORDS)
    return words


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
