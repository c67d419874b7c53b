"""License detection rules, in priority order.

Rules are loaded from ``license_rules.txt``. See that file's header comment for the format.
"""

from importlib import resources
from typing import NamedTuple

# Macros expanded in rule patterns.
_PATTERN_MACROS = {
    "@L": "licen[cs]e",
    "@V": "(?:(?:either )?version |v ?)?",
    "@W": "(?:[^ ]+ )",
}


class Rule(NamedTuple):
    """A Java regex matched against whole words, applied only to texts that contain one of its keywords as a word."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the format of ``license_rules.txt``."""
    rules, confidence = [], 1.0
    for line in text.splitlines():
        if line.startswith("["):
            confidence = float(line.strip("[]"))
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(Rule(label, tuple(keywords.split(",")), pattern, confidence))
    return tuple(rules)


RULES = parse_rules(
    (resources.files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
)
