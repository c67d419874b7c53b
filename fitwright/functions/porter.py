"""Porter stemmer, exactly as published in M. F. Porter, "An algorithm for suffix stripping" (1980)."""

import re

# Rule tables from the paper, mapping each suffix to its replacement.
_STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_MAX_SUFFIX_LENGTH = 7
_STEMMABLE = re.compile("[a-z]{3,}")


def _cv_pattern(word: str) -> str:
    """Return the word's consonant (c) and vowel (v) pattern. A y counts as a vowel when it follows a consonant."""
    pattern, previous = [], "v"
    for letter in word:
        previous = (
            "v" if letter in "aeiou" or (letter == "y" and previous == "c") else "c"
        )
        pattern.append(previous)
    return "".join(pattern)


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the longest matching suffix rule if the remaining stem's measure is at least ``min_measure``."""
    for suffix_start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word)):
        suffix = word[suffix_start:]
        if suffix in rules:
            base = word[:suffix_start]
            rule_applies = _measure(base) >= min_measure and (
                suffix != "ion" or base.endswith(("s", "t"))
            )
            return base + rules[suffix] if rule_applies else word
    return word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short(base):
        return base + "e"
    has_double_consonant = base[-2:] == base[-1] * 2 and _cv_pattern(base).endswith("c")
    return base[:-1] if has_double_consonant and base[-1] not in "lsz" else base


def stem(word: str) -> str:
    """Return the stem of a word of three or more letters a-z. Any other string is returned unchanged."""
    if not _STEMMABLE.fullmatch(word):
        return word
    word = _strip_participle(_replace_suffix(word, _STEP_1A, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((_STEP_2, 1), (_STEP_3, 1), (_STEP_4, 2)):
        word = _replace_suffix(word, rules, min_measure)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
