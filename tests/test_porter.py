import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.functions.porter import stem

# Words that exercise every rule in Porter's 1980 paper, with their expected final stems.
EXAMPLES = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss
fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile
analogousli:analog vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis
hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic
formative:form formalize:formal electriciti:electr electrical:electr goodness:good revival:reviv allowance:allow
inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens irritant:irrit
replacement:replac adjustment:adjust dependent:depend adoption:adopt homologou:homolog communism:commun activate:activ
angulariti:angular effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
generalizations:gener oscillators:oscil argument:argument opinion:opinion syzygy:syzygi
"""


@pytest.mark.parametrize(
    ("word", "expected"), [example.split(":") for example in EXAMPLES.split()]
)
def test_published_rules(word, expected):
    assert stem(word) == expected


def test_later_algorithm_revisions_are_not_applied():
    assert [stem(word) for word in ("apology", "possibly", "dying", "says")] == [
        "apologi",
        "possibli",
        "dy",
        "sai",
    ]


@pytest.mark.parametrize(
    "text", ["", "is", "Cats", "cafés", "a_cats", "n't", "2cats", "cats\n"]
)
def test_short_or_non_lowercase_ascii_words_are_unchanged(text):
    assert stem(text) == text


@settings(database=None, deadline=None)
@given(st.text("aeiysdgnltb", min_size=3, max_size=12))
def test_stem_is_non_empty_and_no_longer_than_input(word):
    assert re.fullmatch(f"{word[0]}[a-z]{{0,{len(word) - 1}}}", stem(word))
