"""Finite-state machines for finding pairs of vocabulary words at edit distance one."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

# One-edit transducer states. Right after an insertion, the state is the inserted letter. All but UNEDITED are final.
UNEDITED, EDITED = "unedited", "edited"
EPSILON = ""


class Acceptor(NamedTuple):
    """A deterministic finite automaton with integer states."""

    initial: int
    arcs: list[dict[str, int]]
    final: list[bool]


class Transducer(NamedTuple):
    """An acyclic finite-state transducer. Each arc is (input label, output label, next state)."""

    initial: tuple
    arcs: dict[tuple, list[tuple[str, str, tuple]]]
    final: set[tuple]


def minimal_acceptor(words: Iterable[str]) -> Acceptor:
    """Build the minimal acceptor for exactly these words (Daciuk, Mihov, Watson and Watson, 2000).

    Words are added in sorted order, so states off the next word's path are frozen and merged with equivalents at once.
    """
    register: dict[tuple, int] = {}
    pending_arcs, pending_final, previous_word = [[]], [False], ""

    def register_state() -> int:
        return register.setdefault(
            (tuple(pending_arcs.pop()), pending_final.pop()), len(register)
        )

    def minimize_suffix(suffix: str) -> None:
        for letter in reversed(suffix):
            state = register_state()
            pending_arcs[-1].append((letter, state))

    for word in sorted(words):
        prefix_length = len(commonprefix((previous_word, word)))
        minimize_suffix(previous_word[prefix_length:])
        pending_arcs += ([] for _ in word[prefix_length:])
        pending_final += [False] * (len(word) - prefix_length)
        pending_final[-1], previous_word = True, word
    minimize_suffix(previous_word)
    initial = register_state()
    return Acceptor(
        initial, [dict(arcs) for arcs, _ in register], [final for _, final in register]
    )


def one_edit_arcs(
    state: str, in_labels: Collection[str], out_labels: Collection[str]
) -> Iterator[tuple[str, str, str]]:
    """Yield the one-edit transducer's outgoing arcs from ``state``, restricted to the given labels.

    Each word pair at edit distance one has exactly one path: it inserts rather than deletes, substitutes a letter only
    with one that sorts later, and extends a run of identical letters only at its end.
    """
    for label in in_labels:
        if label in out_labels and label != state:
            yield label, label, UNEDITED if state == UNEDITED else EDITED
    if state == UNEDITED:
        for out_label in out_labels:
            yield EPSILON, out_label, out_label
            yield from (
                (in_label, out_label, EDITED)
                for in_label in in_labels
                if in_label < out_label
            )


def compose_with_one_edit(acceptor: Acceptor) -> Transducer:
    """Compose the one-edit transducer with the acceptor on both sides, and prune dead states."""
    initial = acceptor.initial, UNEDITED, acceptor.initial
    incoming_arcs = {initial: []}
    stack = [initial]
    final = set()
    while stack:
        upper, edit, lower = state = stack.pop()
        if edit != UNEDITED and acceptor.final[upper] and acceptor.final[lower]:
            final.add(state)
        upper_arcs = acceptor.arcs[upper]
        lower_arcs = acceptor.arcs[lower]
        for in_label, out_label, next_edit in one_edit_arcs(
            edit, upper_arcs, lower_arcs
        ):
            target = (
                upper if in_label == EPSILON else upper_arcs[in_label],
                next_edit,
                lower_arcs[out_label],
            )
            if target not in incoming_arcs:
                incoming_arcs[target] = []
                stack.append(target)
            incoming_arcs[target].append((state, in_label, out_label))

    arcs, stack = defaultdict(list), list(final)
    while stack:
        target = stack.pop()
        for state, in_label, out_label in incoming_arcs[target]:
            if state not in arcs and state not in final:
                stack.append(state)
            arcs[state].append((in_label, out_label, target))
    return Transducer(initial, dict(arcs), final)


def accepted_pairs(transducer: Transducer) -> Iterator[tuple[str, str]]:
    """Yield the input and output strings of each accepting path."""
    in_labels, out_labels = [], []
    stack = [(0, EPSILON, EPSILON, transducer.initial)]
    while stack:
        depth, in_label, out_label, state = stack.pop()
        in_labels[depth:], out_labels[depth:] = [in_label], [out_label]
        if state in transducer.final:
            yield "".join(in_labels), "".join(out_labels)
        stack += ((depth + 1, *arc) for arc in transducer.arcs.get(state, ()))
