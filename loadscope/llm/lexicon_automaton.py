"""A lexicon that also accepts misspelled words, compiled to one automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: What a word can be: none of the terms, a term with one slip, a word that
#: begins with a known stem, or a term itself.
NONE, SLIP, STEM, TERM = range(4)


@dataclass(frozen=True)
class Automaton:
    """Steps between states by byte, and what a word is that ends in a state."""

    letter: np.ndarray
    step: np.ndarray
    means: np.ndarray

    def read(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """What each word is. All words advance together, a byte at a time;
        those that can no longer become a term drop out."""
        out = np.zeros(len(begin), np.int8)
        left, state, at = np.arange(len(begin)), np.ones(len(begin), np.int32), begin.copy()
        while len(left):
            over = at >= end[left]
            out[left[over]] = self.means[state[over]]
            left, state, at = left[~over], state[~over], at[~over]
            state = self.step[state, self.letter[data[at]]]
            alive = state > 0
            left, state, at = left[alive], state[alive], at[alive] + 1
        return out


def compile_lexicon(terms: list[bytes], stems: list[bytes], slips_from: int = 5) -> Automaton:
    """Intersect Levenshtein automata for one edit with a trie of the lexicon.

    A state is a set of trie nodes with the edits spent to reach them, so all
    terms are followed at once and share their beginnings. Terms of at least
    ``slips_from`` bytes may have one byte missing, added or changed; stems
    must stand unchanged at the beginning of a word. State 0 is the dead end,
    state 1 the start.
    """
    children: list[dict[int, int]] = [{}]
    is_term, is_stem, bends = [False], [False], [False]

    def insert(word: bytes, stem: bool) -> None:
        node = 0
        for c in word:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                for marks in (is_term, is_stem, bends):
                    marks.append(False)
            node = children[node][c]
            bends[node] |= not stem and len(word) >= slips_from
        (is_stem if stem else is_term)[node] = True
        bends[0] |= not stem and len(word) >= slips_from

    for word in terms:
        insert(word, False)
    for word in stems:
        insert(word, True)
    long_term = [False] * len(children)
    for word in terms:
        if len(word) >= slips_from:
            node = 0
            for c in word:
                node = children[node][c]
            long_term[node] = True

    def closed(pairs: dict[int, int]) -> frozenset:
        """Add the nodes that a missing byte leads to."""
        out = dict(pairs)
        for node, edits in pairs.items():
            if edits == 0:
                for child in children[node].values():
                    if bends[child]:
                        out.setdefault(child, 1)
        return frozenset(out.items())

    known = sorted({c for word in [*terms, *stems] for c in word})
    letter = np.zeros(256, np.int64)
    for i, c in enumerate(known):
        letter[c] = i + 1
        if 97 <= c <= 122:
            letter[c - 32] = i + 1
    found = "stem"
    start = closed({0: 0})
    states = {None: 0, start: 1, found: 2}
    step = [[0] * (len(known) + 1), None, [2] * (len(known) + 1)]
    todo = [start]
    while todo:
        state = todo.pop()
        row = []
        for c in [None, *known]:
            after: dict[int, int] = {}
            for node, edits in state:
                moves = [(children[node][c], edits)] if c in children[node] else []
                if edits == 0:
                    moves += [(child, 1) for child in children[node].values() if bends[child]]
                    moves += [(node, 1)] if bends[node] else []
                for to, cost in moves:
                    after[to] = min(cost, after.get(to, 9))
            if any(is_stem[n] and e == 0 for n, e in after.items()):
                row.append(2)
                continue
            key = closed(after) if after else None
            if key not in states:
                states[key] = len(states)
                step.append(None)
                todo.append(key)
            row.append(states[key])
        step[states[state]] = row
    means = np.zeros(len(states), np.int8)
    means[2] = STEM
    for state, number in states.items():
        if isinstance(state, frozenset):
            if any(is_term[n] and e == 0 for n, e in state):
                means[number] = TERM
            elif any(long_term[n] for n, _ in state):
                means[number] = SLIP
    return Automaton(letter, np.array(step, np.int32), means)
