"""Fuzzy matching of words against a lexicon, within a bounded edit distance.

The Levenshtein automata of all terms run simultaneously on the lexicon's trie, so a common prefix
is processed once. A state of this product automaton maps trie nodes to their minimum edit distance.
States and transitions are computed lazily and cached in a table, after which a word costs one
lookup per character, and most words reach the dead state within a few characters.

Based on Schulz and Mihov, "Fast string correction with Levenshtein automata", 2002.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from rosterline.llm.words import TokenizedBatch

# The transition cache is reset before the next batch once it exceeds this many entries.
TABLE_MOVES = 1 << 22

_UNKNOWN, _DEAD = -1, 0

type State = tuple[tuple[int, int], ...]


class Matches(NamedTuple):
    """Parallel arrays with the word index, term index and edit distance of each match."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


class FuzzyTrie:
    """A trie of terms, each with its own maximum Levenshtein distance."""

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self.terms = list(max_edits_by_term)
        alphabet = sorted(set(map(ord, "".join(self.terms))))
        # Symbol 0 represents any character outside the terms' alphabet.
        self._symbol_of = np.zeros(max(alphabet, default=0) + 2, np.intp)
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._symbols = len(alphabet) + 1

        self._children: list[dict[int, int]] = [{}]
        self._budget = [max(max_edits_by_term.values(), default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        for term_id, (term, max_edits) in enumerate(max_edits_by_term.items()):
            node = 0
            for symbol in self._symbol_of[list(map(ord, term))].tolist():
                node = self._children[node].setdefault(symbol, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._budget.append(0)
                self._budget[node] = max(self._budget[node], max_edits)
            self._ends[node] = term_id, max_edits
        self._forget()

    def match(self, words: TokenizedBatch) -> Matches:
        """Return the closest matching term for each word, if any. Ties go to the earlier term."""
        if self._moves.size > TABLE_MOVES:
            self._forget()
        final_states = np.full(len(words.starts), _DEAD)
        active = np.arange(len(final_states))
        pos = words.starts
        states = np.full(len(final_states), self._start)
        while len(active):
            states = self._advance(
                states, self._symbol_of.take(words.codes[pos], mode="clip")
            )
            ended = pos + 1 == words.ends[active]
            final_states[active[ended]] = states[ended]
            pending = ~ended & (states != _DEAD)
            active = active[pending]
            pos = pos[pending] + 1
            states = states[pending]
        edits, term_ids = np.array(self._nearest).T
        matched = np.flatnonzero(term_ids[final_states] >= 0)
        return Matches(
            matched, term_ids[final_states[matched]], edits[final_states[matched]]
        )

    def _forget(self) -> None:
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._nearest: list[tuple[int, int]] = []
        self._moves = np.full((2, self._symbols), _UNKNOWN, np.int32)
        self._number([])
        self._start = self._number([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        transitions = states * self._symbols + symbols
        for index in np.unique(
            transitions[self._moves.take(transitions) == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(index, self._symbols)
            next_state = self._number(self._read(self._states[state], symbol))
            self._moves[state, symbol] = next_state
        return self._moves.take(transitions)

    def _read(self, state: State, symbol: int) -> list[tuple[int, int]]:
        """Return the (node, edits) pairs a symbol reaches by match, insertion or substitution."""
        successors = []
        for node, edits in state:
            children = self._children[node]
            if symbol in children:
                successors.append((children[symbol], edits))
            if edits < self._budget[node]:
                successors += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
        return successors

    def _number(self, frontier: list[tuple[int, int]]) -> int:
        """Return the state ID for these nodes and their closure under deletions, adding it if new."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = [
                (edits, *self._ends[node])
                for node, edits in state
                if node in self._ends
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            ]
            self._nearest.append(min(matches, default=(0, -1)))
            if len(self._states) > len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
        return self._numbers[state]
