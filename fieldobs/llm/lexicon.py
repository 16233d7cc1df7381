"""Fuzzy matching of words against a lexicon.

The terms are stored in a trie, which is intersected with a Levenshtein automaton: a state is the set of trie nodes
reachable from the input so far, each with its minimum edit distance (Schulz and Mihov 2002). States are built
lazily and cached, after which each character costs one transition table lookup. Substituting a look-alike digit
or symbol for a letter (leetspeak) does not count as an edit.
"""

import sys
from collections.abc import Sequence

import numpy as np

from fieldobs.llm.arrays import Spans

# Trailing wildcard that matches any suffix of one or more characters. A term ending in it is a stem.
STEM_MARK = "*"

NO_MATCH = -1

# Maps digits and symbols to the letters they commonly replace.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

_DEAD, _START = 0, 1
_UNKNOWN = -1

# The state cache is reset once it exceeds this size. Rebuilding it takes time but does not affect the results.
_MOST_STATES = 200_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms allow fewer edits to avoid false positives."""
    length = len(term.removesuffix(STEM_MARK))
    return (length >= 4) + (length >= 9)


class LexiconMatcher:
    def __init__(self, terms: Sequence[str]) -> None:
        self._terms = list(terms)
        alphabet = sorted({*"".join(terms), *LOOK_ALIKES})
        self._symbols = len(alphabet) + 1
        self._symbol_of = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbol_of[list(map(ord, alphabet))] = np.arange(1, self._symbols)
        equivalents = [
            "",
            *(character + LOOK_ALIKES.get(character, "") for character in alphabet),
        ]
        self._read_as = [
            {int(self._symbol_of[ord(character)]) for character in group}
            for group in equivalents
        ]

        self._children: list[dict[int, int]] = [{}]
        self._budgets = [0]
        self._term_at: dict[int, int] = {}
        self._ending_after: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._add(term_id, term)
        self._forget_states()

    def match(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term, or ``NO_MATCH``, and the edit distance.

        Words are spans of code points. Ties go to the first term in the lexicon.
        """
        if len(self._states) > _MOST_STATES:
            self._forget_states()
        final_states = np.full(len(words), _DEAD)
        word_indices = np.arange(len(words))
        offsets = words.starts
        states = np.full(len(words), _START)
        while len(word_indices):
            states = self._advance(states, self._symbol_of[words.data[offsets]])
            offsets = offsets + 1
            at_end = offsets == words.ends[word_indices]
            final_states[word_indices[at_end]] = states[at_end]
            active = np.flatnonzero(~at_end & (states != _DEAD))
            word_indices = word_indices[active]
            offsets = offsets[active]
            states = states[active]
        edits, term_ids = np.array(self._nearest).T
        return term_ids[final_states], edits[final_states]

    def _add(self, number: int, term: str) -> None:
        node, max_edits = 0, allowed_edits(term)
        self._budgets[node] = max(self._budgets[node], max_edits)
        for character in term.removesuffix(STEM_MARK):
            symbol = int(self._symbol_of[ord(character)])
            if symbol not in self._children[node]:
                self._children[node][symbol] = self._new_node()
            node = self._children[node][symbol]
            self._budgets[node] = max(self._budgets[node], max_edits)
        if term.endswith(STEM_MARK):
            # On any character, a stem transitions to its own wildcard node, which then loops back to itself.
            wildcard_node = self._new_node()
            self._ending_after[node] = self._ending_after[wildcard_node] = wildcard_node
            node, self._budgets[wildcard_node] = wildcard_node, max_edits
        self._term_at.setdefault(node, number)

    def _new_node(self) -> int:
        self._children.append({})
        self._budgets.append(0)
        return len(self._children) - 1

    def _forget_states(self) -> None:
        self._states: list[dict[int, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._nearest: list[tuple[int, int]] = []
        self._table = np.full(2 * self._symbols, _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        cells = states.astype(np.intp) * self._symbols + symbols
        for cell in np.unique(cells[self._table[cells] == _UNKNOWN]).tolist():
            next_state = self._following(*divmod(cell, self._symbols))
            self._table[cell] = next_state
        return self._table[cells]

    def _following(self, state: int, symbol: int) -> int:
        frontier, equivalents = [], self._read_as[symbol]
        for node, edits in self._states[state].items():
            children = self._children[node]
            frontier.append((node, edits + 1))
            if node in self._ending_after:
                frontier.append((self._ending_after[node], edits))
            if edits < self._budgets[node]:
                frontier += [
                    (child, edits + (label not in equivalents))
                    for label, child in children.items()
                ]
            else:
                frontier += [
                    (children[label], edits)
                    for label in equivalents
                    if label in children
                ]
        return self._state_of(frontier)

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for the epsilon closure (skipping term characters) of the (node, edits) pairs."""
        state: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < state.get(node, self._budgets[node] + 1):
                state[node] = edits
                if edits < self._budgets[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
                if node in self._ending_after:
                    frontier.append((self._ending_after[node], edits + 1))
        state_id = self._numbers.setdefault(frozenset(state.items()), len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            candidates = [
                (edits, self._term_at[node])
                for node, edits in state.items()
                if node in self._term_at
            ]
            matches = [
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= allowed_edits(self._terms[term_id])
            ]
            self._nearest.append(min(matches, default=(0, NO_MATCH)))
            if len(self._table) < len(self._states) * self._symbols:
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return state_id
