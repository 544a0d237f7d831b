"""Fuzzy lexicon lookup by Levenshtein distance."""

from collections.abc import Mapping

# The (trie node, minimum edit distance) pairs reachable from the input consumed so far.
AutomatonState = frozenset[tuple[int, int]]

_DEAD, _START = 0, 1
_STATE_CACHE_SIZE = 100_000


class FuzzyLexicon:
    """Fuzzy matcher that intersects a word's Levenshtein automaton with a trie of terms.

    ``allowed_edits`` maps each term to its maximum edit distance. A trie branch is pruned once it
    exceeds the limit of every term below it, so most words are rejected after a few characters.
    Transitions are cached, lazily building a DFA over the states that the input actually visits.
    """

    def __init__(self, allowed_edits: Mapping[str, int]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budget = [max(allowed_edits.values(), default=0)]
        self._terms: dict[int, tuple[str, int]] = {}
        for term, max_edits in allowed_edits.items():
            self._insert(term, max_edits)
        self._forget()

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the nearest term within its edit limit, or None.

        Ties are broken lexicographically.
        """
        if len(self._reaches) > _STATE_CACHE_SIZE:
            self._forget()
        state_id, transitions = _START, self._steps
        for char in word:
            next_id = transitions[state_id].get(char)
            if next_id is None:
                next_id = self._state_of(self._step(self._reaches[state_id], char))
                transitions[state_id][char] = next_id
            if next_id == _DEAD:
                return None
            state_id = next_id
        state = self._reaches[state_id]
        terms = self._terms
        candidates = ((edits, *terms[node]) for node, edits in state if node in terms)
        return min(
            ((edits, term) for edits, term, limit in candidates if edits <= limit),
            default=None,
        )

    def _forget(self) -> None:
        self._states: dict[AutomatonState, int] = {}
        self._reaches: list[AutomatonState] = []
        self._steps: list[dict[str, int]] = []
        self._state_of(frozenset())
        self._state_of(self._with_omissions([(0, 0)]))

    def _state_of(self, state: AutomatonState) -> int:
        if state not in self._states:
            self._states[state] = len(self._reaches)
            self._reaches.append(state)
            self._steps.append({})
        return self._states[state]

    def _insert(self, term: str, max_edits: int) -> None:
        node = 0
        for char in term:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budget.append(0)
            self._budget[node] = max(self._budget[node], max_edits)
        self._terms[node] = term, max_edits

    def _step(self, state: AutomatonState, char: str) -> AutomatonState:
        """Return the state after consuming ``char`` as a match, substitution or insertion."""
        candidates = []
        for node, edits in state:
            children = self._children[node]
            if char in children:
                candidates.append((children[char], edits))
            if edits < self._budget[node]:
                candidates.extend(
                    (target, edits + 1) for target in (node, *children.values())
                )
        return self._with_omissions(candidates)

    def _with_omissions(self, candidates: list[tuple[int, int]]) -> AutomatonState:
        """Expand ``candidates`` with deletions (the epsilon closure), within the edit budget."""
        min_edits: dict[int, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    candidates.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        return frozenset(min_edits.items())
