"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with a trie."""

from collections.abc import Sequence

_DEAD, _START = 0, 1
_MAX_STATES = 100_000

# Pairs of (trie node, edit distance between the input consumed so far and the node's prefix).
_Positions = tuple[tuple[int, int], ...]


class LexiconAutomaton:
    """Accepts words within a term's allowed number of insertions, deletions and substitutions.

    Terms share common prefixes in the trie, so a single state represents the automata of all terms.
    States and transitions are built lazily and cached, after which each character costs one lookup.
    Matching stops early at the first character that leaves no term reachable.
    """

    def __init__(self, terms: Sequence[str], allowed_edits: Sequence[int]):
        self._allowed = list(allowed_edits)
        self._children: list[dict[str, int]] = [{}]
        # Maximum edit distance allowed by any term in each node's subtree.
        self._reach = [max(allowed_edits, default=0)]
        self._term_at: dict[int, int] = {}
        for term_index, term in enumerate(terms):
            node = 0
            for char in term:
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                    self._reach.append(0)
                node = self._children[node][char]
                self._reach[node] = max(self._reach[node], self._allowed[term_index])
            self._term_at.setdefault(node, term_index)
        self._forget_states()

    def _forget_states(self) -> None:
        self._numbers: dict[_Positions, int] = {}
        self._positions: list[_Positions] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[tuple[int, int] | None] = []
        self._state_of([])
        self._state_of([(0, 0)])

    def _state_of(self, stack: list[tuple[int, int]]) -> int:
        """Get or create the state for the given positions and their epsilon closure (skipped term characters)."""
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._reach[node] + 1):
                min_edits[node] = edits
                if edits < self._reach[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        positions = tuple(sorted(min_edits.items()))
        if positions not in self._numbers:
            self._numbers[positions] = len(self._positions)
            self._positions.append(positions)
            self._moves.append({})
            matches = (
                (edits, self._term_at[node])
                for node, edits in positions
                if node in self._term_at
            )
            self._matches.append(
                min(
                    (match for match in matches if match[0] <= self._allowed[match[1]]),
                    default=None,
                )
            )
        return self._numbers[positions]

    def _add_move(self, state: int, char: str) -> int:
        next_positions = []
        for node, edits in self._positions[state]:
            children = self._children[node]
            if edits < self._reach[node]:
                next_positions += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
            if char in children:
                next_positions.append((children[char], edits))
        self._moves[state][char] = self._state_of(next_positions)
        return self._moves[state][char]

    def closest(self, word: str) -> tuple[int, int] | None:
        """Return (edit distance, term index) for the closest match, or None. Ties go to the lowest index."""
        if len(self._moves) > _MAX_STATES:
            self._forget_states()
        state, transitions = _START, self._moves
        for char in word:
            try:
                state = transitions[state][char]
            except KeyError:
                state = self._add_move(state, char)
            if state == _DEAD:
                return None
        return self._matches[state]
