"""Executor-side detection of squares (tandem repeats): word sequences that occur twice in a row.

A suffix automaton (Blumer et al., 1985) is built one word at a time. All suffixes of the current
prefix lie on one path of its suffix-link tree, and that path splits into segments whose suffixes
share the same last end position. A link-cut tree (Sleator and Tarjan, 1983) maintains the segments,
so updating the path's end position visits each of them once, in amortised logarithmic time per word.
"""

from array import array
from collections.abc import Hashable, Iterator, Sequence


def _zeros(count: int) -> array:
    return array("i", [0]) * count


class _LastOccurrenceTree:
    """The suffix-link tree, decomposed into paths of states with the same last end position.

    Each path is a splay tree ordered by suffix length. Its root stores the end position in `colour`
    and the state above the path in `parent`. State 0, the empty suffix, is the null sentinel.
    """

    def __init__(self, n_states: int):
        self.parent, self.left, self.right, self.colour = (
            _zeros(n_states) for _ in range(4)
        )

    def insert_above(self, state: int, clone: int) -> None:
        """Insert `clone` directly above the original `state`, whose occurrences it shares."""
        left_child = self.left[clone] = self.left[state]
        self.parent[left_child], self.parent[clone], self.left[state] = (
            clone,
            state,
            clone,
        )

    def access(self, end: int, state: int) -> list[tuple[int, int]]:
        """Link the state of the first `end` words under `state` and set its path's end to `end`.

        Returns the longest state and the previous end position of each segment on the path.
        """
        parent = self.parent
        left = self.left
        right = self.right
        last_end = self.colour
        parent[end], child, segments = state, end, []
        while state:
            if left[parent[state]] == state or right[parent[state]] == state:
                self._splay(state)
            prev_end = last_end[right[state]] = last_end[state]
            segments.append((state, prev_end))
            right[state], child, state = child, state, parent[state]
        last_end[child] = end
        return segments

    def _splay(self, state: int) -> None:
        parents = self.parent
        left = self.left
        right = self.right
        while left[parent := parents[state]] == state or right[parent] == state:
            grandparent = parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == state)
                    else state
                )
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        parents = self.parent
        left = self.left
        right = self.right
        parent = parents[state]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[state]
        opposite_side[state] = parents[inner_child] = parent
        parents[parent], parents[state] = state, grandparent
        self.colour[state] = self.colour[parent]


def find_squares(words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, period) for every primitive square (its half is not itself a repetition).

    `end` is exclusive, and `start` extends as far left as the period holds. A segment yields a
    square if the distance to its previous end is at most the length of its longest suffix. None is
    missed, since the half of a primitive square cannot occur again between its two copies.

    State i represents the first i words, and clones are numbered after those. Most states only
    transition to the next state, which is implicit in the text, so a state's `transitions` entry is
    allocated only once a suffix link points to it.
    """
    if not words:
        return
    transitions = [{words[0]: 1}] + [None] * len(words)
    length = array("i", range(len(transitions)))
    link = _zeros(len(transitions))
    occurrence_tree, link[0] = _LastOccurrenceTree(2 * len(words) + 1), -1
    for end, word in enumerate(words, 1):
        state = link[end - 1]
        while (
            state >= 0 and (target := transitions[state].setdefault(word, end)) == end
        ):
            state = link[state]
        if state >= 0:
            target_transitions = transitions[target] or {words[target]: target + 1}
            if length[target] == length[state] + 1:
                link[end], transitions[target] = target, target_transitions
            else:
                clone = len(transitions)
                transitions.append(target_transitions.copy())
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[end] = clone
                occurrence_tree.insert_above(target, clone)
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]
        for state, prev_end in occurrence_tree.access(end, link[end]):
            if end - prev_end <= length[state]:
                yield prev_end - length[state], end, end - prev_end
