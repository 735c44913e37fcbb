"""A generalised suffix automaton over the words of test items (Blumer et al., 1987)."""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as parallel lists indexed by state. State 0 is the empty sequence.

    ``moves`` holds the transitions, ``suffix`` the suffix links, and ``longest`` the length of each
    state's longest substring. ``reports`` holds the windows that end at each state, as a mapping
    from window length to item ids. ``next_report`` holds the output links, which point to the
    nearest state on the suffix link chain that has any reports.
    """

    moves: list[dict[int, int]]
    suffix: list[int]
    longest: list[int]
    reports: list[dict[int, set]]
    next_report: list[int]

    @classmethod
    def of(cls, items: Sequence[tuple[str | None, Sequence[int]]], window: int):
        """Build the automaton of all substrings of ``items``, given as (item id, word ids) pairs."""
        automaton = cls([{}], [-1], [0], [{}], [])
        for _, words in items:
            state = 0
            for word in words:
                state = automaton._extend(state, word)
        for item_id, words in items:
            automaton._mark_windows(item_id, words, min(window, len(words)))
        automaton._link_reports()
        return automaton

    @classmethod
    def from_arrays(cls, arrays: tuple):
        """Deserialize the output of ``to_arrays``. States are unpacked lazily on first access."""
        transitions, suffix, longest, reports, next_report, item_sets = arrays
        states = range(len(suffix))
        return cls(
            _LazyRows(*transitions, states),
            suffix,
            longest,
            _LazyRows(*reports, item_sets),
            next_report,
        )

    def to_arrays(self) -> tuple:
        """Serialize to flat arrays plus the item sets, so loading needs no per-state objects."""
        item_sets: dict[frozenset, int] = {}
        reports = [
            {
                length: item_sets.setdefault(frozenset(item_ids), len(item_sets))
                for length, item_ids in entries
            }
            for entries in map(dict.items, self.reports)
        ]
        suffix = array("i", self.suffix)
        longest = array("i", self.longest)
        next_report = array("i", self.next_report)
        return (
            _flatten_rows(self.moves),
            suffix,
            longest,
            _flatten_rows(reports),
            next_report,
            list(item_sets),
        )

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        suffix_links = self.suffix
        max_lengths = self.longest
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, set]]:
        """Yield ``(start, end, item_ids)`` for every indexed window that occurs in ``words``."""
        for end, (state, match_length) in enumerate(self.stream(words), 1):
            if not self.reports[state]:
                state = self.next_report[state]
            while state:
                for length, item_ids in self.reports[state].items():
                    if length <= match_length:
                        yield end - length, end, item_ids
                state = self.next_report[state]

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.suffix.append(suffix_link)
        self.longest.append(max_length)
        self.reports.append({})
        return len(self.moves) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._direct_successor(last, word)
        new_state = self._new_state({}, 0, self.longest[last] + 1)
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.suffix[state]
        if state >= 0:
            self.suffix[new_state] = self._direct_successor(state, word)
        return new_state

    def _direct_successor(self, state: int, word: int) -> int:
        """Return the successor on ``word`` that is exactly one word longer, cloning if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._new_state(
            transitions, self.suffix[target], self.longest[state] + 1
        )
        self.suffix[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.suffix[state]
        return clone

    def _mark_windows(
        self, item_id: str | None, words: Sequence[int], length: int
    ) -> None:
        state = 0
        for n_read, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.longest[self.suffix[state]] >= length:
                state = self.suffix[state]
            if n_read >= length:
                self.reports[state].setdefault(length, set()).add(item_id)

    def _link_reports(self) -> None:
        self.next_report.extend([0] * len(self.moves))
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            parent = self.suffix[state]
            self.next_report[state] = (
                parent if self.reports[parent] else self.next_report[parent]
            )


def _flatten_rows(rows: list[dict[int, int]]) -> tuple[array, array, array]:
    bounds = array("i", accumulate(map(len, rows), initial=0))
    values = chain.from_iterable(map(dict.values, rows))
    return bounds, array("i", chain.from_iterable(rows)), array("i", values)


class _LazyRows(dict):
    """Flattened rows, each unpacked to a dict on first access. Values index into ``targets``."""

    def __init__(
        self, bounds: array, labels: array, target_indices: array, targets: Sequence
    ):
        self._bounds = bounds
        self._labels = labels
        self._places = target_indices
        self._targets = targets

    def __missing__(self, row: int) -> dict:
        entries = range(self._bounds[row], self._bounds[row + 1])
        self[row] = {self._labels[i]: self._targets[self._places[i]] for i in entries}
        return self[row]
