"""A lexicon trie intersected with Levenshtein automata, as one automaton that is built as words reach it.

A state is the set of places in the trie that a word's prefix can reach, so one
walk along a word compares it with every term at once. A place is a node with
the edits left there, or with the letter that must follow where two were
swapped; "some child of this node, with no edits left" is one place too, so a
state stays small however many terms go on from a node. States are
made when a word first reaches them. Cost and memory thus follow the words that
occur, not the size of lexicon and alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable

MISS, STEM, FUZZY, EXACT = 0, 1, 2, 3
# A place's second part: edits left at the node, or none left at one of its children.
_ONE, _NONE, _CHILD = 1, 0, -1
# Ways between states kept at a time; after that they are made anew.
_KEPT_WAYS = 500_000


class _State(dict):
    """Where each character leads; ``result`` is what a word that ends here is."""

    __slots__ = ("automaton", "other", "places", "result")

    def __missing__(self, ch: str) -> _State:
        if any(ch in self.automaton.below(place) for place in self.places):
            self[ch] = target = self.automaton.after(self.places, ch)
            return target
        if self.other is None:  # one way for all characters that no term has next
            self.other = self.automaton.after(self.places, ch)
        return self.other


class TermAutomaton:
    """Recognises terms, words one edit away from a long term, and words that begin with a stem.

    Terms shorter than ``fuzzy_from`` must match exactly. An edit inserts,
    drops or replaces one character, or swaps two neighbours.
    """

    def __init__(self, terms: Iterable[str], stems: Iterable[str], fuzzy_from: int = 5):
        self._children: list[dict[str, list[int]]] = [{}]
        self._grandchildren: dict[int, dict[str, list[int]]] = {}
        self._letter_above = [""]  # the letter before a node's own
        ends: set[int] = set()
        self._tolerant: set[int] = set()
        for entry in terms:
            path = self._add(entry)
            ends.add(path[-1])
            if len(entry) >= fuzzy_from:
                self._tolerant.update(path)
        self._exact_ends = {(node, _ONE) for node in ends}
        ends &= self._tolerant
        self._fuzzy_ends = {(node, _NONE) for node in ends} | {
            (node, _CHILD) for node in self._tolerant if any(c in ends for c, in self._children[node].values())}
        self._stem_ends = {(self._add(entry)[-1], _ONE) for entry in stems}
        self._restart()

    def _add(self, entry: str) -> list[int]:
        path, last = [0], ""
        for ch in entry:
            below = self._children[path[-1]]
            if ch not in below:
                below[ch] = [len(self._children)]
                self._children.append({})
                self._letter_above.append(last)
            path.append(below[ch][0])
            last = ch
        return path

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._ways = 0
        self._start = self._state({(0, _ONE)})

    def below(self, place: tuple[int, int | str]) -> dict[str, list[int]]:
        """The nodes that each character leads to from a place."""
        node, left = place
        if isinstance(left, str):
            return {left: [node]}
        if left != _CHILD:
            return self._children[node]
        if node not in self._grandchildren:
            ways = self._grandchildren[node] = {}
            for child, in self._children[node].values():
                if child in self._tolerant:
                    for ch, nodes in self._children[child].items():
                        ways.setdefault(ch, []).extend(nodes)
        return self._grandchildren[node]

    def _state(self, places: set[tuple[int, int | str]]) -> _State:
        # The word may have dropped the next character of a term.
        places |= {(node, _CHILD) for node, left in places if left == _ONE and node in self._tolerant}
        key = frozenset(p for p in places if p[1] != _NONE or (p[0], _ONE) not in places)
        state = self._states.get(key)
        if state is None:
            state = self._states[key] = _State()
            state.automaton, state.places, state.other = self, key, None
            state.result = EXACT if key & self._exact_ends else FUZZY if key & self._fuzzy_ends else MISS
            # A stem decides the word, unless a whole term can still be found exactly.
            if any(not self._children[node] for node, _ in key & self._stem_ends):
                state.result = STEM
        return state

    def after(self, places: frozenset, ch: str) -> _State:
        """The state that a character leads to."""
        self._ways += 1
        reached = set()
        for place in places:
            node, left = place
            reached.update((n, _ONE if left == _ONE else _NONE) for n in self.below(place).get(ch, ()))
            if left == _ONE and node in self._tolerant:
                reached |= {(node, _NONE), (node, _CHILD)}
                reached.update((n, self._letter_above[n]) for n in self.below((node, _CHILD)).get(ch, ()))
        return self._state(reached)

    def match(self, words: list[str]) -> list[int]:
        """MISS, STEM, FUZZY or EXACT for each word."""
        found = []
        for word in words:
            if self._ways > _KEPT_WAYS:
                self._restart()
            state = self._start
            for ch in word:
                state = state[ch]
                if not state.places or state.result == STEM:
                    break
            found.append(state.result)
        return found
