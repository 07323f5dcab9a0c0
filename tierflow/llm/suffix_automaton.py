"""A suffix automaton over the words of several short texts."""

from __future__ import annotations

from collections.abc import Iterator


class SuffixAutomaton:
    """Finds, for each place of a word stream, the longest run of words ending there that some text holds.

    ``ends[state]`` maps the number of each text that holds the state's words to where they end there first.
    """

    def __init__(self, texts: list[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, at + 1)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for number, end in self.ends[state].items():
                above[number] = min(end, above.get(number, end))

    def _add(self, steps: dict[int, int], length: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(0)
        self.ends.append({})
        return len(self.steps) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of exactly ``before``'s longest words and ``word``, split off if longer words share it."""
        target = self.steps[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        part = self._add(dict(self.steps[target]), self.length[before] + 1)
        self.link[part], self.link[target] = self.link[target], part
        while before >= 0 and self.steps[before].get(word) == target:
            self.steps[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._add({}, self.length[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        self.link[new] = self._split(last, word) if last >= 0 else 0
        return new

    def walk(self, text: list[int]) -> int:
        """The state of a text the automaton holds."""
        state = 0
        for word in text:
            state = self.steps[state][word]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest match ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
            yield state, length
