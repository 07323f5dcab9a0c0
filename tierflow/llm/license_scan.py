"""Licence notices in documents, found with a suffix automaton of their standard wording."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.license_notices import NOTICES, PHRASES
from tierflow.llm.suffix_automaton import SuffixAutomaton

# Letters, digits and all bytes of non-ASCII characters make up words; A-Z count as a-z.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
FOUND = "array<struct<label: string, start: long, stop: long, covered: double>>"


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, in lower case."""
    return text.translate(_WORD_BYTES).split()


class NoticeScanner:
    """Finds phrases and notices in one text after another."""

    def __init__(self, phrases: dict[str, str], notices: Sequence[tuple[str, str]], min_match: int, max_gap: int, min_covered: float):
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        texts = [words_of(text.encode()) for text in (*phrases, *(text for _, text in notices))]
        self.numbers = {word: i for i, word in enumerate(dict.fromkeys(w for text in texts for w in text))}
        self.texts = [[self.numbers[w] for w in text] for text in texts]
        self.automaton = SuffixAutomaton(self.texts)
        self.phrases = {self.automaton.walk(text): i for i, text in enumerate(self.texts[: len(phrases)])}
        self.min_match, self.max_gap, self.min_covered = min_match, max_gap, min_covered

    def _phrases_ending(self, state: int, length: int) -> Iterator[int]:
        while state > 0:
            if state in self.phrases and length >= self.automaton.length[state]:
                yield self.phrases[state]
            state = self.automaton.link[state]

    def scan(self, words: list[bytes]) -> tuple[list[tuple], list[tuple]]:
        """Label, first word, end and covered share of each phrase and each notice."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, numbers >= 0, False])).tolist()
        places, long = [], []
        for first, stop in zip(edges[::2], edges[1::2]):
            found = list(self.automaton.matches(numbers[first:stop].tolist())) if stop - first > 1 else [(0, 0)]
            for i, (state, length) in enumerate(found):
                end = first + i + 1
                places += [(self.labels[p], end - len(self.texts[p]), end, 1.0) for p in self._phrases_ending(state, length)]
                ended = i + 1 == len(found) or found[i + 1][1] <= length
                if ended and length >= self.min_match:
                    long += [(text, end, length, at) for text, at in self.automaton.ends[state].items() if text >= len(self.phrases)]
        return places, self._chained(long)

    def _chained(self, matches: list[tuple[int, int, int, int]]) -> list[tuple]:
        """Matches of one notice, in its order and close together, joined to spans.

        Licences of one family share most of their wording: of different labels for one place, the one
        with the most words found counts, and of those the one that is covered best.
        """
        chains: dict[int, list[int]] = {}
        spans: list[tuple[int, tuple]] = []

        def close(text: int) -> None:
            start, stop, _, covered = chains.pop(text)
            if covered >= self.min_covered * len(self.texts[text]):
                spans.append((covered, (self.labels[text], start, stop, covered / len(self.texts[text]))))

        for text, end, length, at in matches:
            if text in chains and (end - length - chains[text][1] > self.max_gap or at <= chains[text][2]):
                close(text)
            start, _, reached, covered = chains.get(text, (end - length, 0, 0, 0))
            chains[text] = [start, end, at, covered + at - max(reached, at - length)]
        for text in list(chains):
            close(text)

        def outdone(words: int, span: tuple) -> bool:
            label, start, stop, share = span
            return any(
                other[0] != label and (n, other[3]) > (words, share) and 2 * (min(stop, other[2]) - max(start, other[1])) > stop - start
                for n, other in spans
            )

        return [span for words, span in spans if not outdone(words, span)]


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_match: int = 4,
    max_gap: int = 8,
    min_covered: float = 0.6,
) -> DataFrame:
    """Columns ``id_col``, ``n_words``, ``phrases`` and ``notices`` of every document.

    Both lists hold a label, the first word and the end of a place, and the share of the wording found.
    A phrase must stand complete; it has two words or more. A notice is covered by matches of
    ``min_match`` words or more, at most ``max_gap`` words apart, that make up ``min_covered`` of it.
    A NULL text has no words.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(phrases, notices, min_match, max_gap, min_covered)
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("covered", pa.float64())]))
        names = ("label", "start", "stop", "covered")
        for batch in batches:
            counts, places, spans = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = words_of(text.as_py() or b"")
                found = scanner.scan(words)
                counts.append(len(words))
                places.append([dict(zip(names, p)) for p in found[0]])
                spans.append([dict(zip(names, p)) for p in found[1]])
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, kind), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "phrases", "notices"])

    own = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return own.mapInArrow(read, f"`{id_col}` {dict(docs.dtypes)[id_col]}, n_words long, phrases {FOUND}, notices {FOUND}")
