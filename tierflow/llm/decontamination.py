"""Benchmark items in training documents: BM25 retrieval with block maxima, then an overlap check."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.license_scan import words_of
from tierflow.llm.tables import stored

# Invisible characters, which may stand inside a word: soft hyphens, joiners, marks of direction, variation selectors.
_INVISIBLE = re.compile("[\u00ad\u034f\u061c\u180b-\u180f\u200b-\u200f\u202a-\u202e\u2060-\u206f\ufe00-\ufe0f\ufeff\U000e0000-\U000e0fff]+")
_MARKS = "".join(c for c in map(chr, range(0x300, 0x20000)) if unicodedata.category(c)[0] == "M")
# Beyond ASCII, whatever is no letter, digit or mark on one parts words.
_BETWEEN_WORDS = re.compile(f"[^\\x00-\\x7f\\w{_MARKS}]+")
# Signs typed for an apostrophe that Unicode counts as letters or marks.
_APOSTROPHES = "\u00b4\u02bb\u02bc"
# Thai, Lao, Burmese, Khmer, Tai and Javanese letters, kana, bopomofo, Yi and Chinese characters: written without spaces.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u312f\u31a0-\u31ff"
    "\u3400-\u4dbf\u4e00-\ua4cf\ua980-\ua9ff\uaa60-\uaadf\U0001b000-\U0001b16f\U00020000-\U0003ffff]+"
)
_SENTENCE_END = re.compile(rb"(?<=[.?!])\s+")
_K1, _B = 1.2, 0.75
_BLOCKS = 32
_SHINGLE = 5
_AT_ONCE = 2048  # passages
_POSTINGS_AT_ONCE = 1 << 20
_WORDS_AT_ONCE = 1 << 18


def compared_words(text: bytes) -> list[bytes]:
    """The words of a text in the form in which they are compared: without case, punctuation and invisible characters.

    Characters of equal meaning count as equal, however they are encoded. In scripts without spaces
    each character is a word.
    """
    if not text.isascii():
        plain = _INVISIBLE.sub("", text.decode(errors="replace"))
        for sign in _APOSTROPHES:
            plain = plain.replace(sign, "'")
        plain = unicodedata.normalize("NFKC", plain)
        plain = unicodedata.normalize("NFKC", plain.casefold()).replace("i\u0307", "i").replace("\u0131", "i")
        plain = _BETWEEN_WORDS.sub(" ", plain)
        text = _UNSPACED.sub(lambda run: f" {' '.join(run[0])} ", plain).encode()
    return words_of(text)


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + _SHINGLE]) for i in range(max(1, len(words) - _SHINGLE + 1))} if words else set()


class Corpus(NamedTuple):
    """What BM25 needs to know of all items: their number, average length, and how many hold each word."""

    items: int
    average: float
    found_in: dict[bytes, int]


def _spans(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``lengths`` of them, one span after the other."""
    return np.repeat(begin - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive entries whose sizes add up to about ``most``, at least one at a time."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    return map(slice, np.r_[0, edges].tolist(), np.r_[edges, len(sizes)].tolist())


class BenchmarkIndex:
    """An inverted index of benchmark items, searched with every passage of a document.

    A passage's score for an item is its BM25 score divided by the one that the item's own text gets,
    so it lies between 0 and 1 and one threshold suits all items.

    Each word has a list of postings, the items that hold it and its impact on their scores, cut into
    blocks of neighbouring items with the largest impact of each. A block is passed over if the largest
    impacts of the passage's words in it do not add up to the threshold. In the others, only the lists
    of the words with the largest impacts are read through; the rest, which together cannot make up half
    of the threshold, are looked up for the items that can still reach it.
    """

    def __init__(self, items: list[tuple[int, str]], min_score: float, min_overlap: float, corpus: Corpus | None = None):
        self.min_score, self.min_overlap = min_score, min_overlap
        texts = [(i, t.encode(), compared_words(t.encode())) for i, t in items if t]
        texts = [x for x in texts if x[2]]
        self.ids = [i for i, _, _ in texts]
        self.parts = [self._question_and_answer(text) for _, text, _ in texts]
        words = [w for _, _, w in texts]
        self.reach = max(map(len, words), default=1)
        self.terms = {w: i for i, w in enumerate(dict.fromkeys(w for text in words for w in text))}
        held = [np.unique([self.terms[w] for w in text], return_counts=True) for text in words]
        found_in = np.bincount(np.concatenate([t for t, _ in held]), minlength=len(self.terms)) if held else np.zeros(0)
        number, average = len(held), np.mean([len(text) for text in words]) if words else 1.0
        if corpus:  # these items are a part of them
            number, average, found_in = corpus.items, corpus.average, np.array([corpus.found_in[w] for w in self.terms], float)
        rarity = np.log(1 + (number - found_in + 0.5) / (found_in + 0.5))
        self.width = -(-len(held) // _BLOCKS) or 1
        item = np.repeat(np.arange(len(held)), [len(terms) for terms, _ in held])
        term, counts = (np.concatenate([x[i] for x in held]) if held else np.zeros(0, np.int64) for i in (0, 1))
        lengths = np.array([len(text) for text in words], float)
        impact = rarity[term] * counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * lengths[item] / average))
        impact /= np.bincount(item, impact, len(held))[item]
        order = np.lexsort((item, term))
        self.postings, self.impacts = (term * len(held) + item)[order], impact[order]
        self.largest = np.zeros((len(self.terms), _BLOCKS), np.float32)
        np.maximum.at(self.largest, (term, item // self.width), impact.astype(np.float32))

    @staticmethod
    def _question_and_answer(text: bytes) -> tuple[set, set]:
        """Shingles of the question, or its words if they are too few, and words of the answer, the last of several sentences."""
        *question, answer = _SENTENCE_END.split(text.strip())
        question, answer = (compared_words(b" ".join(question)), compared_words(answer)) if question else (compared_words(answer), [])
        return _shingles(question) if len(question) >= _SHINGLE else set(question), set(answer)

    def retrieve(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, float]]:
        """Text, passage, item and score of everything that reaches the threshold.

        Passages are twice as long as the longest item and start one such length apart, so that each
        copy of an item lies whole in one.
        """
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(map(self.terms.get, chain.from_iterable(texts), repeat(-1)), np.int64, lengths.sum())
        at = np.flatnonzero(numbers >= 0)
        if not len(at):
            return
        first_word = np.cumsum(lengths) - lengths
        passages_before = np.cumsum(lengths // self.reach + 1) - lengths // self.reach - 1
        text = np.repeat(np.arange(len(texts)), lengths)[at]
        place = (at - first_word[text]) // self.reach
        passage, size = passages_before[text] + place, len(self.terms)
        late = place > 0
        pairs = np.sort(np.r_[passage * size + numbers[at], (passage[late] - 1) * size + numbers[at[late]]])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        passages, terms = pairs // size, pairs % size
        starts = np.flatnonzero(np.diff(passages, prepend=-1))
        stops = np.r_[starts[1:], len(terms)]
        for i in range(0, len(starts), _AT_ONCE):
            part = slice(starts[i], stops[min(i + _AT_ONCE, len(starts)) - 1])
            bounds = np.add.reduceat(self.largest[terms[part]], starts[i : i + _AT_ONCE] - starts[i], axis=0)
            rows, blocks = np.nonzero(bounds >= self.min_score - 1e-4)
            for some in _slices(stops[i + rows] - starts[i + rows], _POSTINGS_AT_ONCE):
                own = i + rows[some]
                for row, item, score in self._scores(terms, starts[own], stops[own], blocks[some]):
                    found = int(passages[starts[own[row]]])
                    source = int(np.searchsorted(passages_before, found, "right")) - 1
                    yield source, found - int(passages_before[source]), item, score

    def _scores(self, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Each query, item and score that reaches the threshold; a query is a run of ``terms`` and the block it searches."""
        items = len(self.ids)
        query = np.repeat(np.arange(len(starts)), stops - starts)
        term = terms[_spans(starts, stops - starts)]
        most = self.largest[term, blocks[query]].astype(np.float64) * (1 + 1e-6)  # never below the impacts themselves
        order = np.lexsort((most, query))
        order = order[most[order] > 0]
        query, term, most = query[order], term[order], most[order]
        first = np.searchsorted(query, np.arange(len(starts) + 1))
        sums = np.r_[0, np.cumsum(most)]
        rest = sums[1:] - sums[first[query]] < self.min_score / 2
        missing = np.bincount(query[rest], most[rest], len(starts))
        read_query, read_term = query[~rest], term[~rest]
        low = blocks[read_query] * self.width
        begin = np.searchsorted(self.postings, read_term * items + low)
        lengths = np.searchsorted(self.postings, read_term * items + np.minimum(low + self.width, items)) - begin
        for some in _slices(np.bincount(read_query, lengths, len(starts)).astype(np.int64), _POSTINGS_AT_ONCE):
            lists = slice(*np.searchsorted(read_query, (some.start, some.stop)))
            at = _spans(begin[lists], lengths[lists])
            pairs, place = np.unique(np.repeat(read_query[lists], lengths[lists]) * items + self.postings[at] % items, return_inverse=True)
            reached = np.bincount(place, self.impacts[at], len(pairs))
            pairs = pairs[reached + missing[pairs // items] >= self.min_score - 1e-9]
            for few in _slices(np.diff(first)[pairs // items], _POSTINGS_AT_ONCE):
                asked, item = np.divmod(pairs[few], items)
                counts = np.diff(first)[asked]
                wanted = term[_spans(first[asked], counts)] * items + np.repeat(item, counts)
                at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
                impacts = np.where(self.postings[at] == wanted, self.impacts[at], 0)
                scores = np.bincount(np.repeat(np.arange(len(asked)), counts), impacts, len(asked))
                good = scores >= self.min_score - 1e-9
                yield from zip(asked[good].tolist(), item[good].tolist(), scores[good].tolist())

    def search(self, texts: Iterable[bytes | None]) -> Iterator[tuple[int, int, float, float, float]]:
        """Number of the text, item id, score, question overlap and answer overlap of each item that a text holds."""
        held, first, size = [], 0, 0
        for text in texts:
            held.append(compared_words(text or b""))
            size += len(held[-1])
            if size >= _WORDS_AT_ONCE:
                yield from self._verified(held, first)
                held, first, size = [], first + len(held), 0
        yield from self._verified(held, first)

    def _verified(self, texts: list[list[bytes]], first: int) -> Iterator[tuple[int, int, float, float, float]]:
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, passage, item, score in self.retrieve(texts):
            own = texts[text][passage * self.reach : (passage + 2) * self.reach]
            said = _shingles(own) | set(own)
            overlaps = [len(part & said) / len(part) if part else 1.0 for part in self.parts[item]]
            if min(overlaps) >= self.min_overlap:
                found[text, item] = max(found.get((text, item), (0.0, 0.0, 0.0)), (score, *overlaps))
        for (text, item), values in sorted(found.items()):
            yield first + text, self.ids[item], *values


def benchmark_indexes(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", min_score: float = 0.6, min_overlap: float = 0.8, max_items: int = 20_000
) -> list[BenchmarkIndex]:
    """Indexes that together hold every item, each of about ``max_items``, so that a task can hold one.

    Scores do not depend on the number of indexes: rarity and length are measured over all items.
    Items without an id or a word are left out.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [compared_words(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("slice"), pa.array(words, pa.list_(pa.binary()))], ["slice", "words"])

    own = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    parts = own.count() // max_items + 1
    own = own.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(parts)))
    slices = ([(r.id, r.text) for r in own.where(F.col("slice") == i).orderBy("id", "text").collect()] for i in range(parts))
    if parts == 1:
        return [BenchmarkIndex(rows, min_score, min_overlap) for rows in slices]
    words = own.select("slice", "text").mapInArrow(split, "slice long, words array<binary>").where("size(words) > 0")
    number, average = words.agg(F.count("*"), F.avg(F.size("words"))).first()
    held = words.select("slice", F.explode(F.array_distinct("words")).alias("word")).groupBy("slice", "word").count()
    found_in = stored(held.groupBy("word").agg(F.sum("count").alias("items"), F.collect_set("slice").alias("slices")), "benchmark-words")
    corpora = (Corpus(number, average, {bytes(r.word): r.items for r in found_in.where(F.array_contains("slices", i)).collect()}) for i in range(parts))
    return [BenchmarkIndex(rows, min_score, min_overlap, corpus) for rows, corpus in zip(slices, corpora)]


def find_benchmark_items(docs: DataFrame, indexes: list[BenchmarkIndex], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and item it holds: ``id_col``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    Every passage of every document is looked up. An item counts as found if ``min_overlap`` of the
    five-word shingles of its question and of the words of its answer, its last sentence, stand in one
    passage. Words are compared by :func:`compared_words`. A NULL or empty text holds none.
    """
    kind = dict(docs.dtypes)[id_col]
    names = ["item_id", "score", "question_overlap", "answer_overlap"]
    own = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def finder(index: BenchmarkIndex):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(index.search(batch.column(1).cast(pa.binary()).to_pylist()))
                if hits:
                    rows, *columns = zip(*hits)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], [id_col, *names])

        return find

    schema = f"`{id_col}` {kind}, item_id long, score double, question_overlap double, answer_overlap double"
    return reduce(DataFrame.unionByName, (own.mapInArrow(finder(index), schema) for index in indexes))


def without_benchmark_items(docs: DataFrame, indexes: list[BenchmarkIndex], text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""

    def cleaner(index: BenchmarkIndex):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[hit[0] for hit in index.search(batch.column(text_col).cast(pa.binary()).to_pylist())]] = False
                yield batch.filter(pa.array(clean))

        return keep

    return reduce(lambda rows, index: rows.mapInArrow(cleaner(index), rows.schema), indexes, docs)
