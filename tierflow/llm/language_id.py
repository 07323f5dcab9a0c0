"""Language identification by sparse logistic regression on the character n-grams of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 18
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_LETTERS = np.array([chr(i).isalpha() for i in range(0x33000)])  # the last is none, and so are all after it
_CHARS_AT_ONCE = 1 << 19
UNKNOWN = "und"


def _hashed(chars: np.ndarray, known: int) -> np.ndarray:
    """Hashed n-grams of one to three characters that end after the first ``known`` ones."""
    found, sums = [], np.zeros(len(chars), np.uint64)
    for size, factor in enumerate(_FACTORS[: len(chars)]):
        sums = sums[: len(chars) - size] + (chars[size:] + np.uint64(size + 1)) * factor
        found.append((((sums ^ (sums >> np.uint64(29))) * _FACTORS[0]) >> np.uint64(64 - _BITS))[max(0, known - size) :])
    return np.concatenate(found).astype(np.int64)


def ngram_parts(text: str, at_once: int = _CHARS_AT_ONCE) -> Iterator[np.ndarray]:
    """The n-grams of a text, each once, a piece of the text at a time; nothing for a text without letters.

    Everything between words counts as one blank, and so do both ends of the text.
    """
    text, held, after_letter, blanks = text.lower(), np.zeros(0, np.uint64), True, []
    for i in range(0, len(text), at_once):
        chars = np.frombuffer(text[i : i + at_once].encode("utf-32-le"), np.uint32)
        letter = _LETTERS[np.minimum(chars, len(_LETTERS) - 1)]
        kept = np.where(letter, chars, 0).astype(np.uint64)[letter | np.r_[after_letter, letter[:-1]]]
        after_letter = letter[-1]
        ends = np.zeros(1, np.uint64)
        chars = np.concatenate([held if i else ends, kept, ends if i + at_once >= len(text) else ends[:0]])
        found = _hashed(chars, len(held)) if len(chars) > len(held) else np.zeros(0, np.int64)
        held = chars[-2:]
        if blanks is not None and not letter.any():
            blanks.append(found)  # of use only if a letter follows
            continue
        yield from blanks or ()
        blanks = None
        yield found


def ngrams(text: str) -> np.ndarray:
    """All n-grams of a text (see :func:`ngram_parts`)."""
    return np.concatenate([np.zeros(0, np.int64), *ngram_parts(text)])


@dataclass
class LanguageModel:
    """Weight of each n-gram, times its inverse document frequency, for each language."""

    languages: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1 << _BITS, 0), np.float32))
    temperature: float = 1.0

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its probability."""
        for text in texts:
            total, count = np.zeros(len(self.languages)), 0
            for found in ngram_parts(text or ""):
                total += self.weights[found].sum(axis=0, dtype=np.float64)
                count += len(found)
            if not count or not self.languages:
                yield UNKNOWN, 0.0
                continue
            likely = _softmax(total / count / self.temperature)
            best = int(likely.argmax())
            yield self.languages[best], float(min(1.0, likely[best]))


def _softmax(odds: np.ndarray) -> np.ndarray:
    likely = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return likely / likely.sum(axis=-1, keepdims=True)


def fit_language_model(
    rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02
) -> LanguageModel:
    """Follow-the-regularised-leader with elastic-net penalties, then a temperature fitted on every fifth row.

    ``rows`` hold a language, the distinct n-grams of a text and their counts.
    """
    languages = sorted({lang for lang, _, _ in rows})
    size = (1 << _BITS, len(languages))
    held_in = np.bincount(np.concatenate([grams for _, grams, _ in rows]), minlength=size[0])
    rarity = np.log((1 + len(rows)) / (1 + held_in)) + 1
    rarity *= 100  # frequencies in percent, so that one penalty suits texts of all lengths
    lead, squares = np.zeros(size), np.zeros(size)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(lead[at]) * np.maximum(np.abs(lead[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    def values(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return rarity[grams] * counts / counts.sum()

    wanted = np.eye(len(languages))
    train = [r for i, r in enumerate(rows) if i % 5 or len(rows) < 5]
    for _ in range(epochs):
        for lang, grams, counts in train:
            x, own = values(grams, counts), weights(grams)
            slope = x[:, None] * (_softmax(x @ own) - wanted[languages.index(lang)])
            more = squares[grams] + slope**2
            lead[grams] += slope - (np.sqrt(more) - np.sqrt(squares[grams])) / alpha * own
            squares[grams] = more
    final = weights(slice(None))
    odds = np.array([values(grams, counts) @ final[grams] for _, grams, counts in rows[::5]])
    right = [languages.index(lang) for lang, _, _ in rows[::5]]

    def loss(temperature: float) -> float:
        return -np.log(_softmax(odds / temperature)[np.arange(len(right)), right] + 1e-12).mean()

    temperature = min(np.geomspace(0.2, 20, 60), key=loss)
    return LanguageModel(languages, (final * rarity[:, None]).astype(np.float32), float(temperature))


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = 3000) -> LanguageModel:
    """A model fitted to at most ``max_docs`` documents with a known language, drawn by a hash of their id.

    Of rows that share an id and a language, one trains.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngrams(t), return_counts=True) for t in batch.column("text").to_pylist()]
            grams, counts = ([x[i].astype(np.int32) for x in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(grams, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["lang", "grams", "counts"])

    own = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    own = own.where("lang is not null and text is not null").withColumn("mark", F.xxhash64("id", "lang"))
    # Only marks are sorted. Texts leave their task once it is known which are wanted.
    last = own.select("mark").orderBy("mark").limit(max_docs).agg(F.max("mark")).first()[0]
    chosen = own.where(F.col("mark") <= F.lit(last)) if last is not None else own.limit(0)
    sample = chosen.groupBy("mark").agg(F.min(F.struct("lang", "text")).alias("row")).select("row.*")
    rows = sample.select("lang", "text").mapInArrow(count, "lang string, grams array<int>, counts array<int>").collect()
    rows = [(r.lang, np.array(r.grams, np.int64), np.array(r.counts, np.float64)) for r in rows if r.grams]
    return fit_language_model(rows) if rows else LanguageModel()


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``lang_pred`` and ``score`` of every document.

    ``score`` is the calibrated probability of the prediction. A text that is NULL or has no letter is
    ``und`` with score 0, and so is every text if the model has seen no language.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = zip(*model.predict(batch.column(1).to_pylist())) if batch.num_rows else ((), ())
            columns = [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "lang_pred", "score"])

    own = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return own.mapInArrow(read, f"`{id_col}` {dict(docs.dtypes)[id_col]}, lang_pred string, score double")
