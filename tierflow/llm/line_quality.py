"""Document quality from a linear-chain conditional random field that labels every line good or bad."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYMBOLS, _MARKS, _UPPER, _DIGITS = (frozenset(s.encode()) for s in ("#*$%&|<>", "!?", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"))
_CLASSES = np.array([[b in c for b in range(256)] for c in (_SYMBOLS, _MARKS, _UPPER, _DIGITS)], np.uint8)
_MEASURES = 8
_LINES_AT_ONCE = 1 << 16


def line_measures(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each line, all of about 0 to 1, and the size of each line in bytes with its end."""
    lines = text.split(b"\n")
    words = [line.split() for line in lines]
    count = np.fromiter(map(len, words), np.float64, len(words))
    again = np.fromiter((sum(map(eq, w, w[1:])) for w in words), np.float64, len(words))
    sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    starts = np.cumsum(sizes) - sizes
    buffer = np.frombuffer(text + b"\n", np.uint8)
    symbols, marks, upper, digits = (np.add.reduceat(c[buffer], starts, dtype=np.int64) for c in _CLASSES)
    seen: set[bytes] = set()
    earlier = [bool(w) and (line in seen or seen.add(line) is not None) for line, w in zip(lines, words)]
    some = np.maximum(count, 1)
    measures = [np.log1p(count) / 5, np.minimum(sizes / some / 20, 2), np.minimum(symbols / some, 2), np.minimum(marks / some, 2), upper / sizes, digits / sizes, again / some, earlier]
    return np.stack(measures, axis=1).astype(np.float32), sizes


def with_neighbours(measures: np.ndarray) -> np.ndarray:
    """Each line's features: a constant, its own measures and those of the lines before and after it."""
    edge = np.zeros((1, _MEASURES), np.float32)
    before, after = np.vstack([edge, measures[:-1]]), np.vstack([measures[1:], edge])
    return np.hstack([np.ones((len(measures), 1), np.float32), measures, before, after])


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows as columns of one array, and the length of each."""
    lengths = np.array([len(r) for r in rows])
    whole = np.zeros((lengths.max(), len(rows), *rows[0].shape[1:]), rows[0].dtype)
    for i, row in enumerate(rows):
        whole[: len(row), i] = row
    return whole, lengths


@dataclass
class LineField:
    """Weights of the line features in favour of "good", and of each pair of successive labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def _sweep(self, odds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of "good" at each line, by the lines before and after it."""
        (bad_bad, bad_good), (good_bad, good_good) = self.pairs
        forward, backward = odds.copy(), np.zeros_like(odds)
        for t in range(1, len(odds)):
            last = forward[t - 1]
            forward[t] += np.logaddexp(bad_good, good_good + last) - np.logaddexp(bad_bad, good_bad + last)
        for t in range(len(odds) - 2, -1, -1):
            after = odds[t + 1] + backward[t + 1]
            value = np.logaddexp(good_bad, good_good + after) - np.logaddexp(bad_bad, bad_good + after)
            backward[t] = np.where(t + 1 < lengths, value, 0)
        return forward, backward

    def marginals(self, features: list[np.ndarray]) -> list[np.ndarray]:
        """The probability that each line of each document is good."""
        odds, lengths = _padded([x @ self.weights for x in features])
        forward, backward = self._sweep(odds, lengths)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        return [good[:n, i] for i, n in enumerate(lengths.tolist())]

    def fit(self, features: list[np.ndarray], good: np.ndarray, rounds: int = 100, rate: float = 0.3, decay: float = 1e-5) -> None:
        """Raise the likelihood of labels that all lines take from their document, by Adam steps."""
        whole, lengths = _padded(features)
        inside = np.arange(len(whole))[:, None] < lengths
        total = inside.sum()
        moments = [np.zeros((2, *p.shape)) for p in (self.weights, self.pairs)]
        for step in range(1, rounds + 1):
            odds = whole @ self.weights
            forward, backward = self._sweep(odds, lengths)
            likely = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
            slope = np.einsum("tn,tnf->f", (good - likely) * inside, whole)
            after = odds[1:] + backward[1:]
            joint = np.stack([self.pairs[i, j] + i * forward[:-1] + j * after for i in (0, 1) for j in (0, 1)])
            joint = np.exp(joint - np.logaddexp.reduce(joint, axis=0)) * inside[1:]
            seen = np.array([((1 - good) * inside[1:]).sum(), 0, 0, (good * inside[1:]).sum()])
            slopes = (slope / total, (seen - joint.sum(axis=(1, 2))).reshape(2, 2) / total)
            for value, gradient, moment in zip((self.weights, self.pairs), slopes, moments):
                gradient = gradient - decay * value
                moment[0] = 0.9 * moment[0] + 0.1 * gradient
                moment[1] = 0.99 * moment[1] + 0.01 * gradient**2
                value += rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)


def train_line_field(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_docs: int = 2000, max_lines: int = 60, max_runs: int = 3000
) -> LineField:
    """A field fitted to at most ``max_docs`` labelled documents (label 0 or 1).

    Documents are cut into runs of up to ``max_lines`` lines, of which at most ``max_runs`` train. Documents and runs
    are drawn by a hash of the id and the run's number. Without labelled documents every line is as likely good as bad.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = chosen.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(max_docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                whole = line_measures(text or b"")[0]
                runs = [whole[i : i + max_lines].ravel() for i in range(0, len(whole), max_lines)]
                own = pa.array(np.full(len(runs), row))
                columns = [batch.column("id").cast(pa.string()).take(own), batch.column("label").take(own), pa.array(np.arange(len(runs), dtype=np.int32)), pa.array(runs, pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "run", "measures"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = own.join(F.broadcast(chosen), "id").mapInArrow(measure, "id string, label int, run int, measures array<float>")
    rows = runs.orderBy(F.xxhash64("id", "run"), "id", "run", "label").limit(max_runs).collect()
    field = LineField(np.zeros(1 + 3 * _MEASURES), np.zeros((2, 2)))
    if rows:
        rows = sorted(rows, key=lambda r: (r.id, r.run, r.label))
        features = [with_neighbours(np.array(r.measures, np.float32).reshape(-1, _MEASURES)) for r in rows]
        field.fit(features, np.array([r.label for r in rows]))
    return field


def score_lines(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``score`` and ``bad_lines`` of every document.

    The score is the mean probability of its lines to be good, weighted by their length; ``bad_lines``
    numbers the lines that are more likely bad. A NULL or empty text is one empty line.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            order = sorted(range(len(texts)), key=lambda i: (texts[i] or b"").count(b"\n"))
            scores, bad = np.zeros(len(texts)), [[]] * len(texts)
            held = []

            def settle() -> None:
                for (i, _, sizes), good in zip(held, field.marginals([x for _, x, _ in held])):
                    scores[i] = min(1.0, float(good @ sizes / sizes.sum()))
                    bad[i] = np.flatnonzero(good < 0.5)
                held.clear()

            for i in order:
                measures, sizes = line_measures(texts[i] or b"")
                if held and (len(held) + 1) * len(sizes) > _LINES_AT_ONCE:
                    settle()
                held.append((i, with_neighbours(measures), sizes))
            if held:
                settle()
            columns = [batch.column(0), pa.array(scores), pa.array(bad, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "score", "bad_lines"])

    own = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return own.mapInArrow(read, f"`{id_col}` {dict(docs.dtypes)[id_col]}, score double, bad_lines array<long>")
