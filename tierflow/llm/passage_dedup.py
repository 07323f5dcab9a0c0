"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierflow.llm.shingle_units import word_units
from tierflow.llm.superkmers import Windows, covered, repeated_ranges, with_ranges


def _normal(text: bytes) -> bytes:
    """The words, each followed by one space."""
    words = text.split()
    return b" ".join(words) + b" " if words else b""


def earlier_by_sorting(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Sort the windows by their text; those equal to one of a smaller document are marked."""
    data = buffer.tobytes()
    texts = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    order = sorted(range(len(texts)), key=texts.__getitem__)
    new = np.array([True] + [texts[a] != texts[b] for a, b in zip(order, order[1:])])
    group = np.cumsum(new) - 1
    owner = docs[order]
    first = np.minimum.reduceat(owner, np.flatnonzero(new))
    marked = np.zeros(len(texts), dtype=bool)
    marked[order] = owner > first[group]
    return marked


def dedup_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 13, buckets: int | None = None
) -> DataFrame:
    """Each document without the words that a repeated passage covers.

    A passage is ``words`` consecutive words of one document (words are split at ASCII white space and
    compared unchanged); it is repeated if the same words also start in a document with a smaller id.
    Returns ``id_col``, ``kept_text`` (the remaining words joined by one space), ``n_words`` and
    ``n_removed``.

    A NULL text has no words. Rows without an id lose nothing and cause no loss. An id names one text:
    rows repeated whole are treated alike, and different texts under one id lose the same positions.
    """
    how = Windows(words, min(2, words), _normal, word_units, earlier_by_sorting)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
                own = (text or b"").split()
                gone = covered(ranges, len(own)) if ranges else None
                left = own if gone is None else [w for w, g in zip(own, gone.tolist()) if not g]
                kept.append(b" ".join(left))
                counts.append(len(own))
                removed.append(len(own) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed)],
                [id_col, "kept_text", "n_words", "n_removed"],
            )

    found = with_ranges(docs, repeated_ranges(docs, how, id_col, text_col, buckets), id_col, text_col)
    kind = dict(docs.dtypes)[id_col]
    return found.mapInArrow(rest, f"`{id_col}` {kind}, kept_text string, n_words long, n_removed long")
