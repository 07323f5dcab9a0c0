"""Removal of byte strings that an earlier document already holds, by longest previous factors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierflow.llm.shingle_units import byte_units
from tierflow.llm.superkmers import Windows, covered, repeated_ranges, with_ranges

_SORTED_AT_ONCE = 1 << 14


def suffix_array(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The given suffixes of a text in order, and the length of the prefix that each shares with the one before.

    Suffixes are compared up to ``depth`` bytes, which all of them have. They are first ordered by eight
    bytes, then by the rest among neighbours, so that few of them are copied out of the text at once.
    """
    padded = np.r_[text, np.zeros(8, np.uint8)]
    heads = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))[starts].astype(np.uint64)
    heads >>= np.uint64(8 * max(0, 8 - depth))
    order = np.argsort(heads)
    heads = heads[order]
    new = np.flatnonzero(heads[1:] != heads[:-1]) + 1
    edges = np.r_[0, new[np.flatnonzero(np.diff(new // _SORTED_AT_ONCE, prepend=0))], len(order)].tolist()
    suffixes = np.lib.stride_tricks.sliding_window_view(text, depth)
    common, last = np.zeros(len(order), np.int64), None
    for begin, end in zip(edges, edges[1:]):
        rows = suffixes[starts[order[begin:end]]]
        inner = np.argsort(rows.view(f"S{depth}").ravel(), kind="stable")
        order[begin:end] = order[begin:end][inner]
        rows = rows[inner]
        before = np.concatenate([rows[:1] if last is None else last, rows[:-1]])
        differ = rows != before
        at = differ.argmax(axis=1)
        common[begin:end] = np.where(differ[np.arange(len(rows)), at], at, depth)
        last = rows[-1:]
    common[:1] = 0
    return order, common


def _match_before(values: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each suffix in suffix order, its match with the nearest preceding suffix of smaller value.

    ``common[i]`` is the prefix that suffixes i - 1 and i share. All suffixes jump at once, each over
    what its last candidate has already skipped, so the search ends after a logarithmic number of steps.
    """
    near, shared = np.arange(-1, len(values) - 1), common.copy()
    active = np.flatnonzero(shared)
    while len(active := active[values[near[active]] >= values[active]]):
        at = near[active]
        shared[active], near[active] = np.minimum(shared[active], shared[at]), near[at]
        active = active[shared[active] > 0]
    return shared


def longest_previous_factors(text: np.ndarray, starts: np.ndarray, docs: np.ndarray, depth: int) -> np.ndarray:
    """The longest prefix of the suffix at each start that also starts in a document with a smaller id.

    ``docs`` holds the document of each start. Suffixes are compared up to ``depth`` bytes, which all of
    them have. In suffix order, the nearest suffixes of smaller documents on both sides give the longest match.
    """
    order, common = suffix_array(text, starts, depth)
    docs = docs[order]
    before = _match_before(docs, common)
    after = _match_before(docs[::-1], np.r_[0, common[:0:-1]])[::-1]
    factors = np.empty(len(docs), np.int64)
    factors[order] = np.maximum(before, after)
    return factors


def _earlier(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> np.ndarray:
    width = int(ends[0] - starts[0])
    return longest_previous_factors(buffer, starts, docs, width) == width


def dedup_substrings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, buckets: int | None = None
) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts in a document with a smaller id; the first copy stays.
    Returns ``id_col``, ``kept`` (the remaining bytes; a cut may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``spans`` (start and stop of each removed run).

    A NULL text is empty. Rows without an id lose nothing and cause no loss. An id names one text:
    rows repeated whole are treated alike, and different texts under one id lose the same positions.
    """
    how = Windows(length, min(8, length), bytes, byte_units, _earlier)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
                text, runs = text or b"", []
                if ranges:
                    edges = np.flatnonzero(np.diff(np.r_[False, covered(ranges, len(text)), False])).tolist()
                    runs = list(zip(edges[::2], edges[1::2]))
                stops = [0, *(b for _, b in runs)]
                kept.append(b"".join(text[a:b] for a, b in zip(stops, [*(a for a, _ in runs), len(text)])))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                spans.append([{"start": a, "stop": b} for a, b in runs])
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(sizes), pa.array(removed), pa.array(spans, span)],
                [id_col, "kept", "n_bytes", "n_removed", "spans"],
            )

    found = with_ranges(docs, repeated_ranges(docs, how, id_col, text_col, buckets), id_col, text_col)
    kind = dict(docs.dtypes)[id_col]
    schema = f"`{id_col}` {kind}, kept binary, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>"
    return found.mapInArrow(rest, schema)
