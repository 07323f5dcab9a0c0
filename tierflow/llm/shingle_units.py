"""Vectorised hashing of sequences of words or bytes, and their minimisers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_RANDOM = np.random.default_rng(20240229)
# One random odd 64-bit code for each byte value, and the multiplier of the polynomial hashes.
BYTE_CODES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_AT_ONCE = 1 << 14
_LAST = np.uint64(1 << 63)
_WORD_POWERS = np.array([pow(BASE, i, 2**64) for i in range(1024)], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values scattered over 64 bits, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def in_parts(what: Callable[[np.ndarray], np.ndarray], codes: np.ndarray, length: int) -> np.ndarray:
    """What ``what`` gives for each ``length`` consecutive codes, in parts that the processor's cache can hold."""
    stops = range(length - 1, max(length, len(codes)), _AT_ONCE)
    return np.concatenate([what(codes[stop - length + 1 : stop + _AT_ONCE]) for stop in stops])


def rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive codes, built from hashes of half that length."""
    if length == 1:
        return codes
    half = length // 2
    part = rolling(codes, half)
    whole = part[: len(part) - half] * np.uint64(pow(BASE, half, 2**64)) + part[half:]
    if length % 2:
        whole = whole[:-1] * np.uint64(BASE) + codes[length - 1 :]
    return whole


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each ``length`` consecutive values."""
    reach = 1
    while reach * 2 <= length:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = length - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_marks(codes: np.ndarray, length: int) -> np.ndarray:
    """A 32-bit hash of each ``length`` consecutive codes."""
    return in_parts(lambda part: (rolling(part, length) >> np.uint64(32)).astype(np.uint32), codes, length)


def anchor_marks(codes: np.ndarray, anchor: int) -> np.ndarray:
    """A hash of each ``anchor`` consecutive codes, by whose order the minimiser is chosen."""
    return mixed(rolling(codes, anchor))


def minimisers(codes: np.ndarray, length: int, anchor: int, common: np.ndarray | None = None) -> np.ndarray:
    """The smallest hash of any ``anchor`` codes in each ``length`` consecutive ones.

    ``common`` tells by the first 20 bits of a hash whether it is too frequent to be chosen. Where all
    are, a hash of the whole window takes their place; so equal windows always get equal values.
    """

    def least(part: np.ndarray) -> np.ndarray:
        marks = anchor_marks(part, anchor)
        if common is None:
            return sliding_minimum(marks, length - anchor + 1)
        frequent = common.take((marks >> np.uint64(44)).view(np.int64))
        marks >>= np.uint64(1)
        marks[frequent] |= _LAST
        found = sliding_minimum(marks, length - anchor + 1)
        at = np.flatnonzero(found >= _LAST)
        if len(at):
            found[at] = mixed(rolling(part, length))[at]
        return found

    return in_parts(least, codes, length)


def repeated_marks(marks: np.ndarray) -> np.ndarray:
    """True for every 32-bit hash found twice or more, and for a few others."""
    order = np.sort(marks)
    twice = order[1:][order[1:] == order[:-1]]
    table = np.zeros(1 << 22, dtype=bool)
    table[twice >> np.uint32(10)] = True
    return table[marks >> np.uint32(10)]


def byte_units(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and code of every byte."""
    starts = np.arange(len(text), dtype=np.int32 if len(text) < 2**31 - 1 else np.int64)
    return starts, starts + 1, BYTE_CODES[text]


def word_units(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and code of every word of a text in which one space follows each word."""
    ends = np.flatnonzero(text == 32)
    starts = np.concatenate(([0], ends[:-1] + 1)).astype(ends.dtype)[: len(ends)]
    at = np.arange(len(text)) - np.repeat(starts, ends - starts + 1)
    codes = BYTE_CODES[text] * _WORD_POWERS[at & 1023]
    return starts, ends, mixed(np.add.reduceat(codes, starts)) if len(starts) else codes
