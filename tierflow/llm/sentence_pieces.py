"""Encoding texts to the pieces of a SentencePiece model, and back, by batched Viterbi search."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

_BLANK = "▁"  # how models write a space
_TOKENS = ArrayType(IntegerType())
_BASE = 0x9E3779B97F4A7C15
_UNKNOWN_PENALTY = 10.0
_AT_ONCE = 1 << 18
_BYTES_AT_ONCE = 1 << 21  # texts that are encoded, decoded and sent back together
_WORDS_KEPT = 1 << 17  # words whose pieces a task remembers
_LONG_WORD = 48
# A word with the spaces and line feeds before it. No piece has one of these after another character.
_WORDS = re.compile("[ \n]+[^ \n]*")


def default_model() -> str:
    """The model ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The pieces of a model: numbers, scores and, sorted, the hashes by which substrings find them."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i).replace(_BLANK, " ") for i in range(size)]
        self.of_byte = np.full(256, -1, np.int32)
        plain = []
        self.bytes = [b""] * size
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.of_byte[int(name[3:5], 16)] = i
                self.bytes[i] = bytes([int(name[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain.append(i)
                self.bytes[i] = name.encode()
        if (self.of_byte < 0).any():
            raise ValueError("the model has no piece for some bytes, so texts could not be restored")
        if any(set(names[i].lstrip(" \n")) & {" ", "\n"} for i in plain):
            raise ValueError("the model has pieces that cross words")
        self.longest = max(len(names[i]) for i in plain)
        self.powers = np.array([pow(_BASE, i, 2**64) for i in range(self.longest + 1)], np.uint64)
        keys = np.array([sum((ord(c) + 1) * pow(_BASE, len(n) - 1 - j, 2**64) for j, c in enumerate(n)) % 2**64 for n in map(names.__getitem__, plain)], np.uint64)
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], np.array(plain, np.int32)[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self.scores = np.array([model.get_score(i) for i in self.numbers.tolist()])
        self.seen = np.zeros(1 << 20, bool)  # by the first bits of a hash; spares most substrings the search
        self.seen[self.keys >> np.uint64(44)] = True
        self.unknown = self.scores.min() - _UNKNOWN_PENALTY
        # The bytes of all pieces in one row, where each piece starts in it, and its length.
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.row = np.frombuffer(b"".join(self.bytes), np.uint8)
        # Two characters in one number, for all that stand side by side in a piece.
        self.pairs = np.array(sorted({ord(a) << 32 | ord(b) for i in plain for a, b in zip(names[i], names[i][1:])}), np.uint64)
        self.known: dict[str, bytes] = {}

    def _with_bytes(self, pieces: np.ndarray) -> np.ndarray:
        """Pieces in which each negative number, a letter without a piece, became the pieces of its bytes."""
        own = [[p] if p >= 0 else self.of_byte[list(chr(-1 - p).encode())].tolist() for p in pieces.tolist()]
        return np.array(list(chain.from_iterable(own)), np.int32)

    def best(self, letters: np.ndarray) -> list[bytes]:
        """The pieces of highest total score for each row of ``letters``, words of equal length as code points.

        All words advance together, one letter at a time. Of equal scores, the longer last piece wins.
        Piece numbers are packed as 32-bit integers, which keeps millions of words small.
        """
        count, length = letters.shape
        prefix = np.zeros((length + 1, count), np.uint64)
        for i in range(length):
            prefix[i + 1] = prefix[i] * np.uint64(_BASE) + letters[:, i] + np.uint64(1)
        total = np.zeros((length + 1, count))
        steps, pieces = np.zeros((length + 1, count), np.int32), np.zeros((length + 1, count), np.int32)
        every = np.arange(count)
        for end in range(1, length + 1):
            sizes = np.arange(min(end, self.longest), 0, -1)
            keys = prefix[end] - prefix[end - sizes] * self.powers[sizes][:, None]
            size, word = np.nonzero(self.seen[keys >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.keys, keys[size, word]), len(self.keys) - 1)
            found = self.keys[at] == keys[size, word]
            size, word, at = size[found], word[found], at[found]
            score = np.full(keys.shape, -np.inf)
            score[-1] = self.unknown
            score[size, word] = self.scores[at]
            piece = np.empty(keys.shape, np.int32)
            piece[-1] = -1 - letters[:, end - 1].astype(np.int32)
            piece[size, word] = self.numbers[at]
            score += total[end - sizes]
            chosen = score.argmax(axis=0)
            total[end], steps[end], pieces[end] = score[chosen, every], sizes[chosen], piece[chosen, every]
        path = np.zeros((count, length), np.int32)
        counts, at, active = np.zeros(count, np.int64), np.full(count, length), every
        while len(active):
            place = at[active]
            counts[active] += 1
            path[active, length - counts[active]] = pieces[place, active]
            at[active] -= steps[place, active]
            active = active[at[active] > 0]
        packed = path[np.arange(length) >= (length - counts)[:, None]].tobytes()
        stops = np.cumsum(counts * 4)
        rows = [packed[a:b] for a, b in zip((stops - counts * 4).tolist(), stops.tolist())]
        for row in np.flatnonzero((path < 0).any(axis=1)).tolist():
            rows[row] = self._with_bytes(np.frombuffer(rows[row], np.int32)).tobytes()
        return rows

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The packed pieces of each word; words of one length are searched together."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        found = {}
        for length, same in by_length.items():
            step = max(1, _AT_ONCE // (self.longest * length))
            for i in range(0, len(same), step):
                part = same[i : i + step]
                letters = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), length)
                found.update(zip(part, self.best(letters)))
        return found

    def _split(self, text: str) -> list[str]:
        """The parts of a text that no piece crosses: words, and long words cut between characters that no piece joins."""
        parts = []
        for word in _WORDS.findall(" " + text):
            if len(word) <= _LONG_WORD:
                parts.append(word)
                continue
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            pairs = letters[:-1] << np.uint64(32) | letters[1:]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            cuts = (np.flatnonzero(self.pairs[at] != pairs) + 1).tolist()
            parts += [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)])]
        return parts

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The pieces of each text, after the space that models put before it; none for an empty text or None."""
        parts = [self._split(t) if t else [] for t in texts]
        distinct = dict.fromkeys(chain.from_iterable(parts))
        if len(self.known) + len(distinct) > _WORDS_KEPT:
            self.known = {}
        self.known.update(self.encode_words([w for w in distinct if w not in self.known]))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in parts]

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The texts that were encoded; bytes that are no UTF-8 become replacement characters."""
        offsets = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        pieces = tokens.flatten().to_numpy()
        sizes = self.sizes[pieces]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        written = self.row[np.arange(ends[-1]) + np.repeat(self.starts[pieces] - ends[:-1], sizes)]
        bounds = ends[offsets]
        filled = bounds[1:] > bounds[:-1]
        written = np.delete(written, bounds[:-1][filled])  # the space put before each text
        bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) - filled)])
        buffers = [pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(written)]
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(tokens), [None, *buffers])
        try:
            texts = found.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([t.as_py().decode(errors="replace") for t in found], pa.large_string())
        return pc.if_else(tokens.is_valid(), texts, None).cast(pa.string())


def _with_columns(df: DataFrame, source: str, added: dict[str, DataType], values: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``added``, made from ``source`` a few megabytes at a time; they replace columns of their names."""
    taken = {c.lower() for c in added}
    rest = df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() not in taken or c == source))
    kept = [f for f in rest.schema.fields if f.name not in added]
    schema = StructType([*kept, *(StructField(name, kind) for name, kind in added.items())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(source)
            sizes = pc.binary_length(column) if pa.types.is_string(column.type) else pc.multiply(pc.list_value_length(column), 4)
            share = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // _BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
            for i, j in zip(cuts, cuts[1:]):
                part = batch.slice(i, j - i)
                columns = [*(part.column(f.name) for f in kept), *values(part.column(source))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rest.mapInArrow(read, schema)


def _encoded(pieces: Pieces, texts: pa.Array) -> pa.ListArray:
    found = pieces.encode(texts.to_pylist())
    offsets = np.cumsum([0, *map(len, found)])
    values = np.concatenate([*found, np.zeros(0, np.int32)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values), mask=texts.is_null())


def encode_texts(docs: DataFrame, pieces: Pieces, text_col: str = "text", tokens_col: str = "token_ids") -> DataFrame:
    """``docs`` with the piece numbers of each text in ``tokens_col``, which replaces a column of that name.

    Pieces maximise the total score of the model. Characters without a piece become the pieces of their
    UTF-8 bytes. NULL stays NULL and an empty text has no pieces.
    """

    return _with_columns(docs, text_col, {tokens_col: _TOKENS}, lambda texts: [_encoded(pieces, texts)])


def decode_tokens(df: DataFrame, pieces: Pieces, tokens_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text that the piece numbers of each row stand for in ``text_col``."""
    return _with_columns(df, tokens_col, {text_col: StringType()}, lambda tokens: [pieces.decode(tokens)])


def encode_and_decode(
    docs: DataFrame, pieces: Pieces, text_col: str = "text", tokens_col: str = "token_ids", decoded_col: str = "decoded"
) -> DataFrame:
    """:func:`encode_texts`, then :func:`decode_tokens`, in one pass over the texts."""

    def both(texts: pa.Array) -> list[pa.Array]:
        tokens = _encoded(pieces, texts)
        return [tokens, pieces.decode(tokens)]

    return _with_columns(docs, text_col, {tokens_col: _TOKENS, decoded_col: StringType()}, both)
