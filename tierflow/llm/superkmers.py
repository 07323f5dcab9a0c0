"""Passages that also start in an earlier document, found by super-k-mer partitioning.

A window is ``length`` consecutive units (words or bytes) of one document. Consecutive windows with
the same minimiser (the smallest hash of any ``anchor`` units in them) travel as one packed string,
so equal windows of all documents meet in one bucket although each text is sent only about three
times, compressed. Every task first judges its own documents and sends only the windows that are
still the earliest it knows; so a passage that a third of all documents share reaches its bucket
once a task, not once a document.

Windows around a frequent anchor, such as a pair of very common words, would all meet in one bucket.
Anchors of which that is to be feared are found in a sample beforehand and never chosen as minimisers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.shingle_units import anchor_marks, minimisers, mixed, repeated_marks, window_marks

PACKET = "bucket int, head binary, text binary"
_SAMPLE_BYTES = 1 << 20
_PIECE = 2048  # characters
_PIECES_AT_ONCE = 512


@dataclass(frozen=True)
class Windows:
    """What counts as a window and how equal windows are found.

    ``normal`` gives the bytes of a text that are compared; ``units`` their units; ``earlier``
    takes a buffer, the start and end of each window and its document, and tells which windows
    have an equal one in a document with a smaller id. ``chunk_bytes`` bounds what is judged at once.
    """

    length: int
    anchor: int
    normal: Callable[[bytes], bytes]
    units: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
    earlier: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    chunk_bytes: int = 3 << 20


class Chunk:
    """Some pieces of documents, and which of their windows start in an earlier document too."""

    def __init__(self, how: Windows, text: bytes, docs: np.ndarray, firsts: np.ndarray, sizes: np.ndarray | None):
        """``firsts``: where each piece starts in its document, in units; ``sizes``: units of each piece."""
        self.how, self.text = how, text
        buffer = np.frombuffer(text, np.uint8)
        self.starts, self.ends, self.codes = how.units(buffer)
        self.piece = np.repeat(np.arange(len(sizes)), sizes)
        self.docs = docs
        self.shift = firsts - (np.cumsum(sizes) - sizes)
        count = max(0, len(self.codes) - how.length + 1)
        self.whole = self.piece[:count] == self.piece[how.length - 1 :][:count]
        self.gone = np.zeros(count, dtype=bool)
        if count:
            whole = np.flatnonzero(self.whole)
            doubtful = whole[repeated_marks(window_marks(self.codes, how.length)[whole])]
            if len(doubtful):
                owner = docs[self.piece[doubtful]]
                ends = self.ends[doubtful + how.length - 1]
                self.gone[doubtful] = how.earlier(buffer, self.starts[doubtful], ends, owner)

    def ranges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, first unit and end of the units that the repeated windows cover."""
        at = np.flatnonzero(self.gone)
        if not len(at):
            return at, at, at
        new = np.flatnonzero((np.diff(at) != 1) | (np.diff(self.piece[at]) != 0)) + 1
        first, last = at[np.r_[0, new]], at[np.r_[new, len(at)] - 1]
        shift = self.shift[self.piece[first]]
        return self.docs[self.piece[first]], first + shift, last + shift + self.how.length

    def packets(self, buckets: int, common: np.ndarray | None = None) -> Iterator[tuple[int, bytes, bytes]]:
        """The windows that are left, as super-k-mers packed by bucket; ``common`` as in :func:`minimisers`."""
        length, anchor = self.how.length, self.how.anchor
        left = self.whole & ~self.gone
        if not left.any():
            return
        least = minimisers(self.codes, length, anchor, common)
        at = np.flatnonzero(left)
        new = np.flatnonzero((np.diff(at) != 1) | (np.diff(least[at]) != 0) | (np.diff(self.piece[at]) != 0)) + 1
        first, last = at[np.r_[0, new]], at[np.r_[new, len(at)] - 1]
        bucket = (mixed(least[first]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first, last, bucket = first[order], last[order], bucket[order]
        piece = self.piece[first]
        head = np.stack([self.docs[piece], first + self.shift[piece], last - first + length])
        begin, end = self.starts[first].tolist(), self.ends[last + length - 1].tolist()
        text, gap = self.text, b" " if self.how.units.__name__ == "word_units" else b""
        edges = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)].tolist()
        press = zstandard.ZstdCompressor(level=6).compress
        for a, b in zip(edges, edges[1:]):
            body = gap.join([text[x:y] for x, y in zip(begin[a:b], end[a:b])]) + gap
            yield int(bucket[a]), press(pack_numbers(head[:, a:b])), press(body)


def pack_numbers(rows: np.ndarray) -> bytes:
    """Rows of 64-bit numbers as differences, byte by byte, which compresses well."""
    steps = np.diff(rows, axis=1, prepend=0).astype("<i8")
    return np.ascontiguousarray(steps.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1)).tobytes()


def unpack_numbers(data: bytes, rows: int = 3) -> np.ndarray:
    """What :func:`pack_numbers` was given."""
    steps = np.frombuffer(data, np.uint8).reshape(rows, 8, -1).transpose(0, 2, 1)
    return np.cumsum(np.ascontiguousarray(steps).view("<i8")[:, :, 0], axis=1)


def _chunks(how: Windows, batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The documents in chunks of bounded size; a long text is cut so that each window stays whole in one piece."""
    texts, docs, firsts, sizes, held = [], [], [], [], 0

    def chunk() -> Chunk:
        made = Chunk(how, b"".join(texts), np.array(docs, np.int64), np.array(firsts, np.int64), np.array(sizes, np.int64))
        for x in (texts, docs, firsts, sizes):
            x.clear()
        return made

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = how.normal(text.as_py())
            starts, ends, _ = how.units(np.frombuffer(text, np.uint8))
            first, count = 0, len(starts)
            while count - first >= how.length:
                room = np.searchsorted(ends, starts[first] + how.chunk_bytes, "right") if len(text) > how.chunk_bytes else count
                stop = min(count, max(int(room), first + how.length))
                begin = int(starts[first])
                piece = text[begin:] if stop == count else text[begin : int(starts[stop])]
                texts.append(piece)
                docs.append(doc)
                firsts.append(first)
                sizes.append(stop - first)
                held += len(piece)
                if held >= how.chunk_bytes:
                    yield chunk()
                    held = 0
                if stop == count:
                    break
                first = stop - how.length + 1
    if docs:
        yield chunk()


def common_anchors(texts: DataFrame, how: Windows) -> np.ndarray | None:
    """The anchors that could bring more than four times ``chunk_bytes`` of text to one bucket, for :func:`minimisers`.

    ``texts`` has the columns ``id`` and ``text``. Each place of an anchor brings at most two windows'
    length of text to its bucket. The places are estimated from pieces of the texts, about 1 MB or one
    piece in 512; they decide only where windows meet, not which windows are found.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    most = 4 * how.chunk_bytes / (2 * how.length)
    if size <= most:
        return None
    every = min(512, size // _SAMPLE_BYTES + 1)
    numbers = F.sequence(F.lit(0), F.floor(F.char_length("text") / _PIECE).cast("int"))
    chosen = F.explode(F.filter(numbers, lambda i: F.pmod(F.xxhash64("id", i), F.lit(every)) == 0))
    pieces = texts.select("text", chosen.alias("i")).select(F.substring("text", F.col("i") * _PIECE + 1, F.lit(_PIECE)).alias("piece"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _PIECES_AT_ONCE):
                part = batch.column(0).slice(first, _PIECES_AT_ONCE).cast(pa.binary()).to_pylist()
                text = b"".join(map(how.normal, part))
                codes = how.units(np.frombuffer(text, np.uint8))[2]
                if len(codes) >= how.anchor:
                    marks, places = np.unique(anchor_marks(codes, how.anchor) >> np.uint64(32), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(marks.astype(np.int64)), pa.array(places * (len(text) / len(codes)))], ["mark", "size"])

    sizes = pieces.mapInArrow(count, "mark long, size double").groupBy("mark").agg(F.sum("size").alias("size"))
    slots = sizes.where(F.col("size") * every > most).select(F.shiftright("mark", 12).alias("slot")).distinct().collect()
    common = np.zeros(1 << 20, dtype=bool)
    common[[row.slot for row in slots]] = True
    return common if slots else None


def repeated_ranges(docs: DataFrame, how: Windows, id_col: str, text_col: str, buckets: int | None = None) -> DataFrame:
    """Columns ``id``, ``start`` and ``stop``: units covered by windows that also start in a document with a smaller id.

    Ranges of one document may overlap. ``buckets`` defaults to eight for each shuffle partition, so the
    number of shuffle partitions decides how much text meets in one bucket.
    """
    buckets = buckets or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk in enumerate(_chunks(how, batches)):
            rows = list(chunk.packets(buckets, common))
            found = np.stack(chunk.ranges())
            if found.shape[1]:  # judged here already: passes through any bucket
                rows.append((int(found[0, 0] + number) % buckets, zstandard.compress(pack_numbers(found)), None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                    ["bucket", "head", "text"],
                )

    def judge(packets: pa.Table) -> pa.Table:
        found, heads, bodies = [np.zeros((3, 0), np.int64)], [], []
        for head, body in zip(packets.column("head").to_pylist(), packets.column("text").to_pylist()):
            numbers = unpack_numbers(zstandard.decompress(head))
            if body is None:
                found.append(numbers)
            else:
                heads.append(numbers)
                bodies.append(zstandard.decompress(body))
        if heads:
            found.append(np.stack(Chunk(how, b"".join(bodies), *np.concatenate(heads, axis=1)).ranges()))
        return pa.table(dict(zip(("id", "start", "stop"), np.concatenate(found, axis=1))))

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    own = own.where("id is not null and text is not null")
    common = common_anchors(own, how)
    packets = own.mapInArrow(send, PACKET)
    return packets.groupBy("bucket").applyInArrow(judge, "id long, start long, stop long")


def with_ranges(docs: DataFrame, ranges: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id``, ``text`` and ``ranges`` (NULL where nothing repeats) of every document."""
    found = ranges.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(found, "id", "left")


def covered(ranges: list[dict] | None, count: int) -> np.ndarray:
    """Which of ``count`` units lie in any of the ranges."""
    steps = np.zeros(count + 1, np.int64)
    for r in ranges or ():
        steps[min(r["start"], count)] += 1
        steps[min(r["stop"], count)] -= 1
    return np.cumsum(steps[:-1]) > 0
