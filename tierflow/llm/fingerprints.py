"""64-bit fingerprints of documents: similar texts differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The bits set in over half the XXH64 hashes of all word shingles, as an unsigned number."""
    own = text.lower().split()
    joined = b" ".join(own)
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    last = max(0, len(own) - words)
    spans = zip(starts[: last + 1].tolist(), ends[min(words, len(own)) - 1 :].tolist()) if own else ()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        part = hashes[i : i + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, seed: int = 42) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (as a signed long) of every row.

    Words are split at ASCII white space, with A-Z in lower case. A text of fewer words than a shingle
    has one shingle, all its words; a text without words, or NULL, has fingerprint 0.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py() or b"", words, seed) for t in batch.column(1).cast(pa.binary())]
            values = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "fingerprint"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return own.mapInArrow(read, f"id {dict(docs.dtypes)[id_col]}, fingerprint long")
