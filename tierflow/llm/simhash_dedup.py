"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

Fingerprints that differ in at most four bits agree in at least four of their eight bytes. An inverted index
brings together those that agree in three chosen positions. The positions are chosen so that any four shared
bytes hold one of the choices; within a list the shared bytes of each pair are tallied, pairs that reach
the guaranteed number stay, and their differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.components import components
from tierflow.llm.fingerprints import fingerprints
from tierflow.llm.tables import stored, unused_name

_BYTES = 8


def index_positions(shared: int) -> list[tuple[int, ...]]:
    """Choices of up to three byte positions such that any ``shared`` positions hold at least one choice.

    Of all choices, the one found in most of the uncovered sets comes next, until none is left.
    """
    choices = list(combinations(range(_BYTES), min(3, shared)))
    left, chosen = set(combinations(range(_BYTES), shared)), []
    while left:
        chosen.append(max(choices, key=lambda c: sum(set(c) <= set(s) for s in left)))
        left = {s for s in left if not set(chosen[-1]) <= set(s)}
    return chosen


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def linked_pairs(marks: np.ndarray, shared: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that connect the fingerprints ``marks`` as all pairs of at most ``max_bits`` differing bits would.

    Each fingerprint is compared with those not yet reached, and those near it are then reached. So a list of
    similar fingerprints gives fewer pairs than it has members, and most of them are compared only once.
    """
    own = marks.view(np.uint8).reshape(-1, _BYTES)
    apart, reached = np.arange(len(marks)), []
    while len(apart):
        if not reached:
            reached, apart = [apart[0]], apart[1:]
        at = reached.pop()
        tally = (own[apart] == own[at]).sum(axis=1)
        likely = np.flatnonzero(tally >= shared)
        near = likely[np.bitwise_count(marks[apart[likely]] ^ marks[at]) <= max_bits]
        if len(near):
            yield np.full(len(near), marks[at]), marks[apart[near]]
            reached += apart[near].tolist()
            apart = np.delete(apart, near)


def near_links(marks: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``node``, ``other``) that connect exactly the fingerprints connected by ``max_bits`` or fewer differing bits.

    ``marks`` has distinct values in column ``fingerprint``. The index is dealt and sorted once. A list holds
    distinct fingerprints, eight bytes each, however many documents share them.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    shared = _BYTES - max_bits
    keys = []
    for number, positions in enumerate(index_positions(shared)):
        free = next(i for i in range(_BYTES) if i not in positions)  # holds the number of the choice
        mask = sum(0xFF << 8 * i for i in positions)
        keys.append(F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).bitwiseOR(F.lit(_signed(number << 8 * free))))
    spread = marks.select("fingerprint").repartition(2 * marks.sparkSession.sparkContext.defaultParallelism)
    postings = spread.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")

    def compared(lists: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
        sizes = np.diff(np.append(starts, len(lists)))
        pairs = starts[sizes == 2]  # most lists that have anything to compare
        one, other = members[pairs], members[pairs + 1]
        near = np.bitwise_count(one ^ other) <= max_bits
        found = [(one[near], other[near])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found += linked_pairs(members[start : start + size], shared, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["node", "other"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # postings of lists that may go on in the next batch
        for batch in batches:
            lists, members = (batch.column(i).to_numpy() for i in (0, 1))
            if not len(lists):
                continue
            held.append((lists, members.view(np.uint64)))
            if held[0][0][0] != lists[-1]:
                lists, members = (np.concatenate(side) for side in zip(*held))
                last = np.searchsorted(lists, lists[-1])
                yield compared(lists[:last], members[:last])
                held = [(lists[last:], members[last:])]
        if held:
            yield compared(*(np.concatenate(side) for side in zip(*held)))

    return postings.repartition("key").sortWithinPartitions("key").mapInArrow(read, "node long, other long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, seed: int = 42, max_bits: int = 4
) -> DataFrame:
    """Columns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest id that links reach from a document, itself included. Documents without words share
    fingerprint 0 and are linked like any others. Rows without an id are never a class's
    representative; their ``component_id`` is NULL only if no row of the class has an id.
    """
    marks = stored(fingerprints(docs, id_col, text_col, words, seed), "fingerprints")
    distinct = stored(marks.select("fingerprint").distinct(), "distinct-fingerprints")
    joined = stored(components(near_links(distinct, max_bits)), "classes").withColumnRenamed("node", "fingerprint")
    classes = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    own = marks.groupBy("fingerprint").agg(F.min("id").alias("first"))
    firsts = classes.join(own, "fingerprint").select("fingerprint", "component", "first")
    firsts = stored(firsts, "class-members")
    least = stored(firsts.groupBy("component").agg(F.min("first").alias("component_id")), "class-ids")
    firsts = stored(firsts.join(least, "component").select("fingerprint", "component_id"), "fingerprint-classes")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marks.join(firsts, "fingerprint").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with only the document of the smallest id of each class of near duplicates.

    Rows without an id all stay, and so do all rows that share the smallest id.
    """
    gone_id = unused_name(docs, "gone_id")
    classes = near_duplicates(docs, id_col, text_col, **how)
    gone = classes.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(gone_id)).distinct()
    return docs.join(gone, F.col(id_col) == F.col(gone_id), "left_anti")
