"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Two passes score every row against every anchor, in blocks, and keep only what a block can contribute: the
highest positives, then the highest negatives below each positive. The survivors travel in a secondary sort:
each is packed into one key of anchor, falling score and id, keys are dealt by anchor and sorted within
partitions, and an iterator reads them once. A positive opens a window of scores; each negative
that follows goes to the windows it falls into. Nothing of an anchor is held but its open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import stored
from tierflow.llm.vectors import matrix, whole_vectors

_NONE = np.iinfo(np.int64).min
_ROWS_AT_ONCE = 512
_ANCHORS_AT_ONCE = 8192  # with the rows at once, the size of a matrix of scores in memory


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (down) and rows (across), without rounding."""
    if int(np.abs(anchors).max()) * int(np.abs(rows).max()) * anchors.shape[1] >= 1 << 53:
        raise OverflowError("scores may reach 2**53, beyond which they are not exact; put the vectors on a coarser grid")
    return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest allowed scores of each line, ties by smaller id, and their ids; ``ids`` ascend."""
    width = len(ids)
    ranked = np.where(allowed, scores * width + np.arange(width)[::-1], _NONE)
    if width > count:
        ranked = np.partition(ranked, width - count, axis=1)[:, width - count :]
    return np.where(ranked == _NONE, _NONE, ranked // width), ids[width - 1 - ranked % width]


def _better(one: tuple, other: tuple, count: int) -> tuple[np.ndarray, np.ndarray]:
    scores, ids = (np.concatenate(pair, axis=1) for pair in zip(one, other))
    order = np.lexsort((ids, ~scores), axis=1)[:, :count]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


Windows = Callable[[np.ndarray, np.ndarray, np.ndarray, dict], list[np.ndarray]]


def _candidates(rows: DataFrame, anchors: DataFrame, length: int, windows: Windows, count: int) -> DataFrame:
    """Columns ``anchor``, ``score`` and ``id``: the ``count`` highest rows of each part of the table for each anchor and window.

    Anchors are dealt to blocks and rows to groups, and every block meets every group in a task of its own,
    anchors first. There are as many groups as keep the cluster busy, so that what they send does not grow with the rows.
    """
    session = rows.sparkSession
    blocks = max(1, ceil(anchors.count() / _ANCHORS_AT_ONCE))
    groups = max(1, session.sparkContext.defaultParallelism * 2 // blocks)
    block, group = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(groups))
    every_group, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, blocks))
    columns = ["id", "label", "vector", "positives"]
    dealt = anchors.select(*columns, block.alias("block"), every_group.alias("group"), F.lit(0).alias("kind")).unionByName(
        rows.withColumn("positives", F.array().cast("array<long>")).select(*columns, every_block.alias("block"), group.alias("group"), F.lit(1).alias("kind"))
    )
    task = (F.col("block") * groups + F.col("group")).cast("int")
    dealt = dealt.repartitionById(blocks * groups, task).sortWithinPartitions("kind", "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own, best = [], None, []
        for batch in batches:
            first = int(np.count_nonzero(batch.column("kind").to_numpy() == 0))
            if first:
                held.append(batch.slice(0, first))
            if own is None and first < batch.num_rows and held:
                table = pa.Table.from_batches(held).combine_chunks()
                own = {k: table[k].to_numpy() for k in ("id", "label", "positives")}
                own["vector"] = matrix(table["vector"].combine_chunks(), length)
            for i in range(first, batch.num_rows if held else 0, _ROWS_AT_ONCE):
                part = batch.slice(i, min(_ROWS_AT_ONCE, batch.num_rows - i))
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                scores = _scores(own["vector"], matrix(part.column("vector"), length))
                found = [_best(scores, ids, allowed, count) for allowed in windows(scores, ids, labels, own)]
                best = [_better(a, b, count) for a, b in zip(best, found)] if best else found
        if best:
            scores, ids = (np.concatenate(pair, axis=1) for pair in zip(*best))
            line, place = np.nonzero(scores != _NONE)
            kept = np.unique(np.stack([own["id"][line], scores[line, place], ids[line, place]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(k) for k in kept], ["anchor", "score", "id"])

    return dealt.select(*columns, "kind").mapInArrow(read, "anchor long, score long, id long")


def _positive(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: dict) -> list[np.ndarray]:
    return [(anchors["label"][:, None] == labels) & (anchors["id"][:, None] != ids)]


def _packed(*numbers: Column) -> Column:
    """Longs as bytes that sort as the numbers do, the first one first."""
    lowest = F.lit(_NONE)
    return F.unhex(F.concat(*(F.lpad(F.hex(n.bitwiseXOR(lowest)), 16, "0") for n in numbers)))


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The first ``negatives`` rows of another label for each anchor and each of its ``positives`` highest positives.

    A score is the inner product of two vectors of longs (see :func:`tierflow.llm.vectors.on_grid`). Higher scores
    come first, ties by smaller id. Positives are other rows of the anchor's label; negatives score between ``share``
    percent of the positive. Rows without id, label or usable vector take no part, and of rows with the same id
    only one does, the least by label, then vector. Vectors whose scores might reach 2**53 raise an error. Anchors without positives, and positives without negatives,
    give no rows; neither does an empty table. Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.
    """
    low, high = share
    marked = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("anchor"))
    usable, length = whole_vectors(marked.where("id is not null and label is not null"), "vector")
    single = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(single, "vectors")
    anchors = rows.where("anchor").withColumn("positives", F.array().cast("array<long>"))

    highest = _candidates(rows, anchors, length, _positive, positives).groupBy("anchor").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("falling"), "id"))), 1, positives).alias("highest")
    )
    highest = stored(highest, "positives")
    # Every anchor brings the same number of scores; the missing ones allow nothing.
    scores = F.transform("highest", lambda p: -p["falling"])
    padded = F.concat(scores, F.array_repeat(F.lit(-1), positives - F.size("highest"))).cast("array<long>")
    anchors = anchors.drop("positives").join(highest.select(F.col("anchor").alias("id"), padded.alias("positives")), "id")

    def below_positives(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: dict) -> list[np.ndarray]:
        other = anchors["label"][:, None] != labels
        tops = np.stack(anchors["positives"])
        return [other & (low * top <= 100 * scores) & (100 * scores <= high * top) for top in np.hsplit(tops, positives)]

    found = _candidates(rows, anchors, length, below_positives, negatives)
    of_anchor = highest.select("anchor", F.explode("highest").alias("p")).select("anchor", (-F.col("p.falling")).alias("score"), "p.id", F.lit(0).alias("kind"))
    both = of_anchor.unionByName(found.withColumn("kind", F.lit(1)))
    # A positive comes before negatives of the same score, so that its window is open for them.
    key = _packed(F.col("anchor"), F.bitwise_not("score"), F.col("kind").cast("long"), F.col("id")).alias("key")
    dealt = both.select(key).repartition(F.substring("key", 1, 8)).sortWithinPartitions("key")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list[int]]:
        for batch in batches:
            packed = np.frombuffer(b"".join(batch.column(0).to_pylist()), ">u8").astype(np.uint64)
            numbers = (packed ^ np.uint64(1 << 63)).view(np.int64).reshape(-1, 4)
            numbers[:, 1] = ~numbers[:, 1]
            yield from numbers.tolist()

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for anchor, sorted_rows in groupby(entries(batches), lambda entry: entry[0]):
            windows: list[list[int]] = []  # score and id of a positive, negatives so far
            for _, score, kind, number in sorted_rows:
                if kind == 0:
                    windows.append([score, number, 0])
                    continue
                for window in windows:
                    top, positive, count = window
                    if count < negatives and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        yield anchor, positive, count + 1, number, top, score

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = mined(batches)
        while part := [row for _, row in zip(range(10000), rows)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    return dealt.mapInArrow(write, ", ".join(f"{n} {'int' if n == 'rank' else 'long'}" for n in names))
