"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import stored


def _to_least(links: DataFrame) -> DataFrame:
    """``links`` with ``least``, the smallest neighbour of each ``node`` or the node itself.

    The minima are stored, so that adaptive execution can split a node with very many links.
    """
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return links.join(stored(least, "least-neighbours"), "node")


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for each node with a link.

    ``links`` has columns ``node`` and ``other``. Each round ties all neighbours of a node to the
    smallest one, first the larger neighbours, then the smaller; distances shrink exponentially.
    """
    links = stored(links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = stored(larger.distinct(), "links")
        tied = _to_least(larger)
        smaller = tied.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        links = stored(smaller.where("node != other").distinct(), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
