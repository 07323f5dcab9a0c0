"""Removal of lines that several documents share."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierflow.llm.tables import BLANKS, UPPER, stored, unused_name


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, positions: pd.Series) -> pd.Series:
    """Each text without the lines at the given positions; NULL where the text is NULL."""

    def rest(text, gone):
        if text is None:
            return None
        gone = set(gone)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(t, p) for t, p in zip(texts, positions)], dtype=object)


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_docs: int = 2,
    lines_col: str | None = None,
    dropped_col: str | None = None,
) -> DataFrame:
    """``docs`` with every widely shared line left only in the document with the smallest id.

    Lines are compared trimmed of ASCII white space and with A-Z in lower case. A line of at least
    ``min_chars`` characters found in at least ``min_docs`` documents goes from all of them but the
    first. The other lines keep their order. ``lines_col`` and ``dropped_col`` name columns to add
    with the number of lines before and of lines dropped; a column of that name is replaced.

    A NULL text stays NULL and counts as one empty line. Rows without an id neither lose lines nor
    cause losses. Rows sharing an id count as one document, and each keeps its own remaining lines.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    line = F.trim(F.col("line"), F.lit(BLANKS))
    keys = stored(
        own.select(
            "id",
            F.xxhash64("text").alias("version"),
            F.posexplode(F.split(F.translate("text", UPPER, UPPER.lower()), "\n")).alias("position", "line"),
        )
        .where(F.char_length(line) >= min_chars)
        # Two hashes with different seeds make one of 128 bits.
        .select("id", "version", "position", F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2")),
        "line-keys",
    )
    documents = F.count("id") if min_docs > 2 else F.when(F.min("id") < F.max("id"), 2).otherwise(1)
    source = keys.select("h1", "h2", "id").distinct() if min_docs > 2 else keys
    shared = stored(
        source.groupBy("h1", "h2").agg(F.min("id").alias("first"), documents.alias("documents"))
        .where(F.col("documents") >= min_docs).select("h1", "h2", "first"),
        "shared-lines",
    )
    row_id, version, gone = (unused_name(docs, n) for n in ("dropped_id", "dropped_version", "dropped_positions"))
    dropped = (
        keys.join(shared, ["h1", "h2"]).where(F.col("id") > F.col("first"))
        .groupBy(F.col("id").alias(row_id), F.col("version").alias(version))
        .agg(F.collect_set("position").alias(gone))
    )
    text = F.col(text_col)
    joined = docs.join(dropped, (docs[id_col] == dropped[row_id]) & (F.xxhash64(docs[text_col]) == dropped[version]), "left")
    counts = {
        lines_col: F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("long"),
        dropped_col: F.coalesce(F.size(gone), F.lit(0)).cast("long"),
    }
    joined = joined.withColumns({name: value for name, value in counts.items() if name})
    # Only texts that lose a line pass through Python.
    rest = _without_lines(F.when(F.col(gone).isNotNull(), text), F.coalesce(gone, F.array().cast("array<int>")))
    return joined.withColumn(text_col, F.when(F.col(gone).isNull(), text).otherwise(rest)).drop(row_id, version, gone)
