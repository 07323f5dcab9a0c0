"""Rejection of low-quality documents by simple counts and robust multivariate outlier detection.

All of it is DataFrame expressions. The typical document of each language and source is estimated by
the minimum covariance determinant: of all documents of a group, the three quarters closest to its
centre give the next centre and covariance, again and again, so junk does not shape what is typical.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import BLANKS, stored, unused_name

SYMBOLS = "#*$%&|<>"
CORE_SHARE = 0.75
# By how much the covariance of normal data exceeds that of its central three quarters, in four dimensions.
CORE_SPREAD = 1.487
# Standard deviations (word length, symbols, repeated words, repeated lines) added to each group's own:
# differences of this size are never unusual, even where all documents of a group are alike.
LEAST_SPREAD = (0.35, 0.05, 0.15, 0.1)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows of three words that occur twice or more; ``words`` is an array."""

    def positions(windows: Column) -> Column:
        def twice(w: Column, i: Column) -> Column:
            return (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"])

        return F.sort_array(F.transform(F.filter(windows, twice), lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def windows(w: Column) -> Column:
        firsts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(firsts, lambda a, i: F.struct(F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))

    return _let(words, lambda w: _let(F.sort_array(windows(w)), lambda s: _let(positions(s), covered)))


def text_counts(text: Column) -> dict[str, Column]:
    """The counts of :data:`COUNTS` for a text; NULL has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.trim(text, F.lit(BLANKS)), f"[{BLANKS}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.regexp_replace(text, f"[{BLANKS}]+", "")),
        "n_symbols": F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _measures() -> list[Column]:
    """The statistic vector: shares of words and lines, transformed so that clean documents spread evenly."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.col("word_chars") / words,
        F.log1p(F.col("n_symbols") / words),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_dup_lines") / words),
    ]


def _factor(moments: DataFrame, size: int) -> DataFrame:
    """Centre ``m`` and Cholesky factor ``l`` of each group's covariance, from its mean products ``p``."""
    names = []
    for i in range(size):
        for j in range(i + 1):
            value = (F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")) * CORE_SPREAD
            value = reduce(lambda v, k: v - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), value)
            root = F.sqrt(F.greatest(value, F.lit(0)) + LEAST_SPREAD[i] ** 2)
            moments = moments.withColumn(f"l{i}{j}", root if i == j else value / F.col(f"l{j}{j}"))
            names.append(f"l{i}{j}")
    return moments.select("lang", "source", *(f"m{i}" for i in range(size)), *names)


def _with_distance(rows: DataFrame, typical: DataFrame, size: int) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from the centre of their group."""
    same = rows["lang"].eqNullSafe(typical["lang"]) & rows["source"].eqNullSafe(typical["source"])
    rows = rows.join(typical, same, "left").drop(typical["lang"]).drop(typical["source"])
    for i in range(size):
        rest = reduce(lambda v, k: v - F.col(f"l{i}{k}") * F.col(f"z{k}"), range(i), F.col(f"x{i}") - F.col(f"m{i}"))
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"z{i}") ** 2 for i in range(1, size)), F.col("z0") ** 2)
    return rows.withColumn("distance", distance).drop(*(f"{a}{i}" for a in "mz" for i in range(size)), *(f"l{i}{j}" for i in range(size) for j in range(i + 1)))


def typical_documents(rows: DataFrame, size: int, steps: int) -> DataFrame:
    """Centre and covariance factor of each group by the minimum covariance determinant."""
    start = [F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(size)]
    spread = [F.lit(LEAST_SPREAD[i] if i == j else 0.0).alias(f"l{i}{j}") for i in range(size) for j in range(i + 1)]
    typical = stored(rows.groupBy("lang", "source").agg(*start).select("*", *spread), "typical-documents")
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in range(size)]
    products = [F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in range(size) for j in range(i + 1)]
    for _ in range(steps):
        near = _with_distance(rows, typical, size)
        edges = near.groupBy("lang", "source").agg(F.percentile_approx("distance", CORE_SHARE).alias("edge"))
        edges = stored(edges, "core-edges").withColumnsRenamed({"lang": "edge_lang", "source": "edge_source"})
        same = F.col("lang").eqNullSafe(F.col("edge_lang")) & F.col("source").eqNullSafe(F.col("edge_source"))
        core = near.join(edges, same).where("distance <= edge")
        typical = stored(_factor(core.groupBy("lang", "source").agg(*means, *products), size), "typical-documents")
    return typical


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_distance: float = 5.0,
    steps: int = 3,
) -> DataFrame:
    """One row per document: ``id_col``, ``version`` (a hash of the text), the counts, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of its words in repeated windows of three words. Of the others, a document
    is rejected whose measures lie more than ``max_distance`` standard deviations from what is typical
    of its language and source; ``steps`` is the number of times the estimate is refined. NULL is a
    language and a source of its own; a NULL text has no words and fails the base rules.
    """
    own = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text")
    )
    rows = own.select("id", "lang", "source", F.xxhash64("text").alias("version"), *(c.alias(n) for n, c in text_counts(F.col("text")).items()))
    measures = _measures()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = rows.select("*", failed.alias("base_failed"), *(x.alias(f"x{i}") for i, x in enumerate(measures)))
    rows = stored(rows, "text-counts")
    typical = typical_documents(rows.where("not base_failed"), len(measures), steps)
    judged = _with_distance(rows, typical, len(measures))
    kept = ~F.col("base_failed") & (F.col("distance") <= max_distance**2)
    return judged.select(F.col("id").alias(id_col), "version", *COUNTS, "base_failed", F.sqrt("distance").alias("distance"), kept.alias("kept"))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """``docs`` without the rows that :func:`judge_quality` rejects."""
    judged = judge_quality(docs, id_col, text_col, **rules)
    gone_id, gone_version = unused_name(docs, "gone_id"), unused_name(docs, "gone_version")
    gone = judged.where("not kept").select(F.col(id_col).alias(gone_id), F.col("version").alias(gone_version)).distinct()
    same = F.col(id_col).eqNullSafe(F.col(gone_id)) & (F.xxhash64(text_col) == F.col(gone_version))
    return docs.join(gone, same, "left_anti")
