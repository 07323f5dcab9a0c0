"""Prepares a document table for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps, with the columns of the
document table; the last one adds the tokens. :func:`run` writes every stage's result as Parquet to the
shared folder of ``spark.checkpoint.dir`` and reads it back, so a lost executor never repeats a stage.
Documents that lose all their lines to earlier ones become empty; one empty document stays in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.decontamination import benchmark_indexes, without_benchmark_items
from tierflow.llm.line_dedup import dedup_lines
from tierflow.llm.quality_rules import keep_good_documents
from tierflow.llm.sentence_pieces import Pieces, default_model, encode_texts
from tierflow.llm.simhash_dedup import keep_one_of_each_class
from tierflow.llm.tables import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one holds too; ``n_chars`` follows the text."""
    kept = dedup_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(kept.schema["n_chars"].dataType)) if "n_chars" in kept.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies: four-word shingles, fingerprints at most four bits apart."""
    return keep_one_of_each_class(docs, words=4, max_bits=4)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return without_benchmark_items(docs, benchmark_indexes(read_table(spark, folder, "benchmark", "item_id", "text")))


def add_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the SentencePiece tokens of their text in ``token_ids``."""
    return encode_texts(docs, Pieces(default_model()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training-ready documents of the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
