"""The document jobs: each applies one operator of this package to the whole ``documents`` table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.chat_format import format_conversations, read_turns, restore
from tierflow.llm.decontamination import benchmark_indexes, find_benchmark_items
from tierflow.llm.language_id import predict_languages, train_language_model
from tierflow.llm.license_scan import scan_licenses
from tierflow.llm.line_dedup import dedup_lines
from tierflow.llm.line_quality import score_lines, train_line_field
from tierflow.llm.passage_dedup import dedup_passages
from tierflow.llm.quality_rules import judge_quality
from tierflow.llm.sentence_pieces import Pieces, default_model, encode_and_decode
from tierflow.llm.simhash_dedup import near_duplicates
from tierflow.llm.suffix_dedup import dedup_substrings
from tierflow.llm.tables import read_table


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What removing lines shared by several documents leaves of each document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return dedup_lines(docs, lines_col="n_lines", dropped_col="n_dropped").select("doc_id", "n_lines", "n_dropped", kept)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 13 words found in an earlier document leaves of each document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return dedup_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing strings of 50 bytes found in an earlier document leaves of each document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    kept = F.sha2("kept", 256).alias("kept_sha256")
    return dedup_substrings(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), kept
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the class of near copies it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang", "source")
    return judge_quality(docs).drop("version")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    found = scan_licenses(read_table(spark, folder, "documents", "doc_id", "text"))
    both = F.concat("phrases", "notices")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(both["label"])), ",").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(both["covered"]), F.lit(0.0))).alias("score"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece tokens of each document, and whether decoding them restores its text."""
    both = encode_and_decode(read_table(spark, folder, "documents", "doc_id", "text"), Pieces(default_model()))
    restored = F.col("decoded").eqNullSafe(F.col("text")).alias("restored")
    return both.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", restored)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds."""
    indexes = benchmark_indexes(read_table(spark, folder, "benchmark", "item_id", "text"))
    return find_benchmark_items(read_table(spark, folder, "documents", "doc_id", "text"), indexes)


def _remainder(divisor: int) -> Column:
    """What deals the documents to those that train a model and those held out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by a model of good and bad lines; one document in five is held out of its training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    field = train_line_field(docs, read_table(spark, folder, "labels", "doc_id", "quality").where(_remainder(5) != 0))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_lines(docs, field).select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", predicted, "bad_lines")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by its letters; one document in four is held out of the model's training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    model = train_language_model(docs.where(_remainder(4) != 2))
    return predict_languages(docs, model).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from its text: turns, and the part that a model learns."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column("formatted"), batch.column("loss")):
                text = text.as_py()
                turns = read_turns(text)
                learned = "".join(restore(text[p["start"] : p["end"]]) for p in loss.as_py())
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, learned)]
                rows.append((len(turns), digests[0], len(learned), digests[1], len(text)))
            columns = [pa.array(c) for c in zip(*rows)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [dict(conversations.dtypes)["conv_id"], "long", "string", "long", "string", "long"]
    formatted = format_conversations(conversations).select("conv_id", "formatted", "loss")
    return formatted.mapInArrow(read, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
