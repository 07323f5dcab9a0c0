"""Loads of delimited exports, each file exactly once: a stream notes new files, a batch job reads those of the run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.sinks.tables import TableStore, run_of
from tierflow.sources.delimited import RANGE_BYTES, Dialect, read_delimited_files
from tierflow.streaming.ingest import BINARY_FILE_SCHEMA, finish_ingest, listing_session, write_stream


def load_delimited(
    spark: SparkSession,
    source_path: str,
    store: TableStore,
    name: str,
    columns: Sequence[str],
    run_id: str,
    options: Mapping[str, str | bool] | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Append the records of files under ``source_path`` that no earlier run took to ``bronze.<name>``; return the table.

    ``options`` are those of :meth:`tierflow.sources.delimited.Dialect.from_options`. Runs need rising ids. A run
    that was stopped is finished by repeating it or by the next one, and repeating a finished run adds nothing.
    """
    dialect = Dialect.from_options(options or {})
    if store.written_in(run_id, "bronze", name):  # files that came since then are for the next run
        return store.read("bronze", name)
    arrivals = f"{store.root}/_arrivals/{name}"
    found = listing_session(spark).readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    files = found.load(source_path).select(F.col("_metadata.file_path").alias("file_path"), "length", F.lit(f"run-{run_id}").alias("loaded_by"))
    query = write_stream(files, arrivals, f"{store.root}/_checkpoints/{name}", partition_by=["loaded_by"])
    finish_ingest(spark, query, arrivals, "binaryFile")
    done = [run_of(f) for f in store.committed("bronze", name, "batch=")]
    taken = spark.read.schema("file_path string, length long, loaded_by string").parquet(arrivals)
    new = taken.where(F.col("loaded_by") > F.lit(f"run-{max(done)}")) if done else taken
    store.append(read_delimited_files(new, columns, dialect, range_bytes), "bronze", name, run_id)
    return store.read("bronze", name)
