"""Batch reads of landed files: SQL straight over files, inferred JSON, and named file views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.streaming.ingest import FIELDS, read_files


def query_json_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """``SELECT * FROM json.`<glob>```: one row per JSON line of every matching file, no table needed."""
    return spark.sql(f"SELECT * FROM json.`{path_glob}`")


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON-lines file under ``folder`` (any depth), column types inferred from the values."""
    return spark.read.option("recursiveFileLookup", "true").json(folder)


def read_table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A layer's current table or view by name."""
    return spark.table(name)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", columns: Sequence[str] | None = None) -> DataFrame:
    """Headered delimited files, columns matched by header name, with each row's ``file_path``.

    ``columns`` fixes the output columns (a column a file lacks reads NULL).
    """
    rows = read_files(spark, path, "csv", batch=True, sep=sep)
    if columns is None:
        keys = rows.select(F.explode(F.map_keys(FIELDS)).alias("k")).distinct().collect()
        columns = sorted(r["k"] for r in keys)
    return rows.select(*[F.col(FIELDS).getItem(c).alias(c) for c in columns], "file_path")


def register_file_views(
    spark: SparkSession,
    path: str,
    name: str,
    sep: str = ",",
    columns: Sequence[str] | None = None,
) -> tuple[str, str]:
    """Name a query over landed delimited files as a session view and an application-wide view.

    Returns the two names to read them by: ``name`` and ``global_temp.<name>``.
    """
    df = read_delimited(spark, path, sep=sep, columns=columns)
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    return name, f"global_temp.{name}"
