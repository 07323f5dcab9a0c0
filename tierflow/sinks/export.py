"""Headered CSV extracts.

An export replaces only a folder this process wrote itself earlier in the same
run; an existing folder from anywhere else is never deleted (the export fails
instead), so pass a new folder per run for recurring extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.sinks.tables import path_exists

# Folders written by export_csv in this process; only these may be replaced.
_WRITTEN_HERE: set[str] = set()


def export_csv(df: DataFrame, path: str, single_file: bool = False, sep: str = ",") -> None:
    """Write ``df`` to the folder at ``path`` as headered CSV, replacing an earlier export of this run.

    Each output file starts with one header line; NULL is written as an empty
    field. ``single_file`` funnels the rows through one task (only for extracts
    known to be small); the default keeps the write parallel. Raises
    ``FileExistsError`` when ``path`` exists but was not written here.
    """
    key = path.rstrip("/")
    if key in _WRITTEN_HERE:
        mode = "overwrite"
    elif path_exists(df.sparkSession, key):
        raise FileExistsError(f"{path} exists and was not written by this export; choose a new folder")
    else:
        mode = "errorifexists"
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", "true").option("sep", sep).csv(key)
    _WRITTEN_HERE.add(key)


def read_csv_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a headered CSV folder back with every field as text; empty fields are NULL."""
    return spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false").csv(path)
