"""Small helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.session import new_run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The ASCII white space characters: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """One Parquet table of ``folder``, with only the named columns when any are given."""
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    return table.select(*columns) if columns else table


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the session's shared storage and read it back.

    Cuts the lineage and computes ``df`` once; a lost executor costs nothing that was written.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
