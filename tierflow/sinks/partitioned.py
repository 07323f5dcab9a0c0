"""Tables stored by the values of one column, so that a refresh writes only the values that it recomputed."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.sinks.tables import TableStore, list_names, new_stamp, read_parts

_PART = "part"
_NULL_FOLDER = f"{_PART}=__HIVE_DEFAULT_PARTITION__"


def replace_partitions(store: TableStore, rows: DataFrame, layer: str, name: str, column: str, replaced: Collection[str | None], run: str) -> DataFrame:
    """Put ``rows`` in place of all rows whose ``column`` is in ``replaced``, and return the whole table.

    ``rows`` holds no other values of ``column``; NULL counts as a value. The files of other values stay as they are and
    are listed again by the new version, which readers see once it is complete. Values must be fit for folder names,
    as months are, and few enough to be listed.
    """
    folder, version = store.location(layer, name), store.current_version(layer, name)
    before = read_parts(store.spark, version)["parts"] if version else {}
    gone = {_NULL_FOLDER if value is None else f"{_PART}={value}" for value in replaced}
    parts = {part: paths for part, paths in before.items() if part not in gone}
    written = f"parts={new_stamp(run)}"
    rows.withColumn(_PART, F.col(column)).write.partitionBy(_PART).parquet(f"{folder}/{written}")
    for part in list_names(store.spark, f"{folder}/{written}"):
        if part.startswith(f"{_PART}="):
            parts[part] = [f"{written}/{part}"]
    store.commit_parts(layer, name, {"run": run, "schema": json.loads(rows.schema.json()), "parts": parts})
    return store.read(layer, name)
