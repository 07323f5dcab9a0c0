"""Tables as folders of Parquet on any Hadoop-compatible path.

Layout under a store root::

    <root>/<layer>/<name>/version=<stamp>-<id>/   one full copy per overwrite or upsert
    <root>/<layer>/<name>/batch=<stamp>-<id>/     one folder per append

A version may instead list folders that hold its rows (see :mod:`tierflow.sinks.keyed`).

A version or batch counts once Spark's commit has written its ``_SUCCESS``
marker. Readers take the newest committed version, so they see the old table
or the new one, never a mix, and a failed write leaves the old table readable.
The limits are one writer per table and a full rewrite per upsert, which
:class:`~tierflow.sinks.keyed.KeyedTable` avoids; old versions are kept (nothing is deleted).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.operators.merge import assert_no_duplicate_matches, check_keys, merge_rows

SUCCESS_MARKER = "_SUCCESS"
PARTS_FILE = "parts.json"
ROOT_PROPERTY = "tierflow.root"  # of a view: the store whose table it names


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A new small text file; fails when it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(text.encode())
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_parts(spark: SparkSession, version: str) -> dict | None:
    """What a version that lists folders says; None when its folder holds the rows itself."""
    path = f"{version}/{PARTS_FILE}"
    return json.loads(read_text(spark, path)) if path_exists(spark, path) else None


def run_of(folder: str) -> str:
    """The id of the run that wrote a version or batch."""
    return folder.rsplit("/", 1)[-1].split("=", 1)[1].split("-", 1)[1]


def new_stamp(run_id: str | None = None) -> str:
    return f"{int(time.time() * 1000):015d}-{run_id or uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables ``<layer>.<name>`` under one root folder."""

    def __init__(self, spark: SparkSession, root: str, register_views: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register_views = register_views

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def committed(self, layer: str, name: str, prefix: str) -> list[str]:
        base = self.location(layer, name)
        out = []
        for entry in list_names(self.spark, base):
            if entry.startswith(prefix) and path_exists(self.spark, f"{base}/{entry}/{SUCCESS_MARKER}"):
                out.append(f"{base}/{entry}")
        return out

    def current_version(self, layer: str, name: str) -> str | None:
        versions = self.committed(layer, name, "version=")
        return versions[-1] if versions else None

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.current_version(layer, name) or self.committed(layer, name, "batch="))

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's current rows: the newest version, or every committed append batch."""
        version = self.current_version(layer, name)
        if version:
            listed = read_parts(self.spark, version)
            return self.read_listed(self.location(layer, name), listed) if listed else self.spark.read.parquet(version)
        batches = self.committed(layer, name, "batch=")
        if not batches:
            raise FileNotFoundError(f"table {layer}.{name} does not exist under {self.root}")
        return self.spark.read.option("mergeSchema", "true").parquet(*batches)

    def read_listed(self, folder: str, listed: dict) -> DataFrame:
        """The rows of all parts that a version of the table in ``folder`` lists."""
        schema = StructType.fromJson(listed["schema"])
        paths = [f"{folder}/{part}" for parts in listed["parts"].values() for part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit_parts(self, layer: str, name: str, listed: dict) -> None:
        """Make the listed parts the table's current version."""
        version = f"{self.location(layer, name)}/version={new_stamp(listed['run'])}"
        write_text(self.spark, f"{version}/{PARTS_FILE}", json.dumps(listed))
        write_text(self.spark, f"{version}/{SUCCESS_MARKER}", "")
        self._renew_name(layer, name)

    def rows_sql(self, layer: str, name: str) -> str:
        """A query for the table's current rows; rows appended later are among them."""
        folder, version = self.location(layer, name), self.current_version(layer, name)
        if not version:
            return f"SELECT * FROM parquet.`{folder}/batch=*`"
        listed = read_parts(self.spark, version)
        if not listed:
            return f"SELECT * FROM parquet.`{version}`"
        parts = [part for of_bucket in listed["parts"].values() for part in of_bucket]
        if not parts:
            nulls = (f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in StructType.fromJson(listed["schema"]))
            return f"SELECT {', '.join(nulls)} WHERE false"
        return f"SELECT * FROM parquet.`{folder}/{{{','.join(parts)}}}`"

    def _renew_name(self, layer: str, name: str) -> None:
        """Let a name that this application opened (see :mod:`tierflow.sinks.names`) show the version just written."""
        view = f"`{layer}`.`{name}`"
        if self.spark.catalog.databaseExists(layer) and self.spark.catalog.tableExists(view):
            properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}
            if properties.get(ROOT_PROPERTY) == self.root:
                self.spark.sql(f"ALTER VIEW {view} AS {self.rows_sql(layer, name)}")

    def staged(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """``df`` written once and read back, for rows that a table's update uses several times."""
        path = f"{self.root}/_staged/{layer}-{name}-{new_stamp()}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _publish(self, layer: str, name: str, path: str) -> DataFrame:
        self._renew_name(layer, name)
        df = self.read(layer, name)
        if self.register_views:
            df.createOrReplaceTempView(f"{layer}_{name}")
        return df

    def written_in(self, run_id: str, layer: str, name: str) -> str | None:
        """The folder that run ``run_id`` committed for the table, so that a restarted run writes nothing twice."""
        folders = self.committed(layer, name, "version=") + self.committed(layer, name, "batch=")
        return next((f for f in folders if run_of(f) == run_id), None)

    def overwrite(self, df: DataFrame, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        """Replace the table with ``df`` (new columns allowed) and return the new table."""
        path = f"{self.location(layer, name)}/version={new_stamp(run_id)}"
        df.write.mode("errorifexists").parquet(path)
        return self._publish(layer, name, path)

    def append(self, df: DataFrame, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        """Add ``df``'s rows to the table, keeping every earlier batch; return the rows just added."""
        path = f"{self.location(layer, name)}/batch={new_stamp(run_id)}"
        df.write.mode("errorifexists").parquet(path)
        if self.register_views:
            self._publish(layer, name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def mark_done(self, run_id: str, step: str) -> None:
        """Record that ``step`` of run ``run_id`` has committed (an empty marker file)."""
        fs, p = _fs(self.spark, f"{self.root}/_runs/{run_id}/{step}")
        if not fs.exists(p):
            fs.create(p, False).close()

    def is_done(self, run_id: str, step: str) -> bool:
        return path_exists(self.spark, f"{self.root}/_runs/{run_id}/{step}")

    def upsert(self, updates: DataFrame, layer: str, name: str, keys: Sequence[str], run_id: str | None = None) -> DataFrame:
        """Create the table from ``updates`` on the first run; afterwards replace matched rows whole
        and insert the rest (see :func:`tierflow.operators.merge.merge_rows`).

        Fails, changing nothing, when several update rows match one existing row. The updates are
        staged first: they are used three times, and cleaning them again each time would cost more.
        """
        keys = check_keys(keys)
        if self.current_version(layer, name) is None:
            return self.overwrite(updates, layer, name, run_id)
        target = self.read(layer, name)
        updates = self.staged(updates, layer, name)
        assert_no_duplicate_matches(target, updates, keys)
        return self.overwrite(merge_rows(target, updates, keys), layer, name, run_id)
