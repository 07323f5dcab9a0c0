"""Incremental loading of landed files into bronze tables.

Every feed is a Structured Streaming file source with its own checkpoint, so
each landed file is taken exactly once across runs, stops and restarts, and a
rerun with no new file adds nothing. The sink is Spark's Parquet file sink,
whose commit log makes a replayed batch harmless. ``available_now=True`` runs
on what has landed and stops; otherwise the query keeps running.

Feeds whose columns may grow (JSON and delimited files) are stored
schemaless: each record's fields as a ``map<string,string>`` column
``fields`` (declared columns of a typed load are stored typed instead, with
the rest in ``fields``). A field first seen in a later file simply appears as a
new map key, so the stream never has to stop to adopt it; readers expand the
keys into columns (:func:`read_bronze`), reading NULL for files without them.
The field list is recorded per feed in a schema log beside the bronze folder
(:func:`track_fields`), updated from the new files only.

* JSON lines: the text source (splittable), one ``from_json`` per line.
* Delimited files with a header: read line by line (splittable, so a very large
  file spreads over many tasks); each line is paired with its file's header
  (a vectorised per-task step that also drops the header line) and split into
  fields in the JVM, so columns match by name, never by position.
* Text: one row per line, exact text.
* Binary files: one row per file with its bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.sources.feeds import typed_from_text

BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
FIELDS = "fields"
TEXT_MAP = "MAP<STRING, STRING>"
# File systems whose files pyarrow opens, under the names Hadoop and pyarrow give them.
ARROW_SCHEMES = {
    "file": "file", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs",
    "hdfs": "hdfs", "viewfs": "viewfs", "abfs": "abfs", "abfss": "abfss",
}


# A stream lists its folders when it is defined and at every start, and the files of each batch once more. Up to this many
# folders or files are listed by the driver itself, since a job would send it each entry together with its tasks' metrics.
LISTED_BY_DRIVER = 1000
_LISTING = "spark.sql.sources.parallelPartitionDiscovery"


def listing_session(spark: SparkSession) -> SparkSession:
    """A session for file streams: the settings of ``spark``, but files are listed with few tasks."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    threshold, tasks = (int(spark.conf.get(f"{_LISTING}.{name}")) for name in ("threshold", "parallelism"))
    session.conf.set(f"{_LISTING}.threshold", str(max(threshold, LISTED_BY_DRIVER)))
    session.conf.set(f"{_LISTING}.parallelism", str(min(tasks, 4 * spark.sparkContext.defaultParallelism)))
    return session


def _lineage(df: DataFrame, extra_columns: Mapping[str, Column] | None) -> DataFrame:
    cols = {"file_path": F.col("_metadata.file_path"), "ingested_at": F.current_timestamp()}
    cols.update(extra_columns or {})
    return df.withColumns(cols)


def _reader(spark: SparkSession, batch: bool, options: Mapping[str, str] | None):
    reader = spark.read if batch else spark.readStream
    # Landing folders nest by day: list them recursively from one root instead of globbing
    # every day folder (a glob over many folders starts a listing job per trigger).
    # By default the stream ignores files a week older than the newest one; a file may land later than that.
    for k, v in {"recursiveFileLookup": "true", "maxFileAge": "36500d", **(options or {})}.items():
        reader = reader.option(k, v)
    return reader


def arrow_uri(path: str) -> str:
    """The path as pyarrow names it; raises ``ValueError`` for a file system it cannot open."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    if scheme == "dbfs":  # mounted on every worker
        return "file:///dbfs/" + rest.lstrip("/")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(f"delimited files cannot be read from {scheme}: paths")
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def _first_line(path: str) -> str | None:
    """The first line of a file on any file system pyarrow can open (read in small chunks)."""
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(arrow_uri(path))
    data = b""
    with filesystem.open_input_stream(inner) as stream:
        while b"\n" not in data:
            chunk = stream.read(1 << 16)
            if not chunk:
                break
            data += chunk
    if not data:
        return None
    return data.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8")


def _header_names(line: str | None, sep: str, quote: str) -> list[str]:
    """A header line's column names (quotes honoured; empty names dropped)."""
    import csv

    if line is None:
        return []
    return [name for name in next(csv.reader([line], delimiter=sep, quotechar=quote)) if name != ""]


def _attach_headers(batches, sep: str = ",", quote: str = '"'):
    """Per task: give every line its file's header names and drop the header line itself.

    Lines of one file split arrive in file order, so the first line seen of a
    split that starts at byte 0 is that file's header. A split starting later
    reads its file's first line once per task. Each header is split into names
    once per file; each Arrow batch is handled with vectorised pandas operations.
    """
    headers: dict[str, list[str]] = {}
    for pdf in batches:
        paths = pdf["file_path"]
        first = (pdf["_block_start"] == 0) & ~paths.duplicated() & ~paths.isin(list(headers))
        for path, line in zip(paths[first], pdf["value"][first]):
            headers[path] = _header_names(line, sep, quote)
        for path in set(paths.unique()) - set(headers):
            headers[path] = _header_names(_first_line(path), sep, quote)
        out = pdf[~first].drop(columns=["_block_start"])
        out["_names"] = out["file_path"].map(headers)
        yield out


def parse_delimited_lines(lines: DataFrame, sep: str = ",", quote: str = '"') -> DataFrame:
    """Delimited text lines (``value``, ``file_path``, ``_block_start``) → one ``fields`` map per data line.

    Lines stay split across tasks however large a file is; each line is paired
    with its file's header names, so columns match by name, never by position.
    Blank lines are skipped; an empty field is NULL. A line without the quote
    character is split at the separator directly (exact for unquoted fields);
    only quoted lines are searched for fields by a pattern that passes over quoted
    separators and doubled quotes. Lines may have any number of fields.
    """
    mark = "\\Q" + quote + "\\E"
    keep = [c for c in lines.columns if c not in ("value", "_block_start")]
    separator = "\\Q" + sep + "\\E"

    def fields_of(text: Column) -> Column:
        plain = F.transform(F.split(text, separator, -1), lambda x: F.nullif(x, F.lit("")))
        # Each field with the separator before it: quoted (doubled quotes stand for one), or up to the next separator.
        inner = f"(?:(?!{mark}).)*+(?:{mark}{mark}(?:(?!{mark}).)*+)*+"
        field = f"{separator}({mark}{inner}{mark}(?={separator}|$)|(?:(?!{separator}).)*+)"
        found = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(field), 1)

        def value(x: Column) -> Column:
            whole = F.startswith(x, F.lit(quote)) & F.endswith(x, F.lit(quote)) & (F.char_length(x) > 1)
            bare = F.replace(x.substr(F.lit(2), F.char_length(x) - 2), F.lit(quote * 2), F.lit(quote))
            return F.nullif(F.when(whole, bare).otherwise(x), F.lit(""))

        return F.when(F.instr(text, quote) == 0, plain).otherwise(F.transform(found, value))

    def fit(values: Column, n: Column) -> Column:
        padding = F.array_repeat(F.lit(None).cast("string"), F.greatest(n - F.size(values), F.lit(0)))
        return F.slice(F.concat(values, padding), 1, n)

    out_schema = ", ".join(
        ["value STRING", *[f"{c} {t}" for c, t in lines.select(*keep).dtypes], "_names ARRAY<STRING>"]
    )
    attach = functools.partial(_attach_headers, sep=sep, quote=quote)
    with_headers = lines.mapInPandas(attach, out_schema).where(F.col("value") != F.lit(""))
    names = F.col("_names")
    return with_headers.select(
        *keep, F.map_from_arrays(names, fit(fields_of(F.col("value")), F.size(names))).alias(FIELDS)
    )


def read_files(
    spark: SparkSession,
    source_path: str,
    file_format: str,
    *,
    reader_options: Mapping[str, str] | None = None,
    extra_columns: Mapping[str, Column] | None = None,
    batch: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Landed files as a (streaming, unless ``batch``) DataFrame with ``file_path`` and ``ingested_at``.

    ``file_format`` is ``json``, ``csv`` (header line, ``sep``), ``text`` or
    ``binaryFile``. ``reader_options`` pass through to the file source
    (e.g. ``maxFilesPerTrigger``, ``pathGlobFilter``).
    """
    fmt = file_format.lower()
    reader = _reader(spark, batch, reader_options)
    if fmt == "text":
        return _lineage(reader.text(source_path), extra_columns).select("value", "file_path", "ingested_at", *(extra_columns or {}))
    if fmt == "json":
        # Blank lines are not records (as in Spark's JSON reader).
        lines = _lineage(reader.text(source_path), extra_columns).where(F.col("value") != F.lit(""))
        return lines.select(
            F.from_json("value", TEXT_MAP).alias(FIELDS), "file_path", "ingested_at", *(extra_columns or {})
        )
    if fmt in ("csv", "delimited", "tsv"):
        arrow_uri(source_path)  # fail now, not in the first task that needs a file's header
        lines = _lineage(reader.text(source_path), extra_columns).withColumn(
            "_block_start", F.col("_metadata.file_block_start")
        )
        return parse_delimited_lines(
            lines.select("value", "file_path", "_block_start", "ingested_at", *(extra_columns or {})), sep=sep
        )
    if fmt in ("binaryfile", "binary"):
        files = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(source_path)
        files = files.withColumns({"ingested_at": F.current_timestamp(), **(extra_columns or {})})
        return files.select("path", "length", "content", "modificationTime", "ingested_at", *(extra_columns or {}))
    raise ValueError(f"unsupported file format: {file_format}")


def typed_fields(df: DataFrame, ddl: str) -> DataFrame:
    """Declared columns typed from ``fields`` (as the CSV loader reads them); the rest stay in ``fields``."""
    schema = StructType.fromDDL(ddl)
    declared = [f.name for f in schema.fields]
    others = [c for c in df.columns if c != FIELDS]
    typed = [typed_from_text(F.col(FIELDS).getItem(f.name), f.dataType.simpleString()).alias(f.name) for f in schema.fields]
    rest = F.map_filter(F.col(FIELDS), lambda k, _v: ~k.isin(declared)).alias(FIELDS)
    return df.select(*typed, rest, *others)


def write_stream(
    stream: DataFrame,
    target_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the stream to a Parquet folder, checkpointed; ``available_now`` stops after what has landed."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target_path)
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest(
    spark: SparkSession,
    source_path: str,
    file_format: str,
    target_path: str,
    checkpoint_path: str,
    *,
    reader_options: Mapping[str, str] | None = None,
    extra_columns: Mapping[str, Column] | None = None,
    declared_ddl: str | None = None,
    sep: str = ",",
    available_now: bool = True,
    processing_time: str = "10 seconds",
    wait: bool = True,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Load files not yet loaded from ``source_path`` into the bronze folder ``target_path``.

    With ``available_now`` (the default) this waits until every landed file is
    processed and returns the finished query; otherwise it returns the running
    query (stop it with ``query.stop()``). ``wait=False`` returns an
    available-now query without waiting, so several feeds can load at once;
    finish each with :func:`finish_ingest`. ``partition_by`` names columns whose
    values become folders of the bronze table, so that readers can skip them.
    """
    stream = read_files(
        listing_session(spark), source_path, file_format, reader_options=reader_options, extra_columns=extra_columns, sep=sep
    )
    if declared_ddl:
        stream = typed_fields(stream, declared_ddl)
    query = write_stream(
        stream, target_path, checkpoint_path, available_now=available_now, processing_time=processing_time,
        partition_by=partition_by,
    )
    if available_now and wait:
        finish_ingest(spark, query, target_path, file_format)
    return query


def finish_ingest(spark: SparkSession, query: StreamingQuery, target_path: str, file_format: str) -> None:
    """Wait for an available-now load, re-raise its failure, and update the feed's schema log."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    if file_format.lower() in ("json", "csv", "delimited", "tsv"):
        track_fields(spark, target_path)


def field_names(bronze: DataFrame) -> list[str]:
    """The field names held in ``fields``, in order of first appearance (file, then position).

    Only the distinct names reach the driver.
    """
    keys = bronze.select("file_path", F.posexplode(F.map_keys(FIELDS)).alias("pos", "key"))
    first = keys.groupBy("key").agg(F.min(F.struct("file_path", "pos")).alias("first"))
    return [r["key"] for r in first.orderBy("first").collect()]


SCHEMA_LOG_SUFFIX = "_schema"


def track_fields(spark: SparkSession, target_path: str, schema_path: str | None = None) -> list[str]:
    """The field names held in a bronze folder, in first-seen order, recorded in a schema log.

    The log (a small versioned table beside the bronze folder) keeps the field
    list and the bronze files already examined, so each call scans only the
    files written since the last one for new names. Only names and file paths
    reach the driver.
    """
    from tierflow.sinks.tables import TableStore

    bronze = spark.read.parquet(target_path)
    if FIELDS not in bronze.columns:
        return []
    log = TableStore(spark, schema_path or f"{target_path.rstrip('/')}{SCHEMA_LOG_SUFFIX}")
    files = sorted(bronze.inputFiles())
    seen: set[str] = set()
    fields: list[str] = []
    if log.exists("log", "fields"):
        entries = log.read("log", "fields").collect()
        seen = {r["value"] for r in entries if r["kind"] == "file"}
        fields = [r["value"] for r in sorted((r for r in entries if r["kind"] == "field"), key=lambda r: r["seq"])]
    new_files = [f for f in files if f not in seen]
    if new_files:
        fields += [n for n in field_names(spark.read.parquet(*new_files)) if n not in fields]
        rows = [("field", n, i) for i, n in enumerate(fields)] + [("file", f, 0) for f in files]
        log.overwrite(spark.createDataFrame(rows, "kind STRING, value STRING, seq INT"), "log", "fields")
    return fields


def read_bronze(
    spark: SparkSession,
    target_path: str,
    columns: Sequence[str] | None = None,
    lineage: Sequence[str] = ("file_path", "ingested_at"),
    leading: Sequence[str] = (),
) -> DataFrame:
    """A bronze folder as a table: typed columns, then every field of ``fields`` as a text column.

    ``columns`` fixes the field columns; by default they are ``leading`` (the
    feed's known fields, in that order) followed by every other field seen, in
    order of first appearance. A field a row lacks reads NULL.
    """
    df = spark.read.parquet(target_path)
    if FIELDS not in df.columns:
        return df
    if columns is not None:
        names = list(columns)
    else:
        names = list(leading) + [n for n in track_fields(spark, target_path) if n not in leading]
    typed = [c for c in df.columns if c not in (FIELDS, *lineage)]
    return df.select(
        *typed,
        *[F.col(FIELDS).getItem(n).alias(n) for n in names if n not in typed],
        *[c for c in lineage if c in df.columns],
    )


def with_rescued_data(bronze: DataFrame, ddl: str, rescue_column: str = "_rescued_data") -> DataFrame:
    """Apply an expected schema to schemaless rows, rescuing what does not fit.

    Each declared column is typed from its field text; a field outside the
    schema, or a value whose text does not fit its type, goes into
    ``rescue_column`` as a JSON object of original texts (JSON nulls are never
    rescued; NULL when nothing is rescued).
    """
    schema = StructType.fromDDL(ddl)
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    m = F.col(FIELDS)

    def misfit(k: Column, v: Column) -> Column:
        bad = ~k.isin(list(declared))
        for name, t in declared.items():
            if t != "string":
                bad = bad | ((k == F.lit(name)) & typed_from_text(v, t).isNull())
        return v.isNotNull() & bad

    rescued = F.map_filter(m, misfit)
    others = [c for c in bronze.columns if c != FIELDS]
    return bronze.select(
        *[typed_from_text(m.getItem(n), t).alias(n) if t != "string" else m.getItem(n).alias(n) for n, t in declared.items()],
        F.when(F.size(rescued) > 0, F.to_json(rescued)).alias(rescue_column),
        *others,
    )
