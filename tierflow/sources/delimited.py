"""Delimited files in any dialect, with line feeds inside quoted fields, shared among tasks however large a file is.

A file is cut into ranges of bytes. A first pass counts the quotes of every range, so that each range knows whether it
begins inside a quoted field; a second pass reads the records. A line feed outside quotes ends a record, and
the record after it belongs to the range that holds that line feed, wherever it ends.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping, Sequence
from csv import reader
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.streaming.ingest import arrow_uri

RANGE_BYTES = 16 << 20
_READ_ON = 1 << 20
_LINE_FEED = ord("\n")


@dataclass(frozen=True)
class Dialect:
    """How fields are written: quoted where needed, with quotes inside doubled; a backslash is an ordinary character.

    An unquoted field equal to ``null_value`` is NULL; a quoted one never is. ``header`` says whether each
    file's first record names its columns.
    """

    delimiter: str = ","
    quote: str = '"'
    null_value: str = ""
    header: bool = True

    def __post_init__(self) -> None:
        for name in ("delimiter", "quote"):
            if len(getattr(self, name).encode()) != 1 or getattr(self, name) in "\r\n":
                raise ValueError(f"{name} must be one ASCII character, not {getattr(self, name)!r}")
        if self.delimiter == self.quote:
            raise ValueError("delimiter and quote must differ")

    @classmethod
    def from_options(cls, options: Mapping[str, str | bool]) -> Dialect:
        """The dialect that reader options ask for: ``delimiter`` or ``sep``, ``quote``, ``nullValue`` and ``header``.

        Names are read without case. An option that is not supported ends in error.
        """
        names = {"delimiter": "delimiter", "sep": "delimiter", "quote": "quote", "nullvalue": "null_value", "header": "header"}
        found: dict[str, str | bool] = {}
        for name, value in options.items():
            known = names.get(name.lower())
            if known is None or known in found:
                raise ValueError(f"option {name!r} is {'given twice' if known else 'not supported'} for delimited files")
            if known == "header":
                if str(value).lower() not in ("true", "false"):
                    raise ValueError(f"header must be true or false, not {value!r}")
                value = str(value).lower() == "true"
            found[known] = value
        return cls(**found)


def _open(path: str):
    filesystem, inner = fs.FileSystem.from_uri(arrow_uri(path))
    return filesystem.open_input_file(inner)


def _breaks(data: bytes, quote: int, inside: int) -> tuple[np.ndarray, int]:
    """Where records end in ``data``, which begins ``inside`` (1) or outside (0) a quoted field; and how it ends."""
    letters = np.frombuffer(data, np.uint8)
    quoted = (np.cumsum(letters == quote, dtype=np.uint8) + np.uint8(inside)) & 1
    return np.flatnonzero((letters == _LINE_FEED) & (quoted == 0)), int(quoted[-1]) if len(quoted) else inside


def _up_to_break(file, at: int, size: int, quote: int, inside: int) -> bytes:
    """The bytes from ``at`` to the next end of a record."""
    parts = []
    while at < size:
        data = file.read_at(min(_READ_ON, size - at), at)
        ends, inside = _breaks(data, quote, inside)
        if len(ends):
            return b"".join([*parts, data[: ends[0] + 1]])
        parts.append(data)
        at += len(data)
    return b"".join(parts)


def _records(file, start: int, end: int, size: int, quote: int, inside: int) -> bytes:
    """The whole records that belong to the range from ``start`` to ``end``."""
    data = file.read_at(end - start, start)
    ends, inside = _breaks(data, quote, inside)
    if start:
        if not len(ends):
            return b""
        data = data[ends[0] + 1 :]
    return data + _up_to_break(file, end, size, quote, inside)


def _parsed(data: bytes, names: Sequence[str], columns: Sequence[str], dialect: Dialect) -> pa.Table:
    return csv.read_csv(
        pa.BufferReader(data),
        read_options=csv.ReadOptions(column_names=list(names), block_size=len(data) + 1, use_threads=False),
        parse_options=csv.ParseOptions(
            delimiter=dialect.delimiter, quote_char=dialect.quote, double_quote=True, escape_char=False,
            newlines_in_values=True, ignore_empty_lines=len(names) > 1,
        ),
        convert_options=csv.ConvertOptions(
            column_types={c: pa.string() for c in {*names, *columns}}, include_columns=list(columns), include_missing_columns=True,
            null_values=[dialect.null_value], strings_can_be_null=True, quoted_strings_can_be_null=False,
        ),
    )


def read_delimited_files(files: DataFrame, columns: Sequence[str], dialect: Dialect = Dialect(), range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``files`` (``file_path``, ``length``): ``columns`` as exact text, then ``file_path``.

    With a header, columns are matched by name and one that a file lacks is NULL; without, ``columns`` name the fields in
    order. Empty files and blank lines give no rows. A record with more or fewer fields than its file has
    columns ends in error. One task holds ``range_bytes`` of a file and the end of the last record.
    """
    quote = ord(dialect.quote)
    ranges = files.where("length > 0").select(
        "file_path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches):
            with _open(part["file_path"]) as file:
                quotes = file.read_at(min(range_bytes, part["length"] - part["start"]), part["start"]).count(dialect.quote.encode())
            yield pa.RecordBatch.from_pylist([{**part, "quotes": quotes}])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches):
            path, start, size = part["file_path"], part["start"], part["length"]
            with _open(path) as file:
                data = _records(file, start, min(start + range_bytes, size), size, quote, part["before"] % 2)
                names = list(columns)
                if dialect.header and data:
                    first = _up_to_break(file, 0, size, quote, 0)
                    text = io.StringIO(first.decode("utf-8-sig"), newline="")
                    names = next(reader(text, delimiter=dialect.delimiter, quotechar=dialect.quote))
                    data = data[len(first) :] if start == 0 else data
            if data.strip(b"\r\n"):
                for batch in _parsed(data, names, columns, dialect).to_batches(max_chunksize=10000):
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([path] * batch.num_rows)], [*columns, "file_path"])

    # Few rows, but each stands for megabytes: they are spread before they are read.
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    counted = ranges.repartition(tasks, "file_path", "start").mapInArrow(count, "file_path string, length long, start long, quotes long")
    before = F.sum("quotes").over(Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    placed = counted.select("file_path", "length", "start", F.coalesce(before, F.lit(0)).alias("before"))
    schema = ", ".join(f"`{c}` string" for c in [*columns, "file_path"])
    return placed.repartition(tasks, "file_path", "start").mapInArrow(read, schema)
