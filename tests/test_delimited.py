"""Delimited files in several dialects, cut into ranges at every place, against the texts they were written from."""

from __future__ import annotations

import os
import random

import pytest

from tierflow.session import new_run_folder
from tierflow.sinks.tables import TableStore
from tierflow.sources.delimited import Dialect, read_delimited_files
from tierflow.streaming.file_loads import load_delimited
from tests.conftest import rows_of


def written(rows, dialect: Dialect, names=None) -> bytes:
    def field(text):
        if text is None:
            return dialect.null_value
        q = dialect.quote
        plain = text and text != dialect.null_value and not {q, dialect.delimiter, "\n", "\r"} & set(text)
        return text if plain else q + text.replace(q, q * 2) + q

    lines = [*([names] if names else []), *rows]
    return "".join(dialect.delimiter.join(map(field, line)) + "\n" for line in lines).encode()


def invented_rows(count: int, seed: int = 1):
    """Fields made up for the test, of characters that have a meaning in some dialect."""
    rng = random.Random(seed)
    return [tuple(rng.choice([None, "", "".join(rng.choices("ab ,;'\"\n\\Né", k=rng.randint(1, 9)))]) for _ in range(3)) for _ in range(count)]


def put(folder: str, name: str, data: bytes) -> None:
    folder = folder.removeprefix("file://").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(data)


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(",", "'", "\\N", False), Dialect(";", '"', "", False), Dialect("\t", "'", "NULL", True)])
@pytest.mark.parametrize("size", [7, 64, 1 << 20])
def test_records_survive_any_range(spark, dialect, size):
    rows, folder = invented_rows(60), new_run_folder(spark, "delimited")
    data = written(rows, dialect, ("a", "b", "c") if dialect.header else None)
    put(folder, "one.csv", data)
    put(folder, "without end.csv", data[:-1])
    put(folder, "empty.csv", b"")
    files = spark.read.format("binaryFile").load(folder).selectExpr("_metadata.file_path", "length")
    found = read_delimited_files(files, ["a", "b", "c"], dialect, size).drop("file_path").collect()
    assert rows_of(found) == rows_of(rows * 2)


def test_columns_match_by_name(spark):
    folder = new_run_folder(spark, "delimited")
    put(folder, "old.csv", b"b,a\r\n1,2\r\n")
    put(folder, "new.csv", b'\xef\xbb\xbf"a","c,c",b\n3,4,""\n')
    files = spark.read.format("binaryFile").load(folder).selectExpr("_metadata.file_path", "length")
    found = read_delimited_files(files, ["a", "b", "c,c"]).drop("file_path").collect()
    assert rows_of(found) == rows_of([("2", "1", None), ("3", "", "4")])


def test_each_file_is_loaded_once(spark):
    folder = new_run_folder(spark, "delimited")
    store = TableStore(spark, f"{folder}/tables")
    how = {"delimiter": ",", "quote": "'", "header": "false", "nullValue": "\\N"}

    def load(run):
        return rows_of(load_delimited(spark, f"{folder}/files", store, "people", ["x", "y"], run, how).select("x", "y").collect())

    put(f"{folder}/files/day", "1.csv", b"\\N,''\n")
    first = rows_of([(None, "")])
    assert load("1") == load("1") == load("2") == first
    put(f"{folder}/files/day", "2.csv", b"a,'\\N'\n")
    assert load("2") == first  # a finished run takes nothing more
    assert load("3") == load("4") == first + rows_of([("a", "\\N")])


@pytest.mark.parametrize("options", [{"escape": "\\"}, {"multiLine": True}, {"sep": ",", "delimiter": ","}, {"quote": ""}, {"sep": "||"}, {"header": "maybe"}, {"quote": ","}])
def test_unsupported_options_end_in_error(options):
    with pytest.raises(ValueError):
        Dialect.from_options(options)
