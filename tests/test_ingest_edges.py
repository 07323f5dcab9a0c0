"""Landed files and order text that are easy to lose or to accept by mistake."""

import os

import pytest
from pyspark.sql import functions as F

from tierflow.functions.text import parse_decimal_text
from tierflow.plans import retail
from tierflow.streaming.ingest import arrow_uri, ingest, read_bronze


def test_old_files_and_wide_quoted_lines_load(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    names = [f"c{i}" for i in range(40)]
    (source / "new.csv").write_text(",".join(names) + "\n" + ",".join(['"a,""b"""', '""', *map(str, range(2, 40))]) + "\n")
    (source / "old.csv").write_text("c0,c1\n,x\n")
    month_ago = os.stat(source / "new.csv").st_mtime - 30 * 86400
    os.utime(source / "old.csv", (month_ago, month_ago))
    ingest(spark, str(source), "csv", str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    rows = {r.c1: r for r in read_bronze(spark, str(tmp_path / "out")).collect()}
    assert set(rows) == {None, "x"}
    assert rows[None].c0 == 'a,"b"' and rows[None].c39 == "39"


def test_header_paths():
    assert arrow_uri("s3a://bucket/a.csv") == "s3://bucket/a.csv"
    assert arrow_uri("dbfs:/landing/a.csv") == "file:///dbfs/landing/a.csv"
    assert arrow_uri("/local/a.csv") == "/local/a.csv"
    with pytest.raises(ValueError, match="ftp"):
        arrow_uri("ftp://host/a.csv")


def test_only_one_whole_object_is_an_order(spark):
    good = '{"order_id": 1, "order_date": 2024-03-05, "items": [{"item_id": 2, "price": 12.5}]}'
    bad = [good + " x", good + good, good + "," + good, good.replace('"', "'"), good.replace("12.5", "NaN"), good[:-3], "", "null"]
    bronze = spark.createDataFrame([(t, "f") for t in [good, *bad]], "value string, file_path string")
    rows = retail.clean_orders(bronze).collect()
    assert [(r.order_id, r.item_id, r.price) for r in rows] == [(1, 2, None)]
    assert sorted(r.value for r in retail.unparseable_orders(bronze).collect()) == sorted(bad)


def test_amounts_are_rounded_once(spark):
    row = spark.sql("SELECT '0.0049999999999999' AS a, '12345678.125' AS b").select(parse_decimal_text(F.col("a")), parse_decimal_text(F.col("b"))).first()
    assert [str(v) for v in row] == ["0.00", "12345678.13"]
