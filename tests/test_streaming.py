"""File ingestion: exactly once across runs, new fields, headers matched by name, restarts."""

from __future__ import annotations

import os
import tempfile

from tierflow.sources.feeds import REFUNDS_DDL
from tierflow.sources.files import read_delimited, register_file_views
from tierflow.streaming.ingest import ingest, read_bronze, with_rescued_data


def write(path: str, text: str | bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode() if isinstance(text, str) else text)


def folders():
    root = tempfile.mkdtemp(prefix="tierflow-stream-")
    return f"{root}/landing", f"{root}/bronze", f"{root}/_checkpoint"


def test_json_once_new_fields_and_reruns(spark):
    landing, bronze, cp = folders()
    # made-up customer records for the test
    write(f"{landing}/2024-01-01/a.json", '{"customer_id": "1", "name": "Ann"}\n{"customer_id": "1", "name": "Ann"}\n')
    ingest(spark, landing, "json", bronze, cp)
    ingest(spark, landing, "json", bronze, cp)
    assert spark.read.parquet(bronze).count() == 2
    write(f"{landing}/2024-02-01/b.json", '{"customer_id": " 2", "name": null, "tier": "gold"}\n')
    ingest(spark, landing, "json", bronze, cp)
    df = read_bronze(spark, bronze, leading=["customer_id", "name"])
    assert df.columns == ["customer_id", "name", "tier", "file_path", "ingested_at"]
    rows = sorted((r.customer_id, r.name, r.tier, r.file_path.endswith("2024-02-01/b.json")) for r in df.collect())
    assert rows == [(" 2", None, "gold", True), ("1", "Ann", None, False), ("1", "Ann", None, False)]


def test_delimited_headers_match_by_name(spark):
    landing, bronze, cp = folders()
    write(f"{landing}/d1/a.tsv", "customer_id\tcity\tpostcode\n1\tParis\t00123\n2\t\t")
    write(f"{landing}/d2/b.tsv", "postcode\tcustomer_id\tcity\n09999\t3\tRome\n\n")
    ingest(spark, landing, "csv", bronze, cp, sep="\t")
    ingest(spark, landing, "csv", bronze, cp, sep="\t")
    rows = sorted(tuple(r)[:3] for r in read_bronze(spark, bronze, leading=["customer_id", "city", "postcode"]).collect())
    assert rows == [("1", "Paris", "00123"), ("2", None, None), ("3", "Rome", "09999")]
    same = sorted(tuple(r)[:3] for r in read_delimited(spark, landing, sep="\t", columns=["customer_id", "city", "postcode"]).collect())
    assert same == rows
    session_view, global_view = register_file_views(spark, landing, "test_addresses", sep="\t", columns=["customer_id", "city"])
    assert spark.table(session_view).count() == spark.table(global_view).count() == 3


def test_typed_load_declared_and_added_columns(spark):
    landing, bronze, cp = folders()
    write(f"{landing}/d1/r.csv", "refund_id,payment_id,refund_timestamp,refund_amount,refund_reason\n"
                                 "1,10,2024-01-01 10:00:00,31.225,Late:Store\nx,11,n/a,,\n")
    ingest(spark, landing, "csv", bronze, cp, declared_ddl=REFUNDS_DDL)
    write(f"{landing}/d2/r.csv", "refund_reason,refund_id,refund_amount,payment_id,refund_timestamp,channel\n"
                                 "Damaged,2,5,12,2024-01-02T00:00:00Z,web\n")
    ingest(spark, landing, "csv", bronze, cp, declared_ddl=REFUNDS_DDL)
    df = read_bronze(spark, bronze).drop("file_path", "ingested_at")
    assert df.columns == ["refund_id", "payment_id", "refund_timestamp", "refund_amount", "refund_reason", "channel"]
    got = sorted((tuple(r) for r in df.collect()), key=lambda t: t[1])
    assert [(t[0], None if t[3] is None else str(t[3]), t[4], t[5]) for t in got] == [
        (1, "31.23", "Late:Store", None), (None, None, None, None), (2, "5.00", "Damaged", "web")]
    assert got[0][2] is not None and got[1][2] is None


def test_text_and_binary_streams(spark):
    landing, bronze, cp = folders()
    write(f"{landing}/d/a.txt", '{"broken\n{"ok": 1}\n')
    ingest(spark, landing, "text", bronze, cp)
    assert sorted(r.value for r in read_bronze(spark, bronze).collect()) == ['{"broken', '{"ok": 1}']
    cards, cbronze, ccp = folders()
    write(f"{cards}/f1/123.png", b"\x89PNG\r\n\x1a\nabc")
    write(f"{cards}/f1/notes.txt", b"ignored")
    ingest(spark, cards, "binaryFile", cbronze, ccp, reader_options={"pathGlobFilter": "*.png"})
    rows = read_bronze(spark, cbronze).collect()
    assert [(r.path.endswith("f1/123.png"), r.length, bytes(r.content)) for r in rows] == [(True, 11, b"\x89PNG\r\n\x1a\nabc")]


def test_rescue_unexpected_and_misfit_fields(spark):
    landing, bronze, cp = folders()
    # made-up customer records for the test
    write(f"{landing}/d/a.json", '{"customer_id": "C9", "name": "A", "tier": "gold"}\n{"customer_id": "7", "name": "B", "tier": null}\n')
    ingest(spark, landing, "json", bronze, cp)
    out = with_rescued_data(spark.read.parquet(bronze), "customer_id BIGINT, name STRING").collect()
    got = sorted(((r.customer_id, r.name, r._rescued_data) for r in out), key=lambda t: t[1])
    assert got == [(None, "A", '{"customer_id":"C9","tier":"gold"}'), (7, "B", None)]


def test_continuous_stream_keeps_running_and_restarts(spark):
    landing, bronze, cp = folders()
    write(f"{landing}/d1/a.txt", "one\n")
    query = ingest(spark, landing, "text", bronze, cp, available_now=False, processing_time="1 second")
    query.processAllAvailable()
    write(f"{landing}/d2/b.txt", "two\n")
    query.processAllAvailable()
    query.stop()
    ingest(spark, landing, "text", bronze, cp)
    assert sorted(r.value for r in read_bronze(spark, bronze).collect()) == ["one", "two"]


def test_quoted_fields_keep_separators_and_quotes(spark):
    landing, bronze, cp = folders()
    write(f"{landing}/d/q.csv", 'id,"note",city\n1,"x, y","say ""hi"""\n2,,\n3,plain,"Rome"\n')
    ingest(spark, landing, "csv", bronze, cp)
    rows = sorted(tuple(r)[:3] for r in read_bronze(spark, bronze, leading=["id", "note", "city"]).collect())
    assert rows == [("1", "x, y", 'say "hi"'), ("2", None, None), ("3", "plain", "Rome")]


def test_bounded_micro_batches_take_the_whole_backlog(spark):
    landing, bronze, cp = folders()
    for i in range(5):
        write(f"{landing}/d{i}/f.txt", f"line{i}\n")
    query = ingest(spark, landing, "text", bronze, cp, reader_options={"maxFilesPerTrigger": "2"})
    assert sorted(r.value for r in read_bronze(spark, bronze).collect()) == [f"line{i}" for i in range(5)]
    assert query.lastProgress is not None and query.lastProgress["numInputRows"] <= 2


def test_large_delimited_file_split_over_tasks(spark):
    landing, _, _ = folders()
    body = "".join(f"{i}\tname{i}\t{i % 7}\n" for i in range(3000))
    write(f"{landing}/d/big.tsv", "id\tname\tgroup\n" + body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        rows = read_delimited(spark, landing, sep="\t", columns=["id", "name", "group"])
        assert rows.rdd.getNumPartitions() > 4
        got = sorted((int(r.id), r.name, r.group) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, f"name{i}", str(i % 7)) for i in range(3000)]
