"""The keyed table and the invoice ledger on it. All messages are made up for the test."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from tableflow.plans import ledger
from tableflow.schemas import LOG_ENVELOPE
from tableflow.sources import folders
from tableflow.streaming import runner
from tableflow.streaming.keyed_table import KeyedTable


def largest(stored, rows):
    return stored.union(rows).groupBy("k").agg(F.max("v").alias("v"))


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), "k", "k long, v long", buckets=16)
    table.upsert(spark.createDataFrame([(i, 0) for i in range(500)], "k long, v long"), largest)
    table.upsert(spark.createDataFrame([(7, 5), (None, 9)], "k long, v long"), largest)
    assert len([n for n in os.listdir(tmp_path / "t/version=0") if n.startswith("bucket=")]) == 16
    assert len([n for n in os.listdir(tmp_path / "t/version=1") if n.startswith("bucket=")]) == 1
    expected = {i: 0 for i in range(500)} | {7: 5}
    assert {r.k: r.v for r in table.read(spark).collect()} == expected

    table.upsert(spark.createDataFrame([(7, 4)], "k long, v long"), largest)
    table.upsert(spark.createDataFrame([(7, 6)], "k long, v long"), largest)
    assert {r.k: r.v for r in table.read(spark).collect()} == expected | {7: 6}
    kept = [v for v in range(4) if any(n.startswith("bucket=") for n in os.listdir(tmp_path / f"t/version={v}"))]
    assert kept == [0, 2, 3]  # what version 2 replaced is gone, what version 3 replaced is still there for readers

    # Another writer leaves folders alone that it did not write.
    again = KeyedTable(str(tmp_path / "t"), "k", "k long, v long", buckets=16)
    for v in (7, 8, 9):
        again.upsert(spark.createDataFrame([(7, v)], "k long, v long"), largest)
    assert any(n.startswith("bucket=") for n in os.listdir(tmp_path / "t/version=3"))
    assert again.read(spark).count() == 500


def test_half_written_version_does_not_count(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "k", "k long, v long", buckets=2)
    table.upsert(spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "k long, v long"), largest)
    spark.createDataFrame([(1, 99)], "k long, v long").write.parquet(str(tmp_path / "version=1/bucket=0"))
    assert not folders.exists(spark, str(tmp_path / "version=1/_SUCCESS"))
    table.upsert(spark.createDataFrame([(2, 2)], "k long, v long"), largest)
    assert {r.k: r.v for r in table.read(spark).collect()} == {1: 1, 2: 2, 3: 1}


def _messages():
    random.seed(8)
    start, rows = dt.datetime(2026, 3, 2), []
    for offset in range(300):
        number = f" {random.randrange(90)}"[offset % 2 :]  # with and without a leading space: different invoices
        body = {"InvoiceNumber": number, "CustomerType": random.choice(["PRIME", "NONPRIME", "prime", None]), "CustomerCardNo": random.choice(["1", "2", "3", None]), "TotalAmount": float(offset)}
        value = None if offset % 50 == 0 else b"{" if offset % 50 == 1 else json.dumps(body).encode()
        rows.append((b"", value, "invoices", offset % 3, offset, start + dt.timedelta(minutes=random.randrange(40)), 0))
    return rows


def test_ledger_does_not_depend_on_batches_or_replays(spark, tmp_path):
    rows, expected = _messages(), {}
    for row in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        if row[1] and row[1] != b"{":
            expected.setdefault(json.loads(row[1])["InvoiceNumber"], (row[5], json.loads(row[1])["TotalAmount"]))
    for name, size in (("whole", 300), ("small", 70)):
        source = tmp_path / name
        for i in range(0, len(rows), size):
            spark.createDataFrame(rows[i : i + size], LOG_ENVELOPE).coalesce(1).write.mode("append").parquet(str(source))
        table = ledger.ledger_table(str(tmp_path / f"{name}-ledger"), buckets=4)
        for checkpoint in ("first", "first", "again"):  # a restart, then a replay of everything
            stream = runner.stream_log(spark, str(source), max_files_per_trigger=1)
            runner.await_all([ledger.start_invoice_ledger(stream, table, str(tmp_path / name / f"_{checkpoint}"), runner.AVAILABLE_NOW)])
            found = {r.InvoiceNumber: (r.received, r.TotalAmount) for r in table.read(spark).collect()}
            assert found == expected


def test_missed_rewards(spark):
    rows = [("a", "PRIME", 10.0), ("a", "prime", 5.0), ("a", None, None), ("b", "NONPRIME", 7.0), ("c", "PRIME", 1.0), ("d", "PRIME", 1.0), ("d", "NONPRIME", None), (None, "PRIME", 1.0), (None, None, 1.0)]
    found = ledger.missed_rewards(spark.createDataFrame(rows, "CustomerCardNo string, CustomerType string, TotalAmount double"))
    assert sorted(map(tuple, found.collect())) == [("a", 2, 5.0, 1.0), ("d", 1, None, None)]
