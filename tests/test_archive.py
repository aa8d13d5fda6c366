"""The message archive, one-day loads and text files with damaged lines. All rows are made up for the test."""

import datetime as dt
import os
from collections import Counter
from glob import glob

from pyspark.sql import functions as F

from tableflow.operators.rows import clean_names
from tableflow.plans import retail_io
from tableflow.schemas import LOG_ENVELOPE, RETAIL_LINE
from tableflow.streaming import message_archive as archive
from tableflow.streaming import runner


def add_messages(spark, folder, first, count):
    start = dt.datetime(2026, 3, 4, 22)
    rows = [
        (None if i % 7 else b"\xff\x00", None if i % 11 == 0 else b"{}", ["trades", "sensor", "sensor-old"][i % 3], i % 2, i, start + dt.timedelta(minutes=i), 0)
        for i in range(first, first + count)
    ]
    spark.createDataFrame(rows, LOG_ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
    return rows


def stored(spark, path):
    return Counter((r.topic, r.partition, r.offset, r.timestamp, r.key and bytes(r.key), r.value and bytes(r.value)) for r in archive.read_archive(spark, path).collect())


def test_archive_restart_choice_and_compaction(spark, tmp_path):
    source, path = str(tmp_path / "log"), str(tmp_path / "archive")

    def run(topics, target=path):
        stream = runner.stream_log(spark, source, max_files_per_trigger=1)
        runner.await_all([archive.start_archive(stream, target, f"{target}-checkpoint", topics, runner.AVAILABLE_NOW)])

    rows = add_messages(spark, source, 0, 100) + add_messages(spark, source, 100, 100)
    run("s.*")
    rows += add_messages(spark, source, 200, 100)
    run("s.*")
    run("s.*")
    expected = Counter((r[2], r[3], r[4], r[5], r[0], r[1]) for r in rows if r[2] != "trades")
    assert stored(spark, path) == expected
    run(["sensor", "sensor-old", "absent"], f"{path}-list")
    assert stored(spark, f"{path}-list") == expected
    run("sensor", f"{path}-one")
    assert {r[0] for r in stored(spark, f"{path}-one")} == {"sensor"}
    assert sorted(os.listdir(f"{path}/topic=sensor")) == ["arrival_date=2026-03-04", "arrival_date=2026-03-05"]

    # A compaction that broke off: some merged files are there, but no marker names them.
    archive._write_part(archive.read_archive(spark, path).limit(10), path, -4)
    assert stored(spark, path) == expected
    before = {(r.topic, r.arrival_date): r.files for r in archive.folder_sizes(spark, path).collect()}
    for _ in range(2):
        archive.compact(spark, path, most_rows=30)
        assert stored(spark, path) == expected
        sizes = {(r.topic, r.arrival_date): (r.messages, r.files) for r in archive.folder_sizes(spark, path).collect()}
        assert sum(m for m, _ in sizes.values()) == 200 and sizes.keys() == before.keys()
        assert all(1 <= files <= 2 * -(-messages // 30) for messages, files in sizes.values())
    largest = archive._parts(spark, path).groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    assert largest <= 30

    rows += add_messages(spark, source, 300, 100)
    run("s.*")
    archive.compact(spark, path)
    assert stored(spark, path) == Counter((r[2], r[3], r[4], r[5], r[0], r[1]) for r in rows if r[2] != "trades")
    assert all(r.files == 1 for r in archive.folder_sizes(spark, path).collect())


def test_backfill_replaces_one_day_and_leaves_other_files(spark, tmp_path):
    line = lambda number, day: (number, "a", None, 1, day, 1.0, None, "UK")
    lines = spark.createDataFrame([line("1", "3/1/2026 8:00"), line("1", "3/1/2026 8:00"), line("2", "3/2/2026 9:15"), line("3", "soon")], RETAIL_LINE)
    retail_io.catalog.create_table_if_absent(retail_io.with_date(lines), "backfill_test", ["date"], str(tmp_path / "t"))
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob(f"{tmp_path}/t/date=*/*.parquet")}
    before = files()
    corrected = spark.createDataFrame([line("4", "3/2/2026 7:00"), line("5", "3/1/2026 7:00")], RETAIL_LINE)
    for _ in range(2):
        retail_io.backfill_day(corrected.select(*reversed(corrected.columns)), "backfill_test", "2026-03-02")
        assert sorted(r.InvoiceNo for r in spark.table("backfill_test").collect()) == ["1", "1", "3", "4"]
    kept = {f: t for f, t in before.items() if "date=2026-03-02" not in f}
    assert len(kept) >= 2 and kept.items() <= files().items()


def test_shop_text_with_damaged_lines(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    sound = ["1,a,RED CUP ,2,3/1/2026 8:00,1.5,7.0,Réunion", "2,b,,-1,3/1/2026 9:00,0.0,,UK", "2,b,,-1,3/1/2026 9:00,0.0,,UK", "3,c,x,many,,,,"]
    damaged = ["4,d,CUP, RED,1,3/1/2026 8:00,1.0,,UK", "", "5,e"]
    for name, lines in (("a.txt", sound[:2] + damaged[:1]), ("b.txt", damaged[1:] + sound[2:]), ("c.txt", [])):
        (tmp_path / "in" / name).write_text("\n".join([retail_io.SHOP_HEADING, *lines]) + "\n", encoding="utf-8")
    found = retail_io.load_shop_text(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert found.schema.simpleString() == spark.createDataFrame([], RETAIL_LINE).schema.simpleString()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("1", "a", "RED CUP ", 2, "3/1/2026 8:00", 1.5, 7.0, "Réunion"), *[("2", "b", None, -1, "3/1/2026 9:00", 0.0, None, "UK")] * 2, ("3", "c", "x", None, None, None, None, None),
    ], key=repr)
    aside = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.value, os.path.basename(r.file)) for r in aside) == sorted([(damaged[0], "a.txt"), (damaged[1], "b.txt"), (damaged[2], "b.txt")])


def test_clean_names(spark):
    import pytest

    assert clean_names(spark.range(1).toDF("a-b c_1")).columns == ["abc1"]
    with pytest.raises(ValueError, match="not distinct"):
        clean_names(spark.range(1).selectExpr("id AS `a b`", "id AS `a-b`"))
