"""Storage round trips with odd values, external tables, JDBC slices, text shards and piping."""

import datetime as dt
import os
import tempfile


from tableflow.plans import flights, retail_io
from tableflow.schemas import RETAIL_LINE
from tests.helpers import data_dir, normalise_rows

# Made up for the test: shop lines with the awkward values a CSV export must keep.
ODD_LINES = [
    ("1", "L-1", "LAMP WITH SPACE AFTER ", 6, "3/1/2026 0:00", 0.1, 1.0, "Northland"),
    ("C2", "D", "", -1, "3/1/2026 9:41", 1e-9, None, "Ünïcødé, Land"),
    ("3", "POST", None, 3, "3/1/2026 9:45", 0.0, 2.0, "Quoted \"land\""),
    ("4", "BANK CHARGES", "  spaced, \"quoted\"  ", 1, "3/1/2026 9:50", 1.5, None, "X "),
    ("4", "BANK CHARGES", "  spaced, \"quoted\"  ", 1, "3/1/2026 9:50", 1.5, None, "X "),
]


def test_csv_ingest_keeps_values(spark):
    lines = spark.createDataFrame(ODD_LINES, RETAIL_LINE)
    root = tempfile.mkdtemp(prefix="csv-")
    retail_io.write_retail_csv(lines, f"{root}/csv")
    back = retail_io.ingest_retail_csv(spark, f"{root}/csv", f"{root}/tsv")
    assert back.dtypes == lines.dtypes
    assert normalise_rows(back.collect()) == normalise_rows(ODD_LINES)
    assert normalise_rows(retail_io.read_retail_tsv(spark, f"{root}/tsv").collect()) == normalise_rows(ODD_LINES)


def test_headerless_read_is_text(spark):
    root = tempfile.mkdtemp(prefix="csvh-")
    retail_io.write_retail_csv(spark.createDataFrame(ODD_LINES, RETAIL_LINE), f"{root}/csv")
    out = retail_io.read_headerless(spark, f"file://{root}/csv")
    assert out.columns == [f"_c{i}" for i in range(8)] and set(t for _, t in out.dtypes) == {"string"}
    rows = out.collect()
    files = [f for f in os.listdir(f"{root}/csv") if f.endswith(".csv")]
    assert sum(r._c0 == "InvoiceNo" for r in rows) == len(files)
    assert len(rows) == len(ODD_LINES) + len(files)
    assert ("", None) in {(r._c2, r._c6) for r in rows}


def test_external_text_table_shifts_and_drop_keeps_files(spark):
    root = tempfile.mkdtemp(prefix="ext-")
    lines = ["Alpha,Beta,5", "Gamma, Delta,Eps,7", "Zeta,Eta,x"]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{root}/t")
    rows = sorted(tuple(r) for r in flights.flight_text_table(spark, f"{root}/t", "ext_test").collect())
    assert rows == [("Alpha", "Beta", 5), ("Gamma", " Delta", None), ("Zeta", "Eta", None)]
    spark.sql("DROP TABLE ext_test")
    assert any(f.endswith(".txt") for f in os.listdir(f"{root}/t"))


def test_text_shards_and_piping(spark):
    base = data_dir("sf0.001")
    n = spark.read.parquet(f"{base}/retail_lines.parquet").count()
    shards = retail_io.text_shards_roundtrip(spark, base, n=5).collect()
    assert 0 < len(shards) <= 5 and sum(r.line_count for r in shards) == n
    assert len({r.path for r in shards}) == len(shards)
    counts = retail_io.partition_line_counts(spark, base).collect()
    assert sum(r.lines for r in counts) == n


def test_source_table_over_json_is_rerunnable(spark):
    from tableflow.sources import catalog, files

    root = tempfile.mkdtemp(prefix="src-")
    # Made-up flight rows for the test.
    rows = spark.createDataFrame([("Nero", "Garel", 3, 2024), ("Lovor", "Nero", 5, 2025)], "DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count long, year int")
    files.write_json(rows, f"{root}/flights")
    schema = "DEST_COUNTRY_NAME string COMMENT 'destination', ORIGIN_COUNTRY_NAME string COMMENT 'origin', count bigint, year int"
    for _ in range(2):
        catalog.create_source_table(spark, "flight_db.flights_src", schema, "json", f"{root}/flights")
    got = sorted(tuple(r) for r in spark.table("flight_db.flights_src").collect())
    assert got == [("Lovor", "Nero", 5, 2025), ("Nero", "Garel", 3, 2024)]
    comments = {c.name: c.description for c in spark.catalog.listColumns("flight_db.flights_src")}
    assert comments["DEST_COUNTRY_NAME"] == "destination"
