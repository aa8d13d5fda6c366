"""The till price file. All products are made up for the test."""

import json
from glob import glob

from tableflow.plans import prices
from tableflow.schemas import RETAIL_LINE


def test_price_file(spark, tmp_path):
    line = lambda code, text, price, time="3/1/2026 8:00", number="1": (number, code, text, 1, time, price, None, "UK")
    rows = [
        line("A ", "  RED\nCUP ", 1.5), line("A", "BLUE CUP", 1.4, "2/1/2026 8:00"), line("A", " \r", 1.005, "3/2/2026 8:00"), line("A", "RETURNED", 9.0, "3/3/2026 8:00", "C2"),
        line(" b", None, 0.07), line("long", "A SET OF TWELVE SILVER TEA SPOONS", 2.0), line("full", "ABCDE ABCDE ABCDE ABCDE ABCDEF XYZ", 2.0),
        line("word", "X" * 40, 2.0), line("free", "GIFT", 0.0), line("undated", "CUP", 1.0, "soon"),
        line("tie", "CUP A", 3.0), line("tie", "CUP B", 2.0), line("ABCDEFGHIJKLM", "TOO LONG", 1.0), line("new\nline", "BROKEN", 1.0), line("dear", "RING", 1e8),
    ]
    table = prices.latest_prices(spark.createDataFrame(rows, RETAIL_LINE))
    prices.write_price_file(table, str(tmp_path / "records"), str(tmp_path / "rejects"))
    found = {r.StockCode: (r.Description, r.UnitPrice) for r in prices.read_price_file(spark, str(tmp_path / "records")).collect()}
    assert found == {
        "A": ("RED CUP", 1.01), " b": (None, 0.07), "long": ("A SET OF TWELVE SILVER TEA", 2.0), "full": ("ABCDE ABCDE ABCDE ABCDE ABCDEF", 2.0), "word": ("X" * 30, 2.0), "tie": ("CUP B", 3.0),
    }
    records = [r.value for r in spark.read.text(str(tmp_path / "records")).collect()]
    assert {len(r) for r in records} == {52} and "A           RED CUP                       0000000101" in records
    rejected = [json.loads(text)["StockCode"] for f in glob(f"{tmp_path}/rejects/*.json") for text in open(f, encoding="utf-8")]
    assert sorted(rejected) == ["ABCDEFGHIJKLM", "dear", "new\nline"]
