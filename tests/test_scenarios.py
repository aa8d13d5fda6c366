"""Small hand-built scenarios for the window, running-total and notification transforms."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tableflow.operators.ordering import running_totals
from tableflow.plans import invoices, sensors, trades


def test_trade_windows_and_running_position(spark):
    # Made up for the test: trades on both sides of each window edge, over midnight.
    rows = [
        ("2026-03-08 00:00:00", "BUY", 5), ("2026-03-07 23:44:59", "BUY", 11), ("2026-03-07 23:45:00", "SELL", 4),
        ("2026-03-07 23:59:59", "BUY", 20), ("2026-03-08 00:14:59", "SELL", 30), ("2026-03-08 00:15:00", "SELL", 1),
        ("2026-03-08 00:16:00", "buy", 7), ("2026-03-08 00:17:00", "SELL", None), ("2026-03-08T00:18:00", "SELL", 3),
    ]
    df = spark.createDataFrame(rows, "CreatedTime string, Type string, Amount int")
    totals = trades.window_totals(trades.with_event_time(df))
    got = {r.start.strftime("%H:%M"): (r.TotalBuy, r.TotalSell) for r in totals.collect()}
    assert got == {"23:30": (11, 0), "23:45": (20, 4), "00:00": (5, 30), "00:15": (0, 1)}
    run = running_totals(totals, [F.col("end")], {"TotalBuy": "RBuy", "TotalSell": "RSell"})
    net = [r.RBuy - r.RSell for r in run.orderBy("end").collect()]
    assert net == [11, 27, 2, 1]


def test_sliding_max_puts_each_reading_in_three_windows(spark):
    # Made up for the test: readings exactly on the window edges, over midnight.
    readings = [5.0, 1.0, 4.0, -2.0, 3.0]
    start = dt.datetime(2026, 3, 1, 23, 50)
    rows = [("S1", (start + dt.timedelta(minutes=5 * i)).strftime("%Y-%m-%d %H:%M:%S"), v) for i, v in enumerate(readings)]
    df = spark.createDataFrame(rows, "SensorID string, CreatedTime string, Reading double").withColumn(
        "event_time", F.try_to_timestamp("CreatedTime", F.lit("yyyy-MM-dd HH:mm:ss"))
    )
    got = {r.start: r.MaxReading for r in sensors.sliding_max(df).collect()}
    expected = {}
    for i, v in enumerate(readings):
        t = start + dt.timedelta(minutes=5 * i)
        base = t.replace(minute=t.minute - t.minute % 5, second=0)
        for k in range(3):
            w = base - dt.timedelta(minutes=5 * k)
            expected[w] = max(expected.get(w, v), v)
    assert got == expected and len(got) == 7


def test_notification_points_and_json(spark):
    # Made up for the test: an invoice with a card, and one without card or amount.
    rows = [("a", "card 1", 50.0), ("b", None, None)]
    df = spark.createDataFrame(rows, "InvoiceNumber string, CustomerCardNo string, TotalAmount double")
    got = {r.key: json.loads(r.value) for r in invoices.notifications(df).collect()}
    assert got == {"a": {"CustomerCardNo": "card 1", "TotalAmount": 50.0, "EarnedLoyaltyPoints": 10.0}, "b": {}}


def test_word_splitting_rules(spark):
    from tableflow.functions.columns import words
    from tableflow.plans.words import line_tokens

    # Made-up texts: a no-break space, a tab, runs of spaces and line feeds.
    df = spark.createDataFrame([("a b\tc  d\ne",), ("",), (" x ",)], "text string")
    got = [r.w for r in df.select(words("text").alias("w")).collect()]
    assert got == [["a", "b", "c", "d", "e"], [], ["x"]]
    tokens = [r.t for r in df.select(line_tokens(F.col("text")).alias("t")).collect()]
    assert tokens == [["a b\tc", "", "d", "e"], [""], ["", "x", ""]]
