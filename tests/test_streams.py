"""Streaming scenarios: late rows against a watermark, interval-join edges,
restart from a checkpoint, and replayed upsert batches."""

import datetime as dt
import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from tableflow.plans import ads, invoice_streams, logins, trades
from tableflow.schemas import LOG_ENVELOPE, USER_ACCOUNT
from tableflow.streaming import runner, sinks


def _write_log(spark, folder, name, topic, payloads, mtime):
    rows = [(None, json.dumps(p).encode(), topic, 0, i, dt.datetime(2026, 3, 1), 0) for i, p in enumerate(payloads)]
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, LOG_ENVELOPE).coalesce(1).write.parquet(path)
    # The stream takes files in modification order; one file per batch.
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))
    return path


def _staged_trades(spark):
    folder = tempfile.mkdtemp(prefix="trades-")
    src = os.path.join(folder, "log")
    os.makedirs(src)
    base = time.time() - 100
    batches = [
        [{"CreatedTime": "2026-03-01 12:00:00", "Type": "BUY", "Amount": 8, "BrokerCode": "B"},
         {"CreatedTime": "2026-03-01 13:00:00", "Type": "BUY", "Amount": 16, "BrokerCode": "B"}],
        [{"CreatedTime": "2026-03-01 13:00:00", "Type": "BUY", "Amount": 1, "BrokerCode": "B"}],
        [{"CreatedTime": "2026-03-01 12:14:59", "Type": "SELL", "Amount": 2, "BrokerCode": "B"},
         {"CreatedTime": "2026-03-01 12:30:00", "Type": "SELL", "Amount": 4, "BrokerCode": "B"},
         {"CreatedTime": "2026-03-01T12:30:00", "Type": "SELL", "Amount": 32, "BrokerCode": "B"},
         {"CreatedTime": "2026-03-01 12:30:01", "Type": "HOLD", "Amount": 64, "BrokerCode": "B"}],
    ]
    for i, b in enumerate(batches):
        # Made up for the test: the watermark stands at 12:30; the third batch has a trade before and one exactly on it.
        staged = _write_log(spark, folder, f"b{i}", "trades", b, base + i)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.rename(os.path.join(staged, f), os.path.join(src, f"b{i}-{f}"))
    return folder, src


def _totals(spark, watermark):
    folder, src = _staged_trades(spark)
    q = trades.start_window_totals(runner.stream_log(spark, src, max_files_per_trigger=1), f"{folder}/out", f"{folder}/cp",
                                   watermark, trigger=runner.AVAILABLE_NOW)
    runner.await_all([q])
    got = sinks.latest_per_key(sinks.read_batches(spark, f"{folder}/out", trades.TOTALS_FIELDS), ["start"])
    state_rows = q.lastProgress["stateOperators"][0]["numRowsTotal"]
    return {r.start.strftime("%H:%M"): (r.TotalBuy, r.TotalSell) for r in got.collect()}, state_rows


def test_watermark_drops_rows_of_closed_windows_and_evicts_state(spark):
    totals, kept = _totals(spark, "30 minutes")
    assert totals == {"12:00": (8, 0), "12:30": (0, 4), "13:00": (17, 0)}
    unbounded_totals, unbounded_kept = _totals(spark, None)
    assert unbounded_totals == {"12:00": (8, 2), "12:30": (0, 4), "13:00": (17, 0)}
    assert kept < unbounded_kept == 3


def _staged_pair(spark, batches):
    """Stage (impressions, clicks) payload lists as one file per side and batch, in arrival order."""
    folder = tempfile.mkdtemp(prefix="pair-")
    paths = {}
    base = time.time() - 100
    for side, topic in (("imp", "impressions"), ("clk", "clicks")):
        paths[side] = os.path.join(folder, side)
        os.makedirs(paths[side])
    for i, (imps, clks) in enumerate(batches):
        for side, topic, payloads in (("imp", "impressions", imps), ("clk", "clicks", clks)):
            staged = _write_log(spark, folder, f"{side}{i}", topic, payloads, base + i)
            for f in os.listdir(staged):
                if f.endswith(".parquet"):
                    target = os.path.join(paths[side], f"b{i}-{f}")
                    os.rename(os.path.join(staged, f), target)
                    os.utime(target, (base + i, base + i))
    return folder, paths


def test_watermarked_join_loses_nothing_and_bound_evicts_state(spark):
    """A row far behind the watermark still finds its partner, unless a time condition lets the join forget it."""
    day = lambda hour, minute: f"2026-03-08 {hour:02d}:{minute:02d}:00"
    # Made-up ad events. Each round of twenty impressions comes four hours after the one before, so it closes the time of
    # all earlier rounds. Clicks come for the newest round at once, and only in the last batch for the odd ones of the first.
    rounds = [[f"r{r}-{i}" for i in range(20)] for r in range(3)]
    impressions = [[{"ImpressionID": name, "CreatedTime": day(4 * r + 2, i), "Campaigner": f"house {i % 3}"} for i, name in enumerate(names)] for r, names in enumerate(rounds)]
    clicks = [[{"ImpressionID": name, "CreatedTime": day(4 * r + 2, i + 3)} for i, name in enumerate(names) if i % 2 == 0] for r, names in enumerate(rounds)]
    forgotten = [{"ImpressionID": name, "CreatedTime": day(2, i + 9)} for i, name in enumerate(rounds[0]) if i % 2]
    at_once = sum(map(len, clicks))
    batches = [*zip(impressions, clicks), ([], forgotten)]
    seen = {}
    for watermark, bound in ((None, None), ("30 minutes", None), ("30 minutes", "15 minutes")):
        folder, paths = _staged_pair(spark, batches)
        joined = ads.stream_join(runner.stream_log(spark, paths["imp"], 1), runner.stream_log(spark, paths["clk"], 1), watermark, bound)
        q = runner.run_available(joined, "bounded_join_test", f"{folder}/cp", sink="parquet", path=f"{folder}/out")
        rows = spark.read.schema(ads.JOINED_FIELDS).parquet(f"{folder}/out").count()
        seen[(watermark, bound)] = rows, q.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert seen[(None, None)][0] == seen[("30 minutes", None)][0] == at_once + len(forgotten)
    assert seen[("30 minutes", "15 minutes")][0] == at_once
    assert seen[("30 minutes", "15 minutes")][1] < seen[("30 minutes", None)][1]


def _avro_items(spark, folder, name, rows, mtime):
    from tableflow.schemas import INVOICE_ITEM_MESSAGE_AVRO
    from tableflow.sources import files

    df = spark.createDataFrame(rows, "key string, value struct<InvoiceNumber:string, CreatedTime:bigint, StoreID:string, "
                               "PosID:string, CustomerType:string, CustomerCardNo:string, DeliveryType:string, City:string, "
                               "State:string, PinCode:string, ItemCode:string, ItemDescription:string, ItemPrice:double, "
                               "ItemQty:int, TotalValue:double>")
    staged = os.path.join(folder, f"stage-{name}")
    files.write_avro(df.coalesce(1), staged, INVOICE_ITEM_MESSAGE_AVRO)
    src = os.path.join(folder, "items")
    os.makedirs(src, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".avro"):
            os.rename(os.path.join(staged, f), os.path.join(src, f"{name}-{f}"))
            os.utime(os.path.join(src, f"{name}-{f}"), (mtime, mtime))
    return src


def test_running_rewards_restore_state_on_restart(spark):
    from tableflow.schemas import AVRO_ITEM_MESSAGE

    folder = tempfile.mkdtemp(prefix="rewards-")
    item = lambda inv, tier, card, value: (inv, (inv, 1, "S", "P", tier, card, "TAKEAWAY", None, None, None, "i", "d", value, 1, value))
    # Made-up items: two PRIME cards and a NONPRIME one, then more items for card 7.
    src = _avro_items(spark, folder, "a", [item("1", "PRIME", "7", 100.0), item("2", "PRIME", "8", 10.0), item("3", "NONPRIME", "9", 5.0)], time.time() - 20)

    def run():
        records = runner.stream_files(spark, src, AVRO_ITEM_MESSAGE, fmt="org.apache.spark.sql.avro.AvroFileFormat")
        runner.await_all([invoice_streams.start_rewards_stream(records, f"{folder}/topic", f"{folder}/cp", runner.AVAILABLE_NOW)])

    run()
    _avro_items(spark, folder, "b", [item("4", "PRIME", "7", 50.0)], time.time() - 10)
    run()
    msgs = sinks.read_topic_archive(spark, f"{folder}/topic").select(
        F.col("key").cast("string").alias("card"), F.col("value").cast("string").alias("value"), "batch_id"
    )
    last = {r.card: json.loads(r.value) for r in sinks.latest_per_key(msgs, ["card"]).collect()}
    assert last == {"7": {"TotalPurchases": 150.0, "AggregatedRewards": 30.0}, "8": {"TotalPurchases": 10.0, "AggregatedRewards": 2.0}}
    # The second run published only the card that changed.
    second = [r.card for r in msgs.where("batch_id = 1").collect()]
    assert second == ["7"]


def test_upsert_stream_restart(spark):
    folder = tempfile.mkdtemp(prefix="upsert-")
    src = os.path.join(folder, "log")
    os.makedirs(src)
    users = spark.createDataFrame([("1", "Ann", dt.datetime(2026, 2, 1)), ("2", "Bo", None)], USER_ACCOUNT)
    table = logins.account_table(f"{folder}/users")
    table.upsert(users, lambda stored, accounts: accounts)

    def add(name, payloads, mtime):
        staged = _write_log(spark, folder, name, "logins", payloads, mtime)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.rename(os.path.join(staged, f), os.path.join(src, f"{name}-{f}"))
                os.utime(os.path.join(src, f"{name}-{f}"), (mtime, mtime))

    def run():
        stream = logins.decode_logins(runner.stream_log(spark, src))
        runner.await_all([logins.start_last_login_upsert(stream, table, f"{folder}/cp", runner.AVAILABLE_NOW)])

    # Made-up logins: a later and an earlier time for user 1, an unknown id, then user 2.
    add("a", [{"login_id": "1", "created_time": "2026-03-05 10:00:00"}, {"login_id": "1", "created_time": "2026-01-01 10:00:00"},
              {"login_id": "99", "created_time": "2026-03-05 10:00:00"}], time.time() - 20)
    run()
    add("b", [{"login_id": "2", "created_time": "2026-03-06 08:00:00"}, {"login_id": " 1", "created_time": "2026-03-09 08:00:00"}],
        time.time() - 10)
    run()
    got = sorted(tuple(r) for r in table.read(spark).collect())
    assert got == [("1", "Ann", dt.datetime(2026, 3, 5, 10)), ("2", "Bo", dt.datetime(2026, 3, 6, 8))]


def test_click_attribution_interval_edges(spark):
    folder = tempfile.mkdtemp(prefix="ads-")
    now = time.time()
    # Made up for the test: "edge" is clicked at the last second allowed and one later, over midnight; "early" a second too soon.
    imp = _write_log(spark, folder, "imp", "impressions", [
        {"ImpressionID": "edge", "CreatedTime": "2026-03-01 23:50:00", "Campaigner": "C"},
        {"ImpressionID": "none", "CreatedTime": "2026-03-01 23:50:00", "Campaigner": "C"},
        {"ImpressionID": "early", "CreatedTime": "2026-03-01 23:50:00", "Campaigner": None},
    ], now - 10)
    clk = _write_log(spark, folder, "clk", "clicks", [
        {"ImpressionID": "edge", "CreatedTime": "2026-03-02 00:05:00"},
        {"ImpressionID": "edge", "CreatedTime": "2026-03-02 00:05:01"},
        {"ImpressionID": "early", "CreatedTime": "2026-03-01 23:49:59"},
    ], now - 10)
    out = ads.attribute_clicks(spark, imp, clk, f"{folder}/run")
    got = sorted((r.ImpressionID, r.ClickTime.strftime("%H:%M") if r.ClickTime else None) for r in out.collect())
    assert got == [("early", None), ("edge", "00:05"), ("none", None)]


def test_flatten_restart_neither_repeats_nor_loses(spark):
    folder = tempfile.mkdtemp(prefix="inv-")
    src = os.path.join(folder, "log")
    os.makedirs(src)
    invoice = {"InvoiceNumber": "1", "CreatedTime": 1, "StoreID": "S", "CustomerType": "PRIME", "CustomerCardNo": "9",
               "InvoiceLineItems": [{"ItemCode": "a", "TotalValue": 1.5}, {"ItemCode": "b", "TotalValue": 2.0}]}

    def add(name, payloads, mtime):
        staged = _write_log(spark, folder, name, "invoices", payloads, mtime)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.rename(os.path.join(staged, f), os.path.join(src, f"{name}-{f}"))

    # Made-up invoices: two items, then an invoice without items and one with an empty list.
    add("first", [invoice], time.time() - 20)
    run = lambda: runner.await_all([invoice_streams.start_invoice_flatten(
        runner.stream_log(spark, src), f"{folder}/out", f"{folder}/cp", runner.AVAILABLE_NOW)])
    run()
    assert invoice_streams.read_flattened(spark, f"{folder}/out").count() == 2
    add("second", [dict(invoice, InvoiceNumber="2"), {"InvoiceNumber": "3"}, dict(invoice, InvoiceNumber="4", InvoiceLineItems=[])],
        time.time() - 10)
    run()
    run()
    rows = invoice_streams.read_flattened(spark, f"{folder}/out").collect()
    assert sorted((r.InvoiceNumber, r.ItemCode) for r in rows) == [("1", "a"), ("1", "b"), ("2", "a"), ("2", "b")]


def test_upsert_replay_and_greatest_time(spark):
    users = spark.createDataFrame(
        [("1", "Ann", dt.datetime(2026, 2, 1)), ("2", "Bo", None), ("3", "Cy", dt.datetime(2026, 3, 9))], USER_ACCOUNT
    )
    table = logins.account_table(tempfile.mkdtemp(prefix="users-"))
    table.upsert(users, lambda stored, accounts: accounts)
    batch = spark.createDataFrame(
        [("1", dt.datetime(2026, 3, 1)), ("1", dt.datetime(2026, 3, 2)), ("2", None), ("3", dt.datetime(2026, 3, 2)), ("9", dt.datetime(2026, 3, 3))],
        "login_id string, login_time timestamp",
    )
    merge = table.keep_current(logins.latest_login)
    merge(batch, 0)
    first = sorted(tuple(r) for r in table.read(spark).collect())
    merge(batch, 0)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == first
    assert first == [("1", "Ann", dt.datetime(2026, 3, 2)), ("2", "Bo", None), ("3", "Cy", dt.datetime(2026, 3, 9))]


def test_await_all_raises_and_stops_the_other_branch(spark):
    import pytest

    folder = tempfile.mkdtemp(prefix="fan-")
    src = _write_log(spark, folder, "log", "invoices", [{"InvoiceNumber": "1"}], time.time() - 5)

    def broken(batch, batch_id):
        raise RuntimeError("sink unavailable")

    stream = runner.stream_log(spark, src)
    good = runner.start(stream, "fan_good", f"{folder}/cp-good", sink="parquet", path=f"{folder}/good",
                        trigger={"processingTime": "1 second"})
    bad = runner.start(stream, "fan_bad", f"{folder}/cp-bad", trigger=runner.AVAILABLE_NOW, foreach_batch=broken)
    with pytest.raises(Exception):
        runner.await_all([good, bad])
    assert not good.isActive and not bad.isActive


def test_upsert_skips_batches_without_login_times(spark):
    folder = tempfile.mkdtemp(prefix="users-empty-")
    src = _write_log(spark, folder, "log", "logins", [{"login_id": "1", "created_time": "no time"}, {"login_id": None}], time.time() - 5)
    table = logins.account_table(f"{folder}/users")
    table.upsert(spark.createDataFrame([("1", "Ann", None)], USER_ACCOUNT), lambda stored, accounts: accounts)
    before = sorted(os.listdir(f"{folder}/users"))
    stream = logins.decode_logins(runner.stream_log(spark, src))
    runner.await_all([logins.start_last_login_upsert(stream, table, f"{folder}/cp", runner.AVAILABLE_NOW)])
    assert sorted(os.listdir(f"{folder}/users")) == before
    assert [tuple(r) for r in table.read(spark).collect()] == [("1", "Ann", None)]
