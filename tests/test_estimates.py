"""Jobs whose output is approximate, random or layout-dependent, checked by the
bounds they promise, by brute force, or by repeatability."""

import math

import pytest
from pyspark.sql import functions as F

from tableflow.plans import invoices, retail, trades
from tests.helpers import data_dir, duck

BASE = data_dir("sf0.01")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(f"{BASE}/retail_lines.parquet")


def test_store_card_estimate_within_error(spark):
    got = {r.StoreID: (r.approx_cards, r.exact_invoices) for r in invoices.store_card_estimate(spark, BASE).collect()}
    exact = {
        r.StoreID: (r.cards, r.n)
        for r in invoices.decode_invoices(spark.read.parquet(f"{BASE}/invoice_log.parquet"), keep=())
        .groupBy("StoreID").agg(F.countDistinct("CustomerCardNo").alias("cards"), F.count(F.lit(1)).alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    assert all(got[k][1] == exact[k][1] for k in got)
    within = [abs(got[k][0] - exact[k][0]) <= 0.15 * exact[k][0] for k in got]
    assert sum(within) >= 0.99 * len(within)
    assert all(got[k][0] == 0 for k in got if exact[k][0] == 0)


def test_trade_quantiles_rank_error(spark):
    got = trades.trade_amount_quantiles(spark, BASE).collect()
    amounts = {}
    for r in trades.trades(spark, BASE, keep=()).where(F.col("Amount").isNotNull()).select("BrokerCode", "Amount").collect():
        amounts.setdefault(r.BrokerCode, []).append(r.Amount)
    assert {r.BrokerCode for r in got} == set(amounts)
    for r in got:
        values = amounts[r.BrokerCode]
        assert r.amounts == len(values)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            at_or_below = sum(v <= q for v in values)
            assert math.floor((p - 0.05) * len(values)) <= at_or_below <= math.ceil((p + 0.05) * len(values)) + 1


def test_country_count_estimate_intervals(spark, lines):
    est = retail.country_count_estimate(spark, BASE).collect()
    exact = {r.Country: r["count"] for r in lines.groupBy("Country").count().collect()}
    total = sum(exact.values())
    f = 0.1
    covered = 0
    for r in est:
        n = total if r.is_total else exact[r.Country]
        assert r.low <= r.estimate <= r.high
        assert abs(r.estimate - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1e-9
        covered += r.low <= n <= r.high
    assert len(est) == len(exact) + 1
    assert covered >= 0.9 * len(est)


def test_line_sample_bounds_and_repeat(spark, lines):
    n = lines.count()
    a = retail.line_sample(spark, BASE)
    k = a.count()
    assert abs(k - 0.5 * n) <= 4 * math.sqrt(n * 0.25)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, retail.line_sample(spark, BASE).collect()), key=repr)
    assert a.exceptAll(lines).count() == 0


def test_line_split_is_exhaustive(spark, lines):
    s = retail.line_split(spark, BASE)
    n = lines.count()
    assert s.drop("split").exceptAll(lines).count() == 0 and lines.exceptAll(s.drop("split")).count() == 0
    zero = s.where("split = 0").count()
    assert abs(zero - 0.25 * n) <= 4 * math.sqrt(0.1875 * n)
    again = retail.line_split(spark, BASE)
    assert sorted(map(tuple, s.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_stratified_sample_per_country(spark, lines):
    out = retail.country_stratified_sample(spark, BASE)
    fractions = {r.Country: (r.lines, r.fraction) for r in retail.country_sample_fractions(spark, BASE).collect()}
    got = {r.Country: r["count"] for r in out.groupBy("Country").count().collect()}
    for country, (n, f) in fractions.items():
        assert abs(got.get(country, 0) - f * n) <= 4 * math.sqrt(f * n) + 1
    assert out.subtract(lines).count() == 0


def test_sample_n_exact(spark, lines):
    a = retail.line_sample_n(spark, BASE, n=25, seed=3)
    assert a.count() == 25
    assert a.subtract(lines).count() == 0
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, retail.line_sample_n(spark, BASE, n=25, seed=3).collect()), key=repr)


def test_country_pivot_matches_grouped_sums(spark):
    wide = retail.retail_country_pivot(spark, BASE)
    got = {}
    for r in wide.collect():
        d = r.asDict()
        for c, v in d.items():
            if c != "date" and v is not None and c.endswith("_Quantity"):
                got[(d["date"], c[: -len("_Quantity")])] = v
    con = duck(BASE)
    want = {
        (d, c): q
        for d, c, q in con.execute(
            "SELECT CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE), Country, sum(Quantity) FROM retail_lines GROUP BY 1, 2"
        ).fetchall()
    }
    assert got == want


def test_hot_store_buckets_job(spark):
    out = invoices.store_hot_key_buckets(spark, BASE)
    rows = out.collect()
    hot = {r.StoreID for r in rows if r.bucket == 0}
    counts = {}
    for r in rows:
        counts[r.StoreID] = counts.get(r.StoreID, 0) + 1
    assert hot and all(counts[s] > 0.05 * len(rows) for s in hot)
    assert all(1 <= r.bucket <= 2 for r in rows if r.StoreID not in hot)
    by_number = {}
    for r in rows:
        if r.StoreID not in hot:
            by_number.setdefault(r.InvoiceNumber, set()).add(r.bucket)
    assert all(len(b) == 1 for b in by_number.values())
    layout = out.select(F.spark_partition_id().alias("p"), "bucket").distinct().collect()
    assert sorted((r.p, r.bucket) for r in layout) == [(0, 0), (1, 1), (2, 2)]


def test_store_partition_profile_covers_every_invoice(spark):
    profile = {r.partition_id: (r.rows, r.distinct_stores) for r in invoices.store_partition_profile(spark, BASE).collect()}
    routed = invoices.store_hot_key_buckets(spark, BASE)
    assert sum(v[0] for v in profile.values()) == routed.count()
    hot = routed.where("bucket = 0").select("StoreID").distinct().count()
    assert profile[0][1] == hot
