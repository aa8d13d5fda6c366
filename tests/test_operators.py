"""Distributed order, ranking, sampling and join operators against brute-force versions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableflow.operators.joins import array_member_join, cogroup
from tableflow.operators.layout import heavy_hitters, isolate_hot_keys
from tableflow.operators.ordering import global_index, running_totals, zip_by_position
from tableflow.operators.sorted_groups import ranks_within, shifted
from tableflow.operators.rows import conform
from tableflow.operators.sampling import poisson_copies, sample_n_with_replacement


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        # One key holds a third of the rows; prices repeat to make ties.
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(40)}"
        price = None if i % 97 == 0 else float(rng.randrange(25))
        rows.append((i, key, price))
    rows += [(5000, "single", 1.0), (5001, "pair", 2.0), (5002, "pair", 2.0)]
    return spark.createDataFrame(rows, "id long, key string, price double").repartition(5)


def test_global_index_matches_row_number(skewed):
    got = global_index(skewed, ["key", "id"], "pos")
    want = skewed.withColumn("rn", F.row_number().over(Window.orderBy("key", "id")))
    joined = got.join(want, "id")
    assert joined.count() == skewed.count()
    assert joined.where("pos <> rn").count() == 0


def test_ranks_within_match_window_functions(skewed):
    df = skewed.where(F.col("price").isNotNull())
    got = ranks_within(df, ["key"], "price", descending=True, tiebreak=[F.col("id")])
    w = Window.partitionBy("key").orderBy(F.col("price").desc())
    wt = Window.partitionBy("key").orderBy(F.col("price").desc(), F.col("id"))
    want = df.select(
        "id",
        F.row_number().over(wt).alias("w_row"),
        F.rank().over(w).alias("w_rank"),
        F.dense_rank().over(w).alias("w_dense"),
        F.percent_rank().over(w).alias("w_pct"),
        F.ntile(2).over(wt).alias("w_half"),
        F.cume_dist().over(w).alias("w_cume"),
    )
    j = got.join(want, "id")
    assert j.count() == df.count()
    bad = j.where(
        "row_number <> w_row OR rank <> w_rank OR dense_rank <> w_dense OR half <> w_half "
        "OR abs(percent_rank - w_pct) > 1e-12 OR abs(cume_dist - w_cume) > 1e-12"
    )
    assert bad.count() == 0


def test_shifted_matches_lag_lead(skewed):
    got = shifted(skewed, ["key"], ["id"], "price", {"lag2": -2, "lead1": 1})
    w = Window.partitionBy("key").orderBy("id")
    want = skewed.select("id", F.lag("price", 2).over(w).alias("w_lag"), F.lead("price", 1).over(w).alias("w_lead"))
    j = got.join(want, "id")
    assert j.count() == skewed.count()
    assert j.where("NOT (lag2 <=> w_lag) OR NOT (lead1 <=> w_lead)").count() == 0


def test_running_totals_match_cumulative_sum(skewed):
    df = skewed.select("id", F.coalesce("price", F.lit(0.0)).alias("p"))
    got = running_totals(df, ["id"], {"p": "run"})
    want = df.select("id", F.sum("p").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)).alias("w"))
    assert got.join(want, "id").where("abs(run - w) > 1e-9").count() == 0


def test_zip_pairs_positions_and_rejects_unequal(spark):
    left = spark.createDataFrame([(i, f"a{i}") for i in range(50)], "i long, a string")
    right = spark.createDataFrame([(100 - i, f"b{i}") for i in range(50)], "j long, b string")
    z = zip_by_position(left, right, ["i"], ["j"], ["a"], ["b"])
    rows = {r.position: (r.a, r.b) for r in z.collect()}
    assert rows[1] == ("a0", "b49") and rows[50] == ("a49", "b0")
    with pytest.raises(ValueError):
        zip_by_position(left, right.limit(49), ["i"], ["j"], ["a"], ["b"])


def test_poisson_copies_counts_and_repeats(spark):
    df = spark.range(20000).withColumn("f", F.when(F.col("id") < 10000, 0.3).otherwise(0.0))
    a = poisson_copies(df, "f", 6, 0.3)
    b = poisson_copies(df, "f", 6, 0.3)
    n = a.count()
    assert abs(n - 3000) <= 4 * 3000**0.5 + 1
    assert a.where("id >= 10000").count() == 0
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert a.groupBy("id").count().where("count > 1").count() > 0


def test_sample_n_is_exact_and_repeatable(spark, skewed):
    a = sample_n_with_replacement(skewed, 25, 9)
    b = sample_n_with_replacement(skewed, 25, 9)
    assert a.count() == 25
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert a.join(skewed, ["id", "key"], "left_anti").count() == 0


def test_cogroup_gives_empty_lists(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k long, v string")
    b = spark.createDataFrame([(3, 7), (1, 9), (1, 8)], "k long, w long")
    rows = {r.k: r for r in cogroup({"vs": (a, "v"), "ws": (b, "w")}, "k").collect()}
    assert rows[1].vs == ["x", "y"] and rows[1].ws == [8, 9]
    assert rows[2].ws == [] and rows[3].vs == []


def test_array_member_join_counts_each_member_once(spark):
    left = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, None)], "id int, codes array<string>")
    right = spark.createDataFrame([("a", 10), ("c", 30)], "code string, v int")
    out = array_member_join(left, "codes", right, "code").collect()
    assert [(r.id, r.code) for r in out] == [(1, "a")]


def test_conform_fails_on_missing_and_null(spark):
    df = spark.createDataFrame([("a", "b", 1, 2020)], "DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count long, year int")
    schema = "DEST_COUNTRY_NAME string NOT NULL, ORIGIN_COUNTRY_NAME string NOT NULL, count bigint NOT NULL"
    assert conform(df, schema).columns == ["DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count"]
    with pytest.raises(ValueError):
        conform(df.drop("count"), schema)
    with pytest.raises(Exception):
        conform(df.withColumn("count", F.lit(None).cast("long")), schema).collect()


def test_hot_keys_go_to_bucket_zero(spark):
    rows = [(f"inv{i}", "S1" if i % 3 == 0 else f"S{2 + i % 7}") for i in range(600)] + [("x", None)]
    df = spark.createDataFrame(rows, "InvoiceNumber string, StoreID string")
    hot = heavy_hitters(df, "StoreID", 0.2)
    assert hot == ["S1"]
    out = isolate_hot_keys(df, "StoreID", hot, 3, spread_by="InvoiceNumber")
    buckets = out.select("StoreID", "bucket").collect()
    assert all((b == 0) == (s == "S1") for s, b in buckets)
    assert {b for _, b in buckets} == {0, 1, 2}
    layout = out.select(F.spark_partition_id().alias("p"), "bucket").distinct().collect()
    assert out.rdd.getNumPartitions() == 3 and sorted((r.p, r.bucket) for r in layout) == [(0, 0), (1, 1), (2, 2)]
    again = {r.InvoiceNumber: r.bucket for r in isolate_hot_keys(df, "StoreID", hot, 3, spread_by="InvoiceNumber").collect()}
    assert again == {r.InvoiceNumber: r.bucket for r in out.collect()}


def test_join_disambiguation_policies(spark):
    left = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, n int")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "id int, name string")
    from tableflow.operators.joins import join_disambiguated, join_nested

    assert join_disambiguated(left, right, ["id"], "using").columns == ["id", "name", "n", "name_right"]
    dropped = join_disambiguated(left, right, ["id"], "drop")
    assert dropped.columns == ["id", "name", "n", "name_right"] and dropped.count() == 1
    renamed = join_disambiguated(left, right, ["id"], "rename", how="left")
    assert renamed.columns == ["id", "name", "n", "id_right", "name_right"]
    assert sorted((r.id, r.name_right) for r in renamed.collect()) == [(1, "x"), (2, None)]
    nested = join_nested(left, right, "id", "id").collect()
    assert len(nested) == 1 and nested[0].left.n == 10 and nested[0].right.name == "x"


def test_static_partition_insert(spark, tmp_path):
    from tableflow.sources import catalog

    rows = spark.createDataFrame([("a", 1, "X"), ("b", 2, "Y")], "code string, qty int, country string")
    catalog.create_table_if_absent(rows, "part_insert_test", ["country"], str(tmp_path / "t"))
    extra = spark.createDataFrame([(3, "c")], "qty int, code string").withColumn("country", F.lit("Z"))
    catalog.insert_partition(extra, "part_insert_test", {"country": "Z"})
    got = sorted(tuple(r) for r in spark.table("part_insert_test").collect())
    assert got == [("a", 1, "X"), ("b", 2, "Y"), ("c", 3, "Z")]


def test_ranks_within_null_values_and_keys(spark, skewed):
    df = skewed.withColumn("key", F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.col("key")))
    got = ranks_within(df, ["key"], "price", descending=True, tiebreak=[F.col("id")],
                       first="top")
    w = Window.partitionBy("key").orderBy(F.col("price").desc())
    wt = Window.partitionBy("key").orderBy(F.col("price").desc(), F.col("id"))
    want = df.select(
        "id", F.row_number().over(wt).alias("w_row"), F.rank().over(w).alias("w_rank"),
        F.dense_rank().over(w).alias("w_dense"), F.max("price").over(Window.partitionBy("key")).alias("w_top"),
    )
    j = got.join(want, "id")
    assert j.count() == df.count()
    assert j.where("row_number <> w_row OR rank <> w_rank OR dense_rank <> w_dense OR NOT (top <=> w_top)").count() == 0


def test_prefix_max_matches_window(skewed):
    from tableflow.operators.ordering import prefix_max

    df = skewed.where(F.col("key").isNotNull())
    got = prefix_max(df, ["key"], ["id"], "price", "seen", partitions=5)
    w = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.max("price").over(w).alias("w"))
    j = got.join(want, "id")
    assert j.count() == df.count() and j.where("NOT (seen <=> w)").count() == 0


def test_ranks_and_shifts_equal_plain_windows_with_a_dominant_group(skewed):
    from pyspark.sql import Window

    by_price = Window.partitionBy("key").orderBy(F.desc("price"))
    by_row = Window.partitionBy("key").orderBy(F.desc("price"), "id")
    plain = skewed.select("id", F.row_number().over(by_row), F.rank().over(by_price), F.dense_rank().over(by_price), F.ntile(2).over(by_row))
    spread = ranks_within(skewed, ["key"], "price", tiebreak=[F.col("id")]).select("id", "row_number", "rank", "dense_rank", "half")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, spread.collect()))
