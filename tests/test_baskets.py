"""As-of join and product pairs against plain loops, with keys and baskets that hold a third of all rows. All rows are made up for the test."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tableflow.operators.asof import as_of_join, hot_key_cuts
from tableflow.plans import baskets as shop
from tableflow.plans.baskets import bought_together, match_returns, pairs_within


def shuffles(df) -> int:
    """How many shuffles the plan had when the rows were collected."""
    final = df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    return sum("Exchange hashpartitioning" in line and "ReusedExchange" not in line for line in final.splitlines())


@pytest.mark.parametrize("slices", [2, 30])
def test_as_of_join_equals_plain_search(spark, slices):
    random.seed(slices)
    draw = lambda: (random.choice([1, 1, 1, 1, *range(2, 12), None]), random.choice([*range(60), None]), random.choice("abc"))
    left = [(*draw(), i) for i in range(700)]
    right = [(*draw(), i % 5) for i in range(700)]
    left += left[:20]
    found = as_of_join(
        spark.createDataFrame(left, "k int, t int, note string, id int"), spark.createDataFrame(right, "k int, t int, rank string, id int"), ["k"], "t", ["rank"], slices=slices
    )
    assert found.columns == ["k", "t", "note", "id", "matched"]

    def latest(k, t):
        earlier = [(r[1], r[2], r[0], r[3]) for r in right if None not in (k, t, r[1]) and r[0] == k and r[1] <= t]
        return max(earlier, default=None)

    expected = Counter((*row, latest(row[0], row[1])) for row in left)
    assert Counter((r.k, r.t, r.note, r.id, r.matched and tuple(r.matched)) for r in found.collect()) == expected


def test_only_hot_keys_are_cut(spark):
    rows = [(1 if i % 3 else i, i % 50) for i in range(3000)]
    cuts = {r.k: [c for run in r._cuts for c in run] for r in hot_key_cuts(spark.createDataFrame(rows, "k int, t int"), ["k"], "t", 10).collect()}
    assert list(cuts) == [1] and len(cuts[1]) == 9 and cuts[1] == sorted(cuts[1])


def test_a_row_repeated_very_often_is_merged_before_it_moves(spark):
    right = spark.createDataFrame([(1, 5, "a")] * 3000 + [(1, 5, "b"), (2, 1, "c")], "k int, t int, note string").repartition(4)
    found = as_of_join(spark.createDataFrame([(1, 4), (1, 5), (2, 9)], "k int, t int"), right, ["k"], "t", ["note"], slices=4)
    assert {(r.k, r.t): r.matched and r.matched.note for r in found.collect()} == {(1, 4): None, (1, 5): "b", (2, 9): "c"}
    before_window = found._jdf.queryExecution().optimizedPlan().toString().partition("Window [max(_right")[2].partition("Window")[0]
    assert "Aggregate [k" in before_window


@pytest.mark.parametrize("left, right", [([], []), ([(1, 2)], []), ([], [(1, 2)]), ([(None, 2)], [(1, None)])])
def test_as_of_join_without_usable_rows(spark, left, right):
    sides = [spark.createDataFrame(rows, "k int, t int") for rows in (left, right)]
    assert [tuple(r) for r in as_of_join(*sides, ["k"], "t").collect()] == [(*row, None) for row in left]


def test_returns_find_their_purchase_in_one_shuffle(spark):
    day = "1/{}/2011 8:00".format
    rows = [(f"{i}", "p", day(1), 1, 1.0, float(i)) for i in range(100, 400)]
    rows += [("1", "a", day(2), 5, 2.0, 7.0)] * 3 + [("2", "a", day(2), 5, 2.0, 7.0), ("3", "a", day(4), 5, 2.0, 7.0), ("4", "a", day(2), 5, 2.0, None)]
    returned = [("C1", "a", day(3), -5, 2.0, 7.0)] * 2 + [("C2", "a", day(1), -5, 2.0, 7.0), ("C3", "a", day(3), -5, 2.0, None), ("C4", "a", "unknown", -5, 2.0, 7.0)]
    lines = spark.createDataFrame(rows + returned, "InvoiceNo string, StockCode string, InvoiceDate string, Quantity int, UnitPrice double, CustomerID double")
    matched = match_returns(lines, slices=8)
    found = Counter((r.returned.InvoiceNo, r.purchased and r.purchased.InvoiceNo) for r in matched.collect())
    assert found == {("C1", "2"): 2, ("C2", None): 1, ("C3", None): 1, ("C4", None): 1}
    assert shuffles(matched) == 1


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_equal_plain_combinations(spark, block):
    random.seed(block)
    baskets = {f"{i}": random.sample(range(40), random.randrange(1, 6)) for i in range(60)} | {"big": range(40), "C1": [1, 2, 3], "c2": [1, 99]}
    rows = [(name, f"p{code}", 1) for name, codes in baskets.items() for code in codes for _ in range(random.choice([1, 1, 2]))]
    sold = {name: {f"p{c}" for c in codes} for name, codes in baskets.items() if not name.startswith("C")}
    held, pairs = Counter(c for codes in sold.values() for c in codes), Counter(p for codes in sold.values() for p in combinations(sorted(codes), 2))
    found = {(r.stock_a, r.stock_b): r[2:] for r in bought_together(spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Quantity int"), block).collect()}
    assert found.keys() == pairs.keys()
    for (a, b), n in pairs.items():
        assert found[a, b] == pytest.approx((n, n / held[a], n * len(sold) / (held[a] * held[b])))


def test_pairs_and_their_lines_are_shuffled_once(spark):
    rows = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", None), ("3", "c"), (None, "a"), (None, "b"), ("4", None)]
    pairs = bought_together(spark.createDataFrame(rows, "InvoiceNo string, StockCode string"))
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 2, 1.0, 2.0)]
    assert shuffles(pairs) == 3  # the lines by invoice, the products' counts, and the pairs


def test_many_products_are_not_broadcast(spark, monkeypatch):
    lines = spark.createDataFrame([(f"{i % 7}", f"p{i % 10}") for i in range(40)], "InvoiceNo string, StockCode string")
    few = bought_together(lines)
    monkeypatch.setattr(shop, "BROADCAST_PRODUCTS", 9)
    many = bought_together(lines)
    hinted = ["strategy=broadcast" in pairs._jdf.queryExecution().optimizedPlan().toString() for pairs in (few, many)]
    assert hinted == [True, False] and sorted(few.collect()) == sorted(many.collect())


def test_null_groups_and_items_make_no_pairs(spark):
    rows = [(None, "a"), (None, "b"), ("1", None), ("1", "b"), ("1", "a"), ("2", "a")]
    assert [tuple(r) for r in pairs_within(spark.createDataFrame(rows, "g string, x string"), "g", "x").collect()] == [("a", "b", 1)]
