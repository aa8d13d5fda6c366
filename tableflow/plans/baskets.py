"""Shop lines that belong together: returns with their purchases, and products bought in one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import retail_time
from tableflow.operators.asof import as_of_join
from tableflow.sources.tables import load

LINE = ["InvoiceNo", "time", "Quantity", "UnitPrice"]
BROADCAST_PRODUCTS = 100_000  # up to so many products go to the pairs; beyond, both are shuffled


def is_return():
    return F.col("InvoiceNo").startswith("C")


def match_returns(lines: DataFrame, **options) -> DataFrame:
    """Every returned line with the latest purchase of that product by that customer, at or before the return.

    Purchases at the same time: the greatest invoice number, quantity and price.
    Returns without customer, readable date or purchase have none.
    """
    timed = lines.select("CustomerID", "StockCode", "InvoiceNo", retail_time().alias("time"), "Quantity", "UnitPrice")
    matched = as_of_join(timed.where(is_return()), timed.where(~is_return()), ["CustomerID", "StockCode"], "time", ["InvoiceNo", "Quantity", "UnitPrice"], "_purchase", **options)
    purchase = F.when(F.col("_purchase").isNotNull(), F.struct(*[F.col(f"_purchase.{c}").alias(c) for c in LINE]))
    return matched.select("CustomerID", "StockCode", F.struct(*LINE).alias("returned"), purchase.alias("purchased"))


def return_purchase_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which purchase each returned shop line most likely reverses."""
    return match_returns(load(spark, base_dir, "retail_lines"))


RETURN_PURCHASE_MATCH_SQL = """
WITH l AS (SELECT *, row_number() OVER () AS i, CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS TIMESTAMP) AS t FROM retail_lines),
m AS (SELECT r.i, p.InvoiceNo, p.t, p.Quantity, p.UnitPrice FROM l r JOIN l p ON p.CustomerID = r.CustomerID AND p.StockCode = r.StockCode AND p.t <= r.t
      WHERE starts_with(r.InvoiceNo, 'C') AND NOT starts_with(p.InvoiceNo, 'C')
      QUALIFY row_number() OVER (PARTITION BY r.i ORDER BY p.t DESC, p.InvoiceNo DESC, p.Quantity DESC, p.UnitPrice DESC) = 1)
SELECT CustomerID, StockCode, {'InvoiceNo': l.InvoiceNo, 'time': l.t, 'Quantity': l.Quantity, 'UnitPrice': l.UnitPrice} AS returned,
       CASE WHEN m.i IS NOT NULL THEN {'InvoiceNo': m.InvoiceNo, 'time': m.t, 'Quantity': m.Quantity, 'UnitPrice': m.UnitPrice} END AS purchased
FROM l LEFT JOIN m ON m.i = l.i WHERE starts_with(l.InvoiceNo, 'C')
"""


def pairs_within(items: DataFrame, group: str, item: str, block: int = 1000) -> DataFrame:
    """``a, b, groups``: how many groups hold both items, for every pair with ``a`` before ``b``.

    ``items`` holds each item of a group once. A group with more than ``block``
    items is cut into blocks of that size; every two blocks go to one task, which
    pairs them, so that no task pairs a large group alone.
    """
    sets = items.where(F.col(group).isNotNull()).groupBy(group).agg(F.collect_list(item).alias("_items"))
    in_order = F.sort_array("_items")
    small = sets.where(F.size("_items").between(2, block)).select(in_order.alias("_left"), F.lit(None).cast(sets.schema["_items"].dataType).alias("_right"))
    starts = sets.where(F.size("_items") > block).select(group, in_order.alias("_items"), F.explode(F.sequence(F.lit(1), F.size("_items"), F.lit(block))).alias("_i"))
    cells = starts.select("*", F.explode(F.sequence("_i", F.size("_items"), F.lit(block))).alias("_j"))
    large = cells.select(
        group, "_i", "_j", F.slice("_items", F.col("_i"), block).alias("_left"), F.when(F.col("_i") < F.col("_j"), F.slice("_items", F.col("_j"), block)).alias("_right")
    ).repartition(group, "_i", "_j")
    each = small.union(large.select("_left", "_right")).select("_left", "_right", F.posexplode("_left").alias("_at", "a"))
    later = F.coalesce("_right", F.slice("_left", F.col("_at") + 2, block))  # a block without a second one is paired with itself
    return each.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups"))


def bought_together(lines: DataFrame, block: int = 1000) -> DataFrame:
    """Product pairs that share a basket: ``stock_a, stock_b, baskets, confidence, lift``.

    A basket is the set of products of one invoice, returns left out.
    """
    sold = lines.where(~is_return())
    baskets = float(sold.select("InvoiceNo").distinct().count())
    items = sold.groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("codes")).select("InvoiceNo", F.explode("codes").alias("StockCode"))
    held = items.groupBy("StockCode").agg(F.count(F.lit(1)).cast("double").alias("n"))
    if sold.select("StockCode").distinct().count() <= BROADCAST_PRODUCTS:
        held = F.broadcast(held)
    counted = (
        pairs_within(items, "InvoiceNo", "StockCode", block).join(held.select(F.col("StockCode").alias("a"), F.col("n").alias("_a")), "a")
        .join(held.select(F.col("StockCode").alias("b"), F.col("n").alias("_b")), "b")
    )
    return counted.select(
        F.col("a").alias("stock_a"), F.col("b").alias("stock_b"), F.col("groups").alias("baskets"),
        (F.col("groups") / F.col("_a")).alias("confidence"), (F.col("groups") * F.lit(baskets) / (F.col("_a") * F.col("_b"))).alias("lift"),
    )


def stock_code_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products are bought together, how often, and how much more than chance."""
    return bought_together(load(spark, base_dir, "retail_lines"))


STOCK_CODE_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT InvoiceNo, StockCode FROM retail_lines WHERE NOT starts_with(InvoiceNo, 'C')),
h AS (SELECT StockCode, count(*) AS n FROM i GROUP BY StockCode),
p AS (SELECT a.StockCode AS a, b.StockCode AS b, count(*) AS n FROM i a JOIN i b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2)
SELECT a AS stock_a, b AS stock_b, p.n AS baskets, p.n / x.n AS confidence,
       p.n * (SELECT count(DISTINCT InvoiceNo) FROM i)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN h x ON x.StockCode = a JOIN h y ON y.StockCode = b
"""
