"""Invoice jobs: decoding point-of-sale messages, flattening them into line
items, loyalty rewards per card, store-level estimates and hot-store routing.

Inputs are invoice messages in the message-log envelope. Every transform here
takes a batch or a streaming frame alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableflow.operators.layout import heavy_hitters, isolate_hot_keys, partition_profile
from tableflow.schemas import FLAT_ITEM_COLUMNS, INVOICE
from tableflow.sources import logs
from tableflow.sources.tables import load

REWARD_RATE = 0.2
PRIME = "PRIME"


def decode_invoices(log: DataFrame, keep: Sequence[str] = logs.POSITION, fields: Sequence[str] | None = None) -> DataFrame:
    """Invoice messages to typed invoice rows, with all fields of the invoice schema or only ``fields``.

    Fields that are not asked for are skipped by the parser, which is much cheaper.
    """
    chosen = [f for f in StructType.fromDDL(INVOICE) if fields is None or f.name in fields]
    return logs.decode(log, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen), keep=keep)


def flatten_invoices(invoices: DataFrame, header: Sequence[str] | None = None) -> DataFrame:
    """One row per line item: header fields, City/State/PinCode and the item fields.

    An absent address gives null address columns; an empty or absent item list
    gives no rows.
    """
    header = list(header or FLAT_ITEM_COLUMNS[:8])
    return invoices.select(
        *header,
        F.col("DeliveryAddress.City").alias("City"),
        F.col("DeliveryAddress.State").alias("State"),
        F.col("DeliveryAddress.PinCode").alias("PinCode"),
        F.inline("InvoiceLineItems"),
    )


def rewards_by_card(items: DataFrame, tier: str = PRIME, rate: float = REWARD_RATE) -> DataFrame:
    """Per card, total purchases and rewards at ``rate`` over items of ``tier`` invoices."""
    return (
        items.where(F.col("CustomerType") == tier)
        .groupBy("CustomerCardNo")
        .agg(
            F.sum("TotalValue").alias("TotalPurchases"),
            F.sum(F.col("TotalValue") * F.lit(rate)).alias("AggregatedRewards"),
        )
    )


def notifications(invoices: DataFrame, rate: float = REWARD_RATE) -> DataFrame:
    """Loyalty notification per invoice, keyed by invoice number.

    The JSON value holds CustomerCardNo, TotalAmount and EarnedLoyaltyPoints in
    that order; null fields are left out of it.
    """
    body = invoices.select(
        F.col("InvoiceNumber").alias("key"),
        "CustomerCardNo",
        "TotalAmount",
        (F.col("TotalAmount") * F.lit(rate)).alias("EarnedLoyaltyPoints"),
    )
    return body.select(
        "key",
        F.to_json(F.struct("CustomerCardNo", "TotalAmount", "EarnedLoyaltyPoints")).alias("value"),
    )


# ---------------------------------------------------------------- batch jobs


def invoice_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "invoice_log")


def invoice_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed invoice rows with their log position (topic, partition, offset)."""
    return decode_invoices(invoice_log(spark, base_dir))


def invoice_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice messages that do not decode, with position and raw value."""
    return logs.quarantine(invoice_log(spark, base_dir), INVOICE)


def invoice_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened line items of every valid invoice message (copies included)."""
    return flatten_invoices(decode_invoices(invoice_log(spark, base_dir), keep=()))


def customer_rewards(spark: SparkSession, base_dir: str, tier: str = PRIME, rate: float = REWARD_RATE) -> DataFrame:
    """Per card: TotalPurchases and AggregatedRewards over PRIME line items."""
    inv = decode_invoices(invoice_log(spark, base_dir), (), ["CustomerType", "CustomerCardNo", "InvoiceLineItems"])
    return rewards_by_card(inv.select("CustomerType", "CustomerCardNo", F.inline("InvoiceLineItems")), tier, rate)


def store_card_estimate(spark: SparkSession, base_dir: str, rsd: float = 0.05) -> DataFrame:
    """Per store, approximate distinct cards (HyperLogLog++) and exact invoice count."""
    inv = decode_invoices(invoice_log(spark, base_dir), (), ["StoreID", "CustomerCardNo"])
    return inv.groupBy("StoreID").agg(
        F.approx_count_distinct("CustomerCardNo", rsd).alias("approx_cards"),
        F.count(F.lit(1)).alias("exact_invoices"),
    )


def invoice_item_membership(
    spark: SparkSession, base_dir: str, codes: Sequence[str] = ("101", "225", "709")
) -> DataFrame:
    """Invoices whose item list holds any of ``codes``, with occurrences per code.

    Codes are counted inside each invoice's row, so nothing is shuffled.
    """
    inv = decode_invoices(invoice_log(spark, base_dir), ("partition", "offset"), ["InvoiceNumber", "InvoiceLineItems"])

    def count(code: str) -> Column:
        held = F.filter("InvoiceLineItems.ItemCode", lambda c: c == code)
        return F.struct(F.lit(code).alias("ItemCode"), F.size(held).alias("occurrences"))

    counts = F.array(*map(count, dict.fromkeys(codes)))
    return inv.select("partition", "offset", "InvoiceNumber", F.inline(counts)).where(F.col("occurrences") > 0)


def store_hot_key_buckets(
    spark: SparkSession, base_dir: str, hot: Sequence[str] | None = None, n: int = 3, hot_share: float = 0.05
) -> DataFrame:
    """Route invoices of hot stores to bucket 0 and spread the rest over 1..n-1.

    Without an explicit list, the hot stores are those holding more than
    ``hot_share`` of all invoices, found with an exact heavy-hitter count.
    """
    inv = decode_invoices(invoice_log(spark, base_dir), (), ["InvoiceNumber", "StoreID"])
    if hot is None:
        hot = heavy_hitters(inv, "StoreID", hot_share)
    return isolate_hot_keys(inv, "StoreID", hot, n, spread_by="InvoiceNumber")


_ITEMS_SQL = """
WITH d AS (SELECT partition, "offset", decode(value) AS v FROM invoice_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
inv AS (SELECT partition, "offset", json_extract_string(v, '$.InvoiceNumber') AS InvoiceNumber,
               json_extract_string(v, '$.CustomerType') AS CustomerType,
               json_extract_string(v, '$.CustomerCardNo') AS CustomerCardNo,
               json_extract_string(v, '$.StoreID') AS StoreID,
               json_extract(v, '$.InvoiceLineItems') AS items FROM d),
it AS (SELECT *, unnest(from_json(items, '[{"ItemCode": "VARCHAR", "TotalValue": "DOUBLE"}]')) AS item FROM inv)
"""

CUSTOMER_REWARDS_SQL = _ITEMS_SQL + """
SELECT CustomerCardNo, sum(item.TotalValue) AS TotalPurchases, sum(item.TotalValue * 0.2) AS AggregatedRewards
FROM it WHERE CustomerType = 'PRIME' GROUP BY CustomerCardNo
"""

INVOICE_ITEM_MEMBERSHIP_SQL = _ITEMS_SQL + """
SELECT partition, "offset", InvoiceNumber, item.ItemCode AS ItemCode, CAST(count(*) AS INTEGER) AS occurrences
FROM it WHERE item.ItemCode IN ('101', '225', '709') GROUP BY 1, 2, 3, 4
"""

INVOICE_DECODE_SQL = """
WITH d AS (SELECT topic, partition, "offset", decode(value) AS v FROM invoice_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
SELECT topic, partition, "offset",
       json_extract_string(v, '$.InvoiceNumber') AS InvoiceNumber, CAST(json_extract(v, '$.CreatedTime') AS BIGINT) AS CreatedTime,
       json_extract_string(v, '$.StoreID') AS StoreID, json_extract_string(v, '$.PosID') AS PosID,
       json_extract_string(v, '$.CashierID') AS CashierID, json_extract_string(v, '$.CustomerType') AS CustomerType,
       json_extract_string(v, '$.CustomerCardNo') AS CustomerCardNo, CAST(json_extract(v, '$.TotalAmount') AS DOUBLE) AS TotalAmount,
       CAST(json_extract(v, '$.NumberOfItems') AS INTEGER) AS NumberOfItems, json_extract_string(v, '$.PaymentMethod') AS PaymentMethod,
       CAST(json_extract(v, '$.CGST') AS DOUBLE) AS CGST, CAST(json_extract(v, '$.SGST') AS DOUBLE) AS SGST,
       CAST(json_extract(v, '$.CESS') AS DOUBLE) AS CESS, json_extract_string(v, '$.DeliveryType') AS DeliveryType,
       from_json(json_extract(v, '$.DeliveryAddress'), '{"AddressLine": "VARCHAR", "City": "VARCHAR", "State": "VARCHAR",
                 "PinCode": "VARCHAR", "ContactNumber": "VARCHAR"}') AS DeliveryAddress,
       from_json(json_extract(v, '$.InvoiceLineItems'), '[{"ItemCode": "VARCHAR", "ItemDescription": "VARCHAR",
                 "ItemPrice": "DOUBLE", "ItemQty": "INTEGER", "TotalValue": "DOUBLE"}]') AS InvoiceLineItems
FROM d
"""

INVOICE_QUARANTINE_SQL = """
SELECT topic, partition, "offset", decode(value) AS raw_value FROM invoice_log
WHERE value IS NULL OR NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT'
"""


def invoice_json_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of each valid invoice message read by JSON path, without a schema:
    number and store by ``json_tuple``, the first item code by path with an
    array index, the number of top-level keys, and a re-encoded JSON header."""
    log = invoice_log(spark, base_dir).select("partition", "offset", F.col("value").cast("string").alias("v"))
    keys = F.json_object_keys("v")
    valid = log.select("partition", "offset", "v", keys.alias("_keys")).where(F.col("_keys").isNotNull())
    fields = valid.select(
        "partition", "offset", "_keys",
        F.json_tuple("v", "InvoiceNumber", "StoreID").alias("InvoiceNumber", "StoreID"),
        F.get_json_object("v", "$.InvoiceLineItems[0].ItemCode").alias("first_item_code"),
    )
    return fields.select(
        "partition", "offset", "InvoiceNumber", "StoreID", "first_item_code",
        F.size("_keys").alias("key_count"),
        F.to_json(F.struct("InvoiceNumber", "StoreID")).alias("header_json"),
    )


INVOICE_JSON_PATHS_SQL = """
WITH d AS (SELECT partition, "offset", decode(value) AS v FROM invoice_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
SELECT partition, "offset", json_extract_string(v, '$.InvoiceNumber') AS InvoiceNumber,
       json_extract_string(v, '$.StoreID') AS StoreID,
       json_extract_string(v, '$.InvoiceLineItems[0].ItemCode') AS first_item_code,
       CAST(len(json_keys(v)) AS INTEGER) AS key_count,
       '{' || concat_ws(',',
           CASE WHEN json_extract_string(v, '$.InvoiceNumber') IS NOT NULL
                THEN '"InvoiceNumber":' || to_json(json_extract_string(v, '$.InvoiceNumber')) END,
           CASE WHEN json_extract_string(v, '$.StoreID') IS NOT NULL
                THEN '"StoreID":' || to_json(json_extract_string(v, '$.StoreID')) END) || '}' AS header_json
FROM d
"""


def store_partition_profile(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Rows and distinct stores per physical partition after hot-store routing,
    to see how the routing spreads the load."""
    routed = store_hot_key_buckets(spark, base_dir, n=n)
    return partition_profile(routed, "StoreID").select(
        F.col("partition_id").cast("int").alias("partition_id"), "rows", F.col("distinct_keys").alias("distinct_stores")
    )


def store_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and UTC day of the invoice time: invoice messages, amount and item count.

    A partial aggregate, so a store holding a large share of the invoices is
    combined map-side before the shuffle.
    """
    inv = decode_invoices(invoice_log(spark, base_dir), (), ["StoreID", "CreatedTime", "TotalAmount", "NumberOfItems"])
    day = F.to_date(F.timestamp_millis("CreatedTime"))
    return inv.groupBy("StoreID", day.alias("day")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("total_amount"),
        F.sum("NumberOfItems").alias("items"),
    )


_INVOICE_FIELDS_SQL = """
WITH d AS (SELECT decode(value) AS v FROM invoice_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
i AS (SELECT json_extract_string(v, '$.StoreID') AS StoreID, CAST(json_extract(v, '$.CreatedTime') AS BIGINT) AS CreatedTime,
             CAST(json_extract(v, '$.TotalAmount') AS DOUBLE) AS TotalAmount,
             CAST(json_extract(v, '$.NumberOfItems') AS INTEGER) AS NumberOfItems,
             json_extract_string(v, '$.PaymentMethod') AS PaymentMethod FROM d)
"""

STORE_DAILY_SALES_SQL = _INVOICE_FIELDS_SQL + """
SELECT StoreID, CAST(make_timestamp(CreatedTime * 1000) AS DATE) AS day, count(*) AS invoices,
       sum(TotalAmount) AS total_amount, CAST(sum(NumberOfItems) AS BIGINT) AS items
FROM i GROUP BY 1, 2
"""


def payment_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: invoice messages, card and cash counts, and the card share."""
    inv = decode_invoices(invoice_log(spark, base_dir), (), ["StoreID", "PaymentMethod"])
    per = inv.groupBy("StoreID").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("PaymentMethod") == "CARD", 1)).alias("card"),
        F.count(F.when(F.col("PaymentMethod") == "CASH", 1)).alias("cash"),
    )
    return per.withColumn("card_share", F.col("card") / F.col("invoices"))


PAYMENT_METHOD_MIX_SQL = _INVOICE_FIELDS_SQL + """
SELECT StoreID, count(*) AS invoices, count(*) FILTER (WHERE PaymentMethod = 'CARD') AS card,
       count(*) FILTER (WHERE PaymentMethod = 'CASH') AS cash,
       count(*) FILTER (WHERE PaymentMethod = 'CARD') / count(*) AS card_share
FROM i GROUP BY StoreID
"""
