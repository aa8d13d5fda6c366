"""Streaming invoice jobs: flattening to JSON files, loyalty notifications,
the two-branch fan-out, Avro item export/import and running rewards per card.

Each job has a ``start_*`` function that starts the streaming query on any
envelope stream (a live topic or an archive) with a caller-chosen trigger and
checkpoint, and a bounded function ``(spark, base_dir)`` that replays the
archived invoice log to the end and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableflow.plans.invoices import REWARD_RATE, decode_invoices, flatten_invoices, notifications, rewards_by_card
from tableflow.schemas import (
    AVRO_ITEM_COLUMNS, AVRO_ITEM_MESSAGE, FLAT_ITEM, INVOICE_ITEM_MESSAGE_AVRO,
)
from tableflow.session import work_dir
from tableflow.sources.files import AVRO_FILE_FORMAT
from tableflow.sources.tables import table_path
from tableflow.streaming import runner, sinks

NOTIFICATION_FIELDS = "CustomerCardNo string, TotalAmount double, EarnedLoyaltyPoints double"
REWARD_FIELDS = "TotalPurchases double, AggregatedRewards double"


def invoice_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archived invoice log as a stream from its earliest message."""
    return runner.stream_log(spark, table_path(base_dir, "invoice_log"))


# ------------------------------------------------------------ flattening


def start_invoice_flatten(envelopes: DataFrame, output: str, checkpoint: str, trigger=runner.EVERY_MINUTE) -> StreamingQuery:
    """Append flattened line items to a JSON folder; the checkpoint and the file
    sink's commit log give exactly-once output across restarts."""
    items = flatten_invoices(decode_invoices(envelopes, keep=()))
    return runner.start(items, "invoice_flatten", checkpoint, sink="json", path=output, trigger=trigger)


def read_flattened(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(FLAT_ITEM).json(output)


def invoice_flatten_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the invoice log into the JSON item folder on the one-minute schedule, up to its present end, and return the rows."""
    root = work_dir(spark, "invoice-flatten")
    runner.stop_after_first_batch(start_invoice_flatten(invoice_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_flattened(spark, f"{root}/out")


# --------------------------------------------------------- notifications


def start_notifications(envelopes: DataFrame, topic_path: str, checkpoint: str, topic: str = "notifications",
                        trigger=runner.EVERY_MINUTE, rate: float = REWARD_RATE) -> StreamingQuery:
    """Publish a loyalty notification per invoice (key = invoice number, JSON value).

    ``topic_path`` is a folder archiving the topic; ``kafka://brokers`` publishes
    to a live topic with the Kafka sink instead (at least once).
    """
    notes = notifications(decode_invoices(envelopes, keep=()), rate)
    if topic_path.startswith("kafka://"):
        return runner.start(
            notes, f"notify_{topic}", checkpoint, sink="kafka", trigger=trigger,
            options=sinks.kafka_options(topic_path[len("kafka://"):], topic),
        )
    return runner.start(notes, f"notify_{topic}", checkpoint, trigger=trigger, foreach_batch=sinks.topic_writer(topic_path, topic))


def read_notifications(spark: SparkSession, topic_path: str) -> DataFrame:
    msgs = sinks.read_topic_archive(spark, topic_path)
    body = F.from_json(F.col("value").cast("string"), NOTIFICATION_FIELDS)
    return msgs.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), body.alias("_b")
    ).select("key", "value", "_b.CustomerCardNo", "_b.TotalAmount", "_b.EarnedLoyaltyPoints")


def loyalty_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the invoice log into the notifications topic and return the published messages."""
    root = work_dir(spark, "notifications")
    q = start_notifications(invoice_stream(spark, base_dir), f"{root}/topic", f"{root}/checkpoint", trigger=runner.AVAILABLE_NOW)
    runner.await_all([q])
    return read_notifications(spark, f"{root}/topic")


# --------------------------------------------------------------- fan-out


def invoice_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """One invoice source feeding notifications and flattened items, each branch
    with its own sink and checkpoint; both run at once and a failure of either fails the job."""
    root = work_dir(spark, "fan-out")
    source = invoice_stream(spark, base_dir)
    notes = start_notifications(source, f"{root}/notifications", f"{root}/cp-notifications", trigger=runner.AVAILABLE_NOW)
    items = start_invoice_flatten(source, f"{root}/items", f"{root}/cp-items", runner.AVAILABLE_NOW)
    runner.await_all([notes, items])
    n_notes = read_notifications(spark, f"{root}/notifications").count()
    n_items = read_flattened(spark, f"{root}/items").count()
    return spark.createDataFrame([("notifications", n_notes), ("items", n_items)], "branch string, rows bigint")


# -------------------------------------------------------------- Avro items


def avro_item_messages(items: DataFrame) -> DataFrame:
    """Flattened items as keyed Avro item records: key = invoice number, fifteen fields."""
    return items.select(F.col("InvoiceNumber").alias("key"), F.struct(*AVRO_ITEM_COLUMNS).alias("value"))


def start_avro_export(envelopes: DataFrame, output: str, checkpoint: str, trigger=runner.EVERY_MINUTE) -> StreamingQuery:
    """Write keyed Avro item records against the item schema, checkpointed."""
    records = avro_item_messages(flatten_invoices(decode_invoices(envelopes, keep=())))
    return runner.start(
        records, "invoice_items_avro", checkpoint, sink=AVRO_FILE_FORMAT, path=output, trigger=trigger,
        options={"avroSchema": INVOICE_ITEM_MESSAGE_AVRO},
    )


def read_avro_items(spark: SparkSession, path: str) -> DataFrame:
    """Keyed item records decoded against the item schema; a mismatching record fails the read."""
    return spark.read.format(AVRO_FILE_FORMAT).option("avroSchema", INVOICE_ITEM_MESSAGE_AVRO).load(path)


def export_avro_items(spark: SparkSession, base_dir: str) -> str:
    root = work_dir(spark, "avro-items")
    q = start_avro_export(invoice_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint", runner.AVAILABLE_NOW)
    runner.await_all([q])
    return f"{root}/out"


def invoice_items_avro_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the invoice log's items as keyed Avro records and decode them back, with key."""
    return read_avro_items(spark, export_avro_items(spark, base_dir)).select("key", "value.*")


def invoice_items_avro_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the exported Avro item records back against the item schema, as the rewards job does."""
    return read_avro_items(spark, export_avro_items(spark, base_dir)).select("value.*")


# ------------------------------------------------------- running rewards


def start_rewards_stream(item_records: DataFrame, topic_path: str, checkpoint: str, trigger=runner.EVERY_MINUTE) -> StreamingQuery:
    """Running per-card totals over PRIME items in update mode, publishing each
    changed card (key = card, JSON value). State is never evicted."""
    totals = rewards_by_card(item_records.select("value.*"))
    msgs = totals.select(
        F.col("CustomerCardNo").alias("key"), F.to_json(F.struct("TotalPurchases", "AggregatedRewards")).alias("value")
    )
    return runner.start(msgs, "customer_rewards", checkpoint, mode="update", trigger=trigger,
                        foreach_batch=sinks.topic_writer(topic_path, "rewards"))


def customer_rewards_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export items as Avro, stream them into running rewards, and return the
    last published totals per card."""
    exported = export_avro_items(spark, base_dir)
    root = work_dir(spark, "rewards")
    records = runner.stream_files(spark, exported, AVRO_ITEM_MESSAGE, fmt=AVRO_FILE_FORMAT)
    q = start_rewards_stream(records, f"{root}/topic", f"{root}/checkpoint", runner.AVAILABLE_NOW)
    runner.await_all([q])
    msgs = sinks.read_topic_archive(spark, f"{root}/topic").select(
        F.col("key").cast("string").alias("CustomerCardNo"), F.col("value").cast("string").alias("value"), "batch_id"
    )
    last = sinks.latest_per_key(msgs, ["CustomerCardNo"])
    body = F.from_json("value", REWARD_FIELDS)
    return last.select("CustomerCardNo", body.alias("_b")).select("CustomerCardNo", "_b.TotalPurchases", "_b.AggregatedRewards")


_FLAT_SQL = """
WITH d AS (SELECT decode(value) AS v FROM invoice_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
inv AS (SELECT json_extract_string(v, '$.InvoiceNumber') AS InvoiceNumber, CAST(json_extract(v, '$.CreatedTime') AS BIGINT) AS CreatedTime,
               json_extract_string(v, '$.StoreID') AS StoreID, json_extract_string(v, '$.PosID') AS PosID,
               json_extract_string(v, '$.CustomerType') AS CustomerType, json_extract_string(v, '$.CustomerCardNo') AS CustomerCardNo,
               json_extract_string(v, '$.PaymentMethod') AS PaymentMethod, json_extract_string(v, '$.DeliveryType') AS DeliveryType,
               json_extract_string(v, '$.DeliveryAddress.City') AS City, json_extract_string(v, '$.DeliveryAddress.State') AS State,
               json_extract_string(v, '$.DeliveryAddress.PinCode') AS PinCode,
               CAST(json_extract(v, '$.TotalAmount') AS DOUBLE) AS TotalAmount,
               json_extract(v, '$.InvoiceLineItems') AS items FROM d),
it AS (SELECT *, unnest(from_json(items, '[{"ItemCode": "VARCHAR", "ItemDescription": "VARCHAR", "ItemPrice": "DOUBLE",
                                            "ItemQty": "INTEGER", "TotalValue": "DOUBLE"}]')) AS item FROM inv)
"""

INVOICE_FLATTEN_STREAM_SQL = _FLAT_SQL + """
SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, CustomerCardNo, PaymentMethod, DeliveryType, City, State, PinCode,
       item.ItemCode AS ItemCode, item.ItemDescription AS ItemDescription, item.ItemPrice AS ItemPrice, item.ItemQty AS ItemQty,
       item.TotalValue AS TotalValue FROM it
"""

INVOICE_ITEMS_AVRO_IMPORT_SQL = _FLAT_SQL + """
SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, CustomerCardNo, DeliveryType, City, State, PinCode,
       item.ItemCode AS ItemCode, item.ItemDescription AS ItemDescription, item.ItemPrice AS ItemPrice, item.ItemQty AS ItemQty,
       item.TotalValue AS TotalValue FROM it
"""

INVOICE_ITEMS_AVRO_EXPORT_SQL = _FLAT_SQL + """
SELECT InvoiceNumber AS key, InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, CustomerCardNo, DeliveryType, City, State, PinCode,
       item.ItemCode AS ItemCode, item.ItemDescription AS ItemDescription, item.ItemPrice AS ItemPrice, item.ItemQty AS ItemQty,
       item.TotalValue AS TotalValue FROM it
"""

INVOICE_FAN_OUT_SQL = _FLAT_SQL + """
SELECT 'notifications' AS branch, count(*) AS rows FROM inv
UNION ALL SELECT 'items', count(*) FROM it
"""

CUSTOMER_REWARDS_STREAM_SQL = _FLAT_SQL + """
SELECT CustomerCardNo, sum(item.TotalValue) AS TotalPurchases, sum(item.TotalValue * 0.2) AS AggregatedRewards
FROM it WHERE CustomerType = 'PRIME' GROUP BY CustomerCardNo
"""

LOYALTY_NOTIFICATIONS_SQL = _FLAT_SQL + """
SELECT InvoiceNumber AS key,
       '{' || concat_ws(',',
           CASE WHEN CustomerCardNo IS NOT NULL THEN '"CustomerCardNo":' || to_json(CustomerCardNo) END,
           CASE WHEN TotalAmount IS NOT NULL THEN '"TotalAmount":' || CAST(TotalAmount AS VARCHAR) END,
           CASE WHEN TotalAmount IS NOT NULL THEN '"EarnedLoyaltyPoints":' || CAST(TotalAmount * 0.2 AS VARCHAR) END) || '}' AS value,
       CustomerCardNo, TotalAmount, TotalAmount * 0.2 AS EarnedLoyaltyPoints FROM inv
"""
