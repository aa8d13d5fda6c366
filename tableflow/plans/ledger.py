"""The invoice ledger: one row per invoice from an at-least-once message log, and the rewards that cards missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableflow.plans.invoices import PRIME, REWARD_RATE
from tableflow.session import work_dir
from tableflow.sources import logs
from tableflow.sources.tables import table_path
from tableflow.streaming import runner
from tableflow.streaming.keyed_table import KeyedTable

PAYLOAD = (
    "InvoiceNumber string, CreatedTime bigint, StoreID string, CustomerType string, CustomerCardNo string, PaymentMethod string, "
    "DeliveryType string, TotalAmount double, NumberOfItems int"
)
PLACE = ["received", "partition", "offset"]
COLUMNS = ["InvoiceNumber", "received", *[field.split()[0] for field in PAYLOAD.split(", ")[1:]]]


def ledger_table(path: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(path, "InvoiceNumber", f"received timestamp, partition int, offset bigint, {PAYLOAD}", buckets)


def ledger_rows(log: DataFrame) -> DataFrame:
    """Decoded invoice messages with a number, and their place in the log."""
    rows = logs.decode(log, PAYLOAD, keep=("timestamp", "partition", "offset")).withColumnRenamed("timestamp", "received")
    return rows.where(F.col("InvoiceNumber").isNotNull())


def first_message(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Per invoice the message that arrived first; all its fields come from that one."""
    both = stored.unionByName(rows)
    whole = F.struct(*[c for c in both.columns if c != "InvoiceNumber"])
    return both.groupBy("InvoiceNumber").agg(F.min_by(whole, F.struct(*PLACE)).alias("_first")).select("InvoiceNumber", "_first.*")


def start_invoice_ledger(envelopes: DataFrame, table: KeyedTable, checkpoint: str, trigger=runner.EVERY_MINUTE) -> StreamingQuery:
    """Keep the ledger current from a stream of invoice messages. Redelivered ones change nothing."""
    return runner.start(ledger_rows(envelopes), "invoice_ledger", checkpoint, trigger=trigger, foreach_batch=table.keep_current(first_message))


def invoice_ledger_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the invoice log into a new ledger and return it."""
    root = work_dir(spark, "invoice-ledger")
    table = ledger_table(f"{root}/ledger")
    messages = runner.stream_log(spark, table_path(base_dir, "invoice_log"))
    runner.await_all([start_invoice_ledger(messages, table, f"{root}/checkpoint", runner.AVAILABLE_NOW)])
    return table.read(spark).select(*COLUMNS)


_FIRST_MESSAGES_SQL = """
WITH d AS (SELECT timestamp, partition, "offset", decode(value) AS v FROM invoice_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
ledger AS (
  SELECT json_extract_string(v, '$.InvoiceNumber') AS InvoiceNumber, timestamp AS received, CAST(json_extract(v, '$.CreatedTime') AS BIGINT) AS CreatedTime,
         json_extract_string(v, '$.StoreID') AS StoreID, json_extract_string(v, '$.CustomerType') AS CustomerType,
         json_extract_string(v, '$.CustomerCardNo') AS CustomerCardNo, json_extract_string(v, '$.PaymentMethod') AS PaymentMethod,
         json_extract_string(v, '$.DeliveryType') AS DeliveryType, CAST(json_extract(v, '$.TotalAmount') AS DOUBLE) AS TotalAmount,
         CAST(json_extract(v, '$.NumberOfItems') AS INTEGER) AS NumberOfItems
  FROM d WHERE json_extract_string(v, '$.InvoiceNumber') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(v, '$.InvoiceNumber') ORDER BY timestamp, partition, "offset") = 1)
"""

INVOICE_LEDGER_STREAM_SQL = _FIRST_MESSAGES_SQL + "SELECT * FROM ledger"


def missed_rewards(ledger: DataFrame, tier: str = PRIME, rate: float = REWARD_RATE) -> DataFrame:
    """Per card that some invoice books under ``tier``: its invoices booked otherwise, their total and the rewards it missed.

    Both sides come down to one row per card before they meet, so a card with
    very many invoices costs no more than others.
    """
    own = F.col("CustomerType").eqNullSafe(tier)
    carded = ledger.where(F.col("CustomerCardNo").isNotNull())
    other = carded.where(~own).groupBy("CustomerCardNo").agg(F.count(F.lit(1)).alias("invoices"), F.sum("TotalAmount").alias("MissedPurchases"))
    members = carded.where(own).select("CustomerCardNo").distinct()
    return other.join(members, "CustomerCardNo", "left_semi").withColumn("MissedRewards", F.col("MissedPurchases") * F.lit(rate))


def missed_card_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewards that PRIME customers' cards missed, over the ledger of all invoices."""
    return missed_rewards(invoice_ledger_stream(spark, base_dir))


MISSED_CARD_REWARDS_SQL = _FIRST_MESSAGES_SQL + """
SELECT CustomerCardNo, count(*) AS invoices, sum(TotalAmount) AS MissedPurchases, sum(TotalAmount) * 0.2 AS MissedRewards
FROM ledger WHERE CustomerType IS DISTINCT FROM 'PRIME' AND CustomerCardNo IN (SELECT CustomerCardNo FROM ledger WHERE CustomerType = 'PRIME')
GROUP BY CustomerCardNo
"""
