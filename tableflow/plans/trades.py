"""Trade jobs: 15-minute buy/sell totals (batch and streaming), running
position, per-partition aggregates and amount statistics.

Trade messages carry CreatedTime as ``yyyy-MM-dd HH:mm:ss`` text (UTC), Type,
Amount and BrokerCode.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import parse_time
from tableflow.operators.ordering import running_totals
from tableflow.schemas import TRADE
from tableflow.session import work_dir
from tableflow.sources import logs
from tableflow.sources.tables import load, table_path
from tableflow.streaming import runner, sinks

WINDOW = "15 minutes"
LATENESS = "30 minutes"


def decode_trades(log: DataFrame, keep=("partition",)) -> DataFrame:
    return logs.decode(log, TRADE, keep=keep)


def trades(spark: SparkSession, base_dir: str, keep=("partition",)) -> DataFrame:
    return decode_trades(load(spark, base_dir, "trade_log"), keep)


def with_event_time(trades_df: DataFrame) -> DataFrame:
    """Parse CreatedTime; trades whose time does not parse are dropped."""
    return trades_df.withColumn("event_time", parse_time("CreatedTime")).where(F.col("event_time").isNotNull())


def split_buy_sell(trades_df: DataFrame) -> DataFrame:
    """Spread Amount into Buy and Sell by exact Type; other types and null amounts add 0."""
    amount = F.coalesce(F.col("Amount"), F.lit(0))
    return trades_df.withColumn("Buy", F.when(F.col("Type") == "BUY", amount).otherwise(0)).withColumn(
        "Sell", F.when(F.col("Type") == "SELL", amount).otherwise(0)
    )


def window_totals(timed: DataFrame, size: str = WINDOW) -> DataFrame:
    """TotalBuy and TotalSell per event-time window (start, end)."""
    return (
        split_buy_sell(timed)
        .groupBy(F.window("event_time", size))
        .agg(F.sum("Buy").cast("bigint").alias("TotalBuy"), F.sum("Sell").cast("bigint").alias("TotalSell"))
        .select(F.col("window.start").alias("start"), F.col("window.end").alias("end"), "TotalBuy", "TotalSell")
    )


TRADE_TOTALS_SQL = """
WITH d AS (SELECT decode(value) AS v FROM trade_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
t AS (SELECT try_strptime(json_extract_string(v, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS ts,
             json_extract_string(v, '$.Type') AS typ, CAST(json_extract(v, '$.Amount') AS INTEGER) AS amount FROM d)
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS start, time_bucket(INTERVAL 15 MINUTE, ts) + INTERVAL 15 MINUTE AS "end",
       CAST(sum(CASE WHEN typ = 'BUY' THEN coalesce(amount, 0) ELSE 0 END) AS BIGINT) AS TotalBuy,
       CAST(sum(CASE WHEN typ = 'SELL' THEN coalesce(amount, 0) ELSE 0 END) AS BIGINT) AS TotalSell
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def trade_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the 15-minute totals over the whole trade log."""
    return window_totals(with_event_time(trades(spark, base_dir)))


def trade_running_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running buy, sell and net position over the 15-minute totals, by window end."""
    totals = trade_window_totals(spark, base_dir)
    run = running_totals(totals, [F.col("end").asc()], {"TotalBuy": "RTotalBuy", "TotalSell": "RTotalSell"})
    return run.select(
        "start", "end", "TotalBuy", "TotalSell", "RTotalBuy", "RTotalSell",
        (F.col("RTotalBuy") - F.col("RTotalSell")).alias("NetValue"),
    )


TRADE_RUNNING_POSITION_SQL = f"""
WITH w AS ({TRADE_TOTALS_SQL})
SELECT start, "end", TotalBuy, TotalSell,
       CAST(sum(TotalBuy) OVER o AS BIGINT) AS RTotalBuy, CAST(sum(TotalSell) OVER o AS BIGINT) AS RTotalSell,
       CAST(sum(TotalBuy) OVER o - sum(TotalSell) OVER o AS BIGINT) AS NetValue
FROM w WINDOW o AS (ORDER BY "end" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_DECODED_SQL = """
WITH d AS (SELECT partition, decode(value) AS v FROM trade_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
t AS (SELECT partition, json_extract_string(v, '$.BrokerCode') AS BrokerCode, json_extract_string(v, '$.Type') AS Type,
             CAST(json_extract(v, '$.Amount') AS INTEGER) AS Amount FROM d)
"""


def partition_max_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum over log partitions of each partition's largest Amount (a two-level aggregate)."""
    per_part = trades(spark, base_dir).groupBy("partition").agg(F.max("Amount").alias("_max"))
    return per_part.agg(F.count("_max").alias("partitions"), F.sum("_max").alias("total_of_maxima"))


PARTITION_MAX_SUM_SQL = _DECODED_SQL + """
SELECT count(m) AS partitions, CAST(sum(m) AS BIGINT) AS total_of_maxima
FROM (SELECT partition, max(Amount) AS m FROM t GROUP BY partition)
"""


def broker_peak_partition_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker: its largest per-partition Amount total and how many partitions reach it."""
    sums = trades(spark, base_dir).groupBy("BrokerCode", "partition").agg(F.sum("Amount").alias("_s"))
    # At most one list entry per log partition, so the list is bounded by the partition count.
    per_broker = sums.groupBy("BrokerCode").agg(F.max("_s").alias("peak_sum"), F.collect_list(F.struct("_s")).alias("_all"))
    return per_broker.select(
        "BrokerCode",
        "peak_sum",
        F.size(F.filter("_all", lambda x: x["_s"].eqNullSafe(F.col("peak_sum")))).cast("bigint").alias("peak_partitions"),
    )


BROKER_PEAK_PARTITION_SUM_SQL = _DECODED_SQL + """
, s AS (SELECT BrokerCode, partition, sum(Amount) AS s FROM t GROUP BY 1, 2)
SELECT BrokerCode, CAST(max(s) AS BIGINT) AS peak_sum,
       count(*) FILTER (WHERE s IS NOT DISTINCT FROM (SELECT max(s2.s) FROM s s2 WHERE s2.BrokerCode IS NOT DISTINCT FROM s.BrokerCode)) AS peak_partitions
FROM s GROUP BY BrokerCode
"""


def broker_type_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message counts for every (BrokerCode, Type) pair seen, with 0 for absent pairs.

    A pivot on Type fills the grid without a cross join; nulls are the text 'null'.
    """
    # Types are pivoted as hex text so that values differing only in case get distinct columns.
    t = trades(spark, base_dir).select(
        F.coalesce("BrokerCode", F.lit("null")).alias("BrokerCode"), F.hex(F.coalesce("Type", F.lit("null"))).alias("_type")
    )
    wide = t.groupBy("BrokerCode").pivot("_type").count().na.fill(0)
    types = [c for c in wide.columns if c != "BrokerCode"]
    if not types:  # an empty log
        return spark.createDataFrame([], "BrokerCode string, Type string, trades bigint")
    long = wide.unpivot("BrokerCode", types, "_type", "trades")
    return long.select("BrokerCode", F.unhex("_type").cast("string").alias("Type"), F.col("trades").cast("bigint"))


BROKER_TYPE_CROSSTAB_SQL = _DECODED_SQL + """
, b AS (SELECT DISTINCT coalesce(BrokerCode, 'null') AS BrokerCode FROM t),
  y AS (SELECT DISTINCT coalesce(Type, 'null') AS Type FROM t),
  c AS (SELECT coalesce(BrokerCode, 'null') AS BrokerCode, coalesce(Type, 'null') AS Type, count(*) AS n FROM t GROUP BY 1, 2)
SELECT b.BrokerCode, y.Type, coalesce(c.n, 0) AS trades FROM b CROSS JOIN y
LEFT JOIN c ON c.BrokerCode = b.BrokerCode AND c.Type = y.Type
"""


def trade_amount_quantiles(spark: SparkSession, base_dir: str, error: float = 0.05) -> DataFrame:
    """Approximate quartiles of Amount per broker within rank error ``error``."""
    accuracy = int(math.ceil(1.0 / error))
    q = F.percentile_approx("Amount", [0.25, 0.5, 0.75], accuracy)
    per = trades(spark, base_dir).groupBy("BrokerCode").agg(F.count("Amount").alias("amounts"), q.alias("_q"))
    return per.where(F.col("amounts") > 0).select(
        "BrokerCode", "amounts", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def trade_amount_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, stddev (sample), min and max of Amount as (summary, Amount) rows."""
    a = F.col("Amount")
    stats = trades(spark, base_dir).agg(
        F.count(a).cast("double").alias("count"),
        F.avg(a).alias("mean"),
        F.stddev_samp(a).alias("stddev"),
        F.min(a).cast("double").alias("min"),
        F.max(a).cast("double").alias("max"),
    )
    return stats.unpivot([], ["count", "mean", "stddev", "min", "max"], "summary", "Amount")


TRADE_AMOUNT_DESCRIBE_SQL = _DECODED_SQL + """
SELECT * FROM (SELECT 'count' AS summary, CAST(count(Amount) AS DOUBLE) AS Amount FROM t
 UNION ALL SELECT 'mean', avg(Amount) FROM t
 UNION ALL SELECT 'stddev', stddev_samp(Amount) FROM t
 UNION ALL SELECT 'min', CAST(min(Amount) AS DOUBLE) FROM t
 UNION ALL SELECT 'max', CAST(max(Amount) AS DOUBLE) FROM t)
"""


def trade_frequent_values(spark: SparkSession, base_dir: str, support: float = 0.05) -> DataFrame:
    """BrokerCode and Type values held by more than ``support`` of messages, counted exactly.

    Pass one, ``freqItems``, proposes at most ``1 / support`` candidates per
    field (false positives possible, no misses). Pass two counts each field's
    candidates exactly, all other values falling into one null bucket so that
    the same aggregate also yields the number of messages; that leaves at most
    ``2 / support + 2`` rows, from which false positives are dropped.
    """
    fields = ["BrokerCode", "Type"]
    t = trades(spark, base_dir, keep=()).select(*fields)
    cand = t.freqItems(fields, support).first()
    pairs = []
    for field in fields:
        values = [v for v in (cand[f"{field}_freqItems"] or []) if v is not None]
        kept = F.when(F.col(field).isin(values), F.col(field)) if values else F.lit(None).cast("string")
        pairs.append(F.struct(F.lit(field).alias("field"), kept.alias("value")))
    counts = t.select(F.explode(F.array(*pairs)).alias("_p")).groupBy("_p.field", "_p.value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    totals = counts.groupBy("field").agg(F.sum("occurrences").alias("_total"))
    return (
        counts.join(F.broadcast(totals), "field")
        .where(F.col("value").isNotNull() & (F.col("occurrences") > F.lit(support) * F.col("_total")))
        .select("field", "value", "occurrences", (F.col("occurrences") / F.col("_total")).alias("share"))
    )


TRADE_FREQUENT_VALUES_SQL = _DECODED_SQL + """
, n AS (SELECT count(*) AS total FROM t)
SELECT 'BrokerCode' AS field, BrokerCode AS value, count(*) AS occurrences, count(*) / max(n.total) AS share
FROM t, n WHERE BrokerCode IS NOT NULL GROUP BY BrokerCode HAVING count(*) > 0.05 * max(n.total)
UNION ALL
SELECT 'Type', Type, count(*), count(*) / max(n.total) FROM t, n WHERE Type IS NOT NULL
GROUP BY Type HAVING count(*) > 0.05 * max(n.total)
"""


# -------------------------------------------------------------- streaming

TOTALS_FIELDS = "start timestamp, end timestamp, TotalBuy bigint, TotalSell bigint"


def start_window_totals(envelopes: DataFrame, output: str, checkpoint: str, watermark: str | None = None,
                        size: str = WINDOW, trigger=None):
    """Running buy/sell totals per event-time window in update mode.

    Without ``watermark`` late trades always count and window state is kept for
    ever; with it, windows whose end falls behind the watermark are closed,
    evicted from state, and later trades for them are dropped.
    """

    timed = with_event_time(decode_trades(envelopes, keep=()))
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    return runner.start(
        window_totals(timed, size), "trade_totals", checkpoint, mode="update",
        trigger=trigger or runner.EVERY_MINUTE, foreach_batch=sinks.batch_writer(output),
    )


def _replay_totals(spark: SparkSession, base_dir: str, watermark: str | None) -> DataFrame:

    root = work_dir(spark, "trade-totals")
    src = runner.stream_log(spark, table_path(base_dir, "trade_log"))
    q = start_window_totals(src, f"{root}/updates", f"{root}/checkpoint", watermark, trigger=runner.AVAILABLE_NOW)
    runner.await_all([q])
    return sinks.latest_per_key(sinks.read_batches(spark, f"{root}/updates", TOTALS_FIELDS), ["start"])


def trade_tumbling_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the trade log through the unbounded-lateness window totals; last update per window."""
    return _replay_totals(spark, base_dir, None)


def trade_watermarked_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the trade log through the 30-minute-watermark window totals; last update per window."""
    return _replay_totals(spark, base_dir, LATENESS)


TRADE_TUMBLING_TOTALS_SQL = TRADE_TOTALS_SQL
TRADE_WATERMARKED_TOTALS_SQL = TRADE_TOTALS_SQL
