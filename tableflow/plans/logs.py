"""Jobs over the archived message logs as a whole: bounded slices, republishing
and per-partition profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import parse_time
from tableflow.operators.ordering import prefix_max
from tableflow.session import work_dir
from tableflow.sources import logs
from tableflow.sources.tables import load, table_path
from tableflow.streaming import message_archive, runner

LOG_TABLES = ["invoice_log", "trade_log", "sensor_log", "impression_log", "ad_click_log", "login_log"]


def all_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six archived logs as one scan."""
    return logs.read_archive(spark, [table_path(base_dir, t) for t in LOG_TABLES])


DEFAULT_SLICE = {
    ("invoices", 0): (logs.EARLIEST, 50),
    ("invoices", 1): (20, logs.LATEST),
    ("trades", 2): (5, 25),
}


def invoice_topic_range_read(
    spark: SparkSession,
    base_dir: str,
    topics: str | Sequence[str] = ("invoices", "trades"),
    ranges: Mapping[tuple[str, int], tuple[int, int]] = DEFAULT_SLICE,
) -> DataFrame:
    """Messages of the named topics (or a topic regex) within per-partition offset ranges."""
    return logs.offset_slice(all_logs(spark, base_dir), topics, ranges)


_ALL_LOGS_SQL = " UNION ALL ".join(f"SELECT * FROM {t}" for t in LOG_TABLES)

INVOICE_TOPIC_RANGE_READ_SQL = f"""
SELECT * FROM ({_ALL_LOGS_SQL}) l
WHERE topic IN ('invoices', 'trades')
  AND NOT (topic = 'invoices' AND partition = 0 AND "offset" >= 50)
  AND NOT (topic = 'invoices' AND partition = 1 AND "offset" < 20)
  AND NOT (topic = 'trades' AND partition = 2 AND ("offset" < 5 OR "offset" >= 25))
"""


def topic_republish(spark: SparkSession, base_dir: str, pattern: str = "impressions|clicks", target: str = "ad_events") -> DataFrame:
    """Copy every message of topics matching ``pattern`` into topic ``target``.

    Publishes to a file-archived topic in a fresh folder and returns what was
    published there: topic, key and value bytes unchanged.
    """
    matched = all_logs(spark, base_dir).where(logs.topic_matches(pattern)).select("key", "value")
    folder = work_dir(spark, f"topic-{target}")
    logs.write_topic(matched, folder, target)
    return spark.read.parquet(folder).select("topic", "key", "value")


TOPIC_REPUBLISH_SQL = f"""
SELECT 'ad_events' AS topic, key, value FROM ({_ALL_LOGS_SQL}) l WHERE regexp_full_match(topic, 'impressions|clicks')
"""


def log_partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: messages, offset range, distinct keys, null values, arrival span."""
    return all_logs(spark, base_dir).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.countDistinct("key").alias("distinct_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


LOG_PARTITION_PROFILE_SQL = f"""
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT key) AS distinct_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM ({_ALL_LOGS_SQL}) l GROUP BY topic, partition
"""


def event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decodable message of the six logs with its arrival position and parsed event time."""
    keep = ("topic", "partition", "offset", "timestamp")
    parts = [
        logs.decode(load(spark, base_dir, "invoice_log"), "CreatedTime bigint", keep).select(
            *keep, F.timestamp_millis("CreatedTime").alias("event_time")),
        logs.decode(load(spark, base_dir, "login_log"), "created_time string", keep).select(
            *keep, parse_time("created_time").alias("event_time")),
    ]
    for table in ("trade_log", "sensor_log", "impression_log", "ad_click_log"):
        parts.append(logs.decode(load(spark, base_dir, table), "CreatedTime string", keep).select(
            *keep, parse_time("CreatedTime").alias("event_time")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("event_time").isNotNull())


def log_lateness(spark: SparkSession, base_dir: str, allowed: str = "30 minutes") -> DataFrame:
    """Per topic: messages with an event time, how many arrive more than ``allowed``
    behind the greatest event time of earlier arrivals (order: log timestamp,
    partition, offset), and the largest such lag in minutes."""
    timed = event_times(spark, base_dir)
    seen = prefix_max(timed, ["topic"], ["timestamp", "partition", "offset"], "event_time", "_seen")
    lag = (F.unix_micros("_seen") - F.unix_micros("event_time")) / 60e6
    late = F.col("event_time") < F.col("_seen") - F.expr(f"INTERVAL {allowed}")
    return seen.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, 1)).alias("late_messages"),
        F.max(F.when(late, lag)).alias("max_late_minutes"),
    )


LOG_LATENESS_SQL = """
WITH raw AS (
  SELECT topic, partition, "offset", timestamp, decode(value) AS v, 'ms' AS kind FROM invoice_log
  UNION ALL SELECT topic, partition, "offset", timestamp, decode(value), 'login' FROM login_log
  UNION ALL SELECT topic, partition, "offset", timestamp, decode(value), 'text' FROM trade_log
  UNION ALL SELECT topic, partition, "offset", timestamp, decode(value), 'text' FROM sensor_log
  UNION ALL SELECT topic, partition, "offset", timestamp, decode(value), 'text' FROM impression_log
  UNION ALL SELECT topic, partition, "offset", timestamp, decode(value), 'text' FROM ad_click_log),
d AS (SELECT * FROM raw WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
t AS (SELECT topic, partition, "offset", timestamp,
             CASE kind WHEN 'ms' THEN make_timestamp(CAST(json_extract(v, '$.CreatedTime') AS BIGINT) * 1000)
                       WHEN 'login' THEN try_strptime(json_extract_string(v, '$.created_time'), '%Y-%m-%d %H:%M:%S')
                       ELSE try_strptime(json_extract_string(v, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') END AS et
      FROM d),
s AS (SELECT *, max(et) OVER (PARTITION BY topic ORDER BY timestamp, partition, "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM t WHERE et IS NOT NULL)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE et < seen - INTERVAL 30 MINUTE) AS late_messages,
       max(epoch(seen) - epoch(et)) FILTER (WHERE et < seen - INTERVAL 30 MINUTE) / 60.0 AS max_late_minutes
FROM s GROUP BY topic
"""


def all_logs_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six archived logs as one stream."""
    return reduce(DataFrame.union, [runner.stream_log(spark, table_path(base_dir, t)) for t in LOG_TABLES])


def archived_logs(spark: SparkSession, base_dir: str, topics: str | Sequence[str] = ".*") -> str:
    """Stream the chosen topics of all logs into a new archive; returns its folder."""
    root = work_dir(spark, "message-archive")
    stream = all_logs_stream(spark, base_dir)
    runner.await_all([message_archive.start_archive(stream, f"{root}/archive", f"{root}/checkpoint", topics, runner.AVAILABLE_NOW)])
    return f"{root}/archive"


def topic_archive_stream(spark: SparkSession, base_dir: str, topics: str | Sequence[str] = ".*") -> DataFrame:
    """The messages of a list of topics, or of those that match a pattern, as archived by topic and arrival day."""
    return message_archive.read_archive(spark, archived_logs(spark, base_dir, topics))


TOPIC_ARCHIVE_STREAM_SQL = f"""
SELECT topic, partition, "offset", timestamp, key, value, CAST(timestamp AS DATE) AS arrival_date, current_date AS load_date FROM ({_ALL_LOGS_SQL}) l
"""


def archive_compaction(spark: SparkSession, base_dir: str, most_rows: int = 1_000_000) -> DataFrame:
    """Archive all logs, merge the small files of each topic and day, and report what each folder then holds."""
    path = archived_logs(spark, base_dir)
    message_archive.compact(spark, path, most_rows)
    return message_archive.folder_sizes(spark, path)
