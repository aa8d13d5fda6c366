"""Sensor jobs: per-sensor reading statistics, neighbouring readings in event
time, and the sliding-window maximum (batch and streaming)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import parse_time
from tableflow.operators.sorted_groups import shifted
from tableflow.schemas import SENSOR_READING
from tableflow.session import work_dir
from tableflow.sources import logs
from tableflow.sources.tables import load, table_path
from tableflow.streaming import runner, sinks

WINDOW, SLIDE, LATENESS = "15 minutes", "5 minutes", "30 minutes"


def decode_readings(log: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Sensor messages to (SensorID from the key, CreatedTime, Reading)."""
    return logs.decode(log, SENSOR_READING, keep=keep, key_as="SensorID")


def readings(spark: SparkSession, base_dir: str, keep=("partition", "offset")) -> DataFrame:
    return decode_readings(load(spark, base_dir, "sensor_log"), keep)


_DECODED_SQL = """
WITH d AS (SELECT partition, "offset", decode(key) AS SensorID, decode(value) AS v FROM sensor_log
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
r AS (SELECT partition, "offset", SensorID, try_strptime(json_extract_string(v, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') AS ts,
             CAST(json_extract(v, '$.Reading') AS DOUBLE) AS Reading FROM d)
"""


def sensor_reading_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor over non-null readings: count, extremes, sum, mean, spread and shape.

    Shape statistics are null, not NaN, when the readings have no variance.
    """
    r = F.col("Reading")
    stats = readings(spark, base_dir, keep=()).groupBy("SensorID").agg(
        F.count(r).alias("readings"),
        F.min(r).alias("min_reading"),
        F.max(r).alias("max_reading"),
        F.sum(r).alias("sum_reading"),
        F.avg(r).alias("mean_reading"),
        F.var_samp(r).alias("var_samp"),
        F.var_pop(r).alias("var_pop"),
        F.stddev_samp(r).alias("stddev_samp"),
        F.stddev_pop(r).alias("stddev_pop"),
        F.skewness(r).alias("skewness"),
        F.kurtosis(r).alias("kurtosis"),
    )
    varies = F.col("var_pop") > 0
    return stats.withColumn("skewness", F.when(varies, F.col("skewness"))).withColumn("kurtosis", F.when(varies, F.col("kurtosis")))


SENSOR_READING_STATS_SQL = _DECODED_SQL + """
SELECT SensorID, count(Reading) AS readings, min(Reading) AS min_reading, max(Reading) AS max_reading,
       sum(Reading) AS sum_reading, avg(Reading) AS mean_reading, var_samp(Reading) AS var_samp, var_pop(Reading) AS var_pop,
       stddev_samp(Reading) AS stddev_samp, stddev_pop(Reading) AS stddev_pop,
       CASE WHEN var_pop(Reading) > 0 THEN skewness(Reading) * (count(Reading) - 2) / sqrt(count(Reading) * (count(Reading) - 1)) END AS skewness,
       CASE WHEN var_pop(Reading) > 0 THEN kurtosis_pop(Reading) END AS kurtosis
FROM r GROUP BY SensorID
"""


def sensor_lag_lead(spark: SparkSession, base_dir: str, step: int = 2) -> DataFrame:
    """Each reading with the readings ``step`` rows earlier and later within its sensor,
    ordered by event time, partition and offset. A hot sensor is spread over tasks."""
    timed = readings(spark, base_dir).withColumn("CreatedTime", parse_time("CreatedTime")).where(F.col("CreatedTime").isNotNull())
    out = shifted(timed, ["SensorID"], ["CreatedTime", "partition", "offset"], "Reading", {"lag2": -step, "lead2": step})
    return out.select("SensorID", "partition", "offset", "CreatedTime", "Reading", "lag2", "lead2")


SENSOR_LAG_LEAD_SQL = _DECODED_SQL + """
SELECT SensorID, partition, "offset", ts AS CreatedTime, Reading,
       lag(Reading, 2) OVER w AS lag2, lead(Reading, 2) OVER w AS lead2
FROM r WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY SensorID ORDER BY ts, partition, "offset")
"""


def sliding_max(timed: DataFrame, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Highest reading per sensor and sliding window."""
    return (
        timed.groupBy("SensorID", F.window("event_time", size, slide))
        .agg(F.max("Reading").alias("MaxReading"))
        .select("SensorID", F.col("window.start").alias("start"), F.col("window.end").alias("end"), "MaxReading")
    )


SENSOR_SLIDING_MAX_SQL = _DECODED_SQL + """
, s AS (SELECT SensorID, Reading, time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL (5 * k) MINUTE AS start
        FROM r, (VALUES (0), (1), (2)) AS o(k) WHERE ts IS NOT NULL)
SELECT SensorID, start, start + INTERVAL 15 MINUTE AS "end", max(Reading) AS MaxReading FROM s GROUP BY 1, 2, 3
"""


# -------------------------------------------------------------- streaming

SLIDING_FIELDS = "SensorID string, start timestamp, end timestamp, MaxReading double"


def start_sliding_max(envelopes: DataFrame, output: str, checkpoint: str, watermark: str = LATENESS, trigger=None):
    """Highest reading per sensor and sliding window, update mode, 30-minute watermark."""

    timed = decode_readings(envelopes, keep=()).withColumn("event_time", parse_time("CreatedTime")).where(
        F.col("event_time").isNotNull()
    )
    return runner.start(
        sliding_max(timed.withWatermark("event_time", watermark)), "sensor_sliding_max", checkpoint, mode="update",
        trigger=trigger or runner.EVERY_MINUTE, foreach_batch=sinks.batch_writer(output),
    )


def sensor_sliding_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the sensor log through the sliding maximum; last update per sensor and window."""

    root = work_dir(spark, "sensor-max")
    q = start_sliding_max(runner.stream_log(spark, table_path(base_dir, "sensor_log")), f"{root}/updates", f"{root}/checkpoint",
                          trigger=runner.AVAILABLE_NOW)
    runner.await_all([q])
    return sinks.latest_per_key(sinks.read_batches(spark, f"{root}/updates", SLIDING_FIELDS), ["SensorID", "start"])


def sensor_reading_outliers(spark: SparkSession, base_dir: str, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` population standard deviations from their sensor's mean.

    Per-sensor statistics are one row per sensor and are joined back by
    broadcast when their count allows, so the readings of a hot sensor are
    never shuffled.
    """
    r = readings(spark, base_dir).where(F.col("Reading").isNotNull())
    stats = r.groupBy("SensorID").agg(F.avg("Reading").alias("mean_reading"), F.stddev_pop("Reading").alias("stddev_pop"))
    joined = r.join(stats.withColumnRenamed("SensorID", "_sid"), r["SensorID"].eqNullSafe(F.col("_sid")))
    score = (F.col("Reading") - F.col("mean_reading")) / F.col("stddev_pop")
    return (
        joined.where(F.col("stddev_pop") > 0)
        .withColumn("z_score", score)
        .where(F.abs(F.col("z_score")) > z)
        .select("SensorID", "partition", "offset", parse_time("CreatedTime").alias("CreatedTime"), "Reading",
                "mean_reading", "stddev_pop", "z_score")
    )


SENSOR_READING_OUTLIERS_SQL = _DECODED_SQL + """
, s AS (SELECT SensorID, avg(Reading) AS m, stddev_pop(Reading) AS sd FROM r WHERE Reading IS NOT NULL GROUP BY SensorID)
SELECT r.SensorID, r.partition, r."offset", r.ts AS CreatedTime, r.Reading, s.m AS mean_reading, s.sd AS stddev_pop,
       (r.Reading - s.m) / s.sd AS z_score
FROM r JOIN s ON r.SensorID IS NOT DISTINCT FROM s.SensorID
WHERE r.Reading IS NOT NULL AND s.sd > 0 AND abs((r.Reading - s.m) / s.sd) > 3
"""
