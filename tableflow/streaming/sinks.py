"""Streaming sinks built on ``foreachBatch`` and file sinks.

Each micro-batch write is idempotent by batch id: a replayed batch rewrites the
same folder (``batch_id=N``) instead of appending twice. Readers take the
latest version per key or the latest snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.schemas import LOG_ENVELOPE


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def batch_writer(path: str, fmt: str = "parquet"):
    """foreachBatch function: write each micro-batch to ``path/batch_id=N``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All written micro-batches, with their ``batch_id``."""
    if not _exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.format(fmt).schema(f"{schema}, batch_id bigint").load(path)


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last update of each key (greatest batch id), as an update-mode table reads."""
    payload = [c for c in updates.columns if c not in (*keys, "batch_id")]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*payload), "batch_id").alias("_last"))
    return best.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload])


def latest_snapshot(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete-mode snapshot (the greatest ``batch_id`` folder)."""
    batches = read_batches(spark, path, schema, fmt)
    newest = batches.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return batches.drop("batch_id")
    return spark.read.format(fmt).schema(schema).load(f"{path}/batch_id={newest}")


def topic_writer(path: str, topic: str):
    """foreachBatch function publishing key/value rows to a file-archived topic, once per batch.

    Each writing task is a partition of the topic. Offsets start at the batch's
    number times 2**33, so they grow from batch to batch and name one message each.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (F.lit(batch_id << 33) + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a file-archived topic written by ``topic_writer``, with batch ids."""
    return read_batches(spark, path, LOG_ENVELOPE)


def kafka_options(brokers: str, topic: str) -> dict:
    """Writer options for publishing to a live broker with Spark's Kafka sink."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic}
