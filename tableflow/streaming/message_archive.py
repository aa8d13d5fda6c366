"""An archive of message logs: one folder per topic and arrival day, filled by a stream.

Inside such a folder every micro-batch has a part of its own, named by the batch's
number. A repeated batch replaces its parts, so each message is there exactly once.
One stream with one checkpoint fills an archive.

Compaction merges all parts of a folder into few larger files. They form a new
part that readers use from the moment a marker names it; until then, and if the work
breaks off, they go on with the old parts. Those stay on disk and can be removed once
no reader is left that started before the compaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableflow.sources import folders, logs
from tableflow.streaming import runner

ARCHIVED = "partition int, offset bigint, timestamp timestamp, key binary, value binary, load_date date, topic string, arrival_date date"
COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value", "arrival_date", "load_date"]
MARKERS = "_merged"


def _write_part(rows: DataFrame, path: str, part: int, most_rows: int = 0) -> None:
    """Write rows into part ``part`` of their topic and day, in place of what it held."""
    writer = rows.withColumn("part", F.lit(part)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", most_rows)
    writer.partitionBy("topic", "arrival_date", "part").parquet(path)


def start_archive(
    messages: DataFrame, path: str, checkpoint: str, topics: str | Sequence[str] = ".*", trigger=runner.EVERY_MINUTE,
) -> StreamingQuery:
    """Archive the messages of chosen topics, a list of names or a regular expression over the whole name."""
    chosen = messages.where(logs.topic_matches(topics)).select(*COLUMNS[:6], F.to_date("timestamp").alias("arrival_date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_part(batch.withColumn("load_date", F.current_date()), path, batch_id)

    return runner.start(chosen, "message_archive", checkpoint, trigger=trigger, foreach_batch=write)


def _merged_up_to(spark: SparkSession, path: str) -> int:
    """The last batch that the newest finished compaction took in, or -1."""
    return max(map(int, folders.names(spark, f"{path}/{MARKERS}")), default=-1)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """All current rows with their ``part``: a batch's number, or -2 and below for merged batches."""
    if not folders.exists(spark, path):
        return spark.createDataFrame([], f"{ARCHIVED}, part bigint")
    merged = _merged_up_to(spark, path)
    parts = spark.read.schema(f"{ARCHIVED}, part bigint").parquet(path)
    return parts.where((F.col("part") > merged) | (F.col("part") == -2 - merged))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages; conditions on topic and arrival day skip whole folders."""
    return _parts(spark, path).select(*COLUMNS)


def compact(spark: SparkSession, path: str, most_rows: int = 1_000_000) -> None:
    """Merge each topic's day into files of at most ``most_rows`` rows, at most twice as many files as needed.

    Runs between two micro-batches, as a batch that is being written would be taken
    in by halves. Without new batches since the last time nothing is done.
    """
    parts = _parts(spark, path)
    newest = parts.agg(F.max("part")).first()[0]
    if newest is None or newest < 0:
        return
    # A large day is dealt over as many tasks as it needs files.
    day = ["topic", "arrival_date"]
    files = parts.groupBy(*day).agg(F.ceil(F.count(F.lit(1)) / most_rows).alias("_files"))
    chunk = F.pmod(F.xxhash64("partition", "offset"), F.col("_files"))
    merged = parts.join(files, day).withColumn("_chunk", chunk).repartition(*day, "_chunk").select(*COLUMNS)
    _write_part(merged, path, -2 - newest, most_rows)
    folders.touch(spark, f"{path}/{MARKERS}/{newest}")


def folder_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``topic, arrival_date, messages, files``: what readers of each folder have to open."""
    current = _parts(spark, path).select("topic", "arrival_date", F.col("_metadata.file_path").alias("file"))
    return current.groupBy("topic", "arrival_date").agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("file").alias("files"))
