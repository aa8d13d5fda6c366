"""Structured Streaming plumbing: archive sources, sinks and bounded runs.

Streams here read archived logs or data folders as file streams. The same
transforms run on a live source (``readStream.format('kafka')``) unchanged,
since decoding is kept apart from transport. ``run_available`` drives a query
over everything present and returns when it is done; a long-running service
would use a processing-time trigger instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tableflow.schemas import LOG_ENVELOPE
from tableflow.session import prepare

AVAILABLE_NOW = {"availableNow": True}
EVERY_MINUTE = {"processingTime": "1 minute"}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """New files under ``path`` as a stream with a declared schema.

    ``path`` is a folder of files, or a single file, which is streamed as the
    only match of a file-name filter on its folder.
    """
    prepare(spark)
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(folder or ".")


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An archived message log as a stream in the envelope schema, from its start."""
    return stream_files(spark, path, LOG_ENVELOPE, "parquet", max_files_per_trigger)


def start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    sink: str = "parquet",
    path: str | None = None,
    mode: str = "append",
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a named, checkpointed streaming query.

    If a query of that name is already active in the session (the same job
    running twice at once), the new one gets a numbered name.
    """
    active = {q.name for q in df.sparkSession.streams.active}
    unique, i = name, 1
    while unique in active:
        i += 1
        unique = f"{name}_{i}"
    writer = (
        df.writeStream.queryName(unique)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .options(**(options or {}))
    )
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(sink)
    return writer.start(path) if path else writer.start()


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has ended; as soon as one fails, stop the others and raise its error.

    All queries are watched at once, so a failure is seen even while a
    long-running query started earlier is still active.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(poll_seconds) or not q.isActive:
                    err = q.exception()
                    if err is not None:
                        raise err
                    pending.remove(q)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def stop_after_first_batch(query: StreamingQuery, poll_seconds: float = 0.1) -> None:
    """Let a query on a schedule finish what its first trigger finds, then stop it; raise if it failed."""
    while query.isActive and query.status["message"] != "Waiting for next trigger":
        time.sleep(poll_seconds)
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_available(df: DataFrame, name: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Process everything available now, then stop; raise if the query failed."""
    q = start(df, name, checkpoint, trigger=AVAILABLE_NOW, **kwargs)
    await_all([q])
    return q
