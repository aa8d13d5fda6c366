"""Archived message logs: bounded reads, decoding and publishing.

A log is a table in the message-log envelope schema (key, value, topic,
partition, offset, timestamp, timestampType), as Spark's Kafka source yields
it. Transport (reading a broker or an archive) is kept apart from decoding, so
the same decoders serve a live topic, a bounded slice or a file archive, batch
or streaming.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import utf8
from tableflow.schemas import LOG_ENVELOPE

CORRUPT = "_corrupt_record"
POSITION = ("topic", "partition", "offset")

EARLIEST = -2
LATEST = -1


def read_archive(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read archived logs (Parquet files in the envelope schema)."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(LOG_ENVELOPE).parquet(*paths)


def parse_payload(value: Column, schema: str) -> Column:
    """Struct of the declared payload fields, plus the raw text where it is malformed or a field has another type."""
    options = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    return F.from_json(utf8(value), f"{schema}, {CORRUPT} string", options)


def is_object(payload: Column, value: Column) -> Column:
    """Whether ``value`` is exactly one JSON object, whatever the types of its fields.

    ``payload`` is its parse by ``parse_payload``. Only a value flagged there is
    parsed again, without the declared fields, to tell a mistyped field (which
    becomes null) from malformed text.
    """
    sound = payload[CORRUPT].isNull() | parse_payload(value, "_undeclared string")[CORRUPT].isNull()
    alone = F.json_array_length(F.concat(F.lit("["), utf8(value), F.lit("]"))) == 1
    return F.coalesce(payload.isNotNull() & sound & alone, F.lit(False))


def decode(
    log: DataFrame,
    schema: str,
    keep: Sequence[str] = POSITION,
    key_as: str | None = None,
) -> DataFrame:
    """Decode each message value as JSON by the declared ``schema``.

    Messages with a null value or a value that is not a JSON object are skipped; a
    field of another type than declared is null and keeps its message;
    redelivered copies are kept (they differ in offset). ``keep`` lists envelope
    columns to carry along; ``key_as`` names a column for the key as UTF-8 text.
    """
    names = list(keep)
    cols: list[Column] = [F.col(c) for c in keep]
    if key_as:
        cols.append(utf8("key").alias(key_as))
        names.append(key_as)
    # The parse runs inside a one-element generator: a filter on its output
    # cannot be pushed below it, so each value is parsed exactly once instead
    # of once per reference in the filter and projection.
    parsed = F.explode(F.array(parse_payload(F.col("value"), schema))).alias("_payload")
    return (
        log.where(F.col("value").isNotNull())
        .select(*cols, F.col("value").alias("_value"), parsed)
        .where(is_object(F.col("_payload"), F.col("_value")))
        .select(*names, "_payload.*")
        .drop(CORRUPT)
    )


def quarantine(log: DataFrame, schema: str) -> DataFrame:
    """Messages that do not decode: null values and malformed JSON, with their position."""
    parsed = F.explode(F.array(parse_payload(F.col("value"), schema))).alias("_payload")
    checked = log.select(*POSITION, "value", parsed)
    return checked.where(~is_object(F.col("_payload"), F.col("value"))).select(*POSITION, utf8("value").alias("raw_value"))


def topic_matches(topics: str | Sequence[str]) -> Column:
    """Topic filter: a list of names, or a regular expression over the whole name."""
    if isinstance(topics, str):
        return F.col("topic").rlike(f"^(?:{topics})$")
    return F.col("topic").isin(list(topics))


def offset_slice(log: DataFrame, topics: str | Sequence[str], ranges: Mapping[tuple[str, int], tuple[int, int]]) -> DataFrame:
    """Bounded read: messages of matching topics inside per-partition offset ranges.

    ``ranges`` maps (topic, partition) to (start, end): start included, end
    excluded; ``EARLIEST`` and ``LATEST`` stand for the partition's ends. A
    partition not named is read whole. Every condition is a plain column
    predicate, so it pushes into the Parquet scan.
    """
    cond = topic_matches(topics)
    named = F.lit(False)
    window = F.lit(False)
    for (topic, part), (start, end) in ranges.items():
        here = (F.col("topic") == topic) & (F.col("partition") == part)
        named = named | here
        bound = here
        if start != EARLIEST:
            bound = bound & (F.col("offset") >= start)
        if end != LATEST:
            bound = bound & (F.col("offset") < end)
        window = window | bound
    return log.where(cond & (window | ~named))


def to_messages(df: DataFrame, key: Column | str, value_fields: Sequence[str]) -> DataFrame:
    """Rows to message form: a text key and a JSON object value of ``value_fields``."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(
        k.cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in value_fields])).alias("value"),
    )


def publish(df: DataFrame, topic: str) -> DataFrame:
    """Envelope rows for publishing to ``topic``: key and value as bytes."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def write_topic(df: DataFrame, target: str, topic: str, options: Mapping[str, str] | None = None) -> None:
    """Publish key/value rows to ``topic``.

    ``target`` is a broker list (``kafka://host:port,...``) or a folder that
    archives the topic as Parquet envelopes.
    """
    rows = publish(df, topic)
    if target.startswith("kafka://"):
        (rows.write.format("kafka").option("kafka.bootstrap.servers", target[len("kafka://"):])
         .options(**(options or {})).save())
    else:
        rows.write.mode("append").parquet(target)
