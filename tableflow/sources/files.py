"""File readers and writers: CSV, JSON lines, Parquet, ORC, text and Avro.

Declared schemas are the default; inference is opt-in since it costs a pass
over the files. Writers take an explicit save mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "avro"
# Spark's bundled Avro file format, addressed by class where the short name is not registered.
AVRO_FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True, mode: str = "FAILFAST",
             options: Mapping[str, str] | None = None) -> DataFrame:
    """CSV with a header. With ``schema`` the types are declared and ``mode``
    (FAILFAST by default) decides what a malformed line does; without it the
    types are inferred.

    Large files are split over tasks, unless a quoted value holds a line break."""
    whole = has_broken_lines(spark, path)
    reader = spark.read.options(header=str(header).lower(), mode=mode, multiLine=str(whole).lower(), **(options or {}))
    if schema:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value goes on in the next line: some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "overwrite",
              options: Mapping[str, str] | None = None) -> None:
    df.write.mode(mode).options(header=str(header).lower(), sep=sep, **(options or {})).csv(path)


def read_uri(spark: SparkSession, uri: str, fmt: str = "csv", options: Mapping[str, str] | None = None) -> DataFrame:
    """Scan an object-store style URI (``s3a://``, ``gs://``, ``file://``) with no schema or header."""
    return spark.read.format(fmt).options(**(options or {})).load(uri)


def read_json(spark: SparkSession, path: str, schema: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    reader = spark.read.option("mode", mode)
    return reader.schema(schema).json(path) if schema else reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).orc(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], fmt: str = "parquet", mode: str = "overwrite") -> None:
    """One directory per value of ``cols``; the values are escaped into the path."""
    df.write.mode(mode).partitionBy(*cols).format(fmt).save(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: the line (``value``) and its ``file``."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and whole content."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def write_text_shards(df: DataFrame, path: str, n: int, col: str = "value") -> None:
    """At most ``n`` text files of near-equal size, one line per row (round-robin redistribution)."""
    df.select(col).repartition(n).write.mode("overwrite").text(path)


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).format(AVRO_FILE_FORMAT).option("avroSchema", schema_json).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    return spark.read.format(AVRO_FILE_FORMAT).option("avroSchema", schema_json).load(path)
