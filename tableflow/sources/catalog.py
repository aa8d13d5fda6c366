"""Catalog tables: source, external, partitioned and bucketed tables.

All DDL is rerunnable: tables are dropped with ``IF EXISTS`` or created with
``IF NOT EXISTS``, and inserts match columns by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_external_table(spark: SparkSession, name: str, schema: str, location: str, sep: str = ",") -> None:
    """Table over existing headerless, unquoted delimited files; DROP leaves the files."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({schema}) USING csv "
        f"OPTIONS (path '{location}', header 'false', quote '', sep '{sep}', mode 'PERMISSIVE')"
    )


def create_source_table(spark: SparkSession, name: str, schema: str, fmt: str, location: str, options: dict | None = None) -> None:
    """Drop and recreate a table over JSON or CSV files, creating its database if missing."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    opts = ", ".join(f"{k} '{v}'" for k, v in {"path": location, **(options or {})}.items())
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({schema}) USING {fmt} OPTIONS ({opts})")


def create_table_if_absent(df: DataFrame, name: str, partition_by: Sequence[str] = (), location: str | None = None) -> None:
    """Store ``df`` as a Parquet table unless the table exists; partition columns move last."""
    writer = df.write.mode("ignore").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def insert_by_name(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by name."""
    view = f"_insert_{abs(hash(name))}"
    df.createOrReplaceTempView(view)
    df.sparkSession.sql(f"INSERT INTO {_quote(name)} BY NAME SELECT * FROM {view}")
    df.sparkSession.catalog.dropTempView(view)


def write_bucketed(df: DataFrame, name: str, n: int, cols: Sequence[str], location: str, mode: str = "overwrite") -> None:
    """Hash-bucketed Parquet catalog table: rows with equal keys share a bucket file."""
    df.write.mode(mode).format("parquet").bucketBy(n, *cols).option("path", location).saveAsTable(name)


def insert_partition(df: DataFrame, name: str, spec: dict) -> None:
    """Append ``df`` into one static partition of table ``name``, matching the other columns by name."""
    view = f"_insert_{abs(hash((name, tuple(spec.items()))))}"
    df.drop(*spec).createOrReplaceTempView(view)
    part = ", ".join(f"`{k}` = '{v}'" for k, v in spec.items())
    df.sparkSession.sql(f"INSERT INTO {_quote(name)} PARTITION ({part}) BY NAME SELECT * FROM {view}")
    df.sparkSession.catalog.dropTempView(view)


def replace_partition(df: DataFrame, name: str, spec: dict) -> None:
    """Load ``df`` into one static partition of table ``name`` in place of what it held; no other partition is written."""
    view = f"_replace_{uuid.uuid4().hex}"
    df.drop(*spec).createOrReplaceTempView(view)
    part = ", ".join(f"`{k}` = '{v}'" for k, v in spec.items())
    try:
        df.sparkSession.sql(f"INSERT OVERWRITE {_quote(name)} PARTITION ({part}) BY NAME SELECT * FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)
