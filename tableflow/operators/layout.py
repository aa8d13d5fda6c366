"""Data layout: redistribution, hot-key isolation and partition profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.session import shared_root


def redistribute(df: DataFrame, n: int, keys: Sequence[str] | None = None, merge_only: bool = False) -> DataFrame:
    """Merge to ``n`` partitions without a shuffle, or hash-cluster by ``keys``."""
    if merge_only:
        return df.coalesce(n)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def heavy_hitters(df: DataFrame, col: str, share: float) -> list:
    """Values of ``col`` held by more than ``share`` of the rows (nulls excluded).

    One pass: a partial (map-side) count per value, kept while the total is
    summed from it. At most ``1 / share`` values can pass, so the collected list
    is bounded no matter how large the input is.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        hot = counts.where(F.col(col).isNotNull() & (F.col("_n") > F.lit(share * total))).select(col)
        return [r[0] for r in hot.limit(int(1 / share) + 1).collect()]
    finally:
        counts.unpersist()


def isolate_hot_keys(
    df: DataFrame, key: str, hot: Sequence, n: int = 3, spread_by: str | None = None, name: str = "bucket"
) -> DataFrame:
    """Bucket 0 for rows whose ``key`` is hot; others spread over 1..n-1.

    The spread depends only on the hash of ``spread_by`` (default: ``key``), so
    reruns and task retries route rows the same way. Rows are then clustered
    with one partition per bucket.
    """
    spread = F.col(spread_by or key)
    hot_list = list(dict.fromkeys(hot))
    is_hot = F.col(key).isin(hot_list) if hot_list else F.lit(False)
    bucket = F.when(is_hot.eqNullSafe(True), F.lit(0)).otherwise(
        F.lit(1) + F.pmod(F.xxhash64(spread), F.lit(max(n - 1, 1)))
    ).cast("int")
    return partition_by_value(df.withColumn(name, bucket), name, n)


def partition_by_value(df: DataFrame, col: str, n: int) -> DataFrame:
    """Lay out rows so that partition ``i`` holds exactly the rows whose ``col`` is ``i`` (0..n-1).

    Hash partitioning places a key in ``pmod(hash(key), n)``. For each value
    ``i`` the smallest integer whose hash lands on partition ``i`` is found
    with a tiny job (one row per partition), and rows are hash-partitioned on
    that stand-in, so no two values share a partition.
    """
    spark = df.sparkSession
    candidates = spark.range(0, 64 * n, 1, 1).select(
        F.col("id").cast("int").alias("v"), F.pmod(F.hash(F.col("id").cast("int")), F.lit(n)).alias("p")
    )
    stand_in = {r.p: r.v for r in candidates.groupBy("p").agg(F.min("v").alias("v")).collect()}
    if len(stand_in) < n:
        raise ValueError(f"no hash stand-in found for every one of {n} partitions")
    key = F.lit(None).cast("int")
    for value, v in sorted(stand_in.items()):
        key = F.when(F.col(col) == value, F.lit(v)).otherwise(key)
    return df.withColumn("_part_key", key).repartition(n, "_part_key").drop("_part_key")


def partition_profile(df: DataFrame, key: str) -> DataFrame:
    """Per physical partition: rows and distinct keys; tags come from ``spark_partition_id``."""
    return (
        df.withColumn("partition_id", F.spark_partition_id())
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_keys"))
    )


def materialize(df: DataFrame, how: str = "checkpoint") -> DataFrame:
    """Fix a frame that several later steps read.

    ``checkpoint`` writes it to the shared checkpoint folder and cuts the
    lineage, so every reader sees the same rows in the same partitions even
    when the plan holds a non-deterministic step (range-partition sampling,
    ``rand``) and even after an executor is lost. ``cache`` keeps it in memory
    and disk instead, for reuse within one application.
    """
    if how == "checkpoint":
        shared_root(df.sparkSession)
        return df.checkpoint(eager=True)
    if how == "cache":
        return df.persist()
    raise ValueError(f"unknown materialization: {how}")
