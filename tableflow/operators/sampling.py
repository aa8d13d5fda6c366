"""Sampling with replacement, as distributed DataFrame operations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def poisson_copies(df: DataFrame, fraction_col: str, seed: int, max_fraction: float, uniform_col: str | None = None) -> DataFrame:
    """Repeat each row k times, k ~ Poisson(row's fraction), by inverse CDF of a uniform draw.

    The uniform is ``uniform_col`` when given (draw it with ``rand(seed)`` right
    on the scan, before any shuffle, so a retried task sees the rows in the
    same order and repeats the same draws), else ``rand(seed)`` here. The CDF
    is accumulated over ``max_fraction + 12 sqrt(max_fraction) + 30`` terms;
    past that point it equals 1 in double precision, so no draw is cut.
    """
    terms = int(math.ceil(max_fraction + 12 * math.sqrt(max_fraction) + 30))
    lam = F.col(fraction_col)
    u = F.col("_u")
    start = F.struct(F.exp(-lam).alias("p"), F.exp(-lam).alias("cdf"), F.lit(0).alias("k"))

    def step(acc, i):
        p = acc["p"] * lam / i
        return F.struct(p.alias("p"), (acc["cdf"] + p).alias("cdf"), (acc["k"] + F.when(acc["cdf"] < u, 1).otherwise(0)).alias("k"))

    k = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), start, step)["k"]
    drawn = df.withColumn("_u", F.col(uniform_col) if uniform_col else F.rand(seed)).withColumn("_k", k)
    return drawn.where(F.col("_k") > 0).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_k")))).drop(
        "_u", "_k", "_copy", *([uniform_col] if uniform_col else [])
    )


def sample_n_with_replacement(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows, each a uniform draw with replacement over all rows.

    Rows are addressed by (scan partition, row number in it) from
    ``monotonically_increasing_id``; per-partition counts give offsets. The
    ``n`` draws are mapped to addresses and joined back; Spark broadcasts them
    where they are few.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*", F.shiftright("_mid", _LOCAL_BITS).alias("_part"), F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local")
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off"))
    total = df.count()
    if total == 0 or n <= 0:
        return df.limit(0)
    draws = spark.range(0, n, 1, numPartitions=1).select(F.floor(F.rand(seed) * F.lit(total)).cast("long").alias("_k"))
    # One row per scan partition.
    addresses = draws.join(
        F.broadcast(offsets), (F.col("_k") >= F.col("_off")) & (F.col("_k") < F.col("_off") + F.col("_rows"))
    ).select("_part", (F.col("_k") - F.col("_off")).alias("_local"))
    return tagged.join(addresses, ["_part", "_local"]).drop("_mid", "_part", "_local")
