"""Order-dependent operators that stay distributed.

A window with no partition key, or one whose key holds a third of the rows,
sends that data through a single task. These operators avoid that: rows are
range-partitioned on the full order (Spark samples the bounds, so a hot key is
split over several partitions), numbered inside each partition, and shifted by
the row counts of the partitions before it. Only one row per partition ever
meets in one place.

Range bounds come from a sample that differs between jobs, so the partitioned
and sorted rows are checkpointed once; partition sizes and row numbers are then
read from the same files.

Ranks and lag/lead within groups are in ``sorted_groups``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableflow.operators.layout import materialize
from tableflow.session import shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in the low 33 bits


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_index(df: DataFrame, order: Sequence[str | Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total ``order``.

    ``order`` should be a total order (add tie-breakers) for repeatable output.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    cols = _cols(order)
    ranged = materialize(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )


def running_totals(df: DataFrame, order: Sequence[str | Column], sums: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Cumulative sums of columns along a global order (prefix sums).

    ``sums`` maps an input column to its running-total column name. Per-partition
    running sums are shifted by the totals of earlier partitions.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    cols = _cols(order)
    ranged = materialize(df.repartitionByRange(n, *cols)).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_run_{c}") for c in sums])
    part_totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_part", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    out = local.join(F.broadcast(offsets), "_part")
    for c, alias in sums.items():
        out = out.withColumn(alias, F.col(f"_run_{c}") + F.col(f"_off_{c}"))
    return out.drop("_part", *[f"_run_{c}" for c in sums], *[f"_off_{c}" for c in sums])


def zip_by_position(left: DataFrame, right: DataFrame, left_order, right_order, left_cols, right_cols) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Both sides are numbered by ``global_index`` and joined on the position, a
    key that spreads evenly over tasks. Unequal lengths raise an error (checked
    with two counts before the join).
    """
    n_left, n_right = left.count(), right.count()
    if n_left != n_right:
        raise ValueError(f"zip_by_position: sides have {n_left} and {n_right} rows")
    lpos = global_index(left, left_order, "position").select("position", *left_cols)
    rpos = global_index(right, right_order, "position").select("position", *right_cols)
    return lpos.join(rpos, "position")


def prefix_max(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the earlier rows of the same group along ``order``.

    Null for a group's first row. Rows are range-partitioned on (group, order)
    and checkpointed; the running maximum inside each partition is combined
    with the maxima of the same group in earlier partitions (a table of at most
    partitions x groups rows), so a group as large as the whole input is still
    spread over all tasks. Group keys must not be null.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    cols = [*[F.col(g) for g in group], *_cols(order)]
    ranged = materialize(df.repartitionByRange(n, *cols)).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part", *group).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_lmax", F.max(value).over(within))
    part_max = ranged.groupBy("_part", *group).agg(F.max(value).alias("_pmax"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select("_part", *group, F.max("_pmax").over(before).alias("_omax"))
    out = local.join(offsets, ["_part", *group])
    return out.withColumn(name, F.greatest("_lmax", "_omax")).drop("_part", "_lmax", "_omax")
