"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tableflow.operators.layout import materialize
from tableflow.session import shuffle_partitions


def hot_key_cuts(df: DataFrame, keys: Sequence[str], value: str, slices: int) -> DataFrame:
    """``<keys>, _cuts`` for keys with more than one in ``slices`` rows (10,000 at most): values that cut each into about equal ranges.

    There are fewer than ``slices`` such keys. Cuts come in runs, about as many as
    each run is long, so that the range of a row is found in few comparisons.
    """
    total = Observation()
    observed = df.observe(total, F.count(F.lit(1)).alias("rows")).select(F.struct(*keys).alias("key"))
    # Frequent items miss no such key and are few, so keys need not be shuffled to count them all.
    likely = materialize(observed.freqItems(["key"], max(1 / slices, 1e-4)).select(F.inline("key_freqItems")))
    quantiles = F.percentile_approx(value, [i / slices for i in range(1, slices)], 10 * slices)
    counted = df.join(F.broadcast(likely), list(keys), "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.array_distinct(quantiles).alias("_all"))
    cuts = counted.where(F.col("_rows") * slices > F.lit(total.get["rows"]))
    run = max(1, int(slices**0.5))
    runs = F.transform(F.sequence(F.lit(1), F.size("_all"), F.lit(run)), lambda i: F.slice("_all", i, F.lit(run)))
    return materialize(cuts.select(*keys, runs.alias("_cuts")))


def _slice(value: str, cuts: Column, slices: int) -> Column:
    """How many cuts lie before the value; 0 for keys without cuts."""
    run = max(1, int(slices**0.5))
    runs_before = F.size(F.filter(cuts, lambda r: F.element_at(r, 1) < F.col(value)))
    inside = F.size(F.filter(F.get(cuts, runs_before - 1), lambda c: c < F.col(value)))
    return F.when(cuts.isNull() | (runs_before == 0), F.lit(0)).otherwise((runs_before - 1) * run + inside)


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, ties: Sequence[str] = (), name: str = "matched", slices: int | None = None) -> DataFrame:
    """Add to each row of ``left`` the struct ``name``: the latest row of ``right`` with equal ``keys`` and no later ``time``.

    Of rows at the same time the greatest in ``ties`` counts, then in the other
    columns. Without such a row, or with a null key or time, the struct is null; every row
    of ``left`` stays.

    Both sides are merged in order of time, and the last row of ``right`` is carried
    forward. Keys with a large share of the rows are cut into ranges of time that
    go to different tasks; one row per range carries over what came before it.
    """
    slices = slices or max(2, shuffle_partitions(left.sparkSession))
    keys = list(keys)
    first = [time, *ties]
    columns = [*first, *[c for c in right.columns if c not in first]]
    match = F.struct(*[c for c in columns if c not in keys])  # the keys are those of the row it is found for
    usable = F.lit(True)
    for column in (*keys, time):
        usable &= F.col(column).isNotNull()
    whole, kind = F.struct(*left.columns), right.select(match.alias("m")).schema["m"].dataType
    candidates = right.where(usable).select(*keys, time, F.lit(None).cast(left.select(whole.alias("l")).schema["l"].dataType).alias("_left"), match.alias("_right"))
    events = left.where(usable).select(*keys, time, whole.alias("_left"), F.lit(None).cast(kind).alias("_right")).union(candidates)

    cuts = hot_key_cuts(events.select(*keys, time), keys, time, slices)
    sliced = events.join(F.broadcast(cuts), keys, "left").withColumn("_slice", _slice(time, F.col("_cuts"), slices))
    so_far = Window.partitionBy(*keys, "_slice").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows at the same time cannot be cut apart, so those of hot keys are reduced to the one that counts.
    reducible = F.col("_cuts").isNotNull() & F.col("_left").isNull()
    reduced = sliced.where(reducible).groupBy(*keys, "_slice", time).agg(F.max("_right").alias("_right"))
    rows = sliced.where(~reducible).select(*keys, "_slice", time, "_left", "_right").unionByName(reduced, allowMissingColumns=True)
    merged = rows.select(*keys, "_slice", "_left", F.max("_right").over(so_far).alias("_right")).where("_left is not null")

    ends = sliced.where("_cuts is not null").groupBy(*keys, "_slice").agg(F.max("_right").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_slice", F.max("_last").over(before).alias("_before"))
    found = merged.join(carried, [*keys, "_slice"], "left").withColumn("_right", F.coalesce("_right", "_before"))
    row = F.struct(*[(F.col(c).cast(right.schema[c].dataType) if c in keys else F.col("_right")[c]).alias(c) for c in columns])
    matched = found.select("_left.*", F.when(F.col("_right").isNotNull(), row).alias(name))
    return matched.unionByName(left.where(~usable).withColumn(name, F.lit(None).cast(matched.schema[name].dataType)))
