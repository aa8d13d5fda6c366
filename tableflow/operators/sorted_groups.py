"""Ranks and lag/lead within groups of any size, with one shuffle of the rows.

Rows are range-partitioned by group and order, so a large group lies in several
neighbouring partitions, and a partition is no larger because a group or a tie is.
The sorted rows are written once. A first pass over the few columns that count
describes both ends of each partition; a second one numbers the rows and corrects
groups and ties that reach over a border by what lies on its other side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tableflow.operators.layout import materialize
from tableflow.session import shuffle_partitions


def _sorted_rows(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], partitions: int | None) -> DataFrame:
    columns = [*[F.col(g) for g in group], *[F.col(c) if isinstance(c, str) else c for c in order]]
    return materialize(df.repartitionByRange(partitions or shuffle_partitions(df.sparkSession), *columns).sortWithinPartitions(*columns))


def _whole(batches) -> pa.Table | None:
    """A partition as one table; None if it is empty."""
    batches = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(batches).combine_chunks() if batches else None


def _same(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    """Whether the values at each place are equal, as null and null are, and NaN and NaN."""

    def missing(x):  # 2 for null, 1 for NaN
        return pc.is_null(x).to_numpy().astype(int) + pc.is_null(x, nan_is_null=True).to_numpy()

    return pc.fill_null(pc.equal(a, b), False).to_numpy() | ((missing(a) == missing(b)) & (missing(a) > 0))


def _begins(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Whether a row differs from the one before it; true for the first."""
    found = np.zeros(len(rows), dtype=bool)
    found[0] = True
    for column in columns:
        found[1:] |= ~_same(rows.column(column)[1:], rows.column(column)[:-1])
    return found


def _run_lengths(begins: np.ndarray) -> tuple[int, int]:
    """Lengths of the first and the last run."""
    starts = np.flatnonzero(begins)
    return int(starts[1] if len(starts) > 1 else len(begins)), int(len(begins) - starts[-1])


ENDS = ["part", "rows", "head", "head_ties", "head_tie", "tail", "tail_ties", "tail_tie"]


def _describe_ends(ranged: DataFrame, group: Sequence[str], value: str) -> list:
    """Per partition: the lengths of its first and last group and tie in rows, those groups' ties, its first and last row, and the value that its last group begins with."""
    keys = [*group, value]

    def describe(batches):
        rows = _whole(batches)
        if rows is None:
            return
        groups, ties = _begins(rows, group), _begins(rows, keys)
        (head, tail), (head_tie, tail_tie) = _run_lengths(groups), _run_lengths(ties)
        counts = [TaskContext.get().partitionId(), len(rows), head, int(ties[:head].sum()), head_tie, tail, int(ties[-tail:].sum()), tail_tie]
        ends = [rows.column(c).combine_chunks()[at : at + 1] for at in (0, len(rows) - 1) for c in keys] + [rows.column(value).combine_chunks()[len(rows) - tail :][:1]]
        yield pa.RecordBatch.from_arrays([*[pa.array([c]) for c in counts], *ends], names=[*ENDS, *names])

    kinds = [ranged.schema[c].dataType for c in keys]
    names = [f"{end}{i}" for end in ("first", "last") for i in range(len(keys))] + ["top"]
    schema = StructType([*[StructField(c, LongType()) for c in ENDS], *[StructField(n, k) for n, k in zip(names, [*kinds, *kinds, kinds[-1]])]])
    return sorted(ranged.select(*keys).mapInArrow(describe, schema).collect(), key=lambda r: r.part)  # one row per partition


def _beyond_borders(ends: list, keys: int) -> dict[int, tuple]:
    """Per partition, what its first group and tie have in earlier partitions and its last ones in later ones.

    That is: rows of the group, its ties, rows of the tie and the group's first value
    before; rows of the group and of the tie behind.
    """

    def equal(a, b):
        return a == b or (a != a and b != b)

    before, joined, last = {}, {}, None
    rows = ties = tie = top = None
    for end in ends:
        same = [last is not None and equal(last[f"last{i}"], end[f"first{i}"]) for i in range(keys)]
        group, value = all(same[:-1]) and last is not None, all(same)
        joined[end.part] = group, value
        before[end.part] = (rows, ties, tie if value else 0, top) if group else (0, 0, 0, end[f"first{keys - 1}"])
        if end.head == end.rows:
            rows, ties, top = before[end.part][0] + end.rows, before[end.part][1] + end.head_ties - value, before[end.part][3]
        else:
            rows, ties, top = end.tail, end.tail_ties, end.top
        tie = before[end.part][2] + end.rows if end.head_tie == end.rows else end.tail_tie
        last = end
    found, group, value, rows, tie = {}, False, False, 0, 0
    for end in reversed(ends):
        behind = rows if group else 0, tie if value else 0
        found[end.part] = (*before[end.part], joined[end.part][1], *behind)
        rows = behind[0] + end.rows if end.head == end.rows else end.head
        tie = behind[1] + end.rows if end.head_tie == end.rows else end.head_tie
        group, value = joined[end.part]
    return found


def ranks_within(
    df: DataFrame, group: Sequence[str], value: str, descending: bool = True, tiebreak: Sequence[str | Column] = (), ntile: int = 2,
    partitions: int | None = None, first: str | None = None,
) -> DataFrame:
    """Ranking columns within ``group`` ordered by ``value``.

    Adds row_number, rank, dense_rank, percent_rank, the ntile bucket (column
    ``half`` for two buckets) and cume_dist, with the meaning of the SQL window
    functions over ``PARTITION BY group ORDER BY value`` (descending puts nulls
    last, ascending first). ``first`` names a column for the group's first value in
    that order: its greatest when descending.
    """
    group = list(group)
    ranged = _sorted_rows(df, group, [F.col(value).desc() if descending else F.col(value).asc(), *tiebreak], partitions)
    borders = _beyond_borders(_describe_ends(ranged, group, value), len(group) + 1)

    def number(batches):
        rows = _whole(batches)
        if rows is None:
            return
        rows_before, ties_before, tie_before, top, tie_goes_on, rows_behind, tie_behind = borders[TaskContext.get().partitionId()]
        groups, ties = _begins(rows, group), _begins(rows, [*group, value])
        in_group, in_tie = np.cumsum(groups) - 1, np.cumsum(ties) - 1
        group_start, tie_start = np.flatnonzero(groups), np.flatnonzero(ties)
        group_end, tie_end = np.append(group_start[1:], len(rows)), np.append(tie_start[1:], len(rows))
        leading = in_group == 0
        earlier = np.where(leading, rows_before, 0) - group_start[in_group]
        size = (group_end - group_start)[in_group] + np.where(leading, rows_before, 0) + np.where(in_group == in_group[-1], rows_behind, 0)
        rank = tie_start[in_tie] + earlier + 1 - np.where(in_tie == 0, tie_before, 0)
        dense = in_tie - in_tie[group_start][in_group] + 1 + np.where(leading, ties_before - tie_goes_on, 0)
        tie_last = tie_end[in_tie] + earlier + np.where(in_tie == in_tie[-1], tie_behind, 0)
        values = rows.column(value).combine_chunks()
        best = pc.if_else(pa.array(leading), pa.scalar(top, values.type), values.take(pa.array(group_start[in_group])))
        added = [np.arange(len(rows)) + earlier + 1, rank, dense, tie_last, size]
        out = pa.Table.from_arrays([*rows.columns, *map(pa.array, added), best], names=[*rows.column_names, *names])
        yield from out.to_batches(max_chunksize=10_000)

    names = ["_row", "_rank", "_dense", "_last", "_size", "_first"]
    schema = StructType([*ranged.schema.fields, *[StructField(n, LongType()) for n in names[:-1]], StructField("_first", ranged.schema[value].dataType)])
    numbered = ranged.mapInArrow(number, schema)
    row, size = F.col("_row"), F.col("_size")
    per_bucket, rest = F.floor(size / ntile), size % ntile
    large = rest * (per_bucket + 1)  # the first buckets hold one row more than the others
    bucket = F.when(row <= large, F.ceil(row / (per_bucket + 1))).otherwise(rest + F.ceil((row - large) / F.greatest(per_bucket, F.lit(1))))
    return numbered.select(
        *df.columns, row.cast("int").alias("row_number"), F.col("_rank").cast("int").alias("rank"), F.col("_dense").cast("int").alias("dense_rank"),
        F.when(size <= 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (size - 1)).alias("percent_rank"),
        bucket.cast("int").alias("half" if ntile == 2 else "ntile"), (F.col("_last") / size).alias("cume_dist"), *([F.col("_first").alias(first)] if first else []),
    )


def shifted(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], value: str, offsets: dict[str, int], partitions: int | None = None,
) -> DataFrame:
    """Lag/lead of ``value`` within ``group`` along ``order``.

    ``offsets`` maps an output name to a signed step (-2 is two rows earlier); the
    edges of a group give null.
    """
    group, reach = list(group), max(map(abs, offsets.values()))
    ranged = _sorted_rows(df, group, order, partitions)
    needed = list(dict.fromkeys([*group, value]))

    def ends(batches):
        rows = _whole(batches)
        if rows is not None:
            for side, some in enumerate((rows[:reach], rows[max(0, len(rows) - reach) :])):
                extra = [pa.array(np.full(len(some), x)) for x in (TaskContext.get().partitionId(), side)]
                yield from pa.Table.from_arrays([*some.columns, *extra], names=[*needed, "_part", "_side"]).to_batches()

    schema = StructType([*[ranged.schema[c] for c in needed], StructField("_part", LongType()), StructField("_side", LongType())])
    borders = ranged.select(*needed).mapInArrow(ends, schema).toArrow()  # twice the greatest step of rows per partition
    part, side = borders.column("_part").to_numpy(), borders.column("_side").to_numpy()
    # Rows of one end of a partition come in their order, partitions in that of their number.
    borders = [(p[0], borders.select(needed).take(pa.array(p[1]))) for p in (
        (part[at], at) for at in (np.flatnonzero(side == s)[np.argsort(part[side == s], kind="stable")] for s in (0, 1))
    )]

    def shift(batches):
        rows = _whole(batches)
        if rows is None:
            return
        own, number = rows.select(needed), TaskContext.get().partitionId()
        (heads_of, heads), (tails_of, tails) = borders
        before, after = tails.filter(pa.array(tails_of < number))[-reach:], heads.filter(pa.array(heads_of > number))[:reach]
        around = pa.concat_tables([before.cast(own.schema), own, after.cast(own.schema)]).combine_chunks()
        out = rows
        for name, step in offsets.items():
            at = np.arange(len(rows)) + len(before) + step
            other = around.take(pa.array(at, mask=(at < 0) | (at >= len(around))))
            same = (at >= 0) & (at < len(around))
            for column in group:
                same &= _same(other.column(column), own.column(column))
            out = out.append_column(name, pc.if_else(pa.array(same), other.column(value), pa.scalar(None, own.column(value).type)))
        yield from out.combine_chunks().to_batches(max_chunksize=10_000)

    kind = ranged.schema[value].dataType
    return ranged.mapInArrow(shift, StructType([*ranged.schema.fields, *[StructField(name, kind) for name in offsets]]))
