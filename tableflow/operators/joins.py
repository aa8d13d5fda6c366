"""Join-shaped operators that Spark lacks as one call."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cogroup(frames: Mapping[str, tuple[DataFrame, str]], key: str) -> DataFrame:
    """Per key present in any input, one sorted list of values from each input.

    ``frames`` maps an output list name to (frame, value column); each frame has
    the ``key`` column. The inputs are tagged and unioned, so the grouping is a
    single shuffle with map-side partial lists. Lists are empty, not null, when
    a key has no values on that side.
    """
    names = list(frames)
    types = {name: df.schema[value].dataType for name, (df, value) in frames.items()}
    tagged = None
    for name, (df, value) in frames.items():
        cols = [F.col(key)] + [
            (F.col(value) if other == name else F.lit(None).cast(types[other])).alias(f"_v_{other}") for other in names
        ]
        part = df.select(*cols)
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(key).agg(*[F.sort_array(F.collect_list(f"_v_{n}")).alias(n) for n in names])


def array_member_join(left: DataFrame, array_col: str, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` paired with rows of ``right`` whose ``key`` is in ``left[array_col]``.

    Rewrites ``array_contains`` (a nested-loop join) as an equi-join on the
    distinct array elements.
    """
    exploded = left.withColumn("_member", F.explode(F.array_distinct(F.col(array_col))))
    return exploded.join(right, exploded["_member"] == right[key]).drop("_member")


def join_disambiguated(left: DataFrame, right: DataFrame, on: Sequence[str], policy: str = "using",
                       how: str = "inner", suffix: str = "_right") -> DataFrame:
    """Equi-join on ``on`` whose result has no column name twice.

    Right-side columns whose name also exists on the left get ``suffix``. For the
    keys, ``using`` merges both sides' columns into one, ``drop`` keeps the left
    ones and ``rename`` keeps both.
    """
    keys = list(on)
    clash = set(left.columns) & set(right.columns)
    if policy == "using":
        return left.join(right.withColumnsRenamed({c: f"{c}{suffix}" for c in clash - set(keys)}), keys, how)
    if policy in ("drop", "rename"):
        renamed = right.select(*[F.col(c).alias(f"{c}{suffix}" if c in clash else c) for c in right.columns])
        cond = [left[k] == renamed[f"{k}{suffix}" if k in clash else k] for k in keys]
        joined = left.join(renamed, cond, how)
        return joined.drop(*[f"{k}{suffix}" for k in keys]) if policy == "drop" else joined
    raise ValueError(f"unknown policy: {policy}")


def join_nested(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
                names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Join keeping each side whole as one struct column (``names``), as a typed ``joinWith`` does."""
    a, b = names
    ls = left.select(F.struct(*left.columns).alias(a))
    rs = right.select(F.struct(*right.columns).alias(b))
    return ls.join(rs, F.col(f"{a}.{left_key}") == F.col(f"{b}.{right_key}"), how)
