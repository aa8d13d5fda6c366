"""User-defined functions for what a built-in expression cannot say.

All are Arrow-batched pandas UDFs and self-contained closures, so Python
workers need nothing but pandas. Prefer built-in expressions where they exist:
these run outside whole-stage code generation. The UDFs are built on first use,
once a session exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@cache
def _cube_udf():
    def cube_values(x: pd.Series) -> pd.Series:
        return x.astype("float64") ** 3

    return F.pandas_udf(cube_values, "double")


@cache
def _all_true_udf():
    def all_true_values(flags: pd.Series) -> bool:
        return bool(flags.fillna(False).astype(bool).all())

    return F.pandas_udf(all_true_values, "boolean")


def cube(col: str | Column) -> Column:
    """x cubed, computed on Arrow batches."""
    return _cube_udf()(col)


def all_true(col: str | Column) -> Column:
    """Logical AND over a group (grouped-aggregate UDF): true for an empty group; a null counts as false."""
    return _all_true_udf()(col)


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``cube`` callable by name from SQL."""
    spark.udf.register("cube", _cube_udf())


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run an iterator-to-iterator function over each partition's Arrow batches."""
    return df.mapInPandas(fn, schema)
