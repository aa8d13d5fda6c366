"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.shared import saved


def renamed(table: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``table`` with the values of ``column`` that ``names`` (``id, component``) knows replaced by their component."""
    known = names.select(F.col("id").alias("_id"), F.col("component").alias("_component"))
    return table.join(known, F.col(column) == F.col("_id"), "left").withColumn(column, F.coalesce("_component", column)).drop("_id", "_component")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``); a component is named by its smallest id.

    Each round joins every id with its smallest neighbour, follows that name one
    step further and merges what is joined, so the links left shrink quickly.
    They are written to the shared folder after each round; none left ends it.
    """
    left = saved(links.where("a != b").select("a", "b").distinct(), "links")
    names = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("component", F.col("id"))
    while not left.isEmpty():
        ways = left.union(left.select("b", "a"))
        nearest = saved(ways.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "nearest")
        nearest = saved(renamed(nearest, "component", nearest), "nearest")
        names = saved(renamed(names, "component", nearest), "components")
        left = saved(renamed(renamed(left, "a", nearest), "b", nearest).where("a != b").distinct(), "links")
    return names
