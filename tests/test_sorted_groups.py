"""Ranks and shifts of groups and ties that reach over several partitions. All rows are made up for the test."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableflow.operators.sorted_groups import ranks_within, shifted


@pytest.mark.parametrize("seed,partitions", [(1, 12), (2, 5), (3, 30), (4, 1)])
def test_equal_window_functions(spark, seed, partitions):
    random.seed(seed)
    rows = [(i, random.choice(["a", "a", "a", "b", None]), random.choice([1, 1, 2]), random.choice([0.0, 0.0, 1.5, 2.5, None, math.nan])) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, g string, h int, v double").repartition(3)
    ties, every = Window.partitionBy("g", "h").orderBy(F.desc("v")), Window.partitionBy("g", "h").orderBy(F.desc("v"), "id")
    plain = df.select(
        "*", F.row_number().over(every), F.rank().over(ties), F.dense_rank().over(ties), F.percent_rank().over(ties), F.ntile(3).over(every), F.cume_dist().over(ties),
        F.first("v").over(every),
    )
    found = ranks_within(df, ["g", "h"], "v", tiebreak=["id"], ntile=3, partitions=partitions, first="top")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(tuple, plain.collect())))

    order = Window.partitionBy("g").orderBy("id")
    plain = df.select("*", F.lag("v", 4).over(order), F.lead("v", 3).over(order))
    found = shifted(df, ["g"], ["id"], "v", {"back": -4, "on": 3}, partitions)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(tuple, plain.collect())))


def test_empty_table(spark):
    df = spark.createDataFrame([], "g string, v int")
    assert ranks_within(df, ["g"], "v").count() == 0 and shifted(df, ["g"], ["v"], "v", {"back": -1}).count() == 0
