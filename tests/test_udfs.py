"""Pandas UDFs against built-in expressions."""

from pyspark.sql import functions as F

from tableflow.functions.udfs import all_true, cube, map_partitions, register_sql_functions
from tests.helpers import data_dir


def test_cube_matches_pow_and_sql(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/retail_lines.parquet")
    got = lines.select(cube("Quantity").alias("c"), F.pow(F.col("Quantity").cast("double"), 3).alias("p"))
    assert got.where("NOT (c <=> p)").count() == 0
    register_sql_functions(spark)
    lines.createOrReplaceTempView("udf_lines")
    assert spark.sql("SELECT count(*) FROM udf_lines WHERE NOT (cube(Quantity) <=> pow(Quantity, 3))").first()[0] == 0


def test_all_true_matches_bool_and(spark):
    # Made-up groups: all true, one false, a null, and an all-null group.
    rows = [("a", True), ("a", True), ("b", True), ("b", False), ("c", None), ("c", True), ("d", None)]
    df = spark.createDataFrame(rows, "k string, f boolean")
    got = {r.k: r.v for r in df.groupBy("k").agg(all_true("f").alias("v")).collect()}
    want = {r.k: r.v for r in df.groupBy("k").agg(F.bool_and(F.coalesce("f", F.lit(False))).alias("v")).collect()}
    assert got == want == {"a": True, "b": False, "c": False, "d": False}


def test_map_partitions_sees_every_row(spark):
    df = spark.range(1000).repartition(4)

    def count_rows(batches):
        import pandas as pd

        n = 0
        for b in batches:
            n += len(b)
        yield pd.DataFrame({"rows": [n]})

    out = map_partitions(df, count_rows, "rows long").collect()
    assert len(out) == 4 and sum(r.rows for r in out) == 1000
