"""Flight-summary jobs: top destinations, SQL over a view, side metrics
observed during a write, and the file/table round trips of flight rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableflow.operators.rows import conform
from tableflow.schemas import FLIGHT, FLIGHT_RECORD
from tableflow.session import work_dir
from tableflow.sources import catalog, files
from tableflow.sources.tables import load


def flight_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "flight_summary")


def top_destinations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` destinations with the most flights over all years (ties by name).

    Planned as a partial/final aggregate and a top-k (TakeOrderedAndProject),
    with no full sort.
    """
    totals = flight_summary(spark, base_dir).groupBy("DEST_COUNTRY_NAME").agg(F.sum("count").alias("destination_total"))
    return totals.orderBy(F.col("destination_total").desc(), F.col("DEST_COUNTRY_NAME").asc()).limit(k)


TOP_DESTINATIONS_SQL = """
SELECT DEST_COUNTRY_NAME, CAST(sum(count) AS BIGINT) AS destination_total FROM flight_summary
GROUP BY 1 ORDER BY destination_total DESC, DEST_COUNTRY_NAME LIMIT 5
"""


def destination_sql_filter(spark: SparkSession, base_dir: str, view: str = "flight_summary") -> DataFrame:
    """SQL over a view: totals of destinations starting with 'S', kept above 10."""
    flight_summary(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT DEST_COUNTRY_NAME, sum(count) AS total FROM {view} "
        "WHERE DEST_COUNTRY_NAME LIKE 'S%' GROUP BY DEST_COUNTRY_NAME HAVING sum(count) > 10"
    )


DESTINATION_SQL_FILTER_SQL = """
SELECT DEST_COUNTRY_NAME, CAST(sum(count) AS BIGINT) AS total FROM flight_summary
WHERE DEST_COUNTRY_NAME LIKE 'S%' GROUP BY 1 HAVING sum(count) > 10
"""

DEFAULT_COUNTRY = "Fagarshanel"


def observed_write(df: DataFrame, metrics: Sequence, path: str, fmt: str = "parquet") -> dict:
    """Write ``df`` and return side metrics computed by the same pass over its rows."""
    obs = Observation("side_metrics")
    df.observe(obs, *metrics).write.mode("overwrite").format(fmt).save(path)
    return obs.get


def country_traffic_sum(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Flights to plus flights from ``country``, observed while the rows are written."""
    rows = flight_summary(spark, base_dir)
    traffic = (
        F.coalesce(F.sum(F.when(F.col("DEST_COUNTRY_NAME") == country, F.col("count"))), F.lit(0))
        + F.coalesce(F.sum(F.when(F.col("ORIGIN_COUNTRY_NAME") == country, F.col("count"))), F.lit(0))
    ).alias("traffic")
    got = observed_write(rows, [traffic], work_dir(spark, "flights-observed"))
    return spark.createDataFrame([(country, int(got["traffic"]))], "country string, traffic bigint")


COUNTRY_TRAFFIC_SUM_SQL = f"""
SELECT '{DEFAULT_COUNTRY}' AS country,
       CAST(coalesce(sum(count) FILTER (WHERE DEST_COUNTRY_NAME = '{DEFAULT_COUNTRY}'), 0)
          + coalesce(sum(count) FILTER (WHERE ORIGIN_COUNTRY_NAME = '{DEFAULT_COUNTRY}'), 0) AS BIGINT) AS traffic
FROM flight_summary
"""


def even_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and number of the even flight counts, observed while the rows are written."""
    rows = flight_summary(spark, base_dir)
    even = F.col("count") % 2 == 0
    got = observed_write(
        rows,
        [F.coalesce(F.sum(F.when(even, F.col("count"))), F.lit(0)).alias("even_sum"), F.count(F.when(even, 1)).alias("even_rows")],
        work_dir(spark, "flights-even"),
    )
    return spark.createDataFrame([(int(got["even_sum"]), int(got["even_rows"]))], "even_sum bigint, even_rows bigint")


EVEN_COUNT_SUM_SQL = """
SELECT CAST(coalesce(sum(count) FILTER (WHERE count % 2 = 0), 0) AS BIGINT) AS even_sum,
       count(*) FILTER (WHERE count % 2 = 0) AS even_rows FROM flight_summary
"""


def flight_text_table(spark: SparkSession, location: str, table: str = "flight_text") -> DataFrame:
    """A catalog table over existing headerless, unquoted 'dest,origin,count' text files.

    Fields are cut at every comma, so names holding a comma shift the fields;
    a non-numeric count becomes null and further fields are ignored. The table
    is external: dropping it leaves the files in place.
    """
    catalog.create_external_table(
        spark, table, "DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count bigint", location, sep=","
    )
    return spark.table(table)


def flight_record_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bind rows to the flight record type by name; fail on a missing field or a null."""
    return conform(flight_summary(spark, base_dir), FLIGHT_RECORD)


FLIGHT_RECORD_CONFORM_SQL = "SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count FROM flight_summary"


def flight_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write flights as JSON lines; read back with the declared schema (returned) and inferred."""
    path = work_dir(spark, "flights-json")
    files.write_json(flight_summary(spark, base_dir), path)
    inferred = files.read_json(spark, path)
    types = dict(inferred.dtypes)
    if types.get("count") != "bigint" or types.get("year") != "bigint":
        raise ValueError(f"unexpected inferred flight types: {inferred.dtypes}")
    return files.read_json(spark, path, FLIGHT)


FLIGHT_JSON_ROUNDTRIP_SQL = "SELECT * FROM flight_summary"

EXTRA_FLIGHTS = [
    ("Nero", "Garel", 1, 2026),
    ("Nero", "Garel", 1, 2026),
    ("Lovor, Upper", "Lovor, Upper", 12, 2026),
]


def flight_union_rows(spark: SparkSession, base_dir: str, rows: Sequence[tuple] = tuple(EXTRA_FLIGHTS)) -> DataFrame:
    """All table rows followed by literal rows, matched by position; duplicates kept."""
    table = flight_summary(spark, base_dir)
    literal = spark.createDataFrame(list(rows), table.schema)
    return table.union(literal)


FLIGHT_UNION_ROWS_SQL = """
SELECT * FROM flight_summary UNION ALL
SELECT * FROM (VALUES ('Nero', 'Garel', 1, 2026), ('Nero', 'Garel', 1, 2026),
                      ('Lovor, Upper', 'Lovor, Upper', 12, 2026)) t(a, b, c, d)
"""


def flight_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parquet with one directory per destination; read back with the destination last."""
    path = work_dir(spark, "flights-by-dest")
    files.write_partitioned(flight_summary(spark, base_dir), path, ["DEST_COUNTRY_NAME"])
    return spark.read.schema("ORIGIN_COUNTRY_NAME string, count bigint, year int, DEST_COUNTRY_NAME string").parquet(path)


FLIGHT_PARTITIONED_WRITE_SQL = "SELECT ORIGIN_COUNTRY_NAME, count, year, DEST_COUNTRY_NAME FROM flight_summary"


def flight_bucketed_table(spark: SparkSession, base_dir: str, table: str = "flight_buckets") -> DataFrame:
    """A Parquet catalog table hashed into 10 buckets on count, overwriting."""
    catalog.write_bucketed(flight_summary(spark, base_dir), table, 10, ["count"], work_dir(spark, "flight-buckets"))
    return spark.table(table)


FLIGHT_BUCKETED_TABLE_SQL = "SELECT * FROM flight_summary"
