"""Retail jobs over shop invoice lines: spend, ranks, grouping sets, cleaning,
statistics, sampling and estimates.

Lines carry the invoice time as text ``M/d/yyyy H:mm`` (UTC); it is parsed with
``try_to_timestamp`` so a bad value gives null instead of failing the job. One
country holds most lines and one customer a large share, so per-country work
avoids single-task windows (see ``operators.ordering``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import retail_time
from tableflow.operators.sorted_groups import ranks_within
from tableflow.operators.sampling import poisson_copies, sample_n_with_replacement
from tableflow.schemas import RETAIL_COLUMNS, RETAIL_LINE
from tableflow.session import work_dir
from tableflow.sources.tables import load, table_path
from tableflow.streaming import runner, sinks


def retail_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "retail_lines")


def with_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_ts", retail_time("InvoiceDate")).withColumn("date", F.to_date("_ts"))


# ------------------------------------------------------------------ spend


def daily_spend(lines: DataFrame) -> DataFrame:
    """Sum of UnitPrice x Quantity per customer and UTC calendar-day window."""
    return (
        lines.withColumn("_ts", retail_time("InvoiceDate"))
        .where(F.col("_ts").isNotNull())
        .groupBy("CustomerID", F.window("_ts", "1 day"))
        .agg(F.sum(F.col("UnitPrice") * F.col("Quantity")).alias("total_cost"))
        .select("CustomerID", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "total_cost")
    )


def daily_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spend (UnitPrice x Quantity) per customer and UTC calendar day; a null customer is its own group."""
    return daily_spend(retail_lines(spark, base_dir))


DAILY_CUSTOMER_SPEND_SQL = """
SELECT CustomerID,
       date_trunc('day', strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS window_start,
       date_trunc('day', strptime(InvoiceDate, '%m/%d/%Y %H:%M')) + INTERVAL 1 DAY AS window_end,
       sum(UnitPrice * Quantity) AS total_cost
FROM retail_lines
WHERE try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL
GROUP BY 1, 2, 3
"""


def purchase_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and day: rank and dense rank by quantity (descending, nulls
    last) and the running maximum quantity, which in that order is the group's
    maximum. Ranked without a per-group window task, so a customer-day holding
    a large share of the lines is spread over many tasks."""
    lines = with_day(retail_lines(spark, base_dir)).where(F.col("CustomerID").isNotNull())
    ranked = ranks_within(
        lines.select("CustomerID", "date", "Quantity", *[c for c in RETAIL_COLUMNS if c not in ("CustomerID", "Quantity")]),
        ["CustomerID", "date"], "Quantity", descending=True, tiebreak=rank_tiebreak(),
        first="maxPurchaseQuantity",
    )
    return ranked.select(
        "CustomerID", "date", "Quantity",
        F.col("rank").alias("quantityRank"), F.col("dense_rank").alias("quantityDenseRank"), "maxPurchaseQuantity",
    )


PURCHASE_RANKS_SQL = """
SELECT CustomerID, d AS date, Quantity,
       CAST(rank() OVER w AS INTEGER) AS quantityRank,
       CAST(dense_rank() OVER w AS INTEGER) AS quantityDenseRank,
       max(Quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS maxPurchaseQuantity
FROM (SELECT *, CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS d FROM retail_lines WHERE CustomerID IS NOT NULL)
WINDOW w AS (PARTITION BY CustomerID, d ORDER BY Quantity DESC NULLS LAST)
"""


# ---------------------------------------------------------- grouping sets


def retail_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity totals for the single grouping set (CustomerID, StockCode)."""
    lines = retail_lines(spark, base_dir)
    return lines.groupingSets([["CustomerID", "StockCode"]], "CustomerID", "StockCode").agg(
        F.sum("Quantity").alias("total_quantity")
    )


RETAIL_GROUPING_SETS_SQL = """
SELECT CustomerID, StockCode, CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM retail_lines GROUP BY GROUPING SETS ((CustomerID, StockCode))
"""


def _levelled(grouped, measure: str = "Quantity"):
    return grouped.agg(F.grouping_id().cast("int").alias("level"), F.sum(measure).alias("total_quantity"))


def retail_rollup_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity by (date, Country), per-date subtotals and the grand total, with level."""
    lines = with_day(retail_lines(spark, base_dir))
    return _levelled(lines.rollup("date", "Country")).select("date", "Country", "level", "total_quantity")


RETAIL_ROLLUP_TOTALS_SQL = """
SELECT CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS date, Country,
       CAST(grouping(CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE), Country) AS INTEGER) AS level,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM retail_lines GROUP BY ROLLUP (1, 2)
"""


def retail_cube_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity for every combination of date and Country, with level."""
    lines = with_day(retail_lines(spark, base_dir))
    return _levelled(lines.cube("date", "Country")).select("date", "Country", "level", "total_quantity")


RETAIL_CUBE_TOTALS_SQL = RETAIL_ROLLUP_TOTALS_SQL.replace("ROLLUP", "CUBE")


def retail_cube_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cube of quantity over (CustomerID, StockCode), labelled by grouping level."""
    lines = retail_lines(spark, base_dir)
    return (
        _levelled(lines.cube("CustomerID", "StockCode"))
        .select("CustomerID", "StockCode", "level", "total_quantity")
        .orderBy(F.col("level").desc(), F.col("CustomerID").asc_nulls_first(), F.col("StockCode").asc_nulls_first())
    )


RETAIL_CUBE_LEVELS_SQL = """
SELECT CustomerID, StockCode, CAST(grouping(CustomerID, StockCode) AS INTEGER) AS level,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM retail_lines GROUP BY CUBE (CustomerID, StockCode)
ORDER BY level DESC, CustomerID NULLS FIRST, StockCode NULLS FIRST
"""


def retail_country_pivot(spark: SparkSession, base_dir: str, countries: Sequence[str] | None = None) -> DataFrame:
    """Per date, one column per country and measure: sums of Quantity, UnitPrice, CustomerID.

    Pass ``countries`` to skip the extra job that discovers the pivot values.
    """
    lines = with_day(retail_lines(spark, base_dir))
    pivoted = lines.groupBy("date").pivot("Country", list(countries) if countries else None)
    return pivoted.agg(
        F.sum("Quantity").alias("Quantity"), F.sum("UnitPrice").alias("UnitPrice"), F.sum("CustomerID").alias("CustomerID")
    )


# ------------------------------------------------------ filters and nulls


def dot_expensive_lines(spark: SparkSession, base_dir: str, price: float = 600.0, term: str = "POSTAGE") -> DataFrame:
    """DOT lines priced above ``price`` or whose description mentions ``term``."""
    lines = retail_lines(spark, base_dir)
    flag = (F.col("StockCode") == "DOT") & (
        (F.col("UnitPrice") > price) | F.coalesce(F.col("Description").contains(term), F.lit(False))
    )
    return lines.withColumn("isExpensive", flag).where("isExpensive")


DOT_EXPENSIVE_LINES_SQL = """
SELECT *, true AS isExpensive FROM retail_lines
WHERE StockCode = 'DOT' AND (UnitPrice > 600 OR coalesce(contains(Description, 'POSTAGE'), false))
"""


REQUIRED_LINE_FIELDS = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "Country"]


def retail_null_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines missing a required field; default missing descriptions and customers."""
    lines = retail_lines(spark, base_dir)
    kept = lines.na.drop(how="any", subset=REQUIRED_LINE_FIELDS)
    return kept.na.replace("", "UNKNOWN", subset=["Description"]).na.fill({"Description": "UNKNOWN", "CustomerID": 0.0})


RETAIL_NULL_CLEANUP_SQL = """
SELECT InvoiceNo, StockCode,
       CASE WHEN Description IS NULL OR Description = '' THEN 'UNKNOWN' ELSE Description END AS Description,
       Quantity, InvoiceDate, UnitPrice, coalesce(CustomerID, 0) AS CustomerID, Country
FROM retail_lines
WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL
  AND UnitPrice IS NOT NULL AND Country IS NOT NULL
"""


# ------------------------------------------------------------- statistics


def quantity_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments of Quantity and its covariation with UnitPrice, in one aggregate."""
    lines = retail_lines(spark, base_dir)
    q, p = F.col("Quantity"), F.col("UnitPrice")
    stats = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(q).alias("min_qty"),
        F.max(q).alias("max_qty"),
        F.sum(q).alias("sum_qty"),
        F.sum_distinct(q).alias("sum_distinct_qty"),
        F.avg(q).alias("mean_qty"),
        F.var_samp(q).alias("var_samp"),
        F.var_pop(q).alias("var_pop"),
        F.stddev_samp(q).alias("stddev_samp"),
        F.stddev_samp(p).alias("_sd_price"),
        F.stddev_pop(q).alias("stddev_pop"),
        F.covar_samp(q, p).alias("covar_samp"),
        F.covar_pop(q, p).alias("covar_pop"),
    )
    # Pearson correlation, null (not an error) when either side has no variance.
    corr = F.try_divide(F.col("covar_samp"), F.col("stddev_samp") * F.col("_sd_price"))
    return stats.select(
        "lines", "min_qty", "max_qty", "sum_qty", "sum_distinct_qty", "mean_qty", "var_samp", "var_pop",
        "stddev_samp", "stddev_pop", F.when(F.col("_sd_price") * F.col("stddev_samp") != 0, corr).alias("corr"),
        "covar_samp", "covar_pop",
    )


QUANTITY_PRICE_STATS_SQL = """
SELECT count(*) AS lines, min(Quantity) AS min_qty, max(Quantity) AS max_qty,
       CAST(sum(Quantity) AS BIGINT) AS sum_qty, CAST(sum(DISTINCT Quantity) AS BIGINT) AS sum_distinct_qty,
       avg(Quantity) AS mean_qty, var_samp(Quantity) AS var_samp, var_pop(Quantity) AS var_pop,
       stddev_samp(Quantity) AS stddev_samp, stddev_pop(Quantity) AS stddev_pop,
       CASE WHEN stddev_samp(Quantity) * stddev_samp(UnitPrice) <> 0 THEN corr(Quantity, UnitPrice) END AS corr,
       covar_samp(Quantity, UnitPrice) AS covar_samp, covar_pop(Quantity, UnitPrice) AS covar_pop
FROM retail_lines
"""


def customer_stock_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: sorted distinct stock codes and number of lines.

    ``collect_set`` deduplicates map-side, so a hot customer contributes at most
    one entry per stock code to the final merge.
    """
    lines = retail_lines(spark, base_dir)
    return lines.groupBy("CustomerID").agg(
        F.sort_array(F.collect_set("StockCode")).alias("stock_codes"), F.count(F.lit(1)).alias("lines")
    )


CUSTOMER_STOCK_SETS_SQL = """
SELECT CustomerID, list_sort(list_distinct(list(StockCode))) AS stock_codes, count(*) AS lines
FROM retail_lines GROUP BY CustomerID
"""


def customer_first_last_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: first and last purchase time with the stock code bought then."""
    lines = retail_lines(spark, base_dir).where(F.col("CustomerID").isNotNull())
    timed = lines.withColumn("_ts", retail_time("InvoiceDate")).where(F.col("_ts").isNotNull())
    agg = timed.groupBy("CustomerID").agg(
        F.min(F.struct("_ts", "StockCode")).alias("_first"), F.max(F.struct("_ts", "StockCode")).alias("_last")
    )
    return agg.select(
        "CustomerID",
        F.col("_first._ts").alias("first_purchase"),
        F.col("_first.StockCode").alias("first_stock"),
        F.col("_last._ts").alias("last_purchase"),
        F.col("_last.StockCode").alias("last_stock"),
    )


CUSTOMER_FIRST_LAST_PURCHASE_SQL = """
WITH t AS (SELECT CustomerID, StockCode, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS ts
           FROM retail_lines WHERE CustomerID IS NOT NULL)
SELECT CustomerID, min(ts) AS first_purchase,
       min(StockCode) FILTER (WHERE ts = mn) AS first_stock,
       max(ts) AS last_purchase,
       max(StockCode) FILTER (WHERE ts = mx) AS last_stock
FROM (SELECT *, min(ts) OVER (PARTITION BY CustomerID) AS mn, max(ts) OVER (PARTITION BY CustomerID) AS mx
      FROM t WHERE ts IS NOT NULL)
GROUP BY CustomerID
"""


def invoice_all_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per invoice number: whether every line has a positive quantity (null counts as false)."""
    lines = retail_lines(spark, base_dir)
    return lines.groupBy("InvoiceNo").agg(
        F.coalesce(F.bool_and(F.coalesce(F.col("Quantity") > 0, F.lit(False))), F.lit(True)).alias("all_positive")
    )


INVOICE_ALL_POSITIVE_SQL = """
SELECT InvoiceNo, bool_and(coalesce(Quantity > 0, false)) AS all_positive FROM retail_lines GROUP BY InvoiceNo
"""


def line_value_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: (Quantity x UnitPrice)^2 + 5, price rounded half-up and half-even, Quantity^3."""
    lines = retail_lines(spark, base_dir)
    return lines.select(
        "InvoiceNo",
        "StockCode",
        "Quantity",
        "UnitPrice",
        (F.pow(F.col("Quantity") * F.col("UnitPrice"), 2) + 5).alias("power_value"),
        F.round("UnitPrice", 0).alias("price_half_up"),
        F.bround("UnitPrice", 0).alias("price_half_even"),
        F.pow(F.col("Quantity").cast("double"), 3).alias("quantity_cubed"),
    )


LINE_VALUE_MATH_SQL = """
SELECT InvoiceNo, StockCode, Quantity, UnitPrice,
       pow(Quantity * UnitPrice, 2) + 5 AS power_value,
       CAST(round(CAST(UnitPrice AS DECIMAL(38, 10)), 0) AS DOUBLE) AS price_half_up,
       CAST(round_even(CAST(UnitPrice AS DECIMAL(38, 10)), 0) AS DOUBLE) AS price_half_even,
       pow(CAST(Quantity AS DOUBLE), 3) AS quantity_cubed
FROM retail_lines
"""


def rank_tiebreak() -> list:
    """Order of lines with equal price: InvoiceNo, StockCode, Quantity, Description and
    CustomerID (nulls first), InvoiceDate."""
    return [
        F.col("InvoiceNo").asc(), F.col("StockCode").asc(), F.col("Quantity").asc(),
        F.col("Description").asc_nulls_first(), F.col("CustomerID").asc_nulls_first(), F.col("InvoiceDate").asc(),
    ]


def country_price_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each country by UnitPrice descending: row number, rank, dense rank,
    percent rank, halves and cumulative share. Hot countries are split over tasks."""
    lines = retail_lines(spark, base_dir)
    return ranks_within(lines, ["Country"], "UnitPrice", descending=True, tiebreak=rank_tiebreak())


COUNTRY_PRICE_RANKS_SQL = """
SELECT *, CAST(row_number() OVER wt AS INTEGER) AS row_number, CAST(rank() OVER w AS INTEGER) AS rank,
       CAST(dense_rank() OVER w AS INTEGER) AS dense_rank,
       CASE WHEN count(*) OVER (PARTITION BY Country) = 1 THEN 0.0 ELSE percent_rank() OVER w END AS percent_rank,
       CAST(ntile(2) OVER wt AS INTEGER) AS half, cume_dist() OVER w AS cume_dist
FROM retail_lines
WINDOW w AS (PARTITION BY Country ORDER BY UnitPrice DESC),
       wt AS (PARTITION BY Country ORDER BY UnitPrice DESC, InvoiceNo, StockCode, Quantity, Description NULLS FIRST,
              CustomerID NULLS FIRST, InvoiceDate)
"""


def stock_cheapest_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock code: its cheapest line (ties: smallest InvoiceNo, then Quantity) and price stats.

    A single aggregate: the cheapest line is the minimum of a struct ordered by
    (UnitPrice, InvoiceNo, Quantity), which combines map-side like any min.
    """
    lines = retail_lines(spark, base_dir)
    agg = lines.groupBy("StockCode").agg(
        F.min(F.struct("UnitPrice", "InvoiceNo", "Quantity")).alias("_cheapest"),
        F.avg("UnitPrice").alias("avg_price"),
        F.sum("UnitPrice").alias("sum_price"),
        F.min("UnitPrice").alias("min_price"),
        F.max("UnitPrice").alias("max_price"),
    )
    return agg.select(
        "StockCode", "_cheapest.InvoiceNo", "_cheapest.Quantity", "_cheapest.UnitPrice",
        "avg_price", "sum_price", "min_price", "max_price",
    )


STOCK_CHEAPEST_LINE_SQL = """
SELECT StockCode, arg_min(InvoiceNo, (UnitPrice, InvoiceNo, Quantity)) AS InvoiceNo,
       arg_min(Quantity, (UnitPrice, InvoiceNo, Quantity)) AS Quantity, min(UnitPrice) AS UnitPrice,
       avg(UnitPrice) AS avg_price, sum(UnitPrice) AS sum_price, min(UnitPrice) AS min_price, max(UnitPrice) AS max_price
FROM retail_lines GROUP BY StockCode
"""


def retail_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, non-null and exact distinct counts; whole-row distinct skips rows with a null."""
    lines = retail_lines(spark, base_dir)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("CustomerID").alias("customer_values"),
        F.countDistinct("CustomerID").alias("distinct_customers"),
        F.countDistinct("InvoiceNo").alias("distinct_invoices"),
        F.countDistinct("InvoiceNo", "StockCode").alias("distinct_pairs"),
        F.countDistinct(*RETAIL_COLUMNS).alias("distinct_rows"),
    )


RETAIL_DISTINCT_COUNTS_SQL = """
SELECT count(*) AS lines, count(CustomerID) AS customer_values, count(DISTINCT CustomerID) AS distinct_customers,
       count(DISTINCT InvoiceNo) AS distinct_invoices,
       (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode FROM retail_lines
                              WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL)) AS distinct_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_lines WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL
          AND Description IS NOT NULL AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
          AND CustomerID IS NOT NULL AND Country IS NOT NULL)) AS distinct_rows
FROM retail_lines
"""


def description_char_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each non-white-space character of upper-cased descriptions."""
    lines = retail_lines(spark, base_dir).where(F.col("Description").isNotNull())
    chars = lines.select(F.explode(F.regexp_extract_all(F.upper("Description"), F.lit(r"(?U)\S"), 0)).alias("character"))
    return (
        chars.groupBy("character")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.col("occurrences").desc(), F.col("character").asc())
    )


# ---------------------------------------------------- sampling, estimates


def line_sample(spark: SparkSession, base_dir: str, fraction: float = 0.5, seed: int = 5) -> DataFrame:
    """Bernoulli sample without replacement; the same seed over the same input repeats."""
    return retail_lines(spark, base_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def line_split(spark: SparkSession, base_dir: str, weights: Sequence[float] = (0.25, 0.75), seed: int = 5) -> DataFrame:
    """Tag every line with a split index drawn by ``weights``, in one pass."""
    total = float(sum(weights))
    u = F.rand(seed)
    cuts = [sum(weights[: i + 1]) / total for i in range(len(weights) - 1)]
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(cuts))):
        expr = F.when(u < cuts[i], F.lit(i)).otherwise(expr)
    return retail_lines(spark, base_dir).withColumn("split", expr.cast("int"))


def country_stratified_sample(
    spark: SparkSession, base_dir: str, fractions: Mapping[str, float] | None = None, seed: int = 6, target: int = 200
) -> DataFrame:
    """Per-country sample with replacement: each line appears Poisson(fraction) times.

    Without explicit ``fractions``, each country gets ``target / lines`` (at most
    1), a balanced sample. The fraction table is joined on Country, broadcast
    only when small.
    """
    lines = retail_lines(spark, base_dir)
    drawn = lines.withColumn("_draw", F.rand(seed))
    if fractions is None:
        table = lines.groupBy("Country").agg(F.least(F.lit(1.0), F.lit(float(target)) / F.count(F.lit(1))).alias("_fraction"))
        max_fraction = 1.0
    else:
        table = spark.createDataFrame([(k, float(v)) for k, v in fractions.items()], "Country string, _fraction double")
        max_fraction = max([*fractions.values(), 0.0])
    keyed = drawn.join(table, "Country", "left").withColumn(
        "_fraction", F.coalesce("_fraction", F.lit(0.0))
    )
    return poisson_copies(keyed, "_fraction", seed, max_fraction, uniform_col="_draw").select(*RETAIL_COLUMNS)


def country_sample_fractions(spark: SparkSession, base_dir: str, target: int = 200) -> DataFrame:
    """The default per-country fractions of ``country_stratified_sample``."""
    lines = retail_lines(spark, base_dir)
    return lines.groupBy("Country").agg(
        F.count(F.lit(1)).alias("lines"), F.least(F.lit(1.0), F.lit(float(target)) / F.count(F.lit(1))).alias("fraction")
    )


def line_sample_n(spark: SparkSession, base_dir: str, n: int = 10, seed: int = 7) -> DataFrame:
    """Exactly ``n`` lines drawn uniformly with replacement."""
    return sample_n_with_replacement(retail_lines(spark, base_dir), n, seed)


def country_count_estimate(
    spark: SparkSession, base_dir: str, fraction: float = 0.1, confidence: float = 0.95, seed: int = 11
) -> DataFrame:
    """Total and per-country line counts estimated from a Bernoulli sample.

    The interval inverts the binomial score test for the sampled count, so a
    country with few or no sampled lines still gets a proper upper bound.
    """
    z = NormalDist().inv_cdf(0.5 + confidence / 2)
    lines = retail_lines(spark, base_dir).select("Country", (F.rand(seed) < fraction).cast("long").alias("_hit"))
    counted = lines.rollup("Country").agg(F.sum("_hit").alias("_c"), F.grouping_id().alias("_g"))
    c = F.col("_c").cast("double")
    f = fraction
    b = 2 * c * f + z * z * f * (1 - f)
    disc = F.sqrt(F.greatest(b * b - 4 * f * f * c * c, F.lit(0.0)))
    return counted.select(
        F.when(F.col("_g") == 1, F.lit(None)).otherwise(F.col("Country")).alias("Country"),
        (F.col("_g") == 1).alias("is_total"),
        (c / f).alias("estimate"),
        ((b - disc) / (2 * f * f)).alias("low"),
        ((b + disc) / (2 * f * f)).alias("high"),
    )


DESCRIPTION_CHAR_FREQUENCY_SQL = """
SELECT c AS character, count(*) AS occurrences
FROM (SELECT unnest(string_split(upper(Description), '')) AS c FROM retail_lines WHERE Description IS NOT NULL)
WHERE c <> '' AND NOT regexp_matches(c, '^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]$')
GROUP BY c ORDER BY occurrences DESC, character
"""


# -------------------------------------------------------------- streaming

SPEND_FIELDS = "CustomerID double, window_start timestamp, window_end timestamp, total_cost double"


def start_daily_spend(lines_stream: DataFrame, snapshots: str, checkpoint: str, trigger=None):
    """Daily spend recomputed in complete mode; each trigger writes a full snapshot."""
    return runner.start(daily_spend(lines_stream), "daily_spend", checkpoint, mode="complete",
                        trigger=trigger or runner.EVERY_MINUTE, foreach_batch=sinks.batch_writer(snapshots))


def daily_spend_stream(spark: SparkSession, base_dir: str, view: str = "daily_spend") -> DataFrame:
    """Shop lines as a file stream with a declared schema into a complete-mode
    spend table; the newest snapshot is returned and registered as a view."""
    root = work_dir(spark, "daily-spend")
    lines = runner.stream_files(spark, table_path(base_dir, "retail_lines"), RETAIL_LINE)
    q = start_daily_spend(lines, f"{root}/snapshots", f"{root}/checkpoint", runner.AVAILABLE_NOW)
    runner.await_all([q])
    table = sinks.latest_snapshot(spark, f"{root}/snapshots", SPEND_FIELDS)
    table.createOrReplaceTempView(view)
    return table


DAILY_SPEND_STREAM_SQL = DAILY_CUSTOMER_SPEND_SQL
