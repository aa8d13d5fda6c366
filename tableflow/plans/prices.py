"""The fixed-width price file that shop tills load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import retail_time
from tableflow.session import work_dir
from tableflow.sources.files import read_lines
from tableflow.sources.tables import load

CODE, TEXT, PRICE = 12, 30, 10  # characters per field


def leading_words(text: Column, most: int) -> Column:
    """The leading whole words that fit into ``most`` characters; the first characters if not even one word fits."""
    behind = F.instr(F.reverse(F.substring(text, 1, most + 1)), " ")  # the last space, counted from the end
    words = F.rtrim(F.substring(text, F.lit(1), most + 1 - behind))
    return F.when(F.length(text) <= most, text).when(behind == 0, F.substring(text, 1, most)).otherwise(words)


def latest_prices(lines: DataFrame) -> DataFrame:
    """``StockCode, Description, cents``: each product's latest price, and its latest description that is not blank.

    Returns, lines without price and lines without a readable time do not count. Of
    lines at the same time the greatest price and description do.
    """
    plain = F.nullif(F.trim(F.translate("Description", "\r\n", "  ")), F.lit(""))
    sold = lines.where(~F.col("InvoiceNo").startswith("C") & (F.col("UnitPrice") > 0)).withColumn("time", retail_time()).where("time is not null")
    named = F.nvl2(plain, F.struct("time", "Description", plain.alias("plain")), F.lit(None))
    latest = sold.groupBy(F.rtrim("StockCode").alias("StockCode")).agg(F.max(named).alias("named"), F.max(F.struct("time", "UnitPrice")).alias("priced"))
    cents = F.round(F.round("priced.UnitPrice", 2) * 100).cast("decimal(38,0)")
    return latest.select("StockCode", leading_words(F.col("named.plain"), TEXT).alias("Description"), cents.alias("cents"))


def write_price_file(prices: DataFrame, path: str, rejects: str) -> None:
    """One record per product as a text line; products that do not fit go to the folder ``rejects`` as JSON."""
    fits = (F.length("StockCode") <= CODE) & ~F.col("StockCode").rlike("[\r\n]") & (F.length(F.col("cents").cast("string")) <= PRICE)
    record = F.concat(F.rpad("StockCode", CODE, " "), F.rpad(F.coalesce("Description", F.lit("")), TEXT, " "), F.lpad(F.col("cents").cast("string"), PRICE, "0"))
    prices.where(fits).select(record.alias("value")).write.text(path)
    prices.where(~fits).write.json(rejects)


def read_price_file(spark: SparkSession, path: str) -> DataFrame:
    """The records with their fields."""
    record = F.col("value")
    return read_lines(spark, path).select(
        record.alias("record"), F.rtrim(F.substring(record, 1, CODE)).alias("StockCode"),
        F.nullif(F.rtrim(F.substring(record, CODE + 1, TEXT)), F.lit("")).alias("Description"),
        (F.substring(record, CODE + TEXT + 1, PRICE).cast("bigint") / 100).alias("UnitPrice"),
    )


def till_price_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the price file of all products sold and read it back."""
    root = work_dir(spark, "till-prices")
    write_price_file(latest_prices(load(spark, base_dir, "retail_lines")), f"{root}/records", f"{root}/rejects")
    return read_price_file(spark, f"{root}/records")


TILL_PRICE_FILE_SQL = r"""
WITH l AS (SELECT rtrim(StockCode, ' ') AS code, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS t, UnitPrice, Description,
                  nullif(trim(translate(Description, chr(13) || chr(10), '  '), ' '), '') AS plain
           FROM retail_lines WHERE NOT starts_with(InvoiceNo, 'C') AND UnitPrice > 0),
p AS (SELECT code, UnitPrice FROM l WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY t DESC, UnitPrice DESC) = 1),
n AS (SELECT code, plain FROM l WHERE t IS NOT NULL AND plain IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY t DESC, Description DESC) = 1),
f AS (SELECT p.code, CASE WHEN length(plain) <= 30 THEN plain WHEN contains(left(plain, 31), ' ') THEN rtrim(regexp_extract(left(plain, 31), '^([\s\S]*) ', 1), ' ')
                     ELSE left(plain, 30) END AS text, CAST(round(CAST(UnitPrice AS DECIMAL(28, 6)), 2) * 100 AS BIGINT) AS cents
      FROM p LEFT JOIN n ON n.code = p.code)
SELECT rpad(code, 12, ' ') || rpad(coalesce(text, ''), 30, ' ') || lpad(CAST(cents AS VARCHAR), 10, '0') AS record, code AS StockCode, text AS Description, cents / 100 AS UnitPrice
FROM f WHERE length(code) <= 12 AND cents < 10000000000 AND NOT regexp_matches(code, '[\r\n]')
"""
