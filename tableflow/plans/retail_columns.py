"""Column-level retail jobs: description text forms, date arithmetic and
description words as arrays. Each row of the output is one input line (or one
word of it), computed with built-in expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import retail_time
from tableflow.functions.text import any_of, without_terms
from tableflow.sources.tables import load


PACKAGING = ("SET OF ", "PACK OF ", "BOX OF ", "(BOXED)")


def description_text_forms(spark: SparkSession, base_dir: str, packaging: Sequence[str] = PACKAGING) -> DataFrame:
    """Description texts for a product page: a title and a search key without packaging terms, and a short shelf label."""
    lines = load(spark, base_dir, "retail_lines")
    description = F.col("Description")
    product = without_terms(description, packaging)
    return lines.select(
        "InvoiceNo", "StockCode", "Description", F.initcap(product).alias("page_title"), F.lower(product).alias("search_key"),
        F.rpad(F.upper(product), 12, ".").alias("shelf_label"), description.rlike(any_of(packaging)).alias("names_packaging"),
    )


DESCRIPTION_TEXT_FORMS_SQL = """
SELECT InvoiceNo, StockCode, Description,
       array_to_string(list_transform(string_split(lower(product), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS page_title,
       lower(product) AS search_key, rpad(upper(product), 12, '.') AS shelf_label,
       contains(Description, 'SET OF ') OR contains(Description, 'PACK OF ') OR contains(Description, 'BOX OF ') OR contains(Description, '(BOXED)') AS names_packaging
FROM (SELECT *, trim(replace(replace(replace(replace(Description, 'SET OF ', ''), 'PACK OF ', ''), 'BOX OF ', ''), '(BOXED)', '')) AS product FROM retail_lines)
"""

CLOSING_DAY = "2026-04-30"


def retail_date_features(spark: SparkSession, base_dir: str, closing_day: str = CLOSING_DAY) -> DataFrame:
    """Per line: invoice day, a week later and earlier, days and months to ``closing_day``,
    and the day written and read back as ``yyyy-dd-MM``."""
    lines = load(spark, base_dir, "retail_lines")
    day = F.to_date(retail_time("InvoiceDate"))
    close = F.to_date(F.lit(closing_day))
    with_day = lines.select("InvoiceNo", "StockCode", "InvoiceDate", day.alias("invoice_day"))
    text = F.date_format("invoice_day", "yyyy-dd-MM")
    return with_day.select(
        "InvoiceNo", "StockCode", "InvoiceDate", "invoice_day",
        F.date_add("invoice_day", 7).alias("week_later"),
        F.date_sub("invoice_day", 7).alias("week_before"),
        F.datediff(close, "invoice_day").alias("days_to_close"),
        F.months_between(close, "invoice_day").alias("months_to_close"),
        text.alias("day_ydm"),
        F.try_to_timestamp(text, F.lit("yyyy-dd-MM")).cast("date").alias("day_from_ydm"),
    )


RETAIL_DATE_FEATURES_SQL = f"""
WITH t AS (SELECT InvoiceNo, StockCode, InvoiceDate,
                  CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS invoice_day,
                  DATE '{CLOSING_DAY}' AS c FROM retail_lines)
SELECT InvoiceNo, StockCode, InvoiceDate, invoice_day,
       CAST(invoice_day + INTERVAL 7 DAY AS DATE) AS week_later, CAST(invoice_day - INTERVAL 7 DAY AS DATE) AS week_before,
       CAST(c - invoice_day AS INTEGER) AS days_to_close,
       round((year(c) - year(invoice_day)) * 12 + (month(c) - month(invoice_day))
             + CASE WHEN day(c) = day(invoice_day) OR (c = last_day(c) AND invoice_day = last_day(invoice_day)) THEN 0
                    ELSE (day(c) - day(invoice_day)) / 31.0 END, 8) AS months_to_close,
       strftime(invoice_day, '%Y-%d-%m') AS day_ydm, invoice_day AS day_from_ydm
FROM t
"""


def description_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-separated word of each description, with its 0-based
    position, the word count, the first word and whether HEART is among them."""
    lines = load(spark, base_dir, "retail_lines").where(F.col("Description").isNotNull())
    arr = lines.select(
        "InvoiceNo", "StockCode", F.struct("StockCode", "Quantity").alias("item"), F.split("Description", " ").alias("words")
    )
    return arr.select(
        "InvoiceNo",
        F.col("item.Quantity").alias("Quantity"),
        F.posexplode("words").alias("position", "word"),
        F.size("words").alias("word_count"),
        F.get("words", 0).alias("first_word"),
        F.array_contains("words", "HEART").alias("has_heart"),
    )


DESCRIPTION_WORDS_SQL = """
WITH a AS (SELECT InvoiceNo, Quantity, string_split(Description, ' ') AS words FROM retail_lines WHERE Description IS NOT NULL)
SELECT InvoiceNo, Quantity, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position, unnest(words) AS word,
       CAST(len(words) AS INTEGER) AS word_count, words[1] AS first_word, list_contains(words, 'HEART') AS has_heart
FROM a
"""


def retail_line_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line a one-entry map from stock code to quantity, exploded back into
    key and value rows; lines with a null code are left out, as a map key cannot be null."""
    lines = load(spark, base_dir, "retail_lines").where(F.col("StockCode").isNotNull())
    mapped = lines.select("InvoiceNo", F.create_map("StockCode", "Quantity").alias("line_map"))
    return mapped.select("InvoiceNo", F.size("line_map").alias("entries"), F.explode("line_map").alias("key", "value"))


RETAIL_LINE_MAPS_SQL = """
SELECT InvoiceNo, 1 AS entries, StockCode AS key, Quantity AS value FROM retail_lines WHERE StockCode IS NOT NULL
"""
