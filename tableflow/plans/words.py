"""Word jobs over document texts: longest word, initials and lookup enrichment.

Words are the non-empty runs of non-white-space characters (Unicode white
space). Lengths and initials count code points.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.columns import words
from tableflow.session import work_dir
from tableflow.sources.tables import load, table_path
from tableflow.streaming import runner, sinks


def document_words(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = load(spark, base_dir, "documents").where(F.col("text").isNotNull())
    return docs.select(F.explode(words("text")).alias("word"))


def longest_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """The longest word; among equally long words the greatest by code point."""
    best = document_words(spark, base_dir).agg(F.max(F.struct(F.length("word").alias("length"), F.col("word"))).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select(F.col("_b.word").alias("word"), F.col("_b.length").cast("int").alias("length"))


_WORDS_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+')) AS word
           FROM documents WHERE text IS NOT NULL)
"""

LONGEST_WORD_SQL = _WORDS_SQL + """
SELECT word, CAST(length(word) AS INTEGER) AS length FROM w WHERE word <> ''
ORDER BY length(word) DESC, word DESC LIMIT 1
"""


def word_initial_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lower-cased initial: word occurrences and distinct words."""
    keyed = document_words(spark, base_dir).select(F.lower(F.substring("word", 1, 1)).alias("initial"), "word")
    return keyed.groupBy("initial").agg(F.count(F.lit(1)).alias("words"), F.countDistinct("word").alias("distinct_words"))


WORD_INITIAL_COUNTS_SQL = _WORDS_SQL + """
SELECT lower(substring(word, 1, 1)) AS initial, count(*) AS words, count(DISTINCT word) AS distinct_words
FROM w WHERE word <> '' GROUP BY 1
"""

# Small default lookup from word to supplement value.
DEFAULT_SUPPLEMENTS = {"the": 1, "of": 2, "and": 3, "de": 4, "la": 5, "le": 6, "der": 7, "und": 8}


def word_lookup_enrich(spark: SparkSession, base_dir: str, lookup: Mapping[str, int] | None = None) -> DataFrame:
    """Distinct words with occurrences and a looked-up supplement (0 when absent).

    The lookup is a parameter of bounded size, so it is broadcast.
    """
    table = spark.createDataFrame(list((lookup or DEFAULT_SUPPLEMENTS).items()), "word string, supplement int")
    counts = document_words(spark, base_dir).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return (
        counts.join(F.broadcast(table), "word", "left")
        .select("word", "occurrences", F.coalesce("supplement", F.lit(0)).alias("supplement"))
        .orderBy("supplement", "word")
    )


WORD_LOOKUP_ENRICH_SQL = _WORDS_SQL + """
, s(word, supplement) AS (VALUES ('the', 1), ('of', 2), ('and', 3), ('de', 4), ('la', 5), ('le', 6), ('der', 7), ('und', 8))
SELECT w.word, count(*) AS occurrences, CAST(coalesce(max(s.supplement), 0) AS INTEGER) AS supplement
FROM w LEFT JOIN s ON w.word = s.word WHERE w.word <> '' GROUP BY w.word ORDER BY supplement, w.word
"""


# -------------------------------------------------------------- streaming

COUNT_FIELDS = "word string, count bigint"
DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def line_tokens(text) -> "Column":
    """Tokens of a text: lines cut at line feeds, each cut at every single space."""
    return F.split(text, "[\\n ]", -1)


def start_word_count(docs_stream: DataFrame, snapshots: str, checkpoint: str, trigger=None):
    """Running word counts in complete mode; each trigger writes a full snapshot."""
    counts = docs_stream.where(F.col("text").isNotNull()).select(F.explode(line_tokens(F.col("text"))).alias("word"))
    return runner.start(counts.groupBy("word").count(), "word_count", checkpoint, mode="complete",
                        trigger=trigger or runner.EVERY_MINUTE, foreach_batch=sinks.batch_writer(snapshots))


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents as a file stream into complete-mode word counts; the final snapshot."""
    root = work_dir(spark, "word-count")
    docs = runner.stream_files(spark, table_path(base_dir, "documents"), DOCUMENT)
    q = start_word_count(docs, f"{root}/snapshots", f"{root}/checkpoint", runner.AVAILABLE_NOW)
    runner.await_all([q])
    return sinks.latest_snapshot(spark, f"{root}/snapshots", COUNT_FIELDS)


STREAM_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split_regex(text, '[\\n ]')) AS word FROM documents WHERE text IS NOT NULL) GROUP BY word
"""
