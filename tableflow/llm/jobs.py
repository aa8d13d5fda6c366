"""The operators applied to the tables of a data folder: one function of (spark, base_dir) per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.exact_dedup import exact_duplicates
from tableflow.llm.length_histogram import context_totals, encoded_lengths
from tableflow.llm.license_scan import license_labels
from tableflow.llm.near_dedup import near_duplicates
from tableflow.llm.packing import pack_documents
from tableflow.llm.passage_dedup import drop_repeated_passages
from tableflow.llm.quality_classifier import quality_scores
from tableflow.llm.quality_rules import quality_verdicts
from tableflow.llm.ranked_search import ranked_documents
from tableflow.llm.shared import saved
from tableflow.llm.source_mix import mix_summary
from tableflow.llm.toxicity import toxicity_scores
from tableflow.llm.url_filter import url_verdicts
from tableflow.llm.whitening import whitened_vectors
from tableflow.sources.tables import load

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(load(spark, base_dir, "documents"))


def context_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens that every possible context limit would keep or cut."""
    return context_totals(saved(encoded_lengths(load(spark, base_dir, "documents")), "length-histogram"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mix_summary(load(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(load(spark, base_dir, "documents"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document from weighted rules over its statistics."""
    return quality_scores(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))


def text_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document from class-conditional word models."""
    return toxicity_scores(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents the quality rules and the anomaly threshold keep."""
    verdicts = quality_verdicts(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates(load(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to fetch, by fixed rules and by rules mined from quality labels.

    The last number in a page's path is the id of the document made from it,
    whose label tells whether the page was worth fetching.
    """
    pages = load(spark, base_dir, "pages")
    number = F.regexp_extract("url", "://[^?#]*/([0-9]+)[^/?#]*/?([?#]|$)", 1).try_cast("long")
    labels = load(spark, base_dir, "labels").select(F.col("doc_id").alias("number"), (F.col("quality") == 0).alias("bad"))
    labelled = pages.select("url", number.alias("number")).join(labels, "number").select("url", "bad")
    return url_verdicts(pages, labelled, URL_RULES)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    rest = drop_repeated_passages(load(spark, base_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return ranked_documents(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licenses each document states."""
    return license_labels(load(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings along their 16 main directions, at equal variance."""
    return whitened_vectors(load(spark, base_dir, "embeddings"))
