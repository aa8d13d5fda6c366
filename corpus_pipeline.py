"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of (spark, docs, base_dir) that works on all its
predecessor kept. ``run`` writes each result to the shared folder before the
next stage reads it, so a failed stage does not repeat the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.exact_dedup import drop_exact_duplicates
from tableflow.llm.near_dedup import drop_near_duplicates
from tableflow.llm.packing import pack_documents
from tableflow.llm.quality_rules import keep_good_documents
from tableflow.llm.shared import saved
from tableflow.llm.source_mix import mixed_documents
from tableflow.sources.tables import load


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the anomaly threshold reject."""
    return keep_good_documents(docs, load(spark, base_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw the sources by weight; documents of scarce sources come up to three times.

    Blocks are as long as training sequences, so most documents are drawn whole.
    """
    return mixed_documents(docs, block_words=2048).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give every document its place in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("exact copies", exact_copies), ("near copies", near_copies), ("mixture", mixture), ("packing", packing)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``base_dir``."""
    docs = load(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
