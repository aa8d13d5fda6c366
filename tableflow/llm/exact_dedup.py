"""Exact deduplication on an extendible-hash index kept in shared files.

Texts are equal when they match after all white space is deleted. The index
holds one entry per document with a 64-bit key. A directory maps the leading
bits of the key to buckets: it starts with one bucket and doubles, one more
bit each time, for as long as a bucket holds more than ``bucket_rows`` entries.
Entries of a bucket that share a key form a chain, which is told apart by the
SHA-256 of the whole text, so a key collision never merges two texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableflow.llm.shared import SPACE, digest, kept_rows, saved

MAX_DEPTH = 12


def directory(keys: DataFrame, bucket_rows: int) -> DataFrame:
    """The bucket of every directory slot: at most ``2 ** MAX_DEPTH`` rows (slot, bucket).

    A slot is the first ``MAX_DEPTH`` bits of a key. Its bucket is named by the
    fewest leading bits that leave at most ``bucket_rows`` entries in it.
    """
    slots = keys.groupBy("slot").agg(F.count(F.lit(1)).alias("entries"))
    doublings = slots.select("slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    prefix = F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)")
    held = F.sum("entries").over(Window.partitionBy("depth", "prefix"))
    return (
        doublings.withColumn("prefix", prefix)
        .withColumn("held", held)
        .where((F.col("held") <= bucket_rows) | (F.col("depth") == MAX_DEPTH))
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "prefix")).alias("b"))
        .select("slot", F.concat_ws("/", "b.depth", "b.prefix").alias("bucket"))
    )


def _decisions(docs: DataFrame, doc_id: str, text: str, bucket_rows: int) -> DataFrame:
    """The columns of ``exact_duplicates`` and the ``digest`` of the unchanged text."""
    original = F.coalesce(F.col(text), F.lit(""))
    entries = (
        docs.select(F.col(doc_id).alias("doc_id"), F.length(original).alias("points"), digest(F.col(text)).alias("digest"), F.regexp_replace(original, SPACE, "").alias("body"))
        .select("doc_id", "points", "digest", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256"))
        .withColumn("slot", F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    index = saved(entries, "text-index")
    placed = index.join(F.broadcast(directory(index, bucket_rows)), "slot")  # at most 2 ** MAX_DEPTH rows
    chains = (
        placed.groupBy("bucket", "key", "text_sha256")
        .agg(F.min(F.struct((-F.col("points")).alias("order"), "doc_id", "row")).alias("best"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .select("text_sha256", F.col("best.doc_id").alias("best_id"), F.col("best.row").alias("best_row"), "size")
    )
    alone = F.col("best_row").isNull()
    return placed.join(chains, "text_sha256", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("best_row"))).alias("kept"), "text_sha256", "bucket", "digest",
    )


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_rows: int = 1_000_000) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, bucket``.

    Of equal texts the one with the most code points stays, then the smallest id.
    A null text counts as empty, and a null id as smaller than all others. Exactly
    one row of each group stays, also where ids repeat. Other columns are ignored.

    Copies are merged within each task before the shuffle, so a text with very
    many copies costs no more than one row per task.
    """
    return _decisions(docs, doc_id, text, bucket_rows).drop("digest")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    return kept_rows(docs, _decisions(docs, doc_id, text, 1_000_000), doc_id, text)
