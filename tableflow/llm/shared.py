"""Intermediate tables in the shared folder, and the rule for what separates words."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.session import shared_root

SPACE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and read only the columns they use.
    """
    path = f"{shared_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def digest(text: Column) -> Column:
    """Tells texts apart; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


def kept_rows(docs: DataFrame, decisions: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows of ``docs`` that stay. ``decisions`` has ``doc_id, digest, kept`` for every row.

    Rows are known by id and text together. Where only some of the rows that
    share both stay, it is one of them, as nothing tells them apart. The decisions
    grow with the documents, so they are never broadcast.
    """
    known = decisions.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    changed = saved(known.agg(F.count_if("kept").alias("_stay"), F.count(F.lit(1)).alias("_rows")).where("_stay < _rows"), "dropped-rows").hint("merge")
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (digest(F.col(text)) == F.col("_digest"))
    repeated = docs.join(changed.where("_stay > 0"), same).dropDuplicates(["_id", "_digest"]).select(*docs.columns)
    return docs.join(changed, same, "left_anti").union(repeated)


def in_training_part(doc_id: Column, folds: int = 5) -> Column:
    """Whether a labelled row may be learned from; rows of the remaining fold are held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != 0


def training_labels(labels: DataFrame, label: str, most_rows: int | None = None, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, label`` of the rows a model may learn from: all, or about ``most_rows`` at most, picked by a hash of the id.

    Rows without id or label are left out. An id that repeats counts once, with its largest label.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & in_training_part(F.col(doc_id)))
    each = usable.groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("label"))
    if most_rows is None:
        return each
    parts = 1_000_000
    share = min(1.0, most_rows / max(1, each.count()))
    return each.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < int(share * parts))
