"""Token totals for every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableflow.llm.tokens import Encoder, read_vocabulary


def encoded_lengths(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``length, documents``: how many documents have each token count. A null text has no tokens."""
    encoder = Encoder(read_vocabulary(vocabulary))

    def count(batches):
        lengths: Counter[int] = Counter()
        for batch in batches:
            lengths.update(len(encoder(t.as_py())) for t in batch.column(0))
        yield pa.RecordBatch.from_pydict({"length": pa.array(lengths.keys(), pa.int64()), "documents": pa.array(lengths.values(), pa.int64())})

    partial = docs.select(F.col(text).cast("string")).mapInArrow(count, "length long, documents long")
    return partial.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame, group: int = 1024) -> DataFrame:
    """What a context limit of each occurring length would keep. One row per length:

    - ``documents``: documents of exactly this length;
    - ``documents_within`` and ``quantile``: documents that fit whole, and their share of all;
    - ``documents_cut``: longer ones, which the limit would cut;
    - ``tokens_kept``: tokens left when longer documents are cut at the limit;
    - ``tokens``: tokens of all documents, without any limit.

    Sums run over groups of ``group`` lengths first and then inside each group,
    so no task orders the whole histogram. An empty table gives no rows.
    """
    counted = histogram.withColumn("slot", F.floor(F.col("length") / group)).withColumn("held", F.col("length") * F.col("documents"))
    slots = counted.groupBy("slot").agg(F.sum("documents").alias("documents"), F.sum("held").alias("held"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    slots = slots.select(
        "slot", F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("documents_before"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("held_before"),
        F.sum("documents").over(everything).alias("all_documents"), F.sum("held").over(everything).alias("tokens"),
    )
    up_to = Window.partitionBy("slot").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    within = F.col("documents_before") + F.sum("documents").over(up_to)
    held = F.col("held_before") + F.sum("held").over(up_to)
    return (
        counted.join(slots.withColumnRenamed("slot", "_slot"), F.col("slot") == F.col("_slot"))
        .select("length", "documents", within.alias("documents_within"), held.alias("_held"), "all_documents", "tokens")
        .select(
            "length", "documents", "documents_within", (F.col("documents_within") / F.col("all_documents")).alias("quantile"),
            (F.col("all_documents") - F.col("documents_within")).alias("documents_cut"),
            (F.col("_held") + F.col("length") * (F.col("all_documents") - F.col("documents_within"))).alias("tokens_kept"), "tokens",
        )
    )
