"""Ranked lexical search: the best documents for each of many queries.

Documents are indexed in segments, one per Arrow batch. A segment holds the
lengths of its documents and, for every term that a query asks for, the list of
documents with it. Each task searches its segments one after the other and keeps
the best documents per query, so later segments are mostly skipped.

Inside a segment a query's lists are read in two ways. Short lists are summed term
at a time into accumulators, which then act as one more list with a known highest
score. This list and the long ones are merged document at a time. Once enough good
documents are known, lists that cannot lift a document among them any more no
longer bring up candidates; they are only looked up where a candidate needs them.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableflow.llm.shared import saved
from tableflow.llm.words import Block, Words, blocks, words

SEGMENT = "doc_ids array<long>, documents long, length long, terms array<long>, sizes array<long>, lengths binary, docs binary, counts binary"
SEGMENT_ARROW = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("documents", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("lengths", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary()),
])
WINDOW = 4096  # documents merged at once
NO_ID = -(2**63)

# Terms are runs of letters, digits and all characters beyond ASCII, with A-Z in lower case.
_TERM = np.full(256, ord(" "), dtype=np.uint8)
_TERM[128:] = np.arange(128, 256)
for _kept in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz"):
    _TERM[list(_kept)] = list(_kept)
_TERM[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = list(b"abcdefghijklmnopqrstuvwxyz")

Postings = tuple[np.ndarray, np.ndarray]  # document numbers in ascending order, and their scores


def terms(block: Block) -> Words:
    return words(Block(block.rows, _TERM[block.data], block.offsets))


def index_segments(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Segments of ``docs`` (``doc_id, text``) with the postings of ``vocabulary``, sorted codes of terms."""

    def build(batches):
        for batch in batches:
            lengths, keys = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
            for block in blocks(batch.column(1)):
                found = terms(block)
                lengths.append(found.counts().astype(np.int32))
                term = np.minimum(np.searchsorted(vocabulary, found.codes), len(vocabulary) - 1)
                known = vocabulary[term] == found.codes
                keys.append(term[known] * batch.num_rows + found.rows()[known] + block.rows.start)
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            term, doc = np.divmod(keys, max(1, batch.num_rows))
            held, sizes = np.unique(term, return_counts=True)
            lengths = np.concatenate(lengths)
            segment = {
                "doc_ids": batch.column(0).to_pylist(), "documents": int((lengths > 0).sum()), "length": int(lengths.sum()), "terms": held, "sizes": sizes,
                "lengths": lengths.tobytes(), "docs": doc.astype(np.int32).tobytes(), "counts": counts.astype(np.int32).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([segment], SEGMENT_ARROW)

    return docs.mapInArrow(build, SEGMENT)


def merge_lists(lists: list[Postings], ids: np.ndarray, best: Postings, k: int) -> Postings:
    """The ``k`` best documents of a segment and of ``best`` (ids and scores), equal scores by ascending id."""
    lists = sorted(lists, key=lambda postings: len(postings[0]))
    totals, held, short = np.zeros(len(ids), dtype=np.int64), 0, 0
    while short < len(lists) and held + len(lists[short][0]) <= len(ids) // 8:
        docs, scores = lists[short]
        totals[docs] += scores
        held, short = held + len(docs), short + 1
    summed = np.flatnonzero(totals)
    streams = [s for s in [(summed, totals[summed]), *lists[short:]] if len(s[0])]
    streams.sort(key=lambda s: int(s[1].max()))
    bounds = np.cumsum([int(s[1].max()) for s in streams])  # the most that a document can have from a stream and all before it
    for low in range(0, len(ids), WINDOW):
        least = int(best[1][-1]) if len(best[0]) == k else 1
        leading = int(np.searchsorted(bounds, least))
        if leading == len(streams):
            break
        total = np.zeros(min(WINDOW, len(ids) - low), dtype=np.int64)
        for docs, scores in streams[leading:]:
            a, b = np.searchsorted(docs, (low, low + len(total)))
            total[docs[a:b] - low] += scores[a:b]
        found = np.flatnonzero(total)
        for (docs, scores), bound in zip(streams[leading - 1 :: -1] if leading else [], bounds[leading - 1 :: -1]):
            found = found[total[found] + bound >= least]
            at = np.minimum(np.searchsorted(docs, found + low), len(docs) - 1)
            there = docs[at] == found + low
            total[found[there]] += scores[at[there]]
        found = found[total[found] >= least]
        if len(found):
            both = np.concatenate([best[0], ids[found + low]]), np.concatenate([best[1], total[found]])
            order = np.lexsort((both[0], -both[1]))[:k]
            best = both[0][order], both[1][order]
    return best


def ranked_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", queries_at_once: int = 10_000,
) -> DataFrame:
    """The ``k`` best documents of every query: ``<query_id>, rank, doc_id, score``.

    A term weighs more the fewer documents hold it. A document scores more the
    more often it holds a term, less so if it is long; terms that a query repeats
    count again. Scores are whole numbers, so every run ranks alike.

    Only documents that score above 0 appear, equal scores by ascending id. Null
    and empty texts, queries too, have no terms and match nothing. Ids of documents
    are integers; a null one comes before all others. Rows that repeat an id are
    documents of their own; equal rows of ``queries`` are one query. Queries are
    searched in groups of about ``queries_at_once``, each in one pass over ``docs``.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    asked = queries.select(F.col(query_id).alias("_item"), F.col(query_text).cast("string").alias("_text")).where("_text is not null").distinct()
    asked = saved(asked.withColumn("_query", F.monotonically_increasing_id()), "search-queries")
    groups = max(1, -(-asked.count() // queries_at_once))
    found = None
    for group in range(groups):
        part = asked.where(F.pmod(F.xxhash64("_query"), F.lit(groups)) == group).select("_query", "_text").toArrow()  # about queries_at_once rows
        best = _search(texts, part.column("_query").to_pylist(), part.column("_text"), k)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked, F.col("query") == F.col("_query")).select(F.col("_item").alias(query_id), "rank", "doc_id", "score")


def _search(texts: DataFrame, numbers: list[int], queries: pa.ChunkedArray, k: int) -> DataFrame:
    """``query, doc_id, score``: per query, the best documents that each task found."""
    codes = [found.codes[a:b] for block in blocks(queries) for found in [terms(block)] for a, b in zip(found.first, found.first[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(1, dtype=np.uint64), *codes]))
    wanted = [np.unique(np.searchsorted(vocabulary, c), return_counts=True) for c in codes]
    segments = saved(index_segments(texts, vocabulary), "search-index")
    documents, length = segments.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    held = segments.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes")).collect()  # at most one row per term of the queries
    for term, size in held:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * size + 1)))

    def search(batches):
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in numbers]
        for batch in batches:
            for segment in batch.to_pylist():
                ids = np.array([NO_ID if i is None else i for i in segment["doc_ids"]], dtype=np.int64)
                lengths, docs, counts = (np.frombuffer(segment[c], dtype=np.int32).astype(np.int64) for c in ("lengths", "docs", "counts"))
                slowdown = 25 + 75 * lengths * documents // max(1, length)
                gains = 1_000_000_000 * counts // (1000 * counts + 8 * slowdown[docs])
                ends = np.zeros(len(vocabulary) + 1, dtype=np.int64)
                ends[np.array(segment["terms"], dtype=np.int64) + 1] = segment["sizes"]
                ends = np.cumsum(ends)
                for query, (own, repeats) in enumerate(wanted):
                    lists = [(docs[ends[t] : ends[t + 1]], gains[ends[t] : ends[t + 1]] * (weights[t] * n)) for t, n in zip(own, repeats) if ends[t] < ends[t + 1] and weights[t]]
                    best[query] = merge_lists(lists, ids, best[query], k)
        query = np.repeat(np.array(numbers, dtype=np.int64), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([np.zeros(0, dtype=np.int64), *[b[i] for b in best]]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

    return segments.select("doc_ids", "lengths", "terms", "sizes", "docs", "counts").mapInArrow(search, "query long, doc_id long, score long")
