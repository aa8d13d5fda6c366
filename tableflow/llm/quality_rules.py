"""Quality rules backed by an isolation forest over the rules' statistics.

Two fixed rules reject very short and very repetitive texts. For the others an
isolation forest measures how few random splits set a document apart. All documents
are counted in each tree; the threshold on the path length comes from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tableflow.llm.shared import saved, training_labels
from tableflow.llm.statistics import shares, text_statistics

BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
BINS = 1000


def _expected_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` points."""
    n = np.maximum(np.asarray(n, dtype=float), 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Complete random trees kept as arrays in heap order, and the path length to each leaf.

    Splits are drawn from the whole box between ``low`` and ``high``, not only
    from where documents lie. A document unlike all others then comes to an
    empty corner of the box after a short path, even when many are alike.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, trees: int, levels: int, seed: int):
        random = np.random.default_rng(seed)
        self.levels, features, splits = levels, [], []
        low, high = (np.tile(edge, (trees, 1, 1)) for edge in (low, high))
        for level in range(levels):
            feature = random.integers(low.shape[2], size=(trees, 2**level))
            at = (*np.indices(feature.shape), feature)
            split = random.uniform(low[at], high[at])
            left_high, right_low = high.copy(), low.copy()
            left_high[at] = right_low[at] = split
            low, high = (np.stack(pair, axis=2).reshape(trees, 2 ** (level + 1), -1) for pair in ((low, right_low), (left_high, high)))
            features.append(feature)
            splits.append(split)
        self.feature, self.split = np.concatenate(features, axis=1), np.concatenate(splits, axis=1)
        self.depth, self.usual = np.zeros((trees, 2**levels)), 1.0

    def leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf of every point."""
        rows = np.arange(len(points))
        for feature, split in zip(self.feature, self.split):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.levels):
                node = 2 * node + 1 + (points[rows, feature[node]] > split[node])
            yield node - len(feature)

    def learn(self, rows: DataFrame, sample: int) -> None:
        """Set the path lengths from all ``rows``, which hold one column per feature.

        A path ends where, of ``sample`` rows, no more than one is expected. That is the
        path length in a tree of so many points, without the chance of drawing them.
        """

        def count(batches):
            held = np.zeros(self.depth.shape, dtype=np.int64)
            for batch in batches:
                for tree, leaf in enumerate(self.leaves(_values(batch.columns))):
                    held[tree] += np.bincount(leaf, minlength=held.shape[1])
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held.ravel()[at])], names=["at", "n"])

        total = rows.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()  # at most one row per leaf
        held = np.zeros(self.depth.size)
        held[total["at"].to_numpy()] = total["n"].to_numpy()
        held = held.reshape(self.depth.shape)
        n = held[0].sum()
        held *= min(sample, n) / max(n, 1)
        depth = self.levels + _expected_depth(held)
        for level in reversed(range(self.levels)):
            below = (len(held), 2**level, -1)
            depth = np.where(held.reshape(below).sum(axis=2, keepdims=True) <= 1 + 1e-9, level, depth.reshape(below)).reshape(held.shape)
        self.depth, self.usual = depth, float(_expected_depth(sample)) or 1.0

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; documents that few splits isolate come near 1."""
        total = np.zeros(len(points))
        for depth, leaf in zip(self.depth, self.leaves(points)):
            total += depth[leaf]
        return 2.0 ** (-total / len(self.depth) / self.usual)


def _values(columns: list[pa.Array]) -> np.ndarray:
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])


def _features() -> dict[str, Column]:
    chosen = shares()
    capped = {n: F.least(chosen[n], F.lit(1.0)) for n in ("symbols", "marks", "upper", "digits", "dup_words")}
    return capped | {"word_length": chosen["word_length"]}


def calibrated_limit(bins: list[tuple[int, int, int]], good_weight: float) -> int:
    """The last bin to keep, from rows (bin, good documents, bad documents).

    It gives the best balance of the share of bad documents rejected against
    ``good_weight`` times the share of good ones lost; all stay if none pays.
    """
    bins = sorted(bins)
    good, bad = max(1, sum(b[1] for b in bins)), max(1, sum(b[2] for b in bins))
    best, limit, gain = 0.0, BINS, 0.0
    for (before, _, _), (_, g, b) in zip(bins[-2::-1], bins[:0:-1]):
        gain += b / bad - good_weight * g / good
        if gain > best:
            best, limit = gain, before
    return limit


@dataclass
class Verdicts:
    """A fitted forest, if there was anything to learn from, and the last anomaly bin to keep, if labels set one."""

    forest: IsolationForest | None
    limit: int | None

    def judge(self, counts: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly`` and ``kept`` to the counts of ``text_statistics``."""
        features = {f"f_{n}": c for n, c in _features().items()}
        forest, size = self.forest, len(features)

        def score(batches):
            for batch in batches:
                values = _values(batch.columns[-size:])
                anomaly = forest.anomaly(values) if forest else np.zeros(len(values))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-size], pa.array(anomaly)], names=[*batch.schema.names[:-size], "anomaly"])

        schema = StructType([*counts.schema.fields, StructField("anomaly", DoubleType())])
        scored = counts.select("*", *[c.alias(n) for n, c in features.items()]).mapInArrow(score, schema)
        typical = F.floor(F.col("anomaly") * BINS) <= self.limit if self.limit is not None else F.lit(True)
        return scored.withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("kept", ~F.col("base_failed") & typical)


def fit_verdicts(
    counts: DataFrame, labels: DataFrame, label: str = "quality", trees: int = 200, sample: int = 256, levels: int = 10,
    good_weight: float = 20.0, seed: int = 11,
) -> Verdicts:
    """Fit the forest and its threshold to the counts of all documents.

    The forest learns from every document that passes the fixed rules and that
    ``labels`` calls good (from all that pass where none is). ``sample`` sets the
    number of documents that path lengths refer to. The threshold comes from all
    labelled rows, see ``calibrated_limit``; without labels the forest rejects nothing.
    """
    known = saved(training_labels(labels, label), "quality-labels").withColumnRenamed("doc_id", "_id")
    names = list(_features())
    passed = counts.where(f"not ({BASE_FAILED})")
    shaped = passed.select("doc_id", *[c.alias(n) for n, c in _features().items()])
    box = shaped.agg(*[F.min(n) for n in names], *[F.max(n) for n in names]).first()
    if box[0] is None:
        return Verdicts(None, None)
    good = shaped.join(known.where("label = 1"), F.col("doc_id") == F.col("_id"))
    forest = IsolationForest(np.array(box[: len(names)]), np.array(box[len(names) :]), trees, levels, seed)
    forest.learn((shaped if good.isEmpty() else good).select(*names), sample)
    judged = Verdicts(forest, None).judge(passed.join(known, F.col("doc_id") == F.col("_id")))
    bins = judged.groupBy(F.floor(F.col("anomaly") * BINS).cast("int")).agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).collect()  # at most BINS + 1 rows
    return Verdicts(forest, calibrated_limit([tuple(b) for b in bins], good_weight) if bins else None)


def quality_verdicts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``anomaly``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the fixed rules. ``options`` go to ``fit_verdicts``.
    """
    counts = saved(text_statistics(docs, doc_id, text), "text-statistics")
    return fit_verdicts(counts, labels, **options).judge(counts)


def keep_good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that the rules and the forest keep, with all their columns.

    Verdicts are made on the way, next to each document, so no text is shuffled.
    """
    verdicts = fit_verdicts(saved(text_statistics(docs, doc_id, text), "text-statistics"), labels, **options)
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("_document"), F.col(text).alias("_text"))
    return verdicts.judge(text_statistics(whole, "_document", "_text")).where("kept").select("doc_id.*")
