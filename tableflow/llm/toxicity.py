"""Toxicity from class-conditional Kneser-Ney models of short expressions.

An expression is one word, or two words in a row. Its probability in the toxic
and in the ordinary class comes from its continuations: how many different
words it follows there. What a few copied texts repeat has one continuation
however often it occurs, while an insult turns up after many words. Each class
gives up a discount of one continuation per expression, and the mass goes to a
backoff distribution from the expression counts of all documents, which both
classes share. An expression that is rare in both classes thereby has nearly the
same probability in each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.shared import in_training_part, saved, training_labels
from tableflow.llm.words import Words, blocks, words

ORDERS = (1, 2)
MARK = 28  # bits of a pair's code that tell its first word
BROADCAST_LABELS = 2_000_000  # up to so many labels go to the texts; beyond, both are shuffled


def expressions(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its code, the code of the pair that it ends, and a mark of the word before that pair.

    A pair's code is that of its last word, with a mark of the first one in the lowest
    ``MARK`` bits. The first word of a text ends no pair: these bits are 0 there.
    A mark is 0 where there is no word.
    """
    marks = np.maximum(found.codes >> np.uint64(64 - MARK), np.uint64(1))
    starts = found.first[:-1][found.counts() > 0]
    first, before = np.zeros_like(marks), np.zeros_like(marks)
    first[1:] = marks[:-1]
    first[starts] = 0
    before[1:] = first[:-1]
    before[starts] = 0
    single = found.codes >> np.uint64(MARK) << np.uint64(MARK)
    return single, single | first, before


def continuations(texts: DataFrame) -> DataFrame:
    """``words, code, toxic, ordinary``: how many different words each expression follows in a class.

    ``texts`` has ``text`` and ``label``, 1 for toxic and 0 for ordinary. All runs of
    three words are told apart once, next to the others that end in the same pair.
    The pairs then give the counts of single words.
    """

    def follow(batches):
        for batch in batches:
            labels, codes, befores = batch.column(1).to_numpy(), [], []
            for block in blocks(batch.column(0)):
                found = words(block, letters_only=True)
                _, pair, before = expressions(found)
                codes.append(pair.view(np.int64))
                befores.append((before.astype(np.int32) << 1) + labels[block.rows][found.rows()].astype(np.int32))
            if codes:
                code, before = np.concatenate(codes), np.concatenate(befores)
                order = np.lexsort((before, code))
                code, before = code[order], before[order]
                new = np.ones(len(code), dtype=bool)
                new[1:] = (code[1:] != code[:-1]) | (before[1:] != before[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(code[new]), pa.array(before[new])], names=["code", "before"])

    different = texts.select("text", "label").mapInArrow(follow, "code long, before int").repartition("code").distinct()
    toxic = F.col("before").bitwiseAND(1) == 1
    pairs = saved(different.groupBy("code").agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("ordinary")), "expression-pairs")
    first = F.col("code").bitwiseAND((1 << MARK) - 1)
    single = pairs.groupBy((F.col("code") - first).alias("code")).agg(*[F.count_if(F.col(c) > 0).alias(c) for c in ("toxic", "ordinary")])
    return saved(single, "expression-words").select(F.lit(1).alias("words"), "*").union(pairs.where(first != 0).select(F.lit(2), "*"))


def look_up(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` has one of the sorted ``codes``, and which one."""
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    where = np.flatnonzero(codes[at] == wanted)
    return where, at[where]


def occurrences(texts: DataFrame, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each of the sorted ``codes`` occurs in all texts, and the number of all expressions by their number of words."""

    def count(batches):
        known, every = np.zeros(len(codes), dtype=np.int64), np.zeros(len(ORDERS) + 1, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                single, pair, _ = expressions(words(block, letters_only=True))
                for order, seen in zip(ORDERS, (single, pair[pair != single])):
                    np.add.at(known, look_up(codes, seen)[1], 1)
                    every[order] += len(seen)
        found = np.concatenate([known, every])
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["at", "n"])

    total = texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(codes) + len(ORDERS) + 1, dtype=np.int64)
    found[total["at"].to_numpy()] = total["n"].to_numpy()
    return found[: len(codes)], found[len(codes) :]


@dataclass
class ExpressionModel:
    """Log-likelihood ratios of the toxic to the ordinary class.

    ``margin`` is the logarithm of the odds that a labelled text is ordinary.
    ``codes`` are sorted and hold the expressions whose ``ratios`` can exceed it. For
    an expression that follows no two words in a class the discount leaves only the
    shared backoff, which cancels out: its ratio is that of the two backoff weights,
    in ``rest`` by number of words.
    """

    codes: np.ndarray
    ratios: np.ndarray
    rest: np.ndarray
    margin: float

    def evidence(self, found: Words) -> np.ndarray:
        """Per text: how far the toxic likelihood outweighs the ordinary one, over the square root of the number of words.

        Of the expressions that end at a word, the one that speaks most for the toxic
        class tells. It counts by as much as its ratio exceeds the margin, so that a
        long ordinary text cannot hide an insult.
        """
        single, pair, _ = expressions(found)
        ratio = np.full(len(single), self.rest[1])
        where, at = look_up(self.codes, single)
        ratio[where] = self.ratios[at]
        of_pair = np.where(pair != single, self.rest[2], -np.inf)
        where, at = look_up(self.codes, pair)
        of_pair[where] = self.ratios[at]
        total = np.bincount(found.rows(), weights=np.maximum(np.maximum(ratio, of_pair) - self.margin, 0), minlength=len(found.first) - 1)
        return total / np.sqrt(np.maximum(found.counts(), 1))


def fit_expressions(texts: DataFrame, everywhere: DataFrame | None = None) -> ExpressionModel | None:
    """Fit both class models to all labelled texts.

    ``texts`` has ``text`` and ``label``, which is null where the classes may not learn
    from a text. The shared counts come from the texts of ``everywhere``, by default
    the same ones. Spark counts all expressions; only those that can speak for the
    toxic class by more than the margin come to the driver and go to every task.
    Without texts of both classes, or without such an expression, there is no model.
    """
    labelled = texts.where("label in (0, 1)")
    toxic, ordinary = labelled.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not toxic or not ordinary:
        return None
    margin = float(np.log(ordinary / toxic))
    counts = continuations(labelled)
    classes = ("toxic", "ordinary")
    sums = counts.groupBy("words").agg(*[F.sum(c).alias(f"all_{c}") for c in classes], *[F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in classes]).collect()
    if len(sums) < len(ORDERS) or not all(all(row) for row in sums):
        return None
    continued, kinds = ({c: np.ones(len(ORDERS) + 1) for c in classes} for _ in range(2))
    for row in sums:
        for c in classes:
            continued[c][row["words"]], kinds[c][row["words"]] = row[f"all_{c}"], row[f"kinds_{c}"]
    rest = np.log(kinds["toxic"] / continued["toxic"]) - np.log(kinds["ordinary"] / continued["ordinary"])
    # The backoff only draws a ratio towards the rest, so where that is below the margin the discounted counts alone must exceed it.
    telling = F.lit(False)
    for order in ORDERS:
        weight = float(np.exp(margin) * continued["toxic"][order] / continued["ordinary"][order])
        exceeds = F.col("toxic") - 1 > weight * F.greatest(F.col("ordinary") - 1, F.lit(0))
        telling |= (F.col("words") == order) & (exceeds if rest[order] <= margin else F.expr("toxic > 1 or ordinary > 1"))
    known = counts.where(telling).toArrow()
    if not known.num_rows:
        return None
    codes = known["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    codes, length = codes[order], known["words"].to_numpy()[order]
    found, every = occurrences(texts if everywhere is None else everywhere, codes)
    shared = found / every[length]
    likelihood = {c: (np.maximum(known[c].to_numpy()[order] - 1, 0) + kinds[c][length] * shared) / continued[c][length] for c in classes}
    return ExpressionModel(codes, np.log(likelihood["toxic"] / likelihood["ordinary"]), rest, margin)


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", threshold: float = 0.5,
) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted, evidence``.

    A logistic curve fitted to the labelled rows turns ``evidence`` (see
    ``ExpressionModel``) into ``score``. The classes and the curve learn from every
    labelled row that is not held out, and the shared counts cover all documents.
    Null and empty texts have no evidence. Where there is no model, all scores are 0.
    """
    known = saved(training_labels(labels, label), "toxicity-labels")
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    small = known.count() <= BROADCAST_LABELS
    model = fit_expressions(chosen.join(F.broadcast(known) if small else known, "doc_id").select("text", "label"), chosen)

    def weigh(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                evidence = model.evidence(words(block, letters_only=True)) if model else np.zeros(len(block))
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows], pa.array(evidence)], names=["doc_id", "evidence"])

    weighed = saved(chosen.mapInArrow(weigh, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, evidence double"), "toxicity-evidence")
    held_out = ~F.coalesce(in_training_part(F.col("doc_id")), F.lit(True))
    score = F.lit(0.0)
    if model:
        points = VectorAssembler(inputCols=["evidence"], outputCol="features")
        curve = LogisticRegression(regParam=1e-5).fit(points.transform(weighed.join(known, "doc_id")).select("label", "features"))
        score = 1 / (1 + F.exp(-(F.lit(float(curve.intercept)) + F.lit(float(curve.coefficients[0])) * F.col("evidence"))))
    return weighed.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"), "evidence")
