"""A sparse ensemble of rules that scores text quality.

Trees of a gradient-boosted ensemble are taken apart: every path from the root
becomes a rule, a conjunction of bounds on text statistics. A lasso logistic
regression then weighs the rules and sets most weights to zero. What is left is
one Spark column expression over the statistics, so scoring needs no model file.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.llm.shared import in_training_part, saved, training_labels
from tableflow.llm.statistics import shares, text_statistics

Rule = tuple[tuple[str, str, float], ...]


def tree_rules(node, names: list[str], above: Rule = ()) -> set[Rule]:
    """The rules of all nodes below ``node``, as (feature, ``<=`` or ``>``, bound) parts."""
    if node.subtreeDepth() == 0:
        return {above} if above else set()
    feature, bound = names[node.split().featureIndex()], node.split().threshold()
    found = {above} if above else set()
    for child, side in ((node.leftChild(), "<="), (node.rightChild(), ">")):
        found |= tree_rules(child, names, tuple(sorted({*above, (feature, side, bound)})))
    return found


def rule_column(rule: Rule) -> Column:
    """1.0 where every part of the rule holds, else 0.0."""
    holds = F.lit(True)
    for feature, side, bound in rule:
        holds &= F.col(feature) <= bound if side == "<=" else F.col(feature) > bound
    return holds.cast("double")


def fit_rules(rows: DataFrame, names: list[str], trees: int = 20, depth: int = 3, penalty: float = 1e-3, seed: int = 5) -> Column:
    """Fit rules and weights to ``rows`` (features and ``label``); returns the score as a column expression.

    With one kind of label only, or none, every score is that label, or 0.5.
    """
    kinds = [r[0] for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return F.lit(float(kinds[0]) if kinds else 0.5)
    points = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7, minInfoGain=1e-4).fit(points)
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode"), names) for tree in boosted.trees)))
    if not rules:
        return rows.select(F.avg("label")).first()[0] * F.lit(1.0)
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(
        rows.select("label", *[rule_column(rule).alias(f"r{i}") for i, rule in enumerate(rules)])
    )
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(held.select("label", "features"))
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients):
        if weight:
            total += F.lit(float(weight)) * rule_column(rule)
    return 1 / (1 + F.exp(-total))


def quality_scores(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", threshold: float = 0.3, training_rows: int = 200_000,
) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    Only statistics of the text enter the score. The model learns from about
    ``training_rows`` labelled documents at most, none of them held out. A null
    text counts as empty and gets the score of an empty text.
    """
    names = list(shares())
    features = saved(text_statistics(docs, doc_id, text).select("doc_id", *[c.alias(n) for n, c in shares().items()]), "quality-features")
    known = training_labels(labels, label, training_rows).withColumnRenamed("doc_id", "_id")
    rows = saved(features.join(known, F.col("doc_id") == F.col("_id")).select("label", *names), "quality-training")
    score = fit_rules(rows, names)
    held_out = ~F.coalesce(in_training_part(F.col("doc_id")), F.lit(True))
    return features.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
