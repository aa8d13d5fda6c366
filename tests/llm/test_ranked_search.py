"""Ranked search against a plain scoring of every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from tableflow.llm.ranked_search import ranked_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def found_terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def brute_force(docs, queries, k):
    counts = [(i, Counter(found_terms(t))) for i, t in docs]
    n, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(queries):
        scored = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in found_terms(text) if c[t]
            )
            if score > 0:
                scored.append((-score, -1 if i is None else i))
        out += [(item, rank, None if i == -1 else i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def corpus():
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünder", "ÆON", "x9", "über"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(random.choices(vocabulary, weights, k=random.choice([1, 5, 40, 300])))) for i in range(900)]
    docs += [(i + 900, docs[i][1]) for i in range(50)] + [(5000, None), (5001, ""), (5002, "--- !?"), (None, "w1 w2, w3-W3"), (7, "w4 w4 w4")]
    queries = [(i, "; ".join(random.choices(vocabulary, weights, k=12))) for i in range(40)]
    return docs, queries + [queries[0], (100, None), (101, ""), (102, "absent words"), (103, "W0"), (None, "w5 w5")]


@pytest.mark.parametrize("k,at_once", [(10, 10_000), (3, 7)])
def test_equals_plain_scoring(spark, corpus, k, at_once):
    docs, queries = corpus
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")  # several segments in each task
    try:
        table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
        asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
        found = ranked_documents(table, asked, k, queries_at_once=at_once)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert rows(found) == brute_force(docs, queries, k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    queries = spark.createDataFrame(corpus[1], "item_id long, text string")
    assert ranked_documents(docs.limit(0), queries).count() == 0
    assert ranked_documents(docs, queries.limit(0)).count() == 0
