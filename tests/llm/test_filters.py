"""Quality, toxicity and URL filters: exact counts, and accuracy on held-out rows."""

import re
from collections import Counter

import numpy as np
import pytest

from tableflow.llm.jobs import URL_RULES, rule_verdicts, text_quality, text_toxicity
from tableflow.llm.quality_rules import IsolationForest, _expected_depth, keep_good_documents, quality_verdicts
from tableflow.llm.statistics import text_statistics
from tableflow.llm.toxicity import toxicity_scores
from tableflow.llm.quality_classifier import quality_scores
from tableflow.llm.url_filter import url_verdicts
from tableflow.sources.tables import load
from tests.helpers import data_dir

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_statistics_match_brute_force(spark, sf01):
    docs = load(spark, sf01, "documents").where("doc_id % 5 = 0")
    texts = {r.doc_id: r.text for r in docs.collect()} | {-1: None, -2: "", -3: " \n\n \n", -4: "a\na\n a\na\n\n", -5: "# é\u00a0b <|>\x0b" * 9}
    for r in text_statistics(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"))
        assert (r.n_repeat_words, r.n_dup_lines, r.n_lines) == (len(repeated), len(lines) - len(set(lines)), len(lines))


@pytest.mark.parametrize("job, label, share", [(text_quality, "quality", 0.97), (text_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, label, share):
    base = data_dir("sf0.1")
    labels = {r.doc_id: r[label] for r in load(spark, base, "labels").collect()}
    rows = [r for r in job(spark, base).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    for kind in (0, 1):
        own = [r.predicted == kind for r in rows if labels[r.doc_id] == kind]
        assert sum(own) / len(own) >= share - 0.1
    assert sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows) >= share


def test_verdicts_drop_junk_and_keep_good_documents(spark):
    base = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in load(spark, base, "labels").collect()}
    rows = [r for r in rule_verdicts(spark, base).collect() if r.doc_id in labels and not r.base_failed]
    good, bad = ([r.kept for r in rows if labels[r.doc_id] == k] for k in (1, 0))
    assert sum(good) / len(good) >= 0.98 and sum(bad) / len(bad) <= 0.2


def test_forest_counts_every_document(spark):
    """Path lengths against a plain count of all points in each node, of which there are more than the trees' samples could hold."""
    points = np.random.default_rng(3).random((3000, 2)) ** 2
    forest = IsolationForest(np.zeros(2), np.ones(2), trees=3, levels=4, seed=1)
    forest.learn(spark.createDataFrame(points.tolist(), "a double, b double").repartition(4), sample=8)
    for tree in range(3):
        inside = {0: points}
        for node in range(15):
            right = inside[node][:, forest.feature[tree, node]] > forest.split[tree, node]
            inside[2 * node + 1], inside[2 * node + 2] = inside[node][~right], inside[node][right]
        for leaf in range(16):
            path = [(leaf + 16 >> 4 - level) - 1 for level in range(5)]
            expected = [len(inside[node]) * 8 / 3000 for node in path]
            ends = next((level for level, n in enumerate(expected) if n <= 1), None)
            assert forest.depth[tree, leaf] == pytest.approx(4 + _expected_depth(expected[4]) if ends is None else ends)


def test_filters_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k", 1), (2, None, 1), (None, "", 1)], "doc_id long, text string, n_words long")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.kept for r in quality_verdicts(docs, labels).collect()} == {1: True, 2: False, None: False}
    assert [tuple(r) for r in keep_good_documents(docs, labels).collect()] == [(1, "a b c d e f g h i j k", 1)]
    assert {r.score for r in quality_scores(docs, labels).collect()} == {0.5}
    assert {r.score for r in toxicity_scores(docs, labels).collect()} == {0.0}
    for scores in (quality_verdicts, quality_scores, toxicity_scores):
        assert scores(docs.limit(0), labels).count() == 0


def test_url_rules_and_mined_combinations(spark):
    bad = [(f"http://s{i}.shop.test/ads/{i}", True) for i in range(20)]
    good = [(f"http://s{i}.shop.test/news/{i}", False) for i in range(20)] + [(f"http://s{i}.blog.test/ads/{i}", False) for i in range(25)]
    urls = {
        1: "HTTP://A.Example.NET/en/x?q#f", 2: "http://example.net/fr", 3: "http://example.net", 4: "x://b.ORG/fr/", 5: None, 6: "no scheme", 7: "http://badnet/en/",
        8: "http://new.shop.test/ads/7", 9: "http://new.shop.test/news/7", 10: "http://new.blog.test/ads/7", 11: "http://h?x://example.com/de/",
    }
    found = url_verdicts(
        spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, rule string"), spark.createDataFrame(bad + good, "url string, bad boolean"), URL_RULES, support=0.1, confidence=0.6
    )
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/fr", "net/", "block"), 3: ("example.net", "", None, "allow"),
        4: ("b.org", "/fr/", "org/fr/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("badnet", "/en/", None, "allow"),
        8: ("new.shop.test", "/ads/7", None, "block"), 9: ("new.shop.test", "/news/7", None, "allow"), 10: ("new.blog.test", "/ads/7", None, "allow"), 11: ("h", "", None, "allow"),
    }
