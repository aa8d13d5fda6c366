"""The class models of toxicity against a brute-force version. All texts are made up for the tests."""

import math
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tableflow.llm.toxicity import fit_expressions, toxicity_scores
from tableflow.llm.words import blocks, words


@pytest.fixture(scope="module")
def labelled():
    """Texts of ordinary words. In toxic ones the words "zig" and "zag", which all texts use, stand side by side."""
    rng = random.Random(5)
    out = []
    for i in range(300):
        text = [rng.choice("bdfgkl") + rng.choice(["a", "io", "ur", "É"]) + rng.choice(["b", "do", "f", "ga", "ku", "l"]) for _ in range(40)]
        for at in (5, 15, 25, 35):
            text[at : at + 2] = ["zig", "zag"] if i % 3 == 0 else ["zig", text[at], "zag"]
        out.append((i, " ".join(text) + rng.choice(["", ".", "!\n"]), None if i % 10 == 9 else int(i % 3 == 0)))
    return [*out, (300, None, 1), (301, "", 0), (302, "Zig", None)]


def _expressions(text):
    found = re.findall("[^\x00-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for at in range(len(found)):
        for order in (1, 2):
            if at + 1 >= order:
                first = at + 1 - order
                yield at, tuple(found[first : at + 1]), found[first - 1] if first else None


def test_evidence_matches_brute_force(spark, labelled):
    after, everywhere = ({}, {}), {}
    for _, text, label in labelled:
        for _, e, before in _expressions(text):
            everywhere[e] = everywhere.get(e, 0) + 1
            if label is not None:
                after[label].setdefault(e, set()).add(before)

    def likelihood(e, label):
        known = {k: len(v) for k, v in after[label].items() if len(k) == len(e)}
        shared = everywhere[e] / sum(n for k, n in everywhere.items() if len(k) == len(e))
        return (max(known.get(e, 0) - 1, 0) + len(known) * shared) / sum(known.values())

    ratio = {e: math.log(likelihood(e, 1) / likelihood(e, 0)) for e in everywhere}
    margin = math.log(sum(r[2] == 0 for r in labelled) / sum(r[2] == 1 for r in labelled))
    expected = {}
    for i, text, _ in labelled:
        places = {}
        for at, e, _ in _expressions(text):
            places[at] = max(places.get(at, -math.inf), ratio[e])
        expected[i] = sum(max(r - margin, 0) for r in places.values()) / math.sqrt(max(1, len(places)))

    model = fit_expressions(spark.createDataFrame([r[1:] for r in labelled], "text string, label int").repartition(5))
    (block,) = blocks(pa.array([r[1] for r in labelled]))
    assert dict(zip(expected, model.evidence(words(block, letters_only=True)))) == pytest.approx(expected)


def test_an_expression_of_ordinary_words_is_found(spark, labelled):
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in labelled], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    rows = [r for r in toxicity_scores(docs, labels).collect() if r.doc_id < 300]
    assert len(rows) == 300 and sum(r.held_out for r in rows) > 30
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in rows if r.held_out) >= 0.95 * sum(r.held_out for r in rows)
    assert all(r.score == 0 for r in toxicity_scores(docs, labels.where("toxic = 1")).collect())


def test_all_labelled_texts_are_learned_from(spark):
    """Each insult stands in two of 40 toxic texts, so it is known only if both count. Digits make the texts long."""
    letters = "bcdfghjklmnpqrstvwxz"
    ids = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5][:120]
    rows = [(i, f"so {a}a{b} " + (f"zug{letters[k // 2]}" if k < 40 else f"{b}o{a}"), int(k < 40)) for k, (i, a, b) in enumerate(zip(ids, letters * 6, "".join(c * 20 for c in letters)))]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    docs = texts.select("doc_id", F.concat("text", F.lit(" "), F.expr("repeat('0', 2000000)")).alias("text"))
    found = {r.doc_id: r.evidence > 0 for r in toxicity_scores(docs, texts.drop("text")).collect()}
    assert found == {i: bool(toxic) for i, _, toxic in rows}
