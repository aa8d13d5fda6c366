"""Deduplication against brute-force versions. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F

from tableflow.llm.components import components
from tableflow.llm.exact_dedup import directory, drop_exact_duplicates, exact_duplicates
from tableflow.llm.near_dedup import bucket_members, drop_near_duplicates, links_between, near_duplicates, similar_components, undecided
from tableflow.llm.passage_dedup import WINDOW, drop_repeated_passages

SCHEMA = "doc_id long, text string, kept string, key long"  # two columns clash with names the operators use


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "é", "io", "ur", "est")]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage = text(45)
    base = text(300)
    out = [text(rng.randint(1, 200)) for _ in range(40)]
    out += [f"{text(15)}\n{passage} {text(9)}" for _ in range(8)] + [passage, base, base, base.replace(" ", "\n"), base.replace(" ", "\u00a0", 1)]
    for _ in range(12):
        changed = base.split()
        for _ in range(rng.choice([1, 2, 3, 9, 30])):
            changed[rng.randrange(len(changed))] = "new"
        out.append(" ".join(changed))
    out += [None, "", " \t\n", "one", "one", "a b c d", "la " * 90, text(5000), ("x y z\n" * 40)]
    return list(enumerate(out, 1))


def test_exact_duplicates_match_brute_force(spark, corpus):
    groups = {}
    for i, t in corpus:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    rows = exact_duplicates(frame(spark, corpus), bucket_rows=8).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected
    assert len(rows) == len(corpus) and len({r.bucket for r in rows}) > 4
    left = drop_exact_duplicates(frame(spark, corpus))
    assert left.columns == ["doc_id", "text", "kept", "key"] and left.count() == len(groups)


def test_directory_doubles_only_where_a_bucket_is_too_full(spark):
    keys = spark.createDataFrame([(0,)] * 10 + [(1,)] * 10 + [(4095,)] * 3, "slot int")
    assert dict(map(tuple, directory(keys, 12).collect())) == {0: "12/0", 1: "12/1", 4095: "1/1"}


def test_repeated_passages_match_brute_force(spark, corpus):
    seen, expected = set(), {}
    for i, t in corpus:
        words = (t or "").encode().split()
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k : k + WINDOW])
            if window in seen:
                gone.update(range(k, k + WINDOW))
            seen.add(window)
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    for shard_bytes in (1 << 12, 1 << 30):
        rows = drop_repeated_passages(frame(spark, corpus), shard_bytes=shard_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected


def test_near_duplicates_match_brute_force(spark, corpus):
    bags = {}
    for i, t in corpus:
        w = (t or "").encode().split()
        bags[i] = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) if len(w) >= 5 else Counter([tuple(w)])
    name = {i: i for i in bags}
    for a in bags:
        for b in bags:
            both = sum((bags[a] & bags[b]).values())
            if a < b and both >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - both) and name[a] != name[b]:
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {i: new if n == old else n for i, n in name.items()}
    rows = near_duplicates(frame(spark, corpus)).collect()
    assert {r.doc_id: r.class_id for r in rows} == name
    assert {r.doc_id: r.class_size for r in rows} == {i: list(name.values()).count(n) for i, n in name.items()}
    assert drop_near_duplicates(frame(spark, corpus)).count() == len(set(name.values()))


def test_registers_are_not_shuffled_once_per_band(spark):
    texts = spark.createDataFrame([(1, [7, 8], b"abcd"), (2, [7, 9], b"abef"), (3, [5, 8], b"ghcd"), (4, [8, 7], b"ijkl")], "id long, bands array<long>, marks binary")
    members = bucket_members(texts, rows=2)
    found = {(r.id, r.band, bytes(r.place), bytes(r.marks)) for r in members.collect()}
    assert found == {(1, 0, b"cdabcd", b"abcd"), (2, 0, b"efabef", b"abef"), (1, 1, b"abcd", b"abcd"), (3, 1, b"ghcd", b"ghcd")}
    plan = members._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [part for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
    by_bucket = [part for part in shuffles if "hashpartitioning(bucket#" in part]
    assert by_bucket and not any("marks#" in part for part in by_bucket)


def test_a_link_behind_better_looking_partners_is_found(spark):
    words = [f"w{i}" for i in range(100)]
    texts = {1: words, 2: words[:50], 3: [*words[:95], "x"], 4: words[50:]}
    marks = {1: [0] * 125, 2: [0] * 120 + [1] * 5, 3: [0] * 100 + [2] * 25, 4: [0] * 95 + [3] * 5 + [2] * 25}  # 1 looks most like 2, and 3 like 4
    members = spark.createDataFrame([(7, b"", i, 0, bytes(m)) for i, m in marks.items()], "bucket long, place binary, id long, band int, marks binary")
    bodies = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "id long, text string")
    assert dict(map(tuple, similar_components(members, bodies, 0.8, 125, 5).collect())) == {1: 1, 2: 2, 3: 1, 4: 4}


def test_links_in_cells_join_what_all_pairs_would(spark):
    random.seed(2)
    texts = {}
    for i in range(60):  # six families, each a chain of small changes, cut where one is large
        words = texts[i - 6].split() if i >= 6 else [f"{i}-{k}" for k in range(80)]
        for k in random.sample(range(80), 1 if i % 5 else 40):
            words[k] = f"{i}new{k}"
        texts[i] = " ".join(words)
    bags = {i: Counter(zip(*[t.split()[k:] for k in range(5)])) for i, t in texts.items()}
    part = {i: i // 12 * 12 if i < 24 else i for i in texts}  # some are joined already
    alike = [(a, b) for a in texts for b in texts if a < b and a % 2 == b % 2 and sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values())]
    assert len(alike) > 30

    def joined(links):
        name = dict(part)
        for a, b in links:
            name = {i: name[a] if n == name[b] else n for i, n in name.items()}
        return {frozenset(i for i in name if name[i] == n) for n in name.values()}

    members = spark.createDataFrame([(i % 2, i, p, 0, bytes(10)) for i, p in part.items()], "bucket long, id long, component long, band int, marks binary")
    bodies = spark.createDataFrame(list(texts.items()), "id long, text string")
    for side in (4, 100):
        links = [tuple(r) for r in links_between(undecided(members, 5, 0.6, side), bodies, 0.8, 5, 0.6).collect()]
        assert joined(links) == joined(alike) and all((min(p), max(p)) in alike for p in links)
        assert side == 4 or len(links) < len(texts) - 2
    elsewhere = members.withColumn("band", F.lit(1))  # the pairs already share an earlier band
    assert undecided(elsewhere, 5, 0.6).count() == 0


def test_components_of_a_long_chain_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(101, 100), (100, 102), (102, 101), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100}


def test_empty_tables_and_null_ids(spark):
    none = frame(spark, [])
    assert exact_duplicates(none).count() == near_duplicates(none).count() == drop_repeated_passages(none).count() == 0
    odd = frame(spark, [(None, "a b c"), (None, None), (5, "a b c"), (5, "a b c")])
    assert exact_duplicates(odd).count() == near_duplicates(odd).count() == drop_repeated_passages(odd).count() == 4


def test_rows_with_repeated_or_null_ids_are_dropped_one_by_one(spark):
    rows = [(3, "abc"), (5, "abc"), (5, "unique"), (5, "unique"), (None, "abc"), (None, "other"), (None, "other"), (7, None), (7, "")]
    left = sorted(((r.doc_id or 0, r.text or "") for r in drop_exact_duplicates(frame(spark, rows)).collect()))
    assert left == [(0, "abc"), (0, "other"), (5, "unique"), (7, "")]
    left = sorted(((r.doc_id or 0, r.text or "") for r in drop_near_duplicates(frame(spark, rows)).collect()))
    assert left == [(0, "abc"), (0, "other"), (0, "other"), (3, "abc"), (5, "unique"), (7, "")]
