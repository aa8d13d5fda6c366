"""License scan against a plain comparison of every block. All texts are made up for the test."""

import random
import re

import pytest

from tableflow.llm.license_scan import license_labels

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PHRASES = {"a b": "ab", "c d e": "cde", "f f": "ff"}
NOTICES = {"long": ["g h i j a c"], "other": ["k l m", "b e h k"]}


def brute_force(text, containment):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    shares = [(1.0, label) for _, label in places]
    for start in range(0, len(words), 6):
        block = set(words[start : start + 12])
        for label, texts in NOTICES.items():
            for notice in map(set, map(str.split, texts)):
                if len(notice & block) / len(notice) >= containment:
                    shares.append((len(notice & block) / len(notice), label))
    at, own = [i for i, _ in places], {label for _, label in places}
    return (
        len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(own)), ",".join(sorted({label for _, label in shares})),
        max([s for s, _ in shares], default=0.0),
    )


@pytest.mark.parametrize("containment", [0.6, 1.0])
def test_equals_comparing_every_block(spark, containment):
    random.seed(5)
    letters = "abcdefghijklm" + "xyz" * 4
    texts = [" ".join(random.choices(letters, k=random.choice([1, 3, 12, 13, 60]))) for _ in range(400)]
    texts += [None, "", "...", "A-B", "a b a b", "f f f", "C\nD,e", "é a b É", texts[0], "x " * 5000 + "a b"]
    table = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = license_labels(table, phrases=PHRASES, notices=NOTICES, containment=containment)
    expected = [(i // 2 or None, *brute_force(t, containment)) for i, t in enumerate(texts)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_common_notices(spark):
    texts = {
        1: "Released under the MIT License.", 2: "Licensed under the Apache License, Version 2.0", 3: "Licensed under CC BY-NC 4.0.",
        4: "This work is licensed under the GNU General Public License, version 3.", 5: "The license of the pilot is under review by the public office.",
        6: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in it.",
    }
    found = {r.doc_id: (r.base_labels, r.labels) for r in license_labels(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: ("mit", "mit"), 2: ("apache-2", "apache-2"), 3: ("cc-by-nc", "cc-by-nc"), 4: ("", "gpl"), 5: ("", ""), 6: ("", "mit")}


def test_empty_table(spark):
    assert license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0
