"""Packing, length totals and source mixing. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableflow.llm.length_histogram import context_totals, encoded_lengths
from tableflow.llm.packing import OpenBins, pack_documents
from tableflow.llm.source_mix import _shuffled, mix_summary, mixed_documents

TEXTS = [None, "", " ", "It's 12 o'clock,\n\n  isn't it?", "héé ñandú ß 漢字 🙂", "<|endoftext|> as text", "one  <|endoftext|>\n two<|endoftext|><|endoftext", "word " * 900, "a" * 3000, "x1 " * 1500, "tab\tand\r\nfeed"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 4 else None, 0) for i, t in enumerate(TEXTS * 5)], "doc_id long, text string, source string, size long")


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS * 5)}


def test_packing_is_gapless_and_keeps_every_token(docs, ids):
    rows = pack_documents(docs, capacity=512).collect()
    places, pieces = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, {})[r.piece] = r
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    for i, expected in ids.items():
        expected, at = [*expected, 0], 0
        for n in range(len(pieces[i])):
            r = pieces[i][n]
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(expected[at : at + r.length], dtype="<u4").tobytes())
            assert r.length == 512 or n == 0
            at += r.length
        assert at == len(expected) and (len(expected) > 512 or len(pieces[i]) == 1)


def test_best_fit_takes_the_fullest_bin_that_fits_and_closes_the_fullest():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 2, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (2, 8), (0, 6)]
    bins = OpenBins(10, 1)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (0, 6), (2, 0)]


def test_context_totals_match_brute_force(docs, ids):
    lengths = [len(i) for i in ids.values()]
    rows = context_totals(encoded_lengths(docs), group=100).collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        assert r.tokens_kept == sum(min(n, r.length) for n in lengths) and r.tokens == sum(lengths)
        assert r.documents_within == sum(n <= r.length for n in lengths) == len(lengths) - r.documents_cut


def test_mix_meets_its_targets_and_repeats_exactly(spark):
    sizes = {"a": 400, "b": 9000, "c": 3000, "d": 50, None: 3000}
    rows = [(n * 1000 + i, "w " * (10 + i % 7), s, 1) for n, (s, words) in enumerate(sizes.items()) for i in range(words // 13)] + [(99999, None, "e", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    found = mix_summary(docs, block_words=8).collect()
    total, held, target = sum(r.size for r in found), {}, {}
    for r in found:
        held[r.source] = r.source_size
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(["a", "b", "c", "d", "e", None])}
    target = {s: total * w / sum(weight.values()) for s, w in weight.items()}
    while over := {s for s in target if target[s] > 3 * held[s] + 1e-6}:
        excess = sum(target[s] - 3 * held[s] for s in over)
        free = {s for s in target if target[s] < 3 * held[s] - 1e-6}
        share = excess / sum(weight[s] for s in free)
        target = {s: 3.0 * held[s] if s in over else target[s] + (share * weight[s] if s in free else 0) for s in target}
    taken = dict.fromkeys(target, 0)
    for r in found:
        assert r.target == pytest.approx(target[r.source]) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)
    assert {(r.doc_id, r.taken) for r in mix_summary(docs.repartition(5), block_words=8).collect()} == {(r.doc_id, r.taken) for r in found}
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns and sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_mixed_passages_are_unbroken_parts_of_their_documents(spark):
    texts = {i: "".join(f"{i}-{k}" + "\n\t  "[k % 4] * (1 + k % 3) for k in range(5 + i * 7 % 90)) for i in range(80)} | {80: None, 81: " \n", 82: "  only  "}
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, source string")
    mixed, taken = mixed_documents(docs, block_words=8).collect(), {r.doc_id: r.taken for r in mix_summary(docs, block_words=8).collect()}
    drawn = dict.fromkeys(texts, 0)
    for r in mixed:
        assert r.text in texts[r.doc_id] and (r.text == texts[r.doc_id] or r.text == r.text.strip())
        drawn[r.doc_id] += len(r.text.split())
    assert drawn == taken and any(r.text != texts[r.doc_id] for r in mixed)


def test_shuffled_block_numbers(spark):
    for n in (1, 2, 8, 1000):
        rows = spark.range(n).select(_shuffled(F.col("id"), F.lit(n).cast("long"), F.lit(3)), _shuffled(F.col("id"), F.lit(n).cast("long"), F.lit(4))).collect()
        assert sorted(r[0] for r in rows) == sorted(r[1] for r in rows) == list(range(n))
    assert abs(np.corrcoef([r[0] for r in rows], range(n))[0, 1]) < 0.15 and sum(r[0] == r[1] for r in rows) < 10
    assert len({rows[i + 1][0] - rows[i][0] for i in range(n - 1)}) > 500  # no fixed stride


def test_empty_tables(docs):
    none = docs.limit(0)
    assert pack_documents(none).count() == context_totals(encoded_lengths(none)).count() == mix_summary(none).count() == mixed_documents(none).count() == 0
