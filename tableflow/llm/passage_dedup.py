"""Removing passages that other documents, or the same one, already hold.

A word goes when a window of ``WINDOW`` words around it also starts earlier in
the corpus. Documents are dealt to shards, and the work runs in three steps:

1. Each shard finds the windows that repeat inside it, and asks about one
   occurrence of every other window. Questions travel by the smallest code of a
   five-word phrase in the window, which equal windows share; neighbours mostly
   share it too and travel as one run.
2. The owners of these phrases confirm which windows an earlier document holds.
3. Each shard compiles its confirmed passages into an Aho-Corasick automaton
   over words and streams all its documents through it to find every occurrence.

A shard asks about a passage once, however many of its documents hold it, and an
automaton never grows beyond its own shard's text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.words import blocks, covered, mix, span_codes, words

WINDOW, PHRASE = 20, 5
LONGEST = 64  # windows in one pattern; longer passages take several
MESSAGE = "bucket long, shard long, code binary, doc binary, start binary, size binary, window binary"


def _in_order(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _word_codes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, and the first word of each text."""
    codes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for block in blocks(texts):
        found = words(block)
        codes.append(found.codes)
        counts.append(found.counts())
    return np.concatenate(codes), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def _runs(*steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs in which every array of ``steps`` (next minus this) holds."""
    n = len(steps[0]) + 1
    starts = np.concatenate([[0], np.flatnonzero(~np.logical_and.reduce(steps)) + 1])
    return starts, np.diff(np.append(starts, n))


def questions(shard: pa.Table, buckets: int) -> pa.Table:
    """What one shard has to tell: its inner repeats, and the windows to ask each bucket about."""
    shard = _in_order(shard)
    number = shard.column("shard")[0].as_py()
    codes, first = _word_codes(shard.column("text"))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(codes)) + WINDOW <= first[row + 1])
    out: list[tuple] = []
    if len(at):
        window = span_codes(codes, at, at + WINDOW)
        order = np.argsort(window, kind="stable")
        begins = np.concatenate([[True], window[order][1:] != window[order][:-1]])
        origin = np.empty(len(at), dtype=np.int64)
        origin[order] = at[order][np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))]
        again = np.flatnonzero(origin != at)
        if len(again):
            begin, size = _runs(np.diff(at[again]) == 1, np.diff(origin[again]) == 1)
            pairs = np.unique(np.column_stack([origin[again][begin], size]), axis=0).astype(np.int32)
            out.append((number % buckets, number, None, None, pairs[:, 0].tobytes(), pairs[:, 1].tobytes(), None))
        phrases = span_codes(codes, np.arange(len(codes) - PHRASE + 1), np.arange(PHRASE, len(codes) + 1))
        lowest, reach = phrases, 1
        while reach < WINDOW - PHRASE + 1:  # 1, 2, 4, 8 and 16 phrases
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        new = np.flatnonzero(origin == at)
        code = lowest[at[new]]
        begin, size = _runs(np.diff(at[new]) == 1, code[1:] == code[:-1])
        doc = np.array([-(2**63) if d is None else d for d in shard.column("doc_id").to_pylist()], dtype=np.int64)[row[at[new][begin]]]
        bucket = (mix(code[begin]) % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        mark = (window[new] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket[by_bucket])) + 1, [len(by_bucket)]])
        for a, b in zip(edges, edges[1:]):
            runs = by_bucket[a:b]
            inside = np.repeat(begin[runs] - np.concatenate([[0], np.cumsum(size[runs])[:-1]]), size[runs]) + np.arange(size[runs].sum())
            out.append((
                int(bucket[runs[0]]), number, code[begin[runs]].tobytes(), doc[runs].tobytes(), at[new][begin[runs]].astype(np.int32).tobytes(),
                size[runs].astype(np.int32).tobytes(), mark[inside].tobytes(),
            ))
    names = [part.split()[0] for part in MESSAGE.split(", ")]
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
    return pa.table([pa.array([o[i] for o in out], kind) for i, kind in enumerate(kinds)], names=names)


def answers(messages: pa.Table) -> pa.Table:
    """Passages per shard, from all messages to one bucket: ``shard, start, size, repeated_inside``.

    Windows are equal when their phrase codes and their own 32-bit marks are.
    Those that a smaller document id also sent are confirmed.
    """
    out = [(m["shard"], m["start"], m["size"], True) for m in messages.filter(messages.column("code").is_null()).to_pylist()]
    asked = messages.filter(messages.column("code").is_valid()).to_pylist()
    if asked:
        code, doc, start, size, mark = (
            np.concatenate([np.frombuffer(m[name], dtype=kind) for m in asked])
            for name, kind in (("code", np.uint64), ("doc", np.int64), ("start", np.int32), ("size", np.int32), ("window", np.uint32))
        )
        shard = np.repeat([m["shard"] for m in asked], [len(m["size"]) // 4 for m in asked])
        key = mix(np.repeat(code, size)) ^ mix(mark.astype(np.uint64))
        order = np.argsort(key)
        groups = np.concatenate([[0], np.flatnonzero(np.diff(key[order])) + 1])
        by_doc = np.repeat(doc, size)
        earliest = np.empty(len(key), dtype=np.int64)
        earliest[order] = np.repeat(np.minimum.reduceat(by_doc[order], groups), np.diff(np.append(groups, len(key))))
        seen = np.flatnonzero(earliest < by_doc)
        if len(seen):
            place = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(len(key))
            owner = np.repeat(shard, size)[seen]
            begin, length = _runs(np.diff(place[seen]) == 1, np.diff(owner) == 0)
            for number in np.unique(owner):
                own = owner[begin] == number
                out.append((int(number), place[seen][begin[own]].astype(np.int32).tobytes(), length[own].astype(np.int32).tobytes(), False))
    return pa.table([pa.array([o[i] for o in out], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.bool_()))], names=["shard", "start", "size", "repeated_inside"])


def _patterns(start: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cover each passage of ``size`` windows with patterns of one length, a power of two."""
    for a, n in zip(start.tolist(), size.tolist()):
        length = min(LONGEST, 1 << (n.bit_length() - 1))
        yield from ((b, length) for b in range(a, a + n - length, length))
        yield a + n - length, length


def without_passages(shard: pa.Table, passages: pa.Table) -> pa.Table:
    """Find all occurrences of the passages in a shard's documents and drop their words."""
    shard = _in_order(shard)
    codes, first = _word_codes(shard.column("text"))
    symbols = (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)
    known: dict[tuple[int, int], int] = {}
    for inside in (True, False):  # a passage that an earlier document holds goes everywhere, also at its first place here
        rows = [p for p in passages.to_pylist() if p["repeated_inside"] == inside]
        if rows:
            start, size = (np.concatenate([np.frombuffer(p[name], dtype=np.int32) for p in rows]).astype(np.int64) for name in ("start", "size"))
            if not inside:
                order = np.argsort(start)
                start, size = start[order], size[order]
                begin, _ = _runs(start[1:] == (start + size)[:-1])
                start, size = start[begin], np.add.reduceat(size, begin)
            known.update((pattern, pattern[0] if inside else -1) for pattern in _patterns(start, size))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for (start, length), keep in known.items():
        automaton.add_word(tuple(symbols[start : start + length + WINDOW - 1].tolist()), (length + WINDOW - 1, keep))
    removed = np.zeros(len(codes), dtype=bool)
    if known:
        automaton.make_automaton()
        starts, lengths = [], []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= WINDOW:
                for end, (length, keep) in automaton.iter(tuple(symbols[a:b].tolist())):
                    if a + end + 1 - length != keep:
                        starts.append(a + end + 1 - length)
                        lengths.append(length)
        if starts:
            removed = covered(np.array(starts), np.array(lengths), len(codes))
    texts = []
    for text, a, b in zip(shard.column("text"), first[:-1].tolist(), first[1:].tolist()):
        kept = compress((text.as_py() or "").encode().split(), (~removed[a:b]).tolist())
        texts.append(b" ".join(kept).decode())
    total = np.concatenate([[0], np.cumsum(removed)])
    return pa.table(
        [shard.column("doc_id"), pa.array(np.diff(first)), pa.array(total[first[1:]] - total[first[:-1]]), pa.array(texts, pa.string())],
        names=["doc_id", "n_words", "n_removed", "text"],
    )


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = 8 << 20) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, text``, where ``text`` has the words that stay, joined by one space.

    Ids are integers; a null id comes before all others. Documents come in the
    order of their ids, so the first one to hold a passage keeps it. A null text
    has no words. Rows that repeat an id come in the order of their texts.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    dealt = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    asked = dealt.groupBy("shard").applyInArrow(lambda shard: questions(shard, shards), MESSAGE)
    passages = asked.groupBy("bucket").applyInArrow(answers, "shard long, start binary, size binary, repeated_inside boolean")
    return (
        dealt.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(without_passages, "doc_id long, n_words long, n_removed long, text string")
    )
