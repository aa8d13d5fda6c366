"""Finding license notices in texts by an exact set-similarity join.

A text is cut into overlapping blocks of words. A block matches a notice when it
holds at least the share ``containment`` of the notice's distinct words. Words are
ordered by how rare they are in all documents, and three filters spare most
comparisons without losing a match:

- prefix: a matching block has one of the notice's rarest words, as too few words
  would be left otherwise;
- length: it has enough distinct words of notices;
- position: behind the shared word, both still have enough words left.

Phrases are notices that must be held whole; the places where their words stand
one after the other are then counted in the matching blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableflow.llm.shared import saved

WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Opening or telling sentences of common license notices, by label.
NOTICES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "apache-2": ["licensed under the apache license you may not use this file except in compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "gpl": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "this work is licensed under the gnu general public license",
    ],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "creative-commons": ["this work is licensed under a creative commons attribution international license"],
}


def notice_table(spark, phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]], containment: float) -> DataFrame:
    """``notice, label, exact, words, size, needed``: what to look for, and how many distinct words a block must have of it."""
    wanted = [(label, True, text.split()) for text, label in phrases.items()]
    wanted += [(label, False, text.split()) for label, texts in notices.items() for text in texts]
    rows = []
    for number, (label, exact, words) in enumerate(wanted):
        size = len(set(words))
        rows.append((number, label, exact, words, size, size if exact else math.ceil(containment * size)))
    return spark.createDataFrame(rows, "notice int, label string, exact boolean, words array<string>, size int, needed int")


def notice_words(docs: DataFrame, doc_id: str, text: str, vocabulary: Sequence[str]) -> DataFrame:
    """``row, doc_id, at, word``: places of the vocabulary's words, and one row without word per document, ``at`` its end."""
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), UPPER, LOWER)
    found = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.array_append(found, F.lit(None).cast("string")).alias("words"))
    placed = rows.select("row", "doc_id", F.posexplode("words").alias("at", "word"))
    return placed.where(F.col("word").isNull() | F.col("word").isin(list(vocabulary)))


def matching_blocks(places: DataFrame, notices: DataFrame, step: int) -> DataFrame:
    """``row, block, notice, overlap, places``: all blocks that hold enough words of a notice.

    Block ``b`` spans ``2 * step`` words from ``b * step`` on. ``places`` are ``row, at, word``.
    """
    # Both tables below hold only words of the notices, so they stay small at any input size.
    counts = places.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    order = saved(counts.select("word", F.row_number().over(Window.orderBy("n", "word")).alias("rank")), "word-order")
    known = notices.select("*", F.explode(F.array_distinct("words")).alias("word")).join(order, "word")
    sets = known.groupBy("notice", "needed", "size").agg(F.sort_array(F.collect_list("rank")).alias("ranks")).where(F.size("ranks") >= F.col("needed"))
    prefixes = saved(sets.select("notice", "needed", "ranks", F.posexplode(F.slice("ranks", F.lit(1), F.size("ranks") - F.col("needed") + 1)).alias("i", "rank")), "notice-prefixes")

    ranked = places.join(F.broadcast(order), "word").select("row", "at", "word", "rank", F.explode(F.array(F.floor(F.col("at") / step) - 1, F.floor(F.col("at") / step))).alias("block"))
    ranked = ranked.where("block >= 0")
    candidates = ranked.join(F.broadcast(prefixes.select("rank").distinct()), "rank").select("row", "block").distinct()
    blocks = (
        ranked.join(candidates, ["row", "block"])
        .groupBy("row", "block")
        .agg(F.sort_array(F.collect_set("rank")).alias("held"), F.collect_list(F.struct("at", "word")).alias("places"))
    )
    shared = blocks.select("*", F.posexplode("held").alias("j", "rank")).join(F.broadcast(prefixes), "rank")
    left = F.least(F.size("ranks") - F.col("i"), F.size("held") - F.col("j"))
    possible = shared.where((F.size("held") >= F.col("needed")) & (F.least("i", "j") + left >= F.col("needed")))
    matched = possible.withColumn("overlap", F.size(F.array_intersect("held", "ranks"))).where("overlap >= needed")
    # A block that shares several rare words with a notice came up once for each.
    return matched.where(F.col("rank") == F.array_min(F.array_intersect("held", "ranks"))).select("row", "block", "notice", "overlap", "places")


def license_labels(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = 0.8,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of ``phrases`` in the text; the smallest and
    largest start are ``first_word`` and ``last_word``, counted in words from 0.
    ``labels`` adds the labels of ``notices`` found to those of the phrases, each
    once, sorted and joined by commas; a text without any has an empty string.
    ``score`` is the greatest share of a notice or phrase found in one block, 0
    without a match. Phrases and notices are lower-case words with single spaces.

    A null text counts as empty. Rows that repeat an id are judged each on its own text.
    """
    spark = docs.sparkSession
    wanted = notice_table(spark, phrases, notices, containment)
    sought = [text.split() for text in [*phrases, *(t for texts in notices.values() for t in texts)]]
    step = max([len(words) for words in sought], default=1)
    words = saved(notice_words(docs, doc_id, text, sorted(set().union(*sought))), "notice-words")
    blocks = matching_blocks(words.where("word is not null").drop("doc_id"), wanted, step).join(F.broadcast(wanted), "notice")
    # A phrase counts in the block whose first half it starts in, which holds all of it.
    follows = "forall(sequence(0, size(words) - 1), i -> array_contains(places, struct(p.at + i as at, words[i] as word)))"
    starts = F.expr(f"transform(filter(places, p -> exact and p.at < (block + 1) * {step} and {follows}), p -> p.at)")
    found = blocks.select("row", "label", "exact", (F.col("overlap") / F.col("size")).alias("share"), starts.alias("starts")).where("not exact or size(starts) > 0")
    labels = found.groupBy(F.col("row").alias("_row")).agg(
        F.sum(F.size("starts")).alias("n_base"), F.min(F.array_min("starts")).alias("first_word"), F.max(F.array_max("starts")).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"),
    )
    return words.where("word is null").join(labels, F.col("row") == F.col("_row"), "left").select(
        "doc_id", F.col("at").cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
