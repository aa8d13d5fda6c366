"""Counts that describe a text's form, from one pass over its bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tableflow.llm.words import Block, blocks, covered, lines, mix, repeats, words

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_dup_words", "n_upper", "n_letters", "n_digits", "n_marks",
]
WINDOW = 5


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in chars]] = True
    return table


SYMBOLS = _table("#*$%&|<>")
UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _table("abcdefghijklmnopqrstuvwxyz")
DIGITS = _table("0123456789")
MARKS = _table("!?.,;:'\"()[]{}-_=+/\\@^~`")


def count_block(block: Block) -> list[np.ndarray]:
    """The counts of ``COUNTS`` for every row of a block."""
    found, n = words(block), len(block)
    row = found.rows()
    own = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))  # tells equal words of different rows apart

    def per_row(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=n).astype(np.int64)

    at, codes = found.windows(WINDOW)
    twice, _ = repeats(codes ^ own[row[at]])
    repeated = covered(at[twice], WINDOW, len(row))
    line_row, line_code, has_word = lines(block)
    line_row, line_code = line_row[has_word], line_code[has_word]
    _, line_before = repeats(line_code ^ own[line_row])
    _, word_before = repeats(found.codes ^ own[row])
    data = block.data
    points = (data & 0xC0) != 0x80
    spaces = block.count((data == 32) | ((data >= 9) & (data <= 13)))
    return [
        found.counts().astype(np.int64), block.count(points) - spaces, block.count(SYMBOLS[data]), per_row(line_row[line_before]), per_row(row[repeated]),
        per_row(line_row), per_row(row[word_before]), block.count(UPPER[data]), block.count(UPPER[data] | LOWER[data] | (data >= 0xC0)),
        block.count(DIGITS[data]), block.count(MARKS[data]),
    ]


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the counts of each whole text; a null text has zero everywhere.

    - ``n_words`` and ``word_chars``: words, and code points in them;
    - ``n_symbols``: characters of ``#*$%&|<>``; ``n_marks``: other punctuation;
    - ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line;
    - ``n_repeat_words``: words in five-word windows that occur twice or more in the text;
    - ``n_dup_words``: words that occurred before in the text;
    - ``n_upper``, ``n_letters``, ``n_digits``: characters of these kinds.
    """

    def count(batches):
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows], *map(pa.array, count_block(block))], names=["doc_id", *COUNTS])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return chosen.mapInArrow(count, StructType([chosen.schema["doc_id"], *[StructField(c, LongType()) for c in COUNTS]]))


def shares() -> dict[str, Column]:
    """Size-free features made of the counts: shares, means and the logarithm of the length."""

    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) / F.greatest(F.col(b), F.lit(1)), F.lit(0.0)).cast("double")

    return {
        "log_words": F.log1p("n_words"), "word_length": ratio("word_chars", "n_words"), "symbols": ratio("n_symbols", "n_words"),
        "dup_lines": ratio("n_dup_lines", "n_lines"), "repeat_words": ratio("n_repeat_words", "n_words"), "dup_words": ratio("n_dup_words", "n_words"),
        "upper": ratio("n_upper", "n_letters"), "digits": ratio("n_digits", "word_chars"), "marks": ratio("n_marks", "n_words"), "line_words": F.log1p(ratio("n_words", "n_lines")),
    }
