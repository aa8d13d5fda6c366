"""Whole-batch arrays of words, lines and word windows, computed with numpy on Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These six are single bytes in UTF-8, so words are
found on the raw bytes. Work goes block by block, which bounds memory; a text
that is longer than a block makes a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C55  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1 modulo 2**64."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 64), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= BLOCK_BYTES + 64:
            _tables[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of each span ``values[start:end]``; equal spans have equal codes."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


@dataclass
class Block:
    """Consecutive rows of a batch: ``rows`` is their range, ``offsets`` their byte bounds in ``data``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Set flags per row, where ``flags`` has one entry per byte."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Words:
    """The words of a block: byte spans, 64-bit codes, and the first word of each row in ``first``."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and codes of all windows of ``n`` words that lie in one row."""
        at = np.arange(len(self.codes))
        at = at[at + n <= np.repeat(self.first[1:], np.diff(self.first))]
        return at, span_codes(self.codes, at, at + n)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``size`` bytes of whole rows. A null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    begin = 0
    while begin < n:
        end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), n)
        yield Block(slice(begin, end), data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
        begin = end


def words(block: Block, letters_only: bool = False) -> Words:
    """Find all words of a block; ``letters_only`` takes runs of letters instead, with A-Z in lower case."""
    data = _LOWER[block.data] if letters_only else block.data
    inside = _LETTER[data] if letters_only else ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, span_codes(data, starts, ends), np.searchsorted(starts, block.offsets))


def lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and whether it has a word, for every line; lines end at line feeds."""
    feeds = np.flatnonzero(block.data == 10)
    starts = np.concatenate([block.offsets[:-1], feeds + 1])
    row = np.concatenate([np.arange(len(block)), np.searchsorted(block.offsets, feeds, side="right") - 1])
    order = np.lexsort((starts, row))
    starts, row = starts[order], row[order]
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    last = np.searchsorted(row, np.arange(len(block)), side="right") - 1
    ends[last] = block.offsets[1:]
    inside = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum(~_SPACE[block.data], out=inside[1:])
    return row, span_codes(block.data, starts, ends), inside[ends] > inside[starts]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry: whether its key occurs at least twice, and whether it occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, twice = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, earlier


def covered(at: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Flags for ``n`` places: set where a span that starts in ``at`` with ``length`` places covers them."""
    edge = np.bincount(at, minlength=n + 1)[: n + 1] - np.bincount(at + length, minlength=n + 1)[: n + 1]
    return np.cumsum(edge[:n]) > 0
