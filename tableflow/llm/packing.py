"""Packing documents into fixed-length token sequences by bounded-space best fit."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.tokens import Encoder, read_vocabulary

PIECES = "doc_id {id_type}, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """At most ``limit`` open sequences, found by free space.

    Bit ``f`` of ``free`` is set when some open sequence has room for exactly
    ``f`` more tokens, so the best fit for a piece is the lowest set bit from
    its length up. When too many are open, the fullest closes first.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.open, self.made = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, room: int) -> int:
        found = self.by_free[room].pop()
        if not self.by_free[room]:
            self.free ^= 1 << room
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            target = self._take(room)
        else:
            room, target = self.capacity, self.made
            self.made += 1
        if left := room - length:
            self.by_free[left].append(target)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return target, self.capacity - room


def pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, close it with ``end_id`` and cut it: ``doc_id, piece, start, length, ids_crc32``.

    Only documents longer than ``capacity`` are cut. All their pieces but the
    first have full length. A null text counts as empty and gives one piece that
    holds the closing id alone.
    """
    encoder = Encoder(read_vocabulary(vocabulary))

    def cut(batches):
        for batch in batches:
            at, piece, start, length, crc = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                ids = np.append(encoder(value.as_py()), np.uint32(end_id)).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)] if len(ids) > capacity else [0, len(ids)]
                for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    at.append(row)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return chosen.mapInArrow(cut, PIECES.format(id_type=chosen.schema["doc_id"].dataType.simpleString()))


def packed(cut: DataFrame, capacity: int = 2048, open_bins: int = 1024) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset``.

    Pieces are dealt to tasks by hash and come in hash order, so long and short
    ones mix and a repeated task makes the same sequences.
    """

    def fill(batches):
        bins, task = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([task + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    dealt = cut.withColumn("_order", F.xxhash64("doc_id", "piece")).repartition("_order").sortWithinPartitions("_order", "doc_id", "piece", "ids_crc32")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    return dealt.mapInArrow(fill, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0, open_bins: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Encode, cut and pack whole documents; one row per piece with its place."""
    return packed(pieces(docs, doc_id, text, capacity, end_id, vocabulary), capacity, open_bins)
