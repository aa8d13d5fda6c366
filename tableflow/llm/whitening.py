"""Whitening of embeddings along their main directions.

Whitened vectors have uncorrelated components of variance 1, so that no few strong
directions rule their distances. Entries are rounded to a grid of whole numbers
first; sums over the vectors are then exact, whatever the order of the rows.

The directions are the eigenvectors of the covariance. They are found by spectral
divide and conquer: the polar factor of the shifted matrix tells the eigenvalues
above the shift from those below and projects onto the two invariant subspaces,
which are divided further in the same way. Only sums with one value per pair of
dimensions reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.shared import saved


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley iteration.

    It has the matrix's eigenvectors, and the signs of its eigenvalues.
    """
    size, least = len(matrix), np.finfo(float).eps / 2  # a lower bound on the singular values of the scaled matrix
    factor = matrix / np.linalg.norm(matrix)
    while 1 - least > 1e-15:  # six steps at most
        d = (4 * (1 - least**2) / least**4) ** (1 / 3)
        a = math.sqrt(1 + d) + math.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * math.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        factor = (factor + factor.T) / 2
        least = min(1.0, least * (a + b * least**2) / (1 + c * least**2))
    return factor


def eigenvectors(matrix: np.ndarray, scale: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, one per column, in no order."""
    size, scale = len(matrix), scale or float(np.linalg.norm(matrix))
    mean = np.trace(matrix) / max(1, size)
    spread = float(np.linalg.norm(matrix - mean * np.eye(size)))
    if spread <= 10 * np.finfo(float).eps * scale:  # all eigenvalues are equal, so every direction will do
        return np.eye(size)
    random, shift = np.random.default_rng(size), mean
    while True:  # the mean lies between the eigenvalues; it moves a little only if it hits one of them
        above = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(above)))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-8:
            break
        shift = mean + random.uniform(-0.1, 0.1) * spread / math.sqrt(size)
    parts = []
    for projector, columns in ((above, rank), (np.eye(size) - above, size - rank)):
        basis, _ = np.linalg.qr(projector @ random.standard_normal((size, columns)))
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis)
        inner = basis.T @ matrix @ basis
        parts.append(basis @ eigenvectors((inner + inner.T) / 2, scale))
    return np.hstack(parts)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors ``x`` of an array that ``part`` computes for some of them."""

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                some = part(_matrix(batch.column(0))).ravel()
                total = some if total is None else total + some
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value")).orderBy("cell")
    return np.array([value for _, value in cells.collect()])


def whitened_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 16, grid: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row per vector and component: ``<vec_id>, component, n, deviation, whitened, explained, identity_error``.

    An entry ``c`` counts as the whole number ``floor(grid * c) + offset``. Mean and
    covariance are those of the ``n`` distinct vectors. Components go by falling
    variance from 1 to ``components``; those without variance are left out.

    - ``deviation``: squared distance from the mean, times ``n`` squared, exact;
    - ``whitened``: the centred vector along the component, at unit variance;
    - ``explained``: the component's share of the total variance;
    - ``identity_error``: how far the whitened vectors' covariance is from the
      identity, at its worst entry.

    Rows whose vector is null or empty, or has a null or non-finite entry, are left
    out. All other vectors must have the same length. Rows that repeat an id stay.
    """
    finite = F.forall(F.col(embedding), lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rounded = F.transform(F.col(embedding), lambda c: F.floor(c.cast("double") * grid).cast("long") + offset)
    usable = vectors.where((F.size(embedding) > 0) & finite).select(F.col(vec_id).alias("vec_id"), rounded.alias("x"))
    distinct = saved(usable.select("x").distinct(), "distinct-vectors")
    n, shortest, longest = distinct.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} entries")

    if n:
        sums = _summed(distinct, lambda x: x.sum(axis=0), "long")

        def products(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            return centred.T @ centred

        covariance = _summed(distinct, products, "double").reshape(longest, longest) / n
        directions = eigenvectors(covariance)
        variance = np.einsum("ij,ik,kj->j", directions, covariance, directions)
        order = np.argsort(-variance)[:components]
        order = order[variance[order] > longest * np.finfo(float).eps * np.trace(covariance)]
        scaled, explained = directions[:, order] / np.sqrt(variance[order]), variance[order] / np.trace(covariance)

        def whitened_products(x: np.ndarray) -> np.ndarray:
            white = (n * x - sums) / n @ scaled
            return white.T @ white

        error = float(np.abs(_summed(distinct, whitened_products, "double").reshape(len(order), -1) / n - np.eye(len(order))).max()) if len(order) else 0.0

    def whiten(batches):
        for batch in batches:
            if batch.num_rows and len(order):
                centred = n * _matrix(batch.column(1)) - sums
                if (np.square(centred.astype(float)).sum(axis=1) >= 2.0**63).any():
                    raise OverflowError("a deviation exceeds 64 bits")
                rows, k = batch.num_rows, len(order)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                    pa.array(np.repeat(np.square(centred).sum(axis=1), k)), pa.array((centred / n @ scaled).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error)),
                ], names=[vec_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = usable.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(whiten, f"`{vec_id}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
