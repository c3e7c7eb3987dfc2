"""Whitening of embeddings: their strongest principal components, each with variance 1.

Spark adds up the vectors' sums and their covariance; both are as small as the vectors
are wide. The eigenvectors of the covariance come from contour integration (FEAST):
around a stretch of eigenvalues, a sum of solved shifted systems projects random vectors
onto the eigenvectors of that stretch alone, and Rayleigh-Ritz takes them apart. How many
there must be is known beforehand from the signs of a factorisation, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import add_package

COMPONENTS = 32
#: Entries are taken as whole multiples of 1 / SCALE, moved by OFFSET.
SCALE, OFFSET = 64, 1_000_000

#: Points of the contour's upper half; its lower half mirrors them.
POINTS = 8
#: The fewest eigenvalues that a contour is drawn around, if there are as many.
STRETCH = 8
#: Eigenvalues closer than this share of the largest are not parted by a contour.
CLOSE = 1e-9


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of symmetric ``v``."""
    a = v.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length:
            x /= length
            a[k + 1 :] -= 2 * np.outer(x, x @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie above each shift.

    They are the positive pivots in the factorisation of the shifted matrix.
    """
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), 1e-300)
    pivot, above = np.ones(len(shifts)), np.zeros(len(shifts), int)
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - shifts - b * b / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        above += pivot > 0
    return above


def locate(diagonal: np.ndarray, beside: np.ndarray, steps: int = 60) -> np.ndarray:
    """All eigenvalues of a tridiagonal matrix, largest first, by halving intervals."""
    reach = (np.abs(diagonal) + np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))).max()
    rank = np.arange(1, len(diagonal) + 1)
    low, high = np.full(len(rank), -reach), np.full(len(rank), reach)
    for _ in range(steps):
        middle = (low + high) / 2
        reached = count_above(diagonal, beside, middle) >= rank
        low, high = np.where(reached, middle, low), np.where(reached, high, middle)
    return (low + high) / 2


def eigenpairs_between(v: np.ndarray, low: float, high: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenvalues of ``v`` between ``low`` and ``high`` and their vectors, largest first."""
    d, rng, size = len(v), np.random.default_rng(1), min(len(v), 2 * n + 4)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    inverses = [turn * np.linalg.inv((centre + turn) * np.eye(d) - v) / POINTS for turn in turns]
    projector = sum(inverse.real for inverse in inverses)
    while True:
        basis = np.linalg.qr(rng.normal(size=(d, size)))[0]
        for _ in range(30):
            basis = np.linalg.qr(projector @ basis)[0]
            values, inner = np.linalg.eigh(basis.T @ v @ basis)
            inside = np.flatnonzero((values > low) & (values < high))[::-1]
            found = basis @ inner[:, inside]
            error = np.abs(v @ found - found * values[inside]).max(initial=0)
            if len(inside) == n and error <= 4 * np.finfo(float).eps * d * np.abs(v).max():
                return values[inside], found
        if size == d:
            raise ArithmeticError(f"{len(inside)} of {n} eigenvalues found between {low} and {high}, with error {error}")
        size = min(d, 2 * size)


def strongest(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues of a covariance and their unit vectors as columns.

    Eigenvalues that are zero but for rounding are left out. Each vector's largest entry
    is positive.
    """
    known = locate(*tridiagonal(v)) if len(v) else np.zeros(0)
    known = known[known > len(v) * 1e-14 * known.max(initial=0)]
    if not len(known) or not k:
        return np.zeros(0), np.zeros((len(v), 0))
    # Distances below each eigenvalue; the last one has nothing but zeros under it.
    gaps = -np.diff(np.append(known, 0))
    values, found, start, high = [], [], 0, known[0] * 1.1
    while start < min(k, len(known)):
        end = start + STRETCH
        while end < len(known) and gaps[end - 1 : end + STRETCH].max() < CLOSE * known[0]:
            end += STRETCH
        end = min(len(known), end + int(gaps[end - 1 : end + STRETCH].argmax())) if end < len(known) else len(known)
        low = known[end - 1] - gaps[end - 1] / 2
        pairs = eigenpairs_between(v, low, high, end - start)
        values.append(pairs[0])
        found.append(pairs[1])
        start, high = end, low
    # Once more over all stretches together, so that their vectors are at right angles to the last digit.
    basis = np.linalg.qr(np.hstack(found))[0]
    values, inner = np.linalg.eigh(basis.T @ v @ basis)
    vectors = (basis @ inner)[:, ::-1][:, :k]
    return values[::-1][:k], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])


@dataclass
class Whitening:
    """What turns vectors into whitened components, and how well it does."""

    n: int
    sums: np.ndarray
    total: float
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, without rounding the whole part of it."""
        whole = self.sums // max(self.n, 1)
        return (x - whole) - (self.sums - whole * self.n) / max(self.n, 1)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values))

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """The sum of ``(n * x - sums) ** 2`` of each row, exact."""
        whole = self.sums // max(self.n, 1)
        return (((x - whole) * self.n - (self.sums - whole * self.n)) ** 2).sum(axis=1)


def _numbers(column: pa.ListArray, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, width) + OFFSET


def usable(rows: DataFrame, width: int | None = None, column: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite entries, and ``width`` of them if that is given."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.col(column).isNotNull() & finite & (F.size(column) > 0 if width is None else F.size(column) == width))


def _sum_matrix(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """``part`` of the vectors, a matrix, added up over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_numbers(batch.column(0), width)) for batch in batches if batch.num_rows), start=0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "entries"])

    entries = rows.mapInArrow(run, f"row int, entries array<{kind}>").select("row", F.posexplode("entries").alias("column", "entry"))
    added = entries.groupBy("row", "column").agg(F.sum("entry").alias("entry")).toPandas()
    matrix = np.zeros((added["row"].max() + 1, added["column"].max() + 1), added["entry"].dtype)
    matrix[added["row"], added["column"]] = added["entry"]
    return matrix


def fit(rows: DataFrame, k: int = COMPONENTS, column: str = "embedding") -> Whitening:
    """Learn the whitening of all usable vectors of ``rows``.

    All vectors count, repeated ones as often as they occur. Should they differ in width,
    those of the commonest width are used, the smaller one in a tie. The driver gets
    sums and covariances only.
    """
    add_package(rows.sparkSession)
    good = usable(rows, column=column).select(column)
    widths = good.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), "width").head(1)
    if not widths:
        return Whitening(0, np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0)))
    width, n = widths[0]
    good = usable(rows, width, column).select(column)
    model = Whitening(n, _sum_matrix(good, lambda x: x.sum(axis=0, keepdims=True), width, "long")[0], 0.0, np.zeros(0), np.zeros((width, 0)))

    def spread(x: np.ndarray) -> np.ndarray:
        y = model.centred(x)
        return y.T @ y

    covariance = _sum_matrix(good, spread, width, "double") / n
    covariance = (covariance + covariance.T) / 2
    model.total = float(np.trace(covariance))
    model.values, model.vectors = strongest(covariance, k)
    if len(model.values):
        def white(x: np.ndarray) -> np.ndarray:
            y = model.whiten(x)
            return y.T @ y

        model.identity_error = float(np.abs(_sum_matrix(good, white, width, "double") / n - np.eye(len(model.values))).max())
    return model


def whiten(rows: DataFrame, model: Whitening, into: str = "white", column: str = "embedding") -> DataFrame:
    """The usable rows with a column ``into``: ``struct<deviation long, components array<double>>``.

    Rows are dropped whose vector is null, has a null or non-finite entry, or is not as
    wide as the model. Components without variance are left out, so equal vectors alone
    give none. Entries must stay below 2 ** 40 or so, or ``deviation`` overflows. An
    existing column ``into`` is replaced.
    """
    add_package(rows.sparkSession)
    width = len(model.sums)

    @F.arrow_udf("deviation long, components array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        x = _numbers(vectors, width)
        white = model.whiten(x)
        bounds = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
        return pa.StructArray.from_arrays([pa.array(model.deviation(x)), pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))], ["deviation", "components"])

    return usable(rows.drop(into), max(width, 1), column).withColumn(into, run(F.col(column)))
