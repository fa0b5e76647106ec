"""Whitening embeddings by the principal components of their covariance.

Entries are counted in steps of a fixed grid, so sums and products are whole numbers:
the covariance is exact and doesn't depend on how the rows are dealt out. Its
eigenvectors are found in single precision and then corrected in higher precision by
the matrix-multiplication iterations of Ogita and Aishima. Where eigenvalues lie too
close together for an iteration to tell them apart, the small problem within the space
of their vectors is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from holdnet.llm.scratch import grid_points, save, usable

# Grid steps in one unit of a vector's entries.
STEPS = 1024
COMPONENTS = 8
# A direction with less than this part of the largest variance counts as having none.
FLAT = 1e-12
BATCH_ROWS = 4096
WHOLE = "decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """``(x - mean) @ axes`` has variance 1 in every column and no covariance.

    Columns run by falling ``eigenvalues`` of the covariance; ``explained`` is their
    part of the whole variance. All are in grid steps. The mean of ``n`` vectors is
    ``origin + rest / n``, in whole numbers.
    """

    n: int
    origin: np.ndarray
    rest: list[int]
    eigenvalues: np.ndarray
    explained: np.ndarray
    axes: np.ndarray


def _matrices(batches: Iterator[pa.RecordBatch], column: str, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            yield part, part.column(column).flatten().to_numpy().reshape(-1, dims)


def _totals(points: DataFrame, dims: int, origin: np.ndarray | None = None) -> dict[tuple[int, int], int]:
    """Whole-number sums over all rows: of every entry, as ``(i, i)``, or with ``origin``
    of the products of all pairs of entries counted from there."""
    i, j = np.tril_indices(dims) if origin is not None else (np.arange(dims),) * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(i), object)
        for _, rows in _matrices(batches, "point", dims):
            if origin is None:
                total += rows.sum(axis=0).astype(object)
                continue
            centred = (rows - origin).astype(np.float64)
            # Floats hold whole numbers exactly below 2**53; only entries beyond 2**26 steps are rounded.
            step = max(1, int(2**53 // max(1.0, np.abs(centred).max()) ** 2))
            for start in range(0, len(centred), step):
                piece = centred[start : start + step]
                total += (piece.T @ piece)[i, j].astype(object)
        values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "v"])

    # One row for each entry or pair of entries, however many vectors there are.
    sums = points.select("point").mapInArrow(run, f"i int, j int, v {WHOLE}").groupBy("i", "j").agg(F.sum("v").alias("v"))
    return {(r.i, r.j): int(r.v) for r in sums.collect()}


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One iteration: better eigenvectors of ``a``, their eigenvalues, and the size of the correction."""

    def compare() -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        r = np.eye(len(a), dtype=a.dtype) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2  # rounding must not turn close vectors differently
        values = np.diag(s) / (1 - np.diag(r))
        norm = lambda m: np.linalg.norm(m.astype(np.float64), 2)
        return r, s, values, 2 * (norm(s - np.diag(values)) + norm(a) * norm(r))

    r, s, values, apart = compare()
    order = np.argsort(values)
    clusters = [c for c in np.split(order, np.flatnonzero(np.diff(values[order]) > apart) + 1) if len(c) > 1]
    for c in clusters:
        # Without the eigenvalues' common part, their small differences keep all digits.
        block = s[np.ix_(c, c)] - values[c].mean() * (np.eye(len(c), dtype=a.dtype) - r[np.ix_(c, c)])
        x[:, c] = x[:, c] @ np.linalg.eigh(block.astype(np.float64))[1].astype(a.dtype)
    if clusters:
        r, s, values, apart = compare()
    gap = values - values[:, None]
    near = np.abs(gap) <= apart
    change = np.where(near, r / 2, (s + values * r) / np.where(near, 1, gap))
    return x + x @ change, values, float(np.abs(change).max())


def eigenvectors(a: np.ndarray, max_rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Each vector's largest entry is positive, so that reruns agree. Vectors of
    eigenvalues that agree to the last digits of extended precision are any that
    span their space.
    """
    scale = np.abs(a).max(initial=0) or 1
    x = np.linalg.eigh((a / scale).astype(np.float32))[1]
    for precision in (np.float64, np.longdouble):
        exact, x = (a / scale).astype(precision), x.astype(precision)
        for _ in range(max_rounds):
            x, values, change = _corrected(exact, x)
            # What is still wrong after a correction is about its square.
            if change < np.sqrt(np.finfo(precision).eps) / 4:
                break
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return values[order] * scale, x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(x))])


def fit(points: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Fit to all rows of ``points (point array<bigint>)``; at least one row is needed."""
    n = points.count()
    sums = _totals(points, dims)
    origin = np.array([round(Fraction(sums[i, i], n)) for i in range(dims)], np.int64)
    rest = [sums[i, i] - n * int(origin[i]) for i in range(dims)]
    covariance = np.zeros((dims, dims), np.longdouble)
    for (i, j), total in _totals(points, dims, origin).items():
        exact = Fraction(n * total - rest[i] * rest[j], n * n)
        high = float(exact)
        covariance[i, j] = covariance[j, i] = np.longdouble(high) + np.longdouble(float(exact - Fraction(high)))
    values, vectors = eigenvectors(covariance)
    kept = int((values[:components] > FLAT * values.max(initial=0)).sum()) if covariance.any() else 0
    trace = np.trace(covariance)
    axes = vectors[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / trace if kept else values[:0]
    return Whitening(n, origin, rest, values[:kept].astype(float), explained.astype(float), axes.astype(float))


def whiten(
    rows: DataFrame, column: str = "embedding", components: int = COMPONENTS, steps: int = STEPS
) -> tuple[DataFrame, Whitening | None]:
    """Whiten a column of vectors; returns ``(row, whitened, deviation)`` and what was fitted.

    ``row`` holds the other columns, of which there has to be one. ``whitened`` has one
    entry for each component. ``deviation`` is the squared distance from the mean in
    grid steps, times the squared number of vectors, which makes it a whole number.

    Rows whose vector is null or holds null, infinite or undefined entries are left out;
    all others take part, repeats included. Shorter vectors count as filled up with
    zeros. Directions without variance are not components, so equal vectors give empty
    results. Without any vector there are no rows and nothing is fitted.
    """
    good = rows.where(usable(F.col(column)))
    dims = good.agg(F.max(F.size(column))).first()[0] or 0
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != column]).alias("row")
    points, _ = save(good.select(others, grid_points(F.col(column), dims, steps).alias("point")), "grid-points")
    schema = StructType([
        StructField("row", points.schema["row"].dataType),
        StructField("whitened", ArrayType(DoubleType())),
        StructField("deviation", DecimalType(38, 0)),
    ])
    if dims == 0 or points.isEmpty():
        return rows.sparkSession.createDataFrame([], schema), None
    found = fit(points, dims, components)
    rest = np.array(found.rest, np.int64)
    constant = sum(r * r for r in found.rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, entries in _matrices(batches, "point", dims):
            centred = entries - found.origin
            whitened = (centred - rest / found.n) @ found.axes
            squares, products = (centred**2).sum(axis=1).astype(object), (centred @ rest).astype(object)
            deviation = found.n**2 * squares - 2 * found.n * products + constant
            width = whitened.shape[1]
            lists = pa.ListArray.from_arrays(np.arange(len(entries) + 1, dtype=np.int32) * width, whitened.ravel())
            exact = pa.array([Decimal(v) for v in deviation], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists, exact], ["row", "whitened", "deviation"])

    return points.mapInArrow(run, schema), found


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of ``whitened`` is from the identity: the largest difference of any entry."""
    entry = lambda i: F.col("whitened")[i]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return None
    return whitened.agg(F.greatest(F.lit(0.0), *[F.abs(F.covar_pop(entry(i), entry(j)) - float(i == j)) for i, j in pairs])).first()[0]
