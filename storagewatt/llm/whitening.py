"""Whitening of embeddings: centred, projected on the leading components, each scaled to variance 1.

The covariance matrix comes from sums that Spark adds up over all distinct vectors; it is as
wide as a vector is long, so its leading components are found in one place. Its spectrum is
sliced: the signs in the LDL' factors of the shifted matrix count the eigenvalues below
the shift, and halving closes in on each leading one until it is alone. Rayleigh quotient
iteration then converges on it, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        if length == 0 or not np.any(v):
            continue
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_below(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each shift: the negative pivots in LDL' of the shifted matrix."""
    least = EPS * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny / EPS)
    pivot = diagonal[0] - shifts
    count = (pivot < 0).astype(int)
    for d, s in zip(diagonal[1:], side, strict=True):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - shifts - s * s / pivot
        count += pivot < 0
    return count


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are equal up to rounding get perpendicular vectors of their shared space.
    """
    size = len(matrix)
    wanted = min(wanted, size)
    diagonal, side = tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max()
    if reach == 0:
        return np.zeros(wanted), np.eye(size)[:, :wanted]
    near = 8 * size * EPS * reach
    below = size - 1 - np.arange(wanted)  # eigenvalues under the first, second, ... largest
    low, high = np.full(wanted, -reach - near), np.full(wanted, reach + near)

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        under = count_below(diagonal, side, middle) <= below[which]
        low[which], high[which] = np.where(under, middle, low[which]), np.where(under, high[which], middle)

    def crowded() -> np.ndarray:
        alone = count_below(diagonal, side, high) - count_below(diagonal, side, low) == 1
        return np.flatnonzero(~alone & (high - low > near))

    while len(which := crowded()):
        halve(which)
    values, vectors = np.zeros(wanted), np.zeros((size, wanted))
    random = np.random.default_rng(0)
    for k in range(wanted):
        while True:
            value, vector, error = _refined(matrix, (low[k] + high[k]) / 2, vectors[:, :k], random.normal(size=size), near)
            if error <= near and low[k] - near <= value <= high[k] + near:
                break
            halve(np.array([k]))
        values[k], vectors[:, k] = value, vector
    under, over = count_below(diagonal, side, values - 2 * near), count_below(diagonal, side, values + 2 * near)
    if np.any(under > below) or np.any(over <= below):
        raise ArithmeticError("an eigenvalue's number does not match the count of eigenvalues below it")
    return values, vectors


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, x: np.ndarray, near: float) -> tuple[float, np.ndarray, float]:
    """Value, vector and error of Rayleigh quotient iteration from ``shift``, perpendicular to the vectors ``found``."""
    identity = np.eye(len(matrix))
    best = (np.inf, shift, x)
    for step in range(16):
        try:
            x = np.linalg.solve(matrix - shift * identity, x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(matrix - (shift + near) * identity, x)
        for _ in range(2):
            x = x / np.linalg.norm(x)
            x = x - found @ (found.T @ x)
        x = x / np.linalg.norm(x)
        quotient = float(x @ matrix @ x)
        error = float(np.linalg.norm(matrix @ x - quotient * x))
        done = best[0] <= near and error >= best[0] / 2
        if error < best[0]:
            best = (error, quotient, x)
        if done:
            break
        # The first steps only turn the random start towards the vectors near the shift.
        shift = quotient if step else shift
    return best[1], best[2], best[0]


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the fit list's size and sums, the components and their variances.

    ``explained`` is each component's share of all variance. ``identity_error`` is the largest
    difference between the whitened fit list's covariance and the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums) @ self.components / np.sqrt(self.variances)


def offsets(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums in whole numbers, as Python's unbounded ones where 64 bits might not hold them."""
    base = sums // n
    small, rest = x - base, sums - n * base
    if float(np.abs(small).max(initial=0) + 1) * n >= 2.0**62:
        small = small.astype(object)
    return small * n - rest


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (offsets(x, n, sums) / n).astype(float)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of squared ``offsets`` per row, exactly; None where it exceeds 64 bits."""
    away = offsets(x, n, sums)
    if away.dtype == object or float(np.abs(away).max(initial=0)) ** 2 * x.shape[1] >= 2.0**62:
        away = away.astype(object)
    return [int(v) if v < 2**63 else None for v in (away * away).sum(axis=1)]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all rows: each task adds up its own, and tasks add up in a tree."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part(_matrix(b)) for b in batches if b.num_rows)
        total = next(parts, None)
        for p in parts:
            total = total + p
        if total is not None:
            yield pa.RecordBatch.from_pydict({"type": [total.dtype.str], "part": [total.tobytes()]})

    parts = rows.select("x").mapInArrow(added, "type string, part binary").rdd
    return parts.map(lambda r: np.frombuffer(bytes(r["part"]), r["type"])).treeReduce(np.add, depth=3)


def quantised(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """vec_id and x, the vector in whole steps of 1 / ``scale`` counted from ``-offset``.

    Vectors that are null, empty, or hold null, NaN or infinite entries are left out, and so
    are those with entries too large for a 64-bit count of steps. If lengths differ, the
    most frequent one stays (of equally frequent ones the longest).
    """
    v = F.col("embedding")
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < 2.0**62)) & (F.size(v) > 0)
    x = F.transform(v, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    rows = stored(vectors.where(usable).select("vec_id", x.alias("x")), "quantised")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows if usual is None else rows.where(F.size("x") == usual["size"])


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Fits on each distinct ``x`` of ``quantised`` rows once. None if there is no row.

    Components without variance are left out, so there may be fewer than asked for.
    """
    fit_list = stored(rows.select("x").distinct(), "fit-list")
    if fit_list.isEmpty():
        return None
    counted = _total(fit_list, lambda x: np.append(len(x), x.sum(axis=0)))
    n, sums = int(counted[0]), counted[1:]

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x, n, sums)
        return (c.T @ c).ravel()

    covariance = _total(fit_list, products).reshape(len(sums), len(sums)) / n
    values, vectors = leading_components(covariance, components)
    spread = values > 1e-12 * max(np.trace(covariance), np.finfo(float).tiny)
    values, vectors = values[spread], vectors[:, spread]
    model = Whitening(n, sums, vectors, values, values / np.trace(covariance) if len(values) else values, 0.0)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        w = model.project(x)
        return (w.T @ w).ravel()

    identity = _total(fit_list, whitened_products).reshape(len(values), len(values)) / n
    error = float(np.abs(identity - np.eye(len(values))).max(initial=0))
    return Whitening(n, sums, vectors, values, model.explained, error)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, whitened (one number per component) and deviation (exact squared distance from the mean, times n squared).

    ``deviation`` is null where it exceeds 64 bits. Repeated rows stay repeated.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                columns = [
                    batch.column("vec_id"),
                    pa.array(list(m.project(x)), pa.list_(pa.float64())),
                    pa.array(deviations(x, m.n, m.sums), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "whitened", "deviation"])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(projected, "vec_id long, whitened array<double>, deviation long")
