"""Whitening of embedding vectors: uncorrelated components of variance one.

Entries are first rounded down to steps, so equal vectors are equal numbers on
every machine. Means and covariance are taken over the distinct vectors; a vector
stored a million times weighs as much as any other. Spark adds up both over
all rows. What is left is a matrix as wide as the vectors: the driver splits it
by spectral divide and conquer. The polar factor of the covariance, less a shift,
tells the directions above the shift from those below it; each side is split
again until single components remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import keep
from mercato.llm.words import counts_between

LARGEST = 1 << 44
"""Vectors with an entry beyond this many steps are dropped like those with infinite ones."""
_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based dynamically weighted Halley steps.

    Each step pushes all singular values towards one; ``least`` bounds the
    smallest of them from below and sets the weights.
    """
    size = len(matrix)
    x, least = matrix / np.linalg.norm(matrix), _EPS / size
    for _ in range(12):
        root = np.cbrt(4 * (1 - least**2) / least**4)
        a = np.sqrt(1 + root) + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + root)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(size))))
        following = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        done = np.linalg.norm(following - x) <= 4 * _EPS * size
        x, least = following, min(1.0, least * (a + b * least**2) / (1 + c * least**2))
        if done:
            break
    return x


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces with large and with small eigenvalues; None if all are equal."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size))
    if spread <= 8 * _EPS * size * abs(mean):
        return None
    near = spread / size / 2  # eigenvalues lie on both sides of the mean by more than this
    probe = np.random.Generator(np.random.PCG64(19)).standard_normal((size, size))
    for shift in (np.median(np.diag(matrix)), mean, *(mean + near * t for t in (0.5, -0.5, 0.3, -0.3, 0.7, -0.7))):
        factor = polar_factor(matrix - shift * np.eye(size)) if np.any(matrix - shift * np.eye(size)) else np.zeros_like(matrix)
        upper = round((size + np.trace(factor)) / 2)
        if 0 < upper < size and np.linalg.norm(factor @ factor - np.eye(size)) < 1e-10 * size:
            projector = (factor + np.eye(size)) / 2
            basis, _ = np.linalg.qr(projector @ probe[:, :upper], mode="complete")
            return basis[:, :upper], basis[:, upper:]
    return None


def principal_components(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Eigenvalues of a symmetric matrix in falling order, each with its unit eigenvector.

    Only the subspaces needed for the components asked for are split.
    """
    waiting = [np.eye(len(matrix))]
    while waiting:
        basis = waiting.pop()
        own = basis.T @ matrix @ basis
        halves = _halves((own + own.T) / 2) if len(own) > 1 else None
        if halves is None:
            for k in range(len(own)):
                yield float(own[k, k]), basis[:, k]
        else:
            upper, lower = halves
            waiting += [basis @ lower, basis @ upper]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def _in_steps(steps: int):
    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.filter(batch["vector"].is_valid())
            lists = held["vector"]
            values = np.floor(steps * lists.flatten().to_numpy(zero_copy_only=False))
            bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
            bad = ~(np.abs(values) < LARGEST)
            entries = pa.array(np.where(bad, 0, values).astype(np.int64))
            rows = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), entries)
            whole = pa.array(counts_between(bad, bounds) == 0)
            yield pa.RecordBatch.from_arrays([held["id"], rows], names=["id", "x"]).filter(whole)

    return quantise


def _products(fit: DataFrame, center: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all centred and projected vectors with themselves."""
    width, kept = projection.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            rows = (_matrix(batch["x"], width) - center) @ projection
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(kept * kept)), pa.array(total.ravel())], names=["place", "value"])

    sums = fit.mapInArrow(multiply, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.orderBy("place").toArrow()["value"].to_numpy().reshape(kept, kept)


@dataclass(frozen=True)
class Whitening:
    """What turns a vector of steps into components; ``deviation`` and the rest are explained at ``whiten``."""

    steps: int
    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, kept = self.directions.shape
        center = np.array([s / self.n for s in self.sums])
        wrapped = np.array([s % (1 << 64) for s in self.sums], np.uint64).view(np.int64)
        scaled = self.directions / np.sqrt(self.variances)
        for batch in batches:
            batch = batch.filter(pa.array(batch["x"].value_lengths().to_numpy(zero_copy_only=False) == width))
            x = _matrix(batch["x"], width)
            centred = x - center
            # Overflow on the way cancels out wherever the sum itself fits.
            deviation = np.sum((x * np.int64(self.n) - wrapped) ** 2, axis=1)
            too_large = float(self.n) ** 2 * np.sum(centred**2, axis=1) >= 2.0**63 * (1 - 1e-9)
            rows = np.repeat(np.arange(len(x)), kept)
            count = len(rows)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(count, self.n)), pa.array(deviation[rows], mask=too_large[rows]), pa.array((centred @ scaled).ravel()),
                 pa.array(np.tile(self.explained, len(x))), pa.array(np.full(count, self.identity_error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """The first ``components`` whitened components of each vector, one per row.

    Entries are counted in ``steps`` to the unit, rounded down. ``n`` is the
    number of distinct vectors, ``deviation`` the exact sum over dimensions of
    (n * entry - sum of entries) squared, or null where that needs over 64 bits,
    ``explained`` the component's share of the variance and ``identity_error``
    how far the covariance of all results is from the identity.

    Vectors that are null or hold null, infinite or absurdly large entries have no
    rows; nor have those whose length differs from that of most. Repeated rows and
    rows without an id are kept. Directions in which the vectors do not vary are no
    components, so a table with fewer than two distinct vectors gives no rows.
    Other columns play no part, whatever their names.
    """
    source = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kind = source.schema["id"].dataType.simpleString()
    vectors = source.mapInArrow(_in_steps(steps), f"id {kind}, x array<long>")
    fit = keep(vectors.select("x").distinct(), "distinct-vectors")
    size = fit.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = _fit(fit.where(F.size("x") == size.width), size.n, size.width, components, steps) if size and size.width else None
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    return vectors.mapInArrow(model.apply, schema).withColumnRenamed("id", id_col)


def _fit(fit: DataFrame, n: int, width: int, components: int, steps: int) -> Whitening | None:
    entries = fit.select(F.posexplode("x").alias("place", "entry")).groupBy("place")
    sums = [int(r.total) for r in entries.agg(F.sum(F.col("entry").cast("decimal(20,0)")).alias("total")).orderBy("place").collect()]
    center = np.array([s / n for s in sums])
    covariance = _products(fit, center, np.eye(width)) / n
    found = []
    for variance, direction in principal_components(covariance):
        if len(found) == components or variance <= _EPS * width * np.trace(covariance):
            break
        found.append((variance, direction))
    if not found:
        return None
    variances, directions = np.array([v for v, _ in found]), np.array([d for _, d in found]).T
    error = np.abs(_products(fit, center, directions / np.sqrt(variances)) / n - np.eye(len(found))).max()
    return Whitening(steps, n, tuple(sums), variances, directions, variances / np.trace(covariance), float(error))
