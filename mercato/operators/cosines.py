"""Cosines between blocks of vectors inside one task, for the similarity joins.

Almost all pairs of a large table are far from any threshold. They are dismissed
by products in single precision over tiles that fit the processor's cache; what
is close to the threshold, and every score that leaves a task, is in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LEFT_TILE, RIGHT_TILE = 256, 1024
PAIRS_AT_ONCE = 1 << 20
SCORED_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class Block:
    """Vectors as given and their lengths.

    A zero vector, or one with a missing or non-finite element, is all zeros, so
    its cosine with anything is 0.0.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, rows: slice | np.ndarray) -> Block:
        return Block(self.ids[rows], self.vectors[rows], self.lengths[rows])

    @property
    def units(self) -> np.ndarray:
        """The vectors at unit length in single precision, computed anew each time, as a task holds many blocks."""
        return (self.vectors / self.lengths[:, None]).astype(np.float32)


def block(ids: pa.Array, vectors: pa.ListArray, dim: int) -> Block:
    """A block that holds copies, so the Arrow batch can be freed."""
    given = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)
    length = np.linalg.norm(given.astype(np.float64), axis=1)
    usable = np.isfinite(length) & (length > 0)
    return Block(np.array(ids.to_numpy()), np.where(usable[:, None], given, given.dtype.type(0)), np.where(usable, length, 1.0))


def cosines(left: Block, right: Block, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of left row ``a[k]`` and right row ``b[k]`` for every k, in double precision."""
    found = np.empty(len(a))
    for at in range(0, len(a), SCORED_AT_ONCE):
        i, j = a[at : at + SCORED_AT_ONCE], b[at : at + SCORED_AT_ONCE]
        x, y = left.vectors[i] / left.lengths[i, None], right.vectors[j] / right.lengths[j, None]
        found[at : at + len(i)] = np.einsum("ij,ij->i", x, y)
    return found


def similar_rows(left: Block, right: Block, threshold: float, strict: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(a, b)`` of all pairs whose cosine is at least ``threshold``, or above it if ``strict``.

    They come in portions of about ``PAIRS_AT_ONCE``, so crowded blocks take no more memory than others.
    """
    rounding = np.float32((left.vectors.shape[1] + 8) * 2.0**-23)  # more than a product in single precision can be off
    low, high = np.float32(threshold) - rounding, np.float32(threshold) + rounding
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    columns = right.units
    tile = np.empty(LEFT_TILE * RIGHT_TILE, np.float32)  # used again, as fresh memory slows each product
    for i in range(0, len(left), LEFT_TILE):
        rows = left.part(slice(i, i + LEFT_TILE)).units
        for j in range(0, len(right), RIGHT_TILE):
            others = columns[j : j + RIGHT_TILE]
            scores = np.matmul(rows, others.T, out=tile[: len(rows) * len(others)].reshape(len(rows), len(others)))
            if scores.max() < low:
                continue
            flat = np.flatnonzero(scores >= low)
            a, b = np.divmod(flat, scores.shape[1])
            a, b = a + i, b + j
            close = np.flatnonzero(scores.ravel()[flat] <= high)
            if len(close):
                exact = cosines(left, right, a[close], b[close])
                keep = np.ones(len(a), bool)
                keep[close] = exact > threshold if strict else exact >= threshold
                a, b = a[keep], b[keep]
            waiting.append((a, b))
            if sum(len(x) for x, _ in waiting) >= PAIRS_AT_ONCE:
                yield np.concatenate([x for x, _ in waiting]), np.concatenate([y for _, y in waiting])
                waiting = []
    if any(len(x) for x, _ in waiting):
        yield np.concatenate([x for x, _ in waiting]), np.concatenate([y for _, y in waiting])


class Partners:
    """For each row of a block: how many rows are similar, and the most similar one (the lowest id on ties)."""

    def __init__(self, rows: Block) -> None:
        self.count = np.zeros(len(rows), np.int64)
        self.best, self.partner = np.full(len(rows), -np.inf), np.zeros(len(rows), np.int64)

    def add(self, rows: np.ndarray, others: np.ndarray, scores: np.ndarray, weights: np.ndarray | None = None) -> None:
        """Row ``rows[k]`` is similar to the row with id ``others[k]``, which stands for ``weights[k]`` rows."""
        np.add.at(self.count, rows, 1 if weights is None else weights)
        order = np.lexsort((others, -scores, rows))
        order = order[np.diff(rows[order], prepend=-1) != 0]
        at, other, score = rows[order], others[order], scores[order]
        better = (score > self.best[at]) | ((score == self.best[at]) & (other < self.partner[at]))
        self.best[at[better]], self.partner[at[better]] = score[better], other[better]
