"""Exact cosine-similarity joins between two sets of embedding vectors.

Matching every competitor offer against every own-shop item is an n x m
problem. The arithmetic stays, but rows are not copied once per row or block
of the other side. The pairs form a grid:

1. Each side is cut into groups by a hash of the id; the left groups are the
   grid's rows, the right ones its columns, and each cell is one task's work.
2. A row is copied once to each cell of its own grid row or column. Groups are
   large, so a row has few copies, but no larger than a task can hold and
   compare in time.
3. A task holds the vectors of one left group, at most about ``block_bytes``,
   and the right group streams past it. NumPy multiplies small tiles of both,
   and only what passes the threshold leaves the task.

Within one table the cells on and above the diagonal suffice, and each
unordered pair is kept once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.components import joined_parts
from mercato.operators.cosines import Block, Partners, block, cosines, similar_rows

DEFAULT_BLOCK_BYTES = 64 << 20
SMALL_GROUP = 1024
PAIRS_PER_ROW = 4096
"""Pairs in one cell of the grid, for each row of the larger side."""
MAX_PARTITIONS = 1 << 15

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("left_id", T.LongType(), False),
        T.StructField("right_id", T.LongType(), False),
        T.StructField("score", T.DoubleType(), False),
    ]
)

PARTNER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("closest_id", T.LongType(), False),
        T.StructField("score", T.DoubleType(), False),
        T.StructField("similar", T.LongType(), False),
    ]
)


def unit_rows(df: DataFrame, id_col: str, vec_col: str = "embedding", *others: str) -> DataFrame:
    """(id, vector) and ``others`` for rows with a non-null vector; vectors of floats stay floats until they are scored."""
    single = df.schema[vec_col].dataType == T.ArrayType(T.FloatType(), df.schema[vec_col].dataType.containsNull)
    vector = F.col(vec_col) if single else F.col(vec_col).cast("array<double>")
    return df.where(F.col(vec_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector.alias("u"), *others)


def _dimension(units: DataFrame) -> tuple[int, int]:
    """Length of the vectors and number of rows."""
    row = units.select(F.max(F.size("u")).alias("d"), F.min(F.size("u")).alias("d0"), F.count(F.lit(1)).alias("n")).first()
    if row["n"] and row["d"] != row["d0"]:
        raise ValueError(f"embeddings differ in length ({row['d0']} to {row['d']})")
    return int(row["d"] or 0), int(row["n"])


def group_count(n: int, dim: int, block_bytes: int, tasks: int) -> int:
    """Groups for one side: none above ``block_bytes``, and enough cells for ``tasks`` unless the groups get small."""
    fitting = math.ceil(n * max(1, dim) * 8 / block_bytes)
    return max(1, fitting, min(math.isqrt(max(1, tasks)) + 1, n // SMALL_GROUP))


def grid_shape(n_left: int, n_right: int, dim: int, block_bytes: int, tasks: int) -> tuple[int, int]:
    """Groups of both sides: at least ``group_count``, and so many that a cell's pairs grow only in proportion to the rows.

    All pairs grow with the square of the rows. Half of that growth goes into the
    number of cells, so no task takes much longer than before, and a row's copies
    grow only with the root.
    """
    edge = max(SMALL_GROUP, math.isqrt(PAIRS_PER_ROW * max(n_left, n_right)))
    left, right = (max(group_count(n, dim, block_bytes, tasks), math.ceil(n / edge)) for n in (n_left, n_right))
    return left, right


def _group(groups: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")


def grid_rows(left: DataFrame, right: DataFrame | None, n_left_groups: int, n_right_groups: int) -> tuple[DataFrame, int]:
    """``(cell, side, ...)`` with each row copied along its grid row or column, and the number of cells.

    Without ``right`` the grid pairs ``left`` with itself and has only the
    cells (i, j) with i <= j, numbered j * (j + 1) / 2 + i.
    """
    own = _group(n_left_groups)
    if right is None:
        cells = n_left_groups * (n_left_groups + 1) // 2
        along = F.transform(F.sequence(own, F.lit(n_left_groups - 1)), lambda j: (j * (j + 1) / 2).cast("int") + own)
        across = F.transform(F.sequence(F.lit(0), own), lambda i: (own * (own + 1) / 2).cast("int") + i)
        right = left
    else:
        cells = n_left_groups * n_right_groups
        along = F.transform(F.sequence(F.lit(0), F.lit(n_right_groups - 1)), lambda j: own * n_right_groups + j)
        across = F.transform(F.sequence(F.lit(0), F.lit(n_left_groups - 1)), lambda i: i * n_right_groups + _group(n_right_groups))
    placed = left.select(F.explode(along).alias("cell"), F.lit(0).alias("side"), *left.columns).union(
        right.select(F.explode(across).alias("cell"), F.lit(1), *right.columns)
    )
    return placed, cells


def _scorer(dim: int, threshold: float, mode: str, diagonal: frozenset[int]):
    """Function for mapInArrow over rows sorted by cell, side and id; see ``similarity_pairs`` for the modes."""
    within = mode in ("self", "links", "partners")

    def partners(rows: Block, found: Partners) -> pa.RecordBatch:
        keep = found.count > 0
        columns = [rows.ids[keep], found.partner[keep], found.best[keep], *([found.count[keep]] if mode == "partners" else [])]
        names = PARTNER_SCHEMA.names if mode == "partners" else PAIR_SCHEMA.names
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    def pairs(left: Block, right: Block, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        if mode == "links":
            both, place = np.unique(np.concatenate((left.ids, right.ids)), return_inverse=True)
            _, keep = joined_parts(place[: len(left)][a], place[len(left) :][b], len(both))
            a, b = a[keep], b[keep]
        x, y = left.ids[a], right.ids[b]
        if mode == "self":
            x, y = np.minimum(x, y), np.maximum(x, y)
        return pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array(cosines(left, right, a, b))], names=PAIR_SCHEMA.names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for batch in batches:
            if not len(batch):
                continue
            cells, sides = batch["cell"].to_numpy(), batch["side"].to_numpy()
            rows = block(batch["id"], batch["u"], dim)
            weights = np.array(batch["n"].to_numpy()) if mode == "partners" else None
            turns = np.flatnonzero((np.diff(cells) != 0) | (np.diff(sides) != 0)) + 1
            for start, stop in pairwise([0, *turns.tolist(), len(rows)]):
                if cells[start] != cell:
                    if mode in ("best", "partners"):
                        yield from (partners(left, found) for left, found, _ in held)
                    cell, held = int(cells[start]), []
                right, counts = rows.part(slice(start, stop)), None if weights is None else weights[start:stop]
                own = Partners(right)
                if sides[start] == 0:
                    held.append((right, own, counts))
                    continue
                for left, found, left_counts in held:
                    once = within and cell in diagonal
                    if once and left.ids[0] >= right.ids[-1]:
                        continue
                    for a, b in similar_rows(left, right, threshold, strict=mode in ("self", "partners")):
                        if once:
                            ordered = left.ids[a] < right.ids[b]
                            a, b = a[ordered], b[ordered]
                        if mode not in ("best", "partners"):
                            yield pairs(left, right, a, b)
                            continue
                        scores = cosines(left, right, a, b)
                        found.add(a, right.ids[b], scores, None if counts is None else counts[b])
                        if mode == "partners":
                            own.add(b, left.ids[a], scores, left_counts[a])
                if mode == "partners":
                    yield partners(right, own)
        if mode in ("best", "partners"):
            yield from (partners(left, found) for left, found, _ in held)

    return score


def _scored(
    left: DataFrame, right: DataFrame | None, sizes: tuple[int, int], dim: int, threshold: float, mode: str, block_bytes: int
) -> DataFrame:
    """What the tasks of the grid find, cell by cell."""
    tasks = left.sparkSession.sparkContext.defaultParallelism
    n_lg, n_rg = grid_shape(*sizes, dim, block_bytes, tasks)
    placed, cells = grid_rows(left, right, n_lg, n_rg)
    diagonal = frozenset(j * (j + 3) // 2 for j in range(n_lg)) if right is None else frozenset()
    dealt = placed.repartitionById(min(cells, MAX_PARTITIONS), F.col("cell")).sortWithinPartitions("cell", "side", "id")
    return dealt.mapInArrow(_scorer(dim, threshold, mode, diagonal), PARTNER_SCHEMA if mode == "partners" else PAIR_SCHEMA)


def similarity_pairs(
    left: DataFrame,
    right: DataFrame | None,
    left_id: str,
    right_id: str | None = None,
    threshold: float = 0.7,
    mode: str = "all",
    vec_col: str = "embedding",
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Pairs (left_id, right_id, score) of rows whose embeddings are similar.

    mode 'all': every left x right pair with cosine >= threshold.
    mode 'best': per left row, its best right row (lowest id on ties), kept
    when its cosine >= threshold.
    mode 'self': ``right`` is None; pairs of one table with left_id < right_id
    and cosine > threshold.
    mode 'links': ``right`` is None; enough pairs of one table with cosine >=
    threshold to keep connected what all of them connect. A group of many
    similar rows gives a few links for each row instead of all its pairs.
    Rows with a null vector take no part; a zero vector scores 0.0.
    """
    if mode not in ("all", "best", "self", "links"):
        raise ValueError(f"unknown mode {mode!r}")
    lu = unit_rows(left, left_id, vec_col)
    ru = None if mode in ("self", "links") else unit_rows(right, right_id or left_id, vec_col)
    dim, n_left = _dimension(lu)
    right_dim, n_right = (dim, n_left) if ru is None else _dimension(ru)
    if n_left == 0 or n_right == 0:
        return left.sparkSession.createDataFrame([], PAIR_SCHEMA)
    if dim != right_dim:
        raise ValueError(f"embeddings differ in length ({dim} and {right_dim})")
    scored = _scored(lu, ru, (n_left, n_right), dim, threshold, mode, block_bytes)
    if mode == "best":
        w = Window.partitionBy("left_id").orderBy(F.desc("score"), F.asc("right_id"))
        scored = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return scored


def similar_partners(
    rows: DataFrame, id_col: str, count_col: str, threshold: float = 0.7, vec_col: str = "embedding", block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """``(id, closest_id, score, similar)`` for each row of one table that has others with cosine above ``threshold``.

    ``similar`` adds up ``count_col`` over all those others, and ``closest_id`` is the
    most similar of them, the lowest id on ties. All pairs are looked at, but
    none is stored, so the result has at most one row for each row of the table.
    """
    units = unit_rows(rows.withColumn("n", F.col(count_col).cast("long")), id_col, vec_col, "n")
    dim, n = _dimension(units)
    if n == 0:
        return rows.sparkSession.createDataFrame([], PARTNER_SCHEMA)
    found = _scored(units, None, (n, n), dim, threshold, "partners", block_bytes)
    best = F.max(F.struct("score", (-F.col("closest_id")).alias("other")))
    return found.groupBy("id").agg(best.alias("_b"), F.sum("similar").alias("similar")).select(
        "id", (-F.col("_b.other")).alias("closest_id"), "_b.score", "similar"
    )


def one_to_one(best: DataFrame) -> DataFrame:
    """Keeps, for each right id, only its pair with the lowest left id, whatever the score.

    A left row that loses is not offered its second choice.
    """
    return best.groupBy("right_id").agg(F.min(F.struct("left_id", "score")).alias("_w")).select(
        F.col("_w.left_id").alias("left_id"), "right_id", F.col("_w.score").alias("score")
    )
