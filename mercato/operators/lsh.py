"""Approximate threshold matching by sign-random-projection banding.

Two unit vectors at angle theta fall on the same side of a random hyperplane
with probability 1 - theta / pi. Each row gets ``bands`` codes of
``bits_per_band`` hyperplane signs; a left and a right row become a candidate
pair when they share the code of at least one band, which is an equi-join on
(band, code). With p the agreement probability at the threshold, a pair at the
threshold is found with probability 1 - (1 - p^bits)^bands, so the number of
bands is derived from the threshold and the wanted recall there; more similar
pairs are found more often.

Cost at scale: each side is exploded ``bands`` times and both sides are
shuffled together once on their bucket, with vectors as stored and a few bits
for each band; there is no all-pairs step. Sorted within partitions, the rows
of a bucket arrive together and are scored by matrix products in an Arrow
function, with no per-bucket collect or join.
A bucket crowded with near-identical vectors is split into chunks of bounded
size from a per-bucket row count (a table of at most bands * 2^bits rows),
and every chunk of one side meets every chunk of the other, so no task holds
an unbounded group. A pair that collides in several bands is kept only in the
first of them, decided from the two code arrays carried along, so no distinct
shuffle is needed. Candidates carry their exact cosine: every returned score is exact
and no pair below the threshold appears; only recall is traded for cost.
Rows with a null or zero vector are left out, as a zero vector scores 0.0
against everything.

Within one table, every chunk of a bucket meets itself and the chunks after
it, so each unordered pair is scored in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.cosines import Block, block, cosines, similar_rows
from mercato.operators.similarity import PAIR_SCHEMA, unit_rows


def bands_for_recall(threshold: float, bits_per_band: int, recall_at_threshold: float) -> int:
    """Number of bands that finds a pair scoring exactly ``threshold`` with the given probability."""
    p = 1.0 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    hit = p**bits_per_band
    if hit >= 1.0:
        return 1
    return max(1, math.ceil(math.log(1.0 - recall_at_threshold) / math.log(1.0 - hit)))


def _code_type(bits: int) -> np.dtype:
    """The smallest unsigned integer that holds the code of one band."""
    return np.dtype(f">u{next(size for size in (1, 2, 4, 8) if bits <= 8 * size)}")


def _signer(planes: np.ndarray, bits: int, bands: int):
    """Per-batch function for mapInArrow: (id, u) to (id, u, sig).

    sig holds the band codes one after another; rows whose vector is zero or
    not finite are dropped.
    """
    weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = block(batch["id"], batch["u"], len(planes))
            signs = (rows.vectors / rows.lengths[:, None]) @ planes >= 0.0
            codes = (signs.reshape(len(rows), bands, bits) @ weights).astype(_code_type(bits))
            signed = batch.append_column("sig", pa.array([code.tobytes() for code in codes], pa.binary()))
            yield signed.filter(pa.array(rows.units.any(axis=1)))

    return sign


def _dimension(left: DataFrame, right: DataFrame, vec_col: str) -> int:
    sizes = left.select(F.size(vec_col).alias("d")).where(F.col(vec_col).isNotNull()).unionByName(
        right.select(F.size(vec_col).alias("d")).where(F.col(vec_col).isNotNull())
    )
    row = sizes.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if row["hi"] is not None and row["lo"] != row["hi"]:
        raise ValueError(f"embeddings differ in length ({row['lo']} to {row['hi']})")
    return int(row["hi"] or 0)


def _banded(df: DataFrame, id_col: str, vec_col: str, signer, bands: int, code_bytes: int) -> DataFrame:
    """(id, u, sig, band, code): one row per row and band."""
    rows = unit_rows(df, id_col, vec_col)
    signed = rows.mapInArrow(signer, T.StructType([*rows.schema.fields, T.StructField("sig", T.BinaryType())]))
    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    code = F.substring("sig", F.col("band") * code_bytes + 1, F.lit(code_bytes))
    return signed.select("id", "u", "sig", band).withColumn("code", code)


def _bucket_chunks(a: DataFrame, b: DataFrame, max_rows: int) -> DataFrame:
    """(band, code, n_a, n_b): chunk counts of every bucket filled on both sides.

    It has at most bands * 2^bits rows whatever the data, so it is broadcast.
    """
    ca = a.groupBy("band", "code").agg(F.count(F.lit(1)).alias("rows_a"))
    cb = b.groupBy("band", "code").agg(F.count(F.lit(1)).alias("rows_b"))
    return ca.join(cb, ["band", "code"]).select(
        "band",
        "code",
        F.ceil(F.col("rows_a") / max_rows).cast("int").alias("n_a"),
        F.ceil(F.col("rows_b") / max_rows).cast("int").alias("n_b"),
    )


KEY = ["band", "code", "chunk_a", "chunk_b"]


def _placed(side: DataFrame, chunks: DataFrame, own: str, other: str, tag: int) -> DataFrame:
    """Rows keyed by (band, code, chunk_a, chunk_b) and tagged with their side.

    Each row lands in its own chunk of the bucket and is copied to every
    chunk of the other side, so a key holds at most about max_rows rows of
    each side.
    """
    return side.join(F.broadcast(chunks), ["band", "code"]).select(
        "band",
        "code",
        F.pmod(F.xxhash64("id"), F.col(f"n_{own}")).cast("int").alias(f"chunk_{own}"),
        F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(f"chunk_{other}"),
        F.lit(tag).alias("side"),
        "id",
        "u",
        "sig",
    )


def _self_chunks(a: DataFrame, max_rows: int) -> DataFrame:
    """(band, code, n): chunk counts of every bucket holding at least two rows of one table."""
    counts = a.groupBy("band", "code").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= 2).select(
        "band", "code", F.ceil(F.col("rows") / max_rows).cast("int").alias("n")
    )


def _placed_self(side: DataFrame, chunks: DataFrame) -> DataFrame:
    """Rows of one table keyed so that every chunk pair (i, j) with i <= j meets once.

    A row of chunk c goes to the keys (c, j) for j >= c as a left row and to (i, c)
    for i < c as a right one, so it has one copy for each chunk of its bucket.
    """
    placed = side.join(F.broadcast(chunks), ["band", "code"]).withColumn("_own", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return placed.select(
        "band", "code", F.least("_own", "_other").alias("chunk_a"), F.greatest("_own", "_other").alias("chunk_b"),
        (F.col("_other") < F.col("_own")).cast("int").alias("side"), "id", "u", "sig",
    )


PAIRS_PER_BATCH = 1 << 16


def _scorer(dim: int, threshold: float, code_type: np.dtype, self_join: bool = False):
    """Function for mapInArrow over rows sorted by key, side and id.

    The left rows of a key are held, at most a chunk, and the right ones stream
    past them. A pair is kept only in the first band whose codes it shares, so a
    pair that collides in several bands is emitted once. Within one table
    (``self_join``) the cosine must exceed the threshold, the rows of a chunk met
    with itself come once and are compared with those before them, and every pair
    is written with its lower id first.
    """

    def compared(left: Block, left_codes: np.ndarray, right: Block, codes: np.ndarray, band: int) -> Iterator[list[np.ndarray]]:
        for a, b in similar_rows(left, right, threshold, strict=self_join):
            if left is right:
                once = left.ids[a] < left.ids[b]
                a, b = a[once], b[once]
            first = np.argmax(left_codes[a] == codes[b], axis=1) == band
            a, b = a[first], b[first]
            x, y = left.ids[a], right.ids[b]
            if self_join:
                x, y = np.minimum(x, y), np.maximum(x, y)
            yield [x, y, cosines(left, right, a, b)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, found, waiting = None, [], [], 0

        def pairs() -> pa.RecordBatch:
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names=["left_id", "right_id", "score"])

        for batch in batches:
            if not len(batch):
                continue
            rows = block(batch["id"], batch["u"], dim)
            codes = np.frombuffer(b"".join(batch["sig"].to_pylist()), code_type).reshape(len(rows), -1)
            bands, chunk_a, chunk_b, sides = (batch[c].to_numpy() for c in ("band", "chunk_a", "chunk_b", "side"))
            own_code = codes[np.arange(len(rows)), bands]
            turns = np.any([np.diff(c) != 0 for c in (bands, own_code.astype(np.uint64), chunk_a, chunk_b, sides)], axis=0)
            for start, stop in pairwise([0, *(np.flatnonzero(turns) + 1).tolist(), len(rows)]):
                now = (bands[start], own_code[start], chunk_a[start], chunk_b[start])
                if now != key:
                    key, held = now, []
                part = rows.part(slice(start, stop)), codes[start:stop]
                alone = self_join and chunk_a[start] == chunk_b[start]
                if sides[start] == 0:
                    held.append(part)
                for other in held if alone or sides[start] == 1 else ():
                    for pair in compared(*other, *part, bands[start]):
                        found.append(pair)
                        waiting += len(pair[0])
                        if waiting >= PAIRS_PER_BATCH:
                            yield pairs()
                            waiting = 0
            if found:
                yield pairs()
                waiting = 0

    return score


def approx_similarity_pairs(
    left: DataFrame,
    right: DataFrame | None,
    left_id: str,
    right_id: str | None = None,
    threshold: float = 0.7,
    bits_per_band: int = 8,
    recall_at_threshold: float = 0.95,
    seed: int = 7,
    vec_col: str = "embedding",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """(left_id, right_id, score) pairs with exact cosine >= threshold, found by banding.

    ``recall_at_threshold`` is the chance of finding a pair that scores
    exactly ``threshold``; pairs scoring higher are found more often. Ids are
    unique on each side. A bucket holding more rows than fit in
    ``block_bytes`` of vectors is split into chunks, and every chunk of one
    side meets every chunk of the other, so no task scores more than two
    bounded blocks.

    With ``right`` None, pairs are found within ``left``: left_id < right_id
    and cosine strictly above the threshold, each pair once.
    """
    if threshold <= 0:
        raise ValueError("approximate matching needs a positive threshold")
    self_join = right is None
    dim = _dimension(left, left if self_join else right, vec_col)
    if dim == 0:
        return left.sparkSession.createDataFrame([], PAIR_SCHEMA)
    bands = bands_for_recall(threshold, bits_per_band, recall_at_threshold)
    planes = np.random.default_rng(seed).standard_normal((dim, bits_per_band * bands))
    signer, code_type = _signer(planes, bits_per_band, bands), _code_type(bits_per_band)
    a = _banded(left, left_id, vec_col, signer, bands, code_type.itemsize)
    max_rows = max(1, block_bytes // (dim * 8))
    if self_join:
        rows = _placed_self(a, _self_chunks(a, max_rows))
    else:
        b = _banded(right, right_id or left_id, vec_col, signer, bands, code_type.itemsize)
        chunks = _bucket_chunks(a, b, max_rows)
        rows = _placed(a, chunks, "a", "b", 0).unionByName(_placed(b, chunks, "b", "a", 1))
    grouped = rows.repartition(*KEY).sortWithinPartitions(*KEY, "side", "id")
    return grouped.mapInArrow(_scorer(dim, threshold, code_type, self_join), PAIR_SCHEMA)
