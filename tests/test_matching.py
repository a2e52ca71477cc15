"""Similarity joins: the hand-worked match, brute force on random vectors,
one-to-one rules, self pairs, exclusive offers, the approximate join, how
the matchings nest and that no result depends on partitioning."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from conftest import sample
from pyspark.sql import functions as F

from mercato.operators import comparison as cmp
from mercato.operators.cosines import PAIRS_AT_ONCE, block, similar_rows
from mercato.operators.lsh import _placed_self, approx_similarity_pairs
from mercato.operators.similarity import grid_rows, grid_shape, group_count, one_to_one, similarity_pairs
from mercato.plans import matching_jobs

LEFT = [(1, "l1", [4.0, -3.0], "100,00"), (2, "l2", [1.0, 0.0], "110,00"), (3, "l3", [0.0, 1.0], "50,00"),
        (4, "l4", None, "70,00")]
RIGHT = [(11, "r1", [1.0, 0.0], "150,00"), (12, "r2", [4.0, 3.0], "90,00")]
SCHEMA = "offer_id long, title string, embedding array<float>, price string"


def _sides(spark):
    left = spark.createDataFrame(LEFT, SCHEMA).withColumns({"url": F.lit("/x"), "category": F.lit("c"), "extracted_at": F.current_timestamp()})
    right = spark.createDataFrame(RIGHT, SCHEMA).withColumns({"url": F.lit("/y"), "category": F.lit("c"), "extracted_at": F.current_timestamp()})
    return cmp.side(left, "offer_id", "url"), cmp.side(right, "offer_id", "url")


def _pairs(df):
    return sorted((r.left_id, r.right_id) for r in df.collect())


def test_hand_worked_match(spark):
    left, right = _sides(spark)
    assert _pairs(similarity_pairs(left, right, "offer_id", "offer_id", 0.75, "all")) == [(1, 11), (2, 11), (2, 12)]
    best = similarity_pairs(left, right, "offer_id", "offer_id", 0.75, "best")
    assert _pairs(best) == [(1, 11), (2, 11)]
    assert _pairs(one_to_one(best)) == [(1, 11)]
    excl = cmp.exclusive_offers(one_to_one(best), left, right)
    assert sorted((r.marketplace, r.offer_id) for r in excl.collect()) == [("left", 2), ("left", 3), ("right", 12)]
    rows = cmp.price_report(cmp.comparison_rows(one_to_one(best), left, right, "L", "R"), "strict", 0.9, True)
    out = rows.collect()
    assert len(out) == 5
    pair = [r for r in out if not r.is_exclusive]
    assert len(pair) == 2 and all(r.gap_pct is None and r.band == "baixa" for r in pair)


def _random_vectors(seed, n, dim, zeros=2, nulls=2):
    rnd = random.Random(seed)
    rows = []
    base = [[rnd.gauss(0, 1) for _ in range(dim)] for _ in range(5)]
    for i in range(n):
        if i < zeros:
            v = [0.0] * dim
        elif i < zeros + nulls:
            v = None
        else:
            b = base[i % 5]
            v = [x + rnd.gauss(0, 0.6) for x in b]
        rows.append((i, v))
    return rows


def _brute(left, right, threshold, strict=False, self_pairs=False):
    def cos(a, b):
        na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
        return 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(a, b)) / (na * nb)

    out = {}
    for i, a in left:
        for j, b in right:
            if a is None or b is None or (self_pairs and i >= j):
                continue
            s = cos(a, b)
            if (s > threshold) if strict else (s >= threshold):
                out[(i, j)] = s
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 512])
def test_blocked_join_equals_brute_force(spark, block_bytes):
    lrows, rrows = _random_vectors(1, 120, 6), _random_vectors(2, 70, 6)
    left = spark.createDataFrame([(i + 1000, v) for i, v in lrows], "id long, embedding array<float>")
    right = spark.createDataFrame(rrows, "id long, embedding array<float>")
    want = _brute([(r.id, r.embedding) for r in left.collect()], [(r.id, r.embedding) for r in right.collect()], 0.6)
    got = similarity_pairs(left, right, "id", "id", 0.6, "all", block_bytes=block_bytes)
    got = {(r.left_id, r.right_id): r.score for r in got.collect()}
    assert got.keys() == want.keys() and want
    assert all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)
    best = similarity_pairs(left, right, "id", "id", 0.6, "best", block_bytes=block_bytes).collect()
    by_left = {}
    for (i, j), s in want.items():
        if i not in by_left or (s, -j) > (by_left[i][1], -by_left[i][0]):
            by_left[i] = (j, s)
    assert {r.left_id: r.right_id for r in best} == {i: j for i, (j, _) in by_left.items()}


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_self_pairs_equal_brute_force(spark, block_bytes):
    rows = spark.createDataFrame(_random_vectors(3, 90, 5), "id long, embedding array<float>")
    data = [(r.id, r.embedding) for r in rows.collect()]
    want = _brute(data, data, 0.7, strict=True, self_pairs=True)
    got = similarity_pairs(rows, None, "id", threshold=0.7, mode="self", block_bytes=block_bytes).collect()
    assert {(r.left_id, r.right_id) for r in got} == set(want) and want
    assert all(r.left_id < r.right_id for r in got)


def test_one_to_one_uses_each_right_once(spark):
    best = spark.createDataFrame([(1, 10, 0.8), (2, 10, 0.99), (3, 11, 0.9)], "left_id long, right_id long, score double")
    got = sorted((r.left_id, r.right_id, r.score) for r in one_to_one(best).collect())
    assert got == [(1, 10, 0.8), (3, 11, 0.9)]


def test_approximate_join_returns_only_exact_pairs(spark):
    lrows, rrows = _random_vectors(4, 150, 8), _random_vectors(5, 80, 8)
    left = spark.createDataFrame(lrows, "id long, embedding array<float>")
    right = spark.createDataFrame(rrows, "id long, embedding array<float>")
    exact = {(r.left_id, r.right_id): r.score for r in similarity_pairs(left, right, "id", "id", 0.7).collect()}
    approx = approx_similarity_pairs(left, right, "id", "id", 0.7).collect()
    got = {(r.left_id, r.right_id): r.score for r in approx}
    assert len(got) == len(approx)
    assert set(got) <= set(exact) and len(got) >= 0.9 * len(exact)
    assert all(math.isclose(got[k], exact[k], abs_tol=1e-6) for k in got)


def test_approximate_join_splits_a_crowded_bucket(spark):
    # A third of the rows share one vector, so one bucket of every band is
    # crowded; a tiny block size forces it into many chunks on both sides.
    same = [0.5, -1.0, 2.0, 0.25, 1.0, -0.5, 0.75, 1.5]
    lrows = [(i, same) for i in range(60)] + _random_vectors(11, 120, 8)[60:]
    rrows = [(i, same) for i in range(25)] + _random_vectors(12, 75, 8)[25:]
    left = spark.createDataFrame(lrows, "id long, embedding array<float>")
    right = spark.createDataFrame(rrows, "id long, embedding array<float>")
    exact = {(r.left_id, r.right_id): r.score for r in similarity_pairs(left, right, "id", "id", 0.7).collect()}
    approx = approx_similarity_pairs(left, right, "id", "id", 0.7, block_bytes=8 * 8 * 7).collect()
    got = {(r.left_id, r.right_id): r.score for r in approx}
    assert len(got) == len(approx)
    assert {(i, j) for i in range(60) for j in range(25)} <= set(got)
    assert set(got) <= set(exact) and len(got) >= 0.9 * len(exact)
    assert all(math.isclose(got[k], exact[k], abs_tol=1e-6) for k in got)


def test_approximate_self_join_returns_each_exact_pair_once(spark):
    # A quarter of the rows share one vector; a tiny block size splits that
    # crowded bucket into chunks that must each meet themselves and the rest.
    same = [1.0, 0.5, -0.25, 2.0, 0.0, 1.0, -1.0, 0.5]
    rows = [(i, same) for i in range(40)] + _random_vectors(13, 160, 8)[40:]
    df = spark.createDataFrame(rows, "id long, embedding array<float>")
    exact = {(r.left_id, r.right_id): r.score for r in similarity_pairs(df, None, "id", threshold=0.7, mode="self").collect()}
    approx = approx_similarity_pairs(df, None, "id", threshold=0.7, block_bytes=8 * 8 * 6).collect()
    got = {(r.left_id, r.right_id): r.score for r in approx}
    assert len(got) == len(approx)
    assert all(i < j for i, j in got)
    assert {(i, j) for i in range(40) for j in range(i + 1, 40)} <= set(got)
    assert set(got) <= set(exact) and len(got) >= 0.9 * len(exact)
    assert all(math.isclose(got[k], exact[k], abs_tol=1e-6) and got[k] > 0.7 for k in got)


def test_approximate_join_with_buckets_spanning_arrow_batches(spark):
    # Seven-row Arrow batches split most buckets across batches, so the
    # scorer must carry a bucket's first rows into the next batch.
    lrows, rrows = _random_vectors(21, 150, 8), _random_vectors(22, 90, 8)
    left = spark.createDataFrame(lrows, "id long, embedding array<float>")
    right = spark.createDataFrame(rrows, "id long, embedding array<float>")
    exact = {(r.left_id, r.right_id) for r in similarity_pairs(left, right, "id", "id", 0.7).collect()}
    exact_self = {(r.left_id, r.right_id) for r in similarity_pairs(left, None, "id", threshold=0.7, mode="self").collect()}
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small = [(r.left_id, r.right_id) for r in approx_similarity_pairs(left, right, "id", "id", 0.7).collect()]
        small_self = [(r.left_id, r.right_id) for r in approx_similarity_pairs(left, None, "id", threshold=0.7).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    large = {(r.left_id, r.right_id) for r in approx_similarity_pairs(left, right, "id", "id", 0.7).collect()}
    large_self = {(r.left_id, r.right_id) for r in approx_similarity_pairs(left, None, "id", threshold=0.7).collect()}
    assert len(small) == len(set(small)) and set(small) == large and large <= exact
    assert len(small_self) == len(set(small_self)) and set(small_self) == large_self and large_self <= exact_self
    assert len(large) >= 0.9 * len(exact) and len(large_self) >= 0.9 * len(exact_self)


def test_matchings_nest_on_the_sample(spark):
    folder = sample("sf0.01")
    every = set(_pairs(matching_jobs.match_threshold(spark, folder)))
    best = set(_pairs(matching_jobs.match_best(spark, folder)))
    one = _pairs(matching_jobs.match_one_to_one(spark, folder))
    assert set(one) <= best <= every and one
    assert len({right for _, right in one}) == len(one)
    assert len({left for left, _ in best}) == len(best)


@pytest.mark.parametrize("mode", ["all", "best", "self"])
def test_similarity_does_not_depend_on_partitioning(spark, mode):
    lrows, rrows = _random_vectors(31, 160, 8), _random_vectors(32, 70, 8)
    left = spark.createDataFrame(lrows, "id long, embedding array<float>")
    right = None if mode == "self" else spark.createDataFrame(rrows, "id long, embedding array<float>")

    def run(lparts, rparts):
        r = None if right is None else right.repartition(rparts)
        return sorted(similarity_pairs(left.repartition(lparts), r, "id", "id", 0.7, mode=mode, block_bytes=8 * 8 * 16).collect())

    assert run(1, 1) == run(7, 3) and run(1, 1)


def test_approximate_join_does_not_depend_on_partitioning(spark):
    lrows, rrows = _random_vectors(33, 160, 8), _random_vectors(34, 70, 8)
    left = spark.createDataFrame(lrows, "id long, embedding array<float>")
    right = spark.createDataFrame(rrows, "id long, embedding array<float>")
    one = sorted(approx_similarity_pairs(left.repartition(1), right.repartition(1), "id", "id", 0.7).collect())
    many = sorted(approx_similarity_pairs(left.repartition(6), right.repartition(4), "id", "id", 0.7).collect())
    assert one == many and one


def test_copies_follow_the_grid_side(spark):
    """A row is copied once for each group of the other side."""
    for n_groups in (2, 20):
        left = spark.range(1000).selectExpr("id", "array(1.0) AS u")
        right = spark.range(500).selectExpr("id", "array(1.0) AS u")
        placed, cells = grid_rows(left, right, n_groups, n_groups)
        assert cells == n_groups**2
        assert placed.count() == 1500 * n_groups
        assert placed.where("side = 0").groupBy("id").count().where(f"count <> {n_groups}").isEmpty()
    # Groups are as large as a task can hold: 64 MiB here.
    assert group_count(10_000_000, 32, 64 << 20, 8) == 39
    assert group_count(1_000_000, 32, 64 << 20, 8) == 4


def test_work_of_a_cell_grows_no_faster_than_the_rows():
    def pairs(n_left, n_right):
        left, right = grid_shape(n_left, n_right, 32, 64 << 20, 12)
        return n_left / left * n_right / right

    for more in (2, 10, 60):
        assert pairs(80_000 * more, 80_000 * more) <= 1.3 * more * pairs(80_000, 80_000)
        assert pairs(80_000 * more, 20_000 * more) <= 4096 * 80_000 * more


def _block(vectors):
    rows = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), vectors.shape[1]).cast(pa.list_(pa.float32()))
    return block(pa.array(np.arange(len(vectors))), rows, vectors.shape[1])


def test_single_precision_dismisses_no_similar_pair():
    vectors = np.random.default_rng(5).standard_normal((700, 8)).astype(np.float32)
    wide = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    scores = wide @ wide.T
    cut = float(scores[3, 500]) - 1e-12  # a threshold that one pair passes by less than single precision can tell
    rows = _block(vectors)
    assert rows.units.dtype == np.float32
    got = {(int(i), int(j)) for a, b in similar_rows(rows, rows, cut) for i, j in zip(a, b)}
    assert got == set(zip(*map(np.ndarray.tolist, np.nonzero(scores >= cut)))) and (3, 500) in got


def test_crowded_blocks_leave_in_portions():
    rows = _block(np.ones((3000, 4), np.float32))
    sizes = [len(a) for a, _ in similar_rows(rows, rows, 0.9)]
    assert sum(sizes) == 3000**2 and max(sizes) < 2 * PAIRS_AT_ONCE


def test_blocks_hold_each_vector_once():
    rows = _block(np.ones((1000, 32), np.float32))
    assert sum(held.nbytes for held in vars(rows).values()) <= 1000 * (32 * 4 + 16)


def test_blocks_keep_no_arrow_memory():
    before = pa.total_allocated_bytes()
    vectors = pa.array([[1.0, 2.0]] * 10000, pa.list_(pa.float32()))
    ids = pa.array(range(10000))
    rows = block(ids, vectors, 2)
    del vectors, ids
    assert len(rows) == 10000 and pa.total_allocated_bytes() - before < 1000


def test_a_bucket_that_fits_a_task_is_sent_once(spark):
    rows = spark.range(50).selectExpr("id", "array(1.0) AS u", "binary('a') AS sig", "0 AS band", "binary('a') AS code")
    for n in (1, 3):
        placed = _placed_self(rows, spark.createDataFrame([(0, b"a", n)], "band int, code binary, n int"))
        assert placed.count() == 50 * n
