"""Repeat-buyer model pieces and recommendations against brute force."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import propensity, recommend
from mercato.scratch import Scratch


def test_stratified_split_takes_exact_shares(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1, 1003)]
    ex = spark.createDataFrame(rows, "customer_id long, label int")
    split = propensity.stratified_split(ex, 0.2, 42)
    counts = {r.label: (r.n, r.t) for r in split.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()}
    for n, t in counts.values():
        assert t == int((Decimal(n) * Decimal("0.2")).quantize(Decimal(1), ROUND_HALF_UP))
    again = propensity.stratified_split(ex.repartition(7), 0.2, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_forest_finds_a_planted_signal(spark):
    rnd = random.Random(9)
    cities = ["Alfa", "Beta", "Gama", "Delta", ""]
    rows = []
    for i in range(1, 1501):
        city = rnd.choice(cities)
        label = 1 if city in ("Alfa", "Beta") else 0
        if rnd.random() < 0.05:
            label = 1 - label
        rows.append((i, label, city, "UF" if i % 2 else "XX"))
    ex = spark.createDataFrame(rows, "customer_id long, label int, city string, state string")
    model, scored = propensity.train_repeat_buyer(ex, num_trees=20)
    auc = propensity.roc_auc(scored)
    assert auc is not None and auc > 0.85
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.8), (0, 0.1)], "label int, score double")
    # Pairs (pos, neg): (0.9,0.9) tie 0.5, (0.9,0.1) 1, (0.8,0.9) 0, (0.8,0.1) 1 -> 2.5 / 4.
    assert abs(propensity.roc_auc(df) - 0.625) < 1e-12


def test_one_hot_drops_first_level_in_text_order(spark):
    ex = spark.createDataFrame(
        [(1, 1, "b", "X"), (2, 0, "", "Y"), (3, 1, "a", "X"), (4, 0, "b", "Z")],
        "customer_id long, label int, city string, state string",
    )
    got = {r.customer_id: r.features for r in propensity.one_hot_features(ex).collect()}
    # City levels '', 'a', 'b' (drop ''), state levels X, Y, Z (drop X).
    assert got == {1: [0, 1, 0, 0], 2: [0, 0, 1, 0], 3: [1, 0, 0, 0], 4: [0, 1, 0, 1]}


def _assert_similar_equals_brute_force(clean):
    brute = {}
    for r in recommend.product_similarity(clean).collect():
        brute.setdefault(r.item_id, []).append((-r.score, r.candidate_id))
    want = {(i, rank + 1, c) for i, lst in brute.items() for rank, (_, c) in enumerate(sorted(lst)[:5])}
    assert {(r.item_id, r.rank, r.candidate_id) for r in recommend.recommend_similar(clean, Scratch(clean.sparkSession)).collect()} == want


@pytest.mark.parametrize("highest", [9_999_999.0, 1e12])
def test_one_extreme_price_leaves_the_ranking_exact(spark, highest):
    ids = random.Random(5).sample(range(1000), 205)
    prices = [*(10 + k / 100 for k in range(200)), 500.0, 900.0, 900.01, None, highest]
    rows = [(f"{i:05d}", "VAREJO", price) for i, price in zip(ids, prices, strict=True)]
    _assert_similar_equals_brute_force(spark.createDataFrame(rows, "item_id string, category string, price double"))


def test_recommend_similar_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        cat = rnd.choice(["VAREJO", "varejo", "ATACADO", None])
        price = rnd.choice([None, 10.0, 10.0, 55.5, 100.0, rnd.uniform(1, 500)])
        rows.append((f"{i:05d}", cat, price))
    clean = spark.createDataFrame(rows, "item_id string, category string, price double")
    pairs = recommend.product_similarity(clean)
    brute = {}
    for r in pairs.collect():
        brute.setdefault(r.item_id, []).append((-r.score, r.candidate_id))
    want = {(i, rank + 1, c) for i, lst in brute.items() for rank, (_, c) in enumerate(sorted(lst)[:5])}
    got = {(r.item_id, r.rank, r.candidate_id) for r in recommend.recommend_similar(clean, Scratch(clean.sparkSession)).collect()}
    assert got == want


def test_first_levels_have_no_feature_and_unseen_cities_get_a_score(spark):
    rows = [(i, float(i % 2), "ABC"[i % 3], "XY"[i % 2]) for i in range(60)]
    columns = "customer_id long, label double, city string, state string"
    model = propensity.fit_forest(spark.createDataFrame(rows, columns), num_trees=3)
    asked = spark.createDataFrame([(1, 0.0, "A", "X"), (2, 0.0, "B", "X"), (3, 0.0, "C", "Y"), (4, 0.0, "unseen", "X")], columns)
    got = {r.customer_id: r for r in model.transform(asked).collect()}
    assert {k: r.features.toArray().tolist() for k, r in got.items()} == {1: [0, 0, 0], 2: [0, 1, 0], 3: [1, 0, 1], 4: [0, 0, 0]}
    assert got[4].probability == got[1].probability
