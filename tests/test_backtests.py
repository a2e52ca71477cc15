"""Rule traces, rule backtests, exact medians, campaign contacts and saved-model scores on small rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from conftest import sample
from pyspark.sql import functions as F

from mercato.operators import customers, medians, rules
from mercato.plans import recommend_jobs


def test_trace_finds_orders_with_all_items(spark):
    draw = random.Random(3)
    orders = {k: {"bag"} | set(draw.sample("abcdefgh", draw.randint(0, 5))) for k in range(200)}
    lines = [(k, item, k % 50) for k, own in orders.items() for item in own] * 2 + [(500, None, 1)]
    found_rules = [(["bag", "a"], ["b"]), (["a", "bag"], ["b"]), (["c"], ["bag"]), (["h", "g", "f"], ["bag"]), (["a"], ["a"]), (["bag"], ["never"])]
    sales = spark.createDataFrame(lines, "order_id long, item_id string, customer_id long")
    table = spark.createDataFrame(found_rules, "antecedent array<string>, consequent array<string>")
    got = {(tuple(r.antecedent), tuple(r.consequent), r.order_id, r.customer_id) for r in rules.rule_customer_trace(table, sales).collect()}
    assert got == {(tuple(sorted(a)), tuple(c), k, k % 50) for a, c in found_rules for k, own in orders.items() if {*a, *c} <= own}


def test_later_sales_never_change_the_rules(spark):
    schema = "order_id long, item_id string"
    past = spark.createDataFrame([(k, i) for k in range(20) for i in (("a", "b") if k % 2 else ("a", "c"))], schema)
    later = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "b"), (4, "x"), (4, "a"), (5, None)], schema)
    got = {(r.item_id, r.companion_id): tuple(r)[2:] for r in rules.backtest_rules(past, later, 0.1, 0.05).collect()}
    assert got == {("a", "b"): (0.5, 3, 1, 1 / 3), ("b", "a"): (1.0, 2, 1, 0.5), ("a", "c"): (0.5, 3, 0, 0.0), ("c", "a"): (1.0, 0, 0, None)}
    none = rules.backtest_rules(past, later.limit(0), 0.1, 0.05).collect()
    assert {(r.item_id, r.companion_id, r.past_confidence) for r in none} == {(*k, v[0]) for k, v in got.items()}


def test_medians_are_exact(spark, monkeypatch):
    monkeypatch.setattr(medians, "VALUE_BUCKETS", 8)
    draw = random.Random(5)
    groups = {"large": [draw.gauss(0, 9) for _ in range(2001)], "even": [draw.gauss(0, 9) for _ in range(100)], None: [3.0], "ties": [1.0] * 50 + [2.0] * 50,
              "two": [-1.0, 4.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("two", None), ("two", float("nan")), ("none", None)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(5)
    found = {r.g: r.median for r in medians.group_medians(table, "g", "v").collect()}
    assert found == {g: pytest.approx(statistics.median(values)) for g, values in groups.items()}
    assert medians.group_medians(table.limit(0), "g", "v").count() == 0


def test_only_the_newest_record_allows_contact(spark):
    # Made-up phones; customer 3 has two records of the same time, one with an opt-out.
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [(1, "1", None, None, old), (1, "2", None, "S", new), (2, "1", None, "S", old), (2, "2", None, None, new), (2, "2", None, None, new),
            (3, "1", None, None, new), (3, "1", None, "", new), (4, None, None, None, new), (5, None, "", None, new)]
    table = spark.createDataFrame(rows, "customer_id long, phone_1 string, phone_2 string, opt_out string, updated_at timestamp")
    assert sorted(map(tuple, customers.contactable_now(table).collect())) == [(2, "2", None), (5, None, "")]


def test_customers_are_scored_by_the_saved_model(spark, monkeypatch):
    folder = sample("sf0.001")
    tested = {r.customer_id: r.score for r in recommend_jobs.train_repeat_buyer(spark, folder, num_trees=5).collect()}
    monkeypatch.setattr(recommend_jobs, "train_repeat_buyer", None)  # a second training would fail
    found = recommend_jobs.score_repeat_buyers(spark, folder)
    scores = {r.customer_id: r.score for r in found.collect()}
    known = spark.read.parquet(f"{folder}/customer_profiles.parquet").select("customer_id").distinct().count()
    assert found.count() == len(scores) == known and all(0 <= s <= 1 for s in scores.values())
    assert all(abs(scores[c] - s) < 1e-12 for c, s in tested.items())
    places = found.groupBy("city", "state").agg(F.count_distinct("score").alias("n"))
    assert places.where("n > 1").isEmpty()
