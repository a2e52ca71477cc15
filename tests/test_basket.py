"""Basket mining: hand-worked rules, both mining paths agreeing, line arithmetic."""

from __future__ import annotations

import math
import re

from conftest import sample
from pyspark.sql import functions as F
from test_plans import _children, _physical

from mercato.operators import basket
from mercato.plans import basket_jobs
from mercato.scratch import cached_tables


def _sales(spark, rows):
    return spark.createDataFrame(rows, "order_id long, seq int, item_id string, quantity double")


def test_hand_worked_rules(spark):
    # Baskets {1, 2}, {2, 3}, {1}; the second line of order 2 repeats item 3.
    sales = _sales(spark, [(1, 1, "1", 1.0), (1, 2, "2", 2.0), (2, 1, "2", 1.0), (2, 2, "3", 1.0),
                           (2, 3, "3", 1.0), (3, 1, "1", 1.0), (4, 1, None, 1.0)])
    rules = basket.pair_rules(sales, 0.01, 0.5)
    got = {(r.item_id, r.companion_id): (r.confidence, r.lift) for r in rules.collect()}
    assert set(got) == {("1", "2"), ("2", "1"), ("2", "3"), ("3", "2")}
    assert got[("1", "2")] == (0.5, 0.75) and got[("2", "1")] == (0.5, 0.75)
    assert got[("2", "3")] == (0.5, 1.5) and got[("3", "2")] == (1.0, 1.5)
    fp = basket.association_rules(sales, 0.01, 0.5)
    fp_got = {(r.antecedent[0], r.consequent[0]): (r.confidence, r.lift) for r in fp.collect()}
    assert fp_got == got


def test_pair_rules_agree_with_fp_growth(spark):
    sales = basket_jobs.analysed_sales(spark, sample("sf0.01"))
    pairs = {(r.item_id, r.companion_id): (r.confidence, r.lift) for r in basket.pair_rules(sales).collect()}
    fp = basket.association_rules(sales).where(F.size("antecedent") == 1).collect()
    fp_pairs = {(r.antecedent[0], r.consequent[0]): (r.confidence, r.lift) for r in fp}
    assert pairs.keys() == fp_pairs.keys() and pairs
    for k, (c, l) in pairs.items():
        assert math.isclose(c, fp_pairs[k][0]) and math.isclose(l, fp_pairs[k][1])
        if (k[1], k[0]) in pairs:
            assert math.isclose(l, pairs[(k[1], k[0])][1])


def test_segments_equal_separate_runs(spark):
    sales = spark.read.parquet(sample("sf0.01") + "/invoice_lines.parquet").where("quantity > 3 AND category IS NOT NULL")
    together = basket.pair_rules(sales, segment_cols=["store_id", "category"])
    for store, category in [(101, "VAREJO"), (102, "varejo")]:
        alone = basket.pair_rules(sales.where((F.col("store_id") == store) & (F.col("category") == category)))
        want = sorted((r.item_id, r.companion_id, r.pair_orders) for r in alone.collect())
        got = together.where((F.col("store_id") == store) & (F.col("category") == category))
        assert sorted((r.item_id, r.companion_id, r.pair_orders) for r in got.collect()) == want


def test_frequent_itemsets_are_downward_closed(spark):
    sets = basket_jobs.frequent_itemsets(spark, sample("sf0.01")).collect()
    freq = {tuple(r["items"]): r.freq for r in sets}
    for items, f in freq.items():
        assert list(items) == sorted(items)
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert freq[sub] >= f


def test_minimum_count_is_exact():
    assert basket.min_count(0.001, 3000) == 3
    assert basket.min_count(0.01, 700) == 7
    assert basket.min_count(0.001, 3001) == 4


def test_line_arithmetic_of_the_old_dashboard(spark):
    sales = _sales(spark, [(1, 1, "1", 5.0), (1, 2, "2", 5.0), (2, 1, "2", 5.0), (2, 2, "3", 5.0), (3, 1, "1", 5.0)])
    products = spark.createDataFrame(
        [("1", 1, "one"), ("2", 2, "two"), ("3", 3, "three")], "item_id string, seq long, name string"
    )
    rows = basket.cross_sell_kpis_lines(sales, products, 0.01, 0.5).collect()
    got = {(r.item_id, r.companion_id): (r.item_lines, r.pair_lines, r.confidence_pct, r.lift) for r in rows}
    assert got[("1", "2")] == (2, 2, 100.0, 1.5) and got[("3", "2")] == (1, 1, 100.0, 1.5)
    assert got[("2", "3")] == (2, 2, 100.0, 3.0)


def _brute_itemsets(baskets, min_count):
    from itertools import combinations

    counts = {}
    for items in baskets:
        for size in range(1, len(items) + 1):
            for combo in combinations(sorted(items), size):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_fp_growth_matches_brute_force_at_exact_boundary(spark):
    # 100 baskets with support 0.07: the exact minimum count is 7, while
    # 0.07 * 100 in floating point is just above 7. {a, b} is in exactly 7
    # baskets and {a, b, c} in exactly 7 as well; order 200 has only a null
    # item and every order repeats its first line.
    rows, baskets = [], []
    for order in range(100):
        if order < 7:
            items = ["a", "b", "c"]
        elif order < 20:
            items = ["a", "d"]
        elif order < 26:
            items = ["b", "c"]
        else:
            items = [f"x{order % 9}"]
        baskets.append(items)
        for seq, item in enumerate([items[0], *items]):
            rows.append((order, seq, item, 5.0))
    rows.append((200, 0, None, 5.0))
    sales = _sales(spark, rows)
    want = _brute_itemsets(baskets, 7)
    got = {tuple(r["items"]): r.freq for r in basket.frequent_itemsets(sales, 0.07).collect()}
    assert got == want and want[("a", "b")] == 7 and want[("a", "b", "c")] == 7

    n = len(baskets)
    want_rules = {}
    for items, freq in want.items():
        if len(items) < 2:
            continue
        for y in items:
            ante = tuple(i for i in items if i != y)
            conf = freq / want[ante]
            if conf >= 0.3:
                want_rules[(ante, y)] = (conf, conf / (want[(y,)] / n), freq / n)
    rules = basket.association_rules(sales, 0.07, 0.3).collect()
    got_rules = {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.lift, r.support) for r in rules}
    assert got_rules.keys() == want_rules.keys() and len(rules) == len(got_rules)
    for key, values in want_rules.items():
        assert all(math.isclose(a, b) for a, b in zip(got_rules[key], values))


def test_pair_rules_with_a_hot_order_match_brute_force(spark):
    # Made-up sales: order 0 holds 60 distinct items over 180 lines; 300 other
    # orders hold 2 to 4 of 30 items. Joins are forced to sort-merge with a
    # low skew threshold, so the hot order's partition is split.
    from itertools import combinations

    rows, baskets = [], {}
    for seq in range(180):
        rows.append((0, seq, f"i{seq % 60:02d}", 5.0))
    baskets[0] = {f"i{k:02d}" for k in range(60)}
    for order in range(1, 301):
        items = {f"i{(order * 7 + k * 11) % 30:02d}" for k in range(2 + order % 3)}
        baskets[order] = items
        rows.extend((order, seq, item, 5.0) for seq, item in enumerate(sorted(items)))
    sales = _sales(spark, rows)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = {(r.item_id, r.companion_id): (r.pair_orders, r.confidence) for r in basket.pair_rules(sales, 0.01, 0.1).collect()}
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    n = len(baskets)
    need = math.ceil(0.01 * n)
    item_count, pair_count = {}, {}
    for items in baskets.values():
        for i in items:
            item_count[i] = item_count.get(i, 0) + 1
        for a, b in combinations(sorted(items), 2):
            pair_count[(a, b)] = pair_count.get((a, b), 0) + 1
    want = {}
    for (a, b), c in pair_count.items():
        for x, y in ((a, b), (b, a)):
            if c >= need and c / item_count[x] >= 0.1:
                want[(x, y)] = (c, c / item_count[x])
    assert got.keys() == want.keys() and want
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1]) for k in want)


def test_pair_rules_do_not_depend_on_partitioning(spark):
    sales = basket_jobs.analysed_sales(spark, sample("sf0.01"))
    one = sorted(basket.pair_rules(sales.repartition(1)).collect())
    many = sorted(basket.pair_rules(sales.repartition(9, "item_id")).collect())
    assert one == many and one


def _basket_steps(df) -> int:
    """Steps of the plan that make distinct rows of order and item, without those of tables that it reads from the cache."""
    count, stack = 0, [_physical(df)]
    while stack:
        node = stack.pop()
        count += bool(re.match(r"HashAggregate\(keys=\[order_id#\w+, item_id#\w+\]", node.simpleString(200)))
        stack.extend(_children(node))
    return count


def test_mining_cached_sales_makes_baskets_once(spark):
    """Made-up sales with repeated lines, missing items and missing orders."""
    rows = [(None if k % 50 == 0 else k // 3, k, None if k % 17 == 0 else f"i{k * k % 7}", 5.0) for k in range(600)]
    sales = _sales(spark, rows + rows[::4])
    mined = [basket.pair_rules(sales, 0.01, 0.1), basket.association_rules(sales, 0.01, 0.1)]
    want = [sorted(map(str, rules.collect())) for rules in mined]

    with cached_tables() as keep:
        sales = keep(sales)
        assert _basket_steps(basket.pair_rules(sales, 0.01, 0.1)) >= 4
        kept = basket.pair_rules(sales, 0.01, 0.1, keep=keep)
        assert _basket_steps(kept) == 0
        found = [kept, basket.association_rules(sales, 0.01, 0.1, keep)]
        assert [sorted(map(str, rules.collect())) for rules in found] == want and all(want)
