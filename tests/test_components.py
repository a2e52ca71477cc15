"""Connected components, groups of duplicate offers and bucketed tables."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from test_plans import _node_names, _physical

from mercato.operators import customers
from mercato.operators.components import connected_components, joined_parts
from mercato.operators.duplicates import duplicate_groups
from mercato.operators.similarity import similarity_pairs
from mercato.scratch import Scratch
from mercato.session import path_exists
from mercato.sinks import writers


def _lowest(nodes, links) -> dict:
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(2)
    order = draw.sample(range(1000), 1000)
    links = [(order[k], order[k + 1]) for k in range(999)]  # a long chain in no order
    links += [(5000, 5001 + k) for k in range(500)] + [(9000 + draw.randrange(300), 9000 + draw.randrange(300)) for _ in range(200)]
    expected = _lowest({x for a, b in links if a != b for x in (a, b)}, [(a, b) for a, b in links if a != b])
    rows = spark.createDataFrame([*links, (1, None), (None, None)], "a long, b long")
    with Scratch(spark) as scratch:
        found = {r.id: r.component for r in connected_components(rows, scratch).collect()}
        assert connected_components(rows.limit(0), scratch).count() == 0
    assert found == expected and not path_exists(spark, scratch.folder)


def test_few_links_join_what_all_links_join():
    draw = np.random.Generator(np.random.PCG64(3))
    for count, links in ((1, 0), (50, 30), (50, 60), (200, 5000), (300, 299)):
        a, b = (np.arange(299), np.arange(1, 300)) if links == 299 else draw.integers(0, count, (2, links))
        part, kept = joined_parts(a, b, count)
        assert len(kept) < count or not links
        pairs = list(zip(a.tolist(), b.tolist(), strict=True))
        names = _lowest(range(count), pairs)
        assert _lowest(range(count), [pairs[k] for k in kept]) == names
        assert len(set(zip(part.tolist(), names.values(), strict=True))) == len(set(names.values())) == len(set(part.tolist()))


def test_duplicate_groups_follow_chains_and_list_few_links(spark):
    chain = [(k, [math.cos(k * 0.3), math.sin(k * 0.3), 0.0, 0.0]) for k in range(20)]  # neighbours alike, ends not
    step = 0.4
    spiral = [(1000 + k, [0.0, 0.0, math.cos(k * step), math.sin(k * step)]) for k in range(3)]
    near = np.random.Generator(np.random.PCG64(4)).normal(0, 1e-3, (1500, 4)) + [1, -1, 1, -1]
    crowd = [(5000 + k, v.tolist()) for k, v in enumerate(near)]
    others = [(9000, [0.0] * 4), (9001, [0.0] * 4), (9002, [math.nan] * 4), (9003, None), (9004, chain[3][1]), (9005, [None] * 4)]
    table = spark.createDataFrame([*chain, *spiral, *crowd, *others], "offer_id long, embedding array<float>").repartition(6)
    with Scratch(spark) as scratch:
        found = {r.offer_id: (r.group_id, r.group_size) for r in duplicate_groups(table, scratch).collect()}
    expected = {k: (0, 21) for k, _ in chain} | {9004: (0, 21)} | {1000 + k: (1000, 3) for k in range(3)}
    expected |= {5000 + k: (5000, 1500) for k in range(1500)} | {k: (k, 1) for k in (9000, 9001, 9002, 9005)}
    assert found == expected
    crowded = table.where("offer_id between 5000 and 8000")
    assert similarity_pairs(crowded, None, "offer_id", threshold=0.9, mode="links", block_bytes=1 << 14).count() < 60 * 1500


def test_table_is_replaced_with_its_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    writers.write_table(spark.range(3), "replaced_table", path)
    again = writers.write_table(spark.createDataFrame([("x", 1.5)], "name string, price double"), "replaced_table", path)
    assert again.columns == ["name", "price"] and spark.table("replaced_table").count() == 1
    spark.sql("DROP TABLE replaced_table")  # as in a new session that does not know the table but finds its files
    assert writers.write_table(spark.range(5), "replaced_table", path).count() == 5


@pytest.mark.parametrize("partitions", [1, 7])
def test_bucketed_tables_join_without_shuffle(spark, scratch_dir, partitions):
    profiles = spark.range(1, 400).selectExpr("id AS customer_id", "'c' AS city", "'s' AS state", "id AS updated_at").repartition(partitions)
    sales = spark.range(5000).selectExpr("IF(id % 3 = 0, 1, id % 500) AS customer_id", "id % 900 AS order_id").repartition(partitions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        stored = [
            writers.write_table(df, f"bucketed_{name}_{partitions}", os.path.join(scratch_dir, name), bucket_by=["customer_id"], buckets=8)
            for name, df in (("profiles", profiles), ("sales", sales))
        ]
        joined = customers.customer_orders(*stored)
        assert "ShuffleExchangeExec" not in _node_names(_physical(joined))
        assert "ShuffleExchangeExec" in _node_names(_physical(customers.customer_orders(profiles, sales)))
        assert sorted(joined.collect()) == sorted(customers.customer_orders(profiles, sales).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
