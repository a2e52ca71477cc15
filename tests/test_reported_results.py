"""Stored results: reruns replace their own rows, and text comes back as it was."""

from __future__ import annotations

import os

from conftest import sample

from mercato.functions import prices
from mercato.plans import catalog_jobs, matching_jobs, rule_jobs
from mercato.sinks import writers
from mercato.sources.tables import read_table
from pyspark.sql import functions as F


def test_rerun_without_rows_clears_only_its_own_run(spark, scratch_dir):
    path = os.path.join(scratch_dir, "runs")
    rows = spark.createDataFrame([(1,), (2,)], "value int")
    writers.write_run(rows, path, "run", "a")
    writers.write_run(rows, path, "run", "b")
    writers.write_run(rows.limit(0), path, "run", "a")
    stored = spark.read.schema("value int, run string").parquet(path)
    assert sorted(map(tuple, stored.collect())) == [(1, "b"), (2, "b")]


def test_rule_snapshot_is_replaced_when_no_rule_is_left(spark):
    before = rule_jobs.append_rule_snapshot(spark, sample("sf0.001")).groupBy("snapshot_date").count().collect()
    after = rule_jobs.append_rule_snapshot(spark, sample("sf0.001"), min_confidence=1.0, min_support=0.9)
    assert after.groupBy("snapshot_date").count().count() == len(before) - 1


def test_csv_copy_returns_text_unchanged(spark, scratch_dir):
    # Titles made up for the test.
    rows = [(1, 'a\nb "c", d\\'), (2, ""), (3, None), (4, " x ")]
    df = spark.createDataFrame(rows, "id int, title string")
    assert sorted(map(tuple, writers.write_csv_copy(df, os.path.join(scratch_dir, "csv")).collect())) == rows


def test_old_price_readings(spark):
    def read(reader, text):
        return spark.createDataFrame([(text,)], "p string").select(reader("p")).first()[0]

    assert read(prices.parse_regex, "12,5") == 12.5
    assert read(prices.parse_card, "12,5") == 12.5
    assert read(prices.parse_basic, "12d") is None
    assert read(prices.parse_basic, "ou R$ 99,90") == 99.9
    assert read(prices.parse_strip_prefix, "ou R$ 99.90") == 99.9


def test_order_item_lists_hold_every_item(spark):
    lists = catalog_jobs.order_item_lists(spark, sample("odd"))
    lines = read_table(spark, sample("odd"), "invoice_lines").where("order_id is not null and item_id is not null").count()
    assert lists.agg(F.sum(F.size("items"))).first()[0] == lines


def test_sorted_report_numbers_pairs_first(spark):
    rows = matching_jobs.sort_comparison(spark, sample("sf0.001")).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.is_exclusive for r in rows] == sorted(r.is_exclusive for r in rows)
    place = {(r.pair_id, r.marketplace): r.position for r in rows if not r.is_exclusive}
    assert all(place[pair, "right"] == at + 1 for (pair, side), at in place.items() if side == "left")
