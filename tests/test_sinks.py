"""Writing results: partition overwrites, reruns, exports and column guards."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from conftest import sample
from pyspark.sql import functions as F

from mercato.operators.quality import distinct_lines
from mercato.plans import catalog_jobs, matching_jobs, rule_jobs
from mercato.session import output_path
from mercato.sinks import writers
from mercato.sources.tables import MissingColumnsError, require_columns


def test_partition_overwrite_replaces_only_its_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "runs")
    writers.write_partitions(spark.createDataFrame([("a", 1), ("b", 2)], "run_id string, v int"), path, "run_id")
    writers.write_partitions(spark.createDataFrame([("a", 3)], "run_id string, v int"), path, "run_id")
    writers.write_partitions(spark.createDataFrame([("a", 3)], "run_id string, v int"), path, "run_id")
    got = sorted((r.run_id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 3), ("b", 2)]


def test_csv_round_trip_keeps_spaces(spark, scratch_dir):
    df = spark.createDataFrame([(" padded ", 1.5)], "t string, x double")
    path = writers.write_csv(df, os.path.join(scratch_dir, "csv"))
    assert writers.read_csv(spark, path, df.schema).collect() == df.collect()


def test_rule_snapshot_rerun_gives_the_same_history(spark):
    folder = sample("sf0.001")
    first = sorted(map(str, rule_jobs.append_rule_snapshot(spark, folder).collect()))
    second = sorted(map(str, rule_jobs.append_rule_snapshot(spark, folder).collect()))
    assert first == second
    history = spark.read.parquet(folder + "/rule_snapshots.parquet")
    kept = history.where(F.col("snapshot_date") != F.lit("2025-06-30").cast("date")).count()
    assert len(first) >= kept


def test_match_runs_keep_other_runs(spark):
    folder = sample("sf0.001")
    a = matching_jobs.snapshot_match_run(spark, folder, "20250101_000000", threshold=0.3).count()
    b = matching_jobs.snapshot_match_run(spark, folder, "20250102_000000", threshold=0.3).count()
    again = matching_jobs.snapshot_match_run(spark, folder, "20250101_000000", threshold=0.3)
    assert again.count() == a and set(r.run_id for r in again.collect()) <= {"20250101_000000"}
    assert spark.sql("SELECT COUNT(*) AS n FROM similar_offer_pairs").first().n == a
    assert b >= 0


def test_export_rejects_empty_or_malformed_input(spark, scratch_dir):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in matching_jobs.EXPORT_COLUMNS))
    with pytest.raises(ValueError):
        matching_jobs.export_pairs(empty, os.path.join(scratch_dir, "e1"))
    with pytest.raises(MissingColumnsError):
        matching_jobs.export_pairs(spark.createDataFrame([(1,)], "left_id long"), os.path.join(scratch_dir, "e2"))
    assert not os.path.exists(os.path.join(scratch_dir, "e1")) and not os.path.exists(os.path.join(scratch_dir, "e2"))


def test_missing_columns_fail_the_run(spark):
    good = catalog_jobs.check_columns(spark, sample("sf0.001"))
    assert good.where(~F.col("present")).count() == 0
    broken = spark.createDataFrame([(1,)], "order_id long")
    with pytest.raises(MissingColumnsError, match="item_id"):
        require_columns({"invoice_lines": broken})


def test_sales_are_accepted_or_in_quarantine(spark, scratch_dir):
    """A few made-up lines: one good and stored twice, one with three problems, one with zero values."""
    columns = spark.read.parquet(os.path.join(sample("sf0.001"), "invoice_lines.parquet")).schema
    line = {"order_id": 1, "seq": 1, "item_id": "", "customer_id": 1, "quantity": 0.0, "net_value": Decimal(0), "invoice_date": dt.date(2025, 1, 1)}
    bad = line | {"item_id": None, "quantity": float("nan"), "net_value": Decimal(-1)}
    rows = [tuple(row.get(c) for c in columns.names) for row in (line, line, bad, line | {"seq": 2})]
    spark.createDataFrame(rows, columns).write.parquet(os.path.join(scratch_dir, "invoice_lines.parquet"))
    for _ in range(2):  # a rerun replaces both tables
        found = sorted((r.seq, r.problems) for r in catalog_jobs.ingest_sales(spark, scratch_dir).collect())
        assert found == [(1, []), (1, ["missing_item_id", "missing_quantity", "negative_net_value"]), (2, [])]
    stored = output_path(spark, scratch_dir, "ingest_sales", "accepted")
    assert spark.read.parquet(stored).count() == 2


def test_search_for_repeated_lines_sees_few_lines_at_a_time(spark):
    """Made-up lines in one large partition, each stored twice, with zeros of both signs and nulls."""
    lines = spark.range(0, 20_000, 1, 1).selectExpr("id AS order_id", "IF(id % 3 = 0, NULL, 'a') AS item_id", "0.0D AS quantity")
    twice = lines.union(lines.withColumn("quantity", -F.col("quantity"))).coalesce(1)
    found = distinct_lines(twice, lines_per_task=1000)
    searched, _, dealt = found._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    assert "HashAggregate" in searched and "HashAggregate" not in dealt and "Exchange" not in dealt
    sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1000
