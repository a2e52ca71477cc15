"""Current customer records: one newest row per customer, picked the same way every time."""

from __future__ import annotations

from conftest import sample

from mercato.operators import customers, filters


def test_current_customers_keep_one_newest_row_each(spark):
    profiles = spark.read.parquet(sample("odd") + "/customer_profiles.parquet")
    rows = profiles.collect()
    newest = {}
    for r in rows:
        if r.customer_id not in newest or r.updated_at > newest[r.customer_id]:
            newest[r.customer_id] = r.updated_at
    candidates = {tuple(r) for r in rows if r.updated_at == newest[r.customer_id]}
    got = customers.current_customers(profiles).select(*profiles.columns).collect()
    assert len(got) == len(newest) == len({r.customer_id for r in got})
    assert all(tuple(r) in candidates for r in got)


def test_current_customers_break_ties_the_same_way(spark):
    # Made-up records: customer 1 has two different rows at the same newest time.
    rows = [(1, "a", "2026-01-02 00:00:00"), (1, "b", "2026-01-02 00:00:00"), (1, "c", "2026-01-01 00:00:00"),
            (2, None, "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "customer_id long, city string, updated_at string").selectExpr(
        "customer_id", "city", "CAST(updated_at AS TIMESTAMP) AS updated_at"
    )
    picks = {tuple(r) for _ in range(3) for r in customers.current_customers(df.repartition(3)).collect()}
    assert len({p[0] for p in picks}) == 2 and len(picks) == 2


def test_sales_without_a_real_quantity_are_left_out(spark):
    quantities = [None, float("nan"), 3.0, 3.5, float("inf")]
    rows = spark.createDataFrame([(102, "VAREJO", q) for q in quantities], "store_id int, category string, quantity double")
    found = filters.filter_sales(rows, store=102, category="VAREJO", min_quantity=3).collect()
    assert sorted(r.quantity for r in found) == [3.5, float("inf")]
