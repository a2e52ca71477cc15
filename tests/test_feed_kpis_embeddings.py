"""Feed load, approximate district KPIs, text embeddings and near-duplicates inside one catalog."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from conftest import sample

from mercato.operators import customers, embedding
from mercato.plans import customer_jobs

RUN_TIME = dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)


def _bound(exact: int) -> float:
    return 0.05 * exact if exact >= 1000 else max(0.10 * exact, 3)


@pytest.mark.parametrize("sample_name", ["sf0.01", "odd"])
def test_approx_district_kpis_within_bounds(spark, sample_name):
    folder = sample(sample_name)
    exact = {r.district: r for r in customer_jobs.kpi_by_district(spark, folder).collect()}
    approx = {r.district: r for r in customer_jobs.approx_district_kpis(spark, folder).collect()}
    assert approx.keys() == exact.keys() and exact
    for district, e in exact.items():
        a = approx[district]
        assert a.revenue == e.revenue
        assert a.avg_ticket == e.avg_ticket or math.isclose(a.avg_ticket, e.avg_ticket)
        assert abs(a.customers_approx - e.customers) <= _bound(e.customers)


def test_approx_customer_count_on_a_large_district(spark):
    # Made-up rows: 20,000 customers in one district and 40 in another, with
    # repeated lines.
    rows = [("Centro", f"c{i % 20000}", 10.0) for i in range(30000)] + [(None, f"d{i % 40}", 1.0) for i in range(90)]
    swc = spark.createDataFrame(rows, "district string, customer_id string, net_value double")
    got = {r.district: r.customers_approx for r in customers.approx_district_kpis(swc).collect()}
    assert abs(got["Centro"] - 20000) <= _bound(20000)
    assert abs(got[None] - 40) <= _bound(40)


def test_embed_text_applies_the_encoder_and_keeps_null_text_null(spark):
    df = spark.createDataFrame([(1, "Café torrado", [9.0]), (2, None, [9.0]), (3, "", None)],
                               "id long, title string, embedding array<float>")
    calls = []

    def make_encoder():
        def encode(texts):
            calls.append(len(texts))
            return [[float(len(t)), 1.0] for t in texts]

        return encode

    out = embedding.embed_text(df, "title", "embedding", make_encoder, batch_size=1)
    assert out.columns == ["id", "title", "embedding"]
    got = {r.id: r.embedding for r in out.collect()}
    assert got == {1: [12.0, 1.0], 2: None, 3: [0.0, 1.0]}


def test_hashed_embedding_is_deterministic_and_null_safe(spark):
    df = spark.createDataFrame([(1, "Arroz Tipo 1"), (2, "arroz  tipo 1!"), (3, None)], "id long, title string")
    got = {r.id: r.embedding for r in embedding.embed_text(df, "title").collect()}
    assert got[3] is None
    assert got[1] == got[2] and len(got[1]) == embedding.DEFAULT_DIM
    assert sum(abs(x) for x in got[1]) > 0
