"""Comparable names and titles, offer keys, links and cosine similarity."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mercato.functions import text, vectors

STOVE = "Fogão  4-Bocas, de Aço!"


def _one(spark, expr, value="x", schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first().v


def test_normalize_name_keeps_accents(spark):
    assert _one(spark, text.normalize_name("x"), STOVE) == "fogão 4 bocas de aço"
    assert _one(spark, text.normalize_name("x"), "  __Já__ é!! ") == "__já__ é"
    assert _one(spark, text.normalize_name("x"), None) is None


def test_normalize_name_laws(spark):
    titles = ["ÁGUA   Mineral—500ml", "TV 4K/UHD 55''", "a\tb\nc", "x²y", "Ünïcödé ÇÇ"]
    df = spark.createDataFrame([(t,) for t in titles], "x string").select(text.normalize_name("x").alias("n"))
    df = df.select("n", text.normalize_name("n").alias("again"))
    for row in df.collect():
        assert row.n == row.again
        assert row.n == row.n.lower()
        assert "  " not in row.n and row.n == row.n.strip()


def test_normalize_title_folds_and_drops_stop_words(spark):
    assert _one(spark, text.normalize_title("x"), STOVE) == "fogao 4 bocas aco"
    assert _one(spark, text.normalize_title("x"), "Não é de graça") == "nao graca"
    assert _one(spark, text.normalize_title("x"), None) == ""


def test_offer_key(spark):
    df = spark.createDataFrame(
        [(STOVE, 99.9), ("Açaí 1kg", 1299.0), ("x", -5.0), ("x", None), ("x", 12345678.5)], "t string, p double"
    )
    keys = [r.k for r in df.select(text.offer_key("L", text.normalize_name("t"), F.col("p")).alias("k")).collect()]
    assert keys == ["L_fogo4bocasdeao_999", "L_aa1kg_12990", "L_x_50", None, "L_x_123456785"]


def test_absolute_url_rules(spark):
    df = spark.createDataFrame([("/p/1",), ("p/2",), ("https://x/p",)], "u string")
    base = "https://shop.example"
    rows = df.select(*[text.absolute_url("u", base, r).alias(r) for r in text.URL_RULES]).collect()
    assert [r.unless_http for r in rows] == [base + "/p/1", base + "p/2", "https://x/p"]
    assert [r.if_slash for r in rows] == [base + "/p/1", "p/2", "https://x/p"]
    assert [r.always for r in rows] == [base + "/p/1", base + "p/2", base + "https://x/p"]


def test_cosine_similarity(spark):
    df = spark.createDataFrame(
        [([4.0, -3.0], [1.0, 0.0]), ([0.0, 0.0], [1.0, 0.0]), (None, [1.0, 0.0]), ([1.0, 2.0], [2.0, 4.0])],
        "a array<double>, b array<double>",
    )
    got = [r.c for r in df.select(vectors.cosine_similarity("a", "b").alias("c")).collect()]
    assert math.isclose(got[0], 0.8) and got[1] == 0.0 and got[2] == 0.0 and math.isclose(got[3], 1.0)


def test_similarity_bands(spark):
    df = spark.createDataFrame([(-1.0,), (0.96,), (0.9,), (0.86,), (0.6,), (0.3,)], "s double")
    rows = df.select(*[vectors.similarity_band("s", k).alias(k) for k in ("broad", "strict", "graded")]).collect()
    assert [r.broad for r in rows] == [
        "exclusivo", "muito similar", "muito similar", "muito similar", "moderadamente similar", "pouco similar"
    ]
    assert [r.strict for r in rows] == ["exclusivo", "alta", "moderada", "moderada", "baixa", "baixa"]
    assert [r.graded for r in rows] == [
        "Pouco Similar", "Muito Similar", "Muito Similar", "Similar", "Pouco Similar", "Pouco Similar"
    ]
