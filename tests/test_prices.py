"""Price reading in every dialect, price gaps, discounts and formatting."""

from __future__ import annotations

import math

import pytest

from mercato.functions import prices

TEXTS = ["ou R$ 1.299,90", "R$ 99,90", "5886,00", "1299.90", "R$ 1.299", "-5,00", "abc", None]

# Expected readings per dialect, in the order of TEXTS.
EXPECTED = {
    "basic": [1299.9, None, 5886.0, 129990.0, None, -5.0, None, None],
    "regex": [1299.9, 99.9, 886.0, 129990.0, 1299.0, 5.0, 0.0, 0.0],
    "card": [1299.9, 99.9, 886.0, 129990.0, 1299.0, 5.0, None, None],
    "loose": [0.0, 99.9, 5886.0, 1299.9, 1.299, 5.0, 0.0, 0.0],
    "strip_prefix": [None, None, None, 1299.9, 1.299, None, None, None],
    "brl": [1299.9, 99.9, 5886.0, 1299.9, 1299.0, -5.0, None, None],
}


def _read(spark, dialect, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", prices.parse_price("t", dialect).alias("p")).orderBy("i").collect()
    return [r.p for r in rows]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("dialect", sorted(EXPECTED))
def test_dialects_read_the_hand_worked_prices(spark, dialect):
    got = _read(spark, dialect, TEXTS)
    assert all(_close(g, e) for g, e in zip(got, EXPECTED[dialect])), (dialect, got)


def test_brl_handles_no_break_spaces_and_odd_text(spark):
    texts = ["R$ 1.299,90", " 1299.90 ", "Indisponível", "", "R$ 1.299.999", "12,5", "1.2.3", "R$ -10"]
    assert _read(spark, "brl", texts) == [1299.9, 1299.9, None, None, 1299999.0, 12.5, None, -10.0]


def test_plain_accepts_only_plain_numbers(spark):
    texts = ["1299.90", " -10.00\t", "1.299,90", "N/D", "", None, "+5", ".5", "12d", "NaN"]
    assert _read(spark, "plain", texts) == [1299.9, -10.0, None, None, None, None, 5.0, 0.5, None, None]


def test_numeric_columns_pass_through(spark):
    df = spark.createDataFrame([(1.5,), (None,)], "p double")
    out = df.select(prices.parse_price("p", "regex", df.schema["p"].dataType).alias("x")).collect()
    assert [r.x for r in out] == [1.5, None]


def test_unknown_dialect_is_rejected():
    with pytest.raises(ValueError):
        prices.parse_price("p", "nonsense")


def test_gaps(spark):
    df = spark.createDataFrame([(150.0, 100.0), (0.0, 100.0), (None, 100.0), (-5.0, 5.0)], "a double, b double")
    rows = df.select(
        prices.diff_signed("a", "b").alias("s"), prices.diff_mean("a", "b").alias("m"),
        prices.diff_mean("b", "a").alias("m2"), prices.diff_min("a", "b").alias("n"),
    ).collect()
    assert math.isclose(rows[0].s, -100 / 3) and rows[0].m == 40.0 and rows[0].n == 50.0
    assert rows[1].s is None and rows[1].m == 200.0 and rows[1].n == 0.0
    assert rows[2].s is None and rows[2].m is None and rows[2].n == 0.0
    assert rows[3].m is None
    assert all(r.m == r.m2 for r in rows)


def test_discount_and_percent_label(spark):
    df = spark.createDataFrame(
        [(100.0, 80.0), (300.0, 250.0), (100.0, 120.0), (0.0, 5.0), (None, 5.0), (10.0, -5.0)], "l double, p double"
    )
    rows = df.select(prices.discount_pct("l", "p").alias("d")).collect()
    got = [r.d for r in rows]
    assert got[0] == 20.0 and math.isclose(got[1], 50 / 3) and got[2] == 0.0
    assert got[3] is None and got[4] is None and got[5] == 100.0
    labels = spark.createDataFrame([(12.5,), (0.004,), (None,)], "x double").select(prices.format_percent("x").alias("f"))
    assert [r.f for r in labels.collect()] == ["12.50%", "0.00%", None]


def test_positive_or_null(spark):
    df = spark.createDataFrame([(5.0,), (0.0,), (-1.0,), (None,)], "p double")
    assert [r.x for r in df.select(prices.positive_or_null("p").alias("x")).collect()] == [5.0, None, None, None]


def test_readers_stay_native(spark):
    df = spark.createDataFrame([("R$ 1,00",)], "t string").select(*[prices.parse_price("t", d) for d in prices.DIALECTS])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
