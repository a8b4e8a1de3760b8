"""Exact cents arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.functions.money import cents, cents_to_decimal, cents_to_double, mean_half_up, sum_cents


def test_cents_sums_are_exact(spark):
    vals = [0.1, 0.2, 0.3, 12345678901.23, -0.07, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = df.agg(sum_cents("x").alias("c")).select(
        "c", cents_to_double("c").alias("d"), cents_to_decimal("c").alias("m")
    ).first()
    exact = sum(Decimal(str(v)) for v in vals if v is not None)
    assert r.c == int(exact * 100)
    assert r.m == exact
    assert r.d == float(exact)


def test_all_null_sum_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert df.agg(sum_cents("x").alias("c")).first().c is None


def test_decimal_input_to_cents(spark):
    df = spark.createDataFrame([(Decimal("99999999.99"),), (Decimal("-0.01"),)], "x decimal(10,2)")
    assert [r.c for r in df.select(cents("x").alias("c")).collect()] == [9999999999, -1]


def test_mean_half_up(spark):
    # Cents totals and counts whose means end on an exact half at the 7th decimal.
    rows = [(1, 16), (-1, 16), (2, 3), (0, 5), (5, 0)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r.m for r in df.select(mean_half_up("s", "n").alias("m")).collect()]
    assert got == [0.000625, -0.000625, 0.006667, 0.0, None]
    half = spark.createDataFrame([(1, 20000)], "s long, n long")
    # One cent over 20,000 rows is 0.0000005: exactly half way, away from zero.
    assert half.select(mean_half_up("s", "n").alias("m")).first().m == 0.000001
    negative = half.select((-F.col("s")).alias("s"), "n")
    assert negative.select(mean_half_up("s", "n").alias("m")).first().m == -0.000001
