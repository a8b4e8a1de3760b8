"""Hand-computed cases for the cleaning, reporting, forecasting and scoring rules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.functions.rounding import cents_half_even, round_cents_exact
from tillbook.plans import cleaning, forecasting, rfm

TX_SCHEMA = (
    "transaction_id bigint, transaction_date date, customer_id bigint, store_id bigint, "
    "product_id bigint, quantity int, discount_pct decimal(5,2), payment_method string, "
    "gross_amount decimal(12,2)"
)
PRODUCT_SCHEMA = (
    "product_id bigint, category string, subcategory string, product_name string, "
    "cost decimal(10,2), price decimal(10,2)"
)
D = dt.date


def _tx(spark, rows):
    from decimal import Decimal

    fixed = []
    for r in rows:
        r = list(r)
        r[6] = None if r[6] is None else Decimal(str(r[6]))
        r[8] = None if r[8] is None else Decimal(str(r[8]))
        fixed.append(tuple(r))
    return spark.createDataFrame(fixed, TX_SCHEMA)


def _products(spark, prices):
    from decimal import Decimal

    return spark.createDataFrame(
        [(pid, "C", "S", f"P{pid}", None, None if p is None else Decimal(str(p))) for pid, p in prices],
        PRODUCT_SCHEMA,
    )


# ---------------------------------------------------------------- cleaning


def test_repricing_and_filters(spark):
    products = _products(spark, [(1, "10.00"), (2, "0.25"), (3, "20.15")])
    rows = [
        (1, D(2024, 1, 1), 7, 1, 1, 2, 0.1, "Card", 1.0),
        (2, D(2024, 1, 1), 7, 1, 1, 1, 0.0, "Card", 1.0),
        (3, D(2024, 1, 1), 7, 1, 1, 1, 0.9, "Card", 1.0),
        (4, D(2024, 1, 1), 7, 1, 2, 1, 0.5, "Card", 1.0),
        (5, D(2024, 1, 1), 7, 1, 3, 1, 0.5, "Card", 1.0),
        (6, D(2024, 1, 1), 7, 1, 99, 1, 0.0, "Card", 1.0),
        (7, D(2024, 1, 1), 7, 1, 1, 0, 0.0, "Card", 1.0),
        (8, D(2024, 1, 1), 7, 1, 1, -1, 0.0, "Card", 1.0),
        (9, D(2024, 1, 1), 7, 1, 1, None, 0.0, "Card", 1.0),
        (10, D(2024, 1, 1), 7, 1, 1, 1, -0.01, "Card", 1.0),
        (11, D(2024, 1, 1), 7, 1, 1, 1, 0.91, "Card", 1.0),
        (12, D(2024, 1, 1), 7, 1, 1, 1, None, "Card", 1.0),
    ]
    out = {r.transaction_id: r.amount for r in cleaning.clean_transactions(_tx(spark, rows), products).collect()}
    assert out == {1: 18.0, 2: 10.0, 3: 1.0, 4: 0.12, 5: 10.07, 6: None}


def test_repeated_product_fails(spark):
    products = _products(spark, [(1, "10.00"), (1, "11.00")])
    tx = _tx(spark, [(1, D(2024, 1, 1), 7, 1, 1, 1, 0.0, "Card", 1.0)])
    with pytest.raises(Exception, match="product listed twice"):
        cleaning.clean_transactions(tx, products).collect()


@pytest.fixture(scope="module")
def spark_cached(spark):
    return spark


def test_round_cents_exact_matches_python(spark):
    import random

    rng = random.Random(7)
    vals = []
    for _ in range(20_000):
        cents = rng.randint(-10**11, 10**11)
        # Values on, and a few ulps around, half-cent points.
        v = (cents + 0.5) / 100.0
        vals += [v, math.nextafter(v, math.inf), math.nextafter(v, -math.inf)]
    vals += [rng.uniform(-1e9, 1e9) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.r for r in df.select(round_cents_exact("x").alias("r")).collect()]
    bad = [(v, g) for v, g in zip(vals, got) if g != round(v, 2)]
    assert not bad, bad[:5]


def test_round_cents_exact_ties_on_binary_value(spark):
    vals = [2.675, 0.125, 0.375, 1.005, -2.675, 1234567.895, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.r for r in df.select(round_cents_exact("x").alias("r")).collect()]
    assert got == [round(v, 2) for v in vals]


def test_cents_half_even_is_rint(spark):
    vals = [0.125, 0.135, 10.075, 2.5, 1.005]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.r for r in df.select(cents_half_even("x").alias("r")).collect()]
    import numpy as np

    assert got == [float(np.rint(v * 100) / 100) for v in vals]


# ----------------------------------------------------------------- KPIs


def test_kpis_count_repeats_once_and_zero_revenue(spark):
    products = _products(spark, [(1, "5.00"), (2, "7.00")])
    rows = [
        (1, D(2024, 1, 3), 7, 1, 1, 1, 0.0, "Card", 1.0),
        (1, D(2024, 1, 3), 7, 1, 2, 1, 0.0, "Card", 1.0),
        (2, D(2024, 2, 3), 8, 1, 99, 1, 0.0, "Card", 1.0),
    ]
    kpis = cleaning.monthly_kpis(cleaning.clean_transactions(_tx(spark, rows), products)).collect()
    assert [(r.month, r.orders, r.revenue, r.customers) for r in kpis] == [
        (D(2024, 1, 1), 1, 12.0, 1),
        (D(2024, 2, 1), 1, 0.0, 1),
    ]


# -------------------------------------------------------------- forecasts


def _series(spark, months, revenues):
    return spark.createDataFrame(
        [(D(2024, m, 1), float(r)) for m, r in zip(months, revenues)], "month date, revenue double"
    )


@pytest.mark.parametrize(
    "months,revenues,expected",
    [
        ([1, 2, 3, 4, 5, 6], [100, 110, 120, 130, 140, 150], ("2024-07", "linear_regression", 160.0)),
        ([1, 2, 3, 7, 8, 12], [100, 110, 120, 130, 140, 150], ("2025-01", "linear_regression", 160.0)),
        ([1, 2, 3, 4, 5, 6], [500, 400, 300, 200, 100, 0], ("2024-07", "linear_regression", -100.0)),
        ([1, 2, 3, 4, 5], [100, 110, 120, 130, 140], ("2024-06", "naive_mean_last3", 130.0)),
        ([1, 2], [100, 110], ("2024-03", "naive_mean_last3", 105.0)),
    ],
)
def test_forecast_rule(spark, months, revenues, expected):
    got = forecasting.forecast_series(_series(spark, months, revenues)).collect()
    assert len(got) == 1
    assert (got[0].forecast_month, got[0].method) == expected[:2]
    assert math.isclose(got[0].forecast_revenue, expected[2], abs_tol=1e-9)


def test_forecast_empty_history_has_no_rows(spark):
    empty = spark.createDataFrame([], "month date, revenue double")
    assert forecasting.forecast_series(empty).count() == 0


def test_forecast_linear_single_month_is_flat(spark):
    got = forecasting.forecast_series(_series(spark, [3], [42.5]), method="linear").first()
    assert (got.forecast_month, got.forecast_revenue) == ("2024-04", 42.5)


def test_forecast_matches_numpy_polyfit(spark):
    import numpy as np

    rev = [1000.0, 1210.5, 990.25, 1500.0, 1320.75, 1411.0, 1602.2, 1555.0]
    got = forecasting.forecast_series(_series(spark, range(1, 9), rev)).first().forecast_revenue
    b, a = np.polyfit(np.arange(8), rev, 1)
    assert abs(got - round(a + b * 8, 2)) <= 0.01


def test_forecast_per_group(spark):
    df = spark.createDataFrame(
        [(1, D(2024, m, 1), float(100 + 10 * m)) for m in range(1, 7)]
        + [(2, D(2024, 1, 1), 10.0), (2, D(2024, 2, 1), 20.0)],
        "store_id long, month date, revenue double",
    )
    got = {r.store_id: (r.method, r.forecast_revenue) for r in forecasting.forecast_series(df, ["store_id"]).collect()}
    assert got == {1: ("linear_regression", 170.0), 2: ("naive_mean_last3", 15.0)}


# ------------------------------------------------------------ spend tiers


# ---------------------------------------------------------- stock, stores


# -------------------------------------------------------------------- RFM


def _metrics(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double")


def test_rfm_scores_hand_case(spark):
    m = _metrics(spark, [(i, 10 * (i - 1), 1, 100.0 * i) for i in range(1, 8)])
    got = [r.RFM_Score for r in rfm.rfm_scores(m).orderBy("customer_id").collect()]
    assert got == [511, 511, 422, 333, 244, 155, 155]


@pytest.mark.parametrize("recency", [[1, 1, 1, 1, 2], [5]])
def test_rfm_scores_coinciding_edges_fail(spark, recency):
    m = _metrics(spark, [(i, r, i, 10.0 * i) for i, r in enumerate(recency)])
    with pytest.raises(Exception, match="coincide"):
        rfm.rfm_scores(m).collect()


def test_rfm_null_recency_gives_null_score(spark):
    rows = [(i, 10 * i, i, 100.0 * i) for i in range(1, 8)] + [(99, None, 1, 5.0)]
    got = {r.customer_id: (r.R, r.RFM_Score) for r in rfm.rfm_scores(_metrics(spark, rows)).collect()}
    assert got[99] == (None, None)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=6, max_size=60))
def test_frequency_score_matches_qcut_of_rank(spark_cached, freqs):
    import pandas as pd

    m = _metrics(spark_cached, [(i, i, f, float(i)) for i, f in enumerate(freqs)])
    got = [r.F for r in rfm.rfm_scores(m).orderBy("customer_id").collect()]
    ranks = pd.Series(freqs).rank(method="first")
    expected = list(pd.qcut(ranks, 5, labels=[1, 2, 3, 4, 5]).astype(int))
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=6, max_size=60, unique=True))
def test_quantile_bins_match_qcut(spark_cached, values):
    import pandas as pd

    m = _metrics(spark_cached, [(i, 0, 1, v / 100.0) for i, v in enumerate(values)])
    got = [r.bin for r in rfm.quantile_bins(m).orderBy("customer_id").collect()]
    expected = list(pd.qcut(pd.Series([v / 100.0 for v in values]), 5, labels=[1, 2, 3, 4, 5]).astype(int))
    assert got == expected


def test_recency_anchor_ignores_invalid_rows(spark):
    products = _products(spark, [(1, "5.00")])
    rows = [
        (1, D(2024, 1, 1), 7, 1, 1, 1, 0.0, "Card", 1.0),
        (2, D(2024, 1, 9), 8, 1, 1, 0, 0.0, "Card", 1.0),
        (3, D(2024, 1, 5), None, 1, 1, 1, 0.0, "Card", 1.0),
    ]
    clean = cleaning.clean_transactions(_tx(spark, rows), products)
    got = {r.customer_id: r.recency for r in rfm.rfm_metrics(clean).collect()}
    assert got == {7: 4}


def test_global_rank_is_partitioning_independent(spark):
    rows = [(i, 0, (i * 7919) % 13, 1.0) for i in range(1, 500)]
    m = _metrics(spark, rows)
    base = {r.customer_id: r.rank for r in rfm.global_rank(m).collect()}
    again = {r.customer_id: r.rank for r in rfm.global_rank(m.repartition(5)).collect()}
    assert base == again
    assert sorted(base.values()) == list(range(1, 500))
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    assert [base[r[0]] for r in ordered] == list(range(1, 500))


def test_amount_rounding_flags_ties(spark):
    # 0.25 * 0.5 = 0.125 and 0.75 * 0.5 = 0.375 are exact binary ties at the
    # half cent; 0.27 * 0.5 = 0.135 is not (its double lies above the tie).
    products = _products(spark, [(1, "0.25"), (2, "0.75"), (3, "0.27")])
    rows = [(i, D(2024, 1, 1), 7, 1, i, 1, 0.5, "Card", 1.0) for i in (1, 2, 3)]
    got = {
        r.transaction_id: (r.amount, r.differs)
        for r in cleaning.amount_rounding(_tx(spark, rows), products).collect()
    }
    assert got == {1: (0.12, True), 2: (0.38, False), 3: (0.14, False)}
