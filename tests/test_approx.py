"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import bisect

import pytest
from helpers import data_dir

from tillbook import queries as q
from tillbook.plans import cleaning, rfm
from tillbook.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _within(approx, exact):
    return abs(approx - exact) <= max(0.05 * exact, 2)


def test_distinct_customers_and_orders_by_month(spark, folder):
    exact = {r.month: r for r in q.monthly_kpis(spark, folder).collect()}
    approx = q.approx_customers_by_month(spark, folder).collect()
    assert {r.month for r in approx} == set(exact)
    for r in approx:
        assert _within(r.customers_approx, exact[r.month].customers)
        assert _within(r.orders_approx, exact[r.month].orders)


def test_distinct_customers_by_store(spark, folder):
    t = Tables(spark, folder)
    from pyspark.sql import functions as F

    exact = {
        r.store_id: r.c
        for r in t.txns.join(t.stores.select("store_id"), "store_id", "left_semi")
        .groupBy("store_id")
        .agg(F.count_distinct("customer_id").alias("c"))
        .collect()
    }
    approx = q.approx_store_customers(spark, folder).collect()
    assert {r.store_id for r in approx} == set(exact)
    for r in approx:
        assert _within(r.customers_approx, exact[r.store_id])


def _rank_ok(values, v, p):
    """Some rank of ``v`` among ``values`` (ties count as any) is within 0.01 n of p n."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
    assert lo <= hi, f"{v} is not an input value"
    target, slack = p * n, 0.01 * n
    return hi >= target - slack and lo <= target + slack


def test_rfm_edges(spark, folder):
    t = Tables(spark, folder)
    m = rfm.rfm_metrics(cleaning.clean_transactions(t.txns, t.products)).collect()
    by = {
        "recency": [float(r.recency) for r in m if r.recency is not None],
        "monetary": [r.monetary for r in m],
    }
    got = q.approx_rfm_edges(spark, folder).collect()
    assert len(got) == 8
    for r in got:
        assert _rank_ok(by[r.metric], r.value, r.p)
