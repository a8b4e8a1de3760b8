"""Physical plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest
from helpers import data_dir

from tillbook import queries as q

BATCH_QUERIES = [
    
    
     "clean_transactions", "amount_rounding",
    "monthly_kpis", "monthly_kpis_by_store", "revenue_reconciliation", "forecast_next_month",
    "forecast_by_store", "forecast_by_product", "forecast_backtest", "revenue_trend",
    "rfm_metrics", "rfm_scores", "global_rank", "quantile_bins", "top_customers",
    "rfm_segment_counts", "duplicate_keys", "null_violations",
    "orphan_keys", "length_violations", "type_rejects", "data_quality_report",
    "upsert_changes", "inventory_balance", "approx_customers_by_month",
    "approx_store_customers", "approx_rfm_edges", "approx_top_products",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(spark, name):
    df = getattr(q, name)(spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = _plan(spark, name)
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("name", ["rfm_scores", "global_rank", "quantile_bins"])
def test_customer_level_ranking_uses_no_window(spark, name):
    # A window over the whole customer population runs in one task.
    assert "Window" not in _plan(spark, name)


def test_filters_reach_the_scan(spark):
    plan = _plan(spark, "clean_transactions")
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(discount_pct), GreaterThan(quantity,0)" in plan


@pytest.mark.parametrize("name", ["monthly_kpis", "rfm_scores"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in getattr(q, name)(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in getattr(q, name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_rank_spreads_a_value_held_by_a_third_of_rows(spark):
    from pyspark.sql import functions as F

    from tillbook.operators.ranking import rank_within

    n = 30_000
    df = spark.range(n).select(
        F.col("id").alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.rand(7) * 100).alias("v"),
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        ranked = rank_within(df, ["v", "customer_id"], rank_col="k", num_partitions=8)
        sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
        ks = sorted(r.k for r in ranked.select("k").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert ks == list(range(1, n + 1))
    assert max(sizes) < 2 * n / len(sizes)


def test_price_list_is_broadcast_by_size_alone(spark):
    from tillbook.plans.cleaning import clean_transactions
    from tillbook.tables import Tables

    t = Tables(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold, expected in (("64m", True), ("-1", False)):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            plan = clean_transactions(t.txns, t.products)._jdf.queryExecution().executedPlan()
            assert ("BroadcastHashJoin" in plan.toString()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_kpis_deal_ids_out_before_dropping_repeats(spark):
    for name in ("monthly_kpis", "monthly_kpis_by_store"):
        plan = _plan(spark, name)
        assert "REPARTITION_BY_NUM" in plan and "Expand" not in plan


def test_rfm_metrics_deal_sales_out_before_joining_repeats(spark):
    scan_stage = _plan(spark, "rfm_metrics").split("REPARTITION_BY_NUM")[1]
    assert "keys=[customer_id" not in scan_stage.split("BroadcastExchange")[0]


@pytest.mark.parametrize("name", ["monthly_kpis", "rfm_metrics"])
def test_more_sales_are_dealt_to_more_tasks(spark, monkeypatch, name):
    from tillbook.plans import cleaning

    sales = q.clean_transactions(spark, data_dir("sf0.001")).count()
    monkeypatch.setattr(cleaning, "SALES_PER_TASK", sales // 20)
    dealt = re.search(r"(\d+)\), REPARTITION_BY_NUM", _plan(spark, name))
    assert int(dealt[1]) >= 20


def test_cube_expands_cells_and_not_sales(spark):
    plan = _plan(spark, "sales_cube")
    assert plan.split("== Initial Plan ==")[0].count("Expand ") == 1


def test_only_rows_of_repeated_keys_are_compared(spark):
    from tillbook.plans.quarantine import accepted_rows
    from tillbook.tables import TRANSACTIONS, Tables

    kept = accepted_rows(Tables(spark, data_dir("sf0.001")).txns, TRANSACTIONS)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan and "LeftSemi, BuildRight" in plan
