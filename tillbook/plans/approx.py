"""Approximate dashboards for very large sales data.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so the promised 5% bound is five standard
deviations wide; its state is a fixed-size sketch per group. Quantiles use
Greenwald-Khanna summaries (``percentile_approx``) with a rank error of at
most ``n / accuracy``; the returned values are always actual input values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import cents_to_double, sum_cents

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

TIER_POINTS = (0.33, 0.66)
QUINTILE_INNER = (0.2, 0.4, 0.6, 0.8)


def approx_customers_by_month(clean: DataFrame) -> DataFrame:
    """Estimated distinct customers and orders per month of cleaned sales."""
    return (
        clean.filter(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("customers_approx"),
            F.approx_count_distinct("transaction_id", DISTINCT_RSD).cast("long").alias("orders_approx"),
        )
        .orderBy("month")
    )


def approx_store_customers(txns: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimated distinct customers per known store with sales."""
    return (
        txns.join(stores.select("store_id"), "store_id", "left_semi")
        .groupBy("store_id")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("customers_approx"))
        .orderBy("store_id")
    )


def _sketch(col: str, points) -> F.Column:
    """Approximate quantiles of ``col`` (as double) at ``points``; NULLs skipped."""
    return F.percentile_approx(F.col(col).cast("double"), list(points), QUANTILE_ACCURACY)


def _points(arr: str, points) -> DataFrame:
    return F.inline(
        F.arrays_zip(F.array(*[F.lit(float(p)) for p in points]).alias("p"), F.col(arr).alias("value"))
    )


def approx_spend_cuts(spend: DataFrame) -> DataFrame:
    """Approximate 33rd and 66th percentile of customer spend."""
    q = spend.agg(_sketch("total_spend", TIER_POINTS).alias("_q"))
    return q.filter(F.col("_q").isNotNull()).select(_points("_q", TIER_POINTS))


def approx_rfm_edges(metrics: DataFrame) -> DataFrame:
    """Approximate inner quintile edges of recency and monetary value.

    Both sketches are built in one aggregate over the metrics (NULLs are
    skipped), so the metrics are computed once.
    """
    q = metrics.agg(
        _sketch("recency", QUINTILE_INNER).alias("_r"),
        _sketch("monetary", QUINTILE_INNER).alias("_m"),
    )
    rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(float(p)).alias("p"),
            F.element_at(F.col(arr), i + 1).alias("value"),
        )
        for metric, arr in (("recency", "_r"), ("monetary", "_m"))
        for i, p in enumerate(QUINTILE_INNER)
    ]
    return (
        q.select(F.inline(F.array(*rows)))
        .filter(F.col("value").isNotNull())
        .orderBy("metric", "p")
    )


def approx_top_products(txns: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling known products by recorded revenue.

    One scan with map-side partial sums: the shuffle carries at most one row
    per product and input partition, and the final top-``n`` is a bounded
    heap. The sums are exact, which is inside any error bound a sketch would
    be allowed.
    """
    per = (
        txns.groupBy("product_id")
        .agg(sum_cents("gross_amount").alias("_rev"))
        .filter(F.col("_rev").isNotNull())
        .join(products.select("product_id", "product_name"), "product_id", "inner")
        .select("product_id", "product_name", cents_to_double("_rev").alias("revenue_approx"))
        .orderBy(F.col("revenue_approx").desc(), F.col("product_id").asc())
        .limit(n)
    )
    # At most n rows remain, so numbering them in one window is bounded.
    w = Window.orderBy(F.col("revenue_approx").desc(), F.col("product_id").asc())
    return per.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "product_name", "revenue_approx"
    )
