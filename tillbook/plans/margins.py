"""Profit per product, ranked by revenue with the running share of all revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents, cents_to_decimal, sum_cents
from tillbook.operators.ranking import rank_within, running_total
from tillbook.plans import cleaning


def product_margins(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin of every sold product with a price and a cost.

    Money is kept in whole cents until the end, so sums and shares are exact.
    """
    sold = clean.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"), sum_cents("amount").alias("revenue")
    )
    priced = products.where("price is not null and cost is not null")
    costed = sold.join(priced.select("product_id", "product_name", cents("cost").alias("cost")), "product_id")
    ranked = rank_within(costed, [F.desc("revenue"), F.asc("product_id")])
    placed = running_total(ranked, "rank", "revenue")
    total_cost = F.col("units") * F.col("cost")
    share = F.when(F.col("revenue_total") != 0, F.col("revenue_so_far") / F.col("revenue_total"))
    return placed.select(
        "product_id",
        "product_name",
        "units",
        cents_to_decimal("revenue").alias("revenue"),
        cents_to_decimal(total_cost).alias("total_cost"),
        cents_to_decimal(F.col("revenue") - total_cost).alias("margin"),
        F.col("rank").cast("bigint").alias("rank"),
        share.alias("running_share"),
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views.

PRODUCT_MARGINS_SQL = f"""
WITH clean AS ({cleaning.CLEAN_TRANSACTIONS_SQL}), sold AS (
  SELECT c.product_id, p.product_name, CAST(SUM(c.quantity) AS BIGINT) AS units,
         SUM(CAST(c.amount AS DECIMAL(22,2))) AS revenue, SUM(c.quantity * p.cost) AS total_cost
  FROM clean c JOIN products p ON p.product_id = c.product_id
  WHERE p.price IS NOT NULL AND p.cost IS NOT NULL GROUP BY ALL
)
SELECT product_id, product_name, units, revenue, total_cost, revenue - total_cost AS margin,
       row_number() OVER by_revenue AS rank,
       CAST(SUM(revenue) OVER by_revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER () AS DOUBLE), 0)
         AS running_share
FROM sold WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
"""
