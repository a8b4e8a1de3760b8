"""Customer cohorts by month of first purchase, and how many of each buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import cents_to_double, sum_cents
from tillbook.plans import cleaning


def customer_retention(clean: DataFrame) -> DataFrame:
    """Buyers and cleaned revenue per cohort and month since its first purchase.

    Sales are reduced to one row per customer and month first, so the busiest customer
    holds no more rows than there are months.
    """
    active = (
        clean.where("transaction_date is not null and customer_id is not null")
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(sum_cents("amount").alias("cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months = F.months_between("month", "cohort").cast("int")
    by_month = active.groupBy("cohort", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("cents").alias("cents")
    )
    # All customers of a cohort bought in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return by_month.withColumn("cohort_size", size).select(
        "cohort",
        "months_since",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        F.coalesce(cents_to_double("cents"), F.lit(0.0)).alias("revenue"),
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views.

CUSTOMER_RETENTION_SQL = f"""
WITH clean AS ({cleaning.CLEAN_TRANSACTIONS_SQL}), bought AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, amount
  FROM clean WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL
), cohorts AS (
  SELECT customer_id, MIN(month) AS cohort FROM bought GROUP BY ALL
), sizes AS (
  SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT c.cohort, CAST(date_diff('month', c.cohort, b.month) AS INTEGER) AS months_since,
       ANY_VALUE(s.cohort_size) AS cohort_size, COUNT(DISTINCT b.customer_id) AS customers,
       COUNT(DISTINCT b.customer_id) / ANY_VALUE(s.cohort_size) AS retention,
       CAST(COALESCE(SUM(CAST(b.amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS revenue
FROM bought b JOIN cohorts c ON c.customer_id = b.customer_id JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, months_since
"""
