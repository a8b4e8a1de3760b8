"""Stock reports per product: stockout episodes and what to reorder.

A product can have several snapshots for one day. Each report first reduces them to one row
per product and day, so repeated rows change nothing, and a product never holds more rows
than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LOW_STOCK = 10
SALES_DAYS = 28


def stockout_episodes(inventory: DataFrame, products: DataFrame, below: int = LOW_STOCK) -> DataFrame:
    """Unbroken runs of days on which a product's stock was ``below`` a limit.

    On consecutive days the date less the day's number within its product stays the same,
    which names the run.
    """
    low = (
        inventory.groupBy("product_id", "date")
        .agg(F.min("closing_stock").alias("stock"))
        .where(F.col("stock") < below)
    )
    number = F.row_number().over(Window.partitionBy("product_id").orderBy("date"))
    return (
        low.withColumn("run", F.date_sub("date", number))
        .groupBy("product_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min("stock").alias("lowest_stock"),
        )
        .join(products.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "start_date", "end_date", "days", "lowest_stock")
    )


def reorder_plan(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose stock lasts less than a week at the sales of their last four weeks.

    The order fills the stock up to four weeks' sales, at the current cost.
    """
    daily = inventory.groupBy("product_id", "date").agg(
        F.min("closing_stock").alias("stock"), F.max("sold").alias("sold")
    )
    latest = F.max("date").over(Window.partitionBy("product_id"))
    recent = (
        daily.withColumn("latest", latest)
        .where(F.datediff("latest", "date") < SALES_DAYS)
        .groupBy("product_id", F.col("latest").alias("date"))
        .agg(
            F.max(F.when(F.col("date") == F.col("latest"), F.col("stock"))).alias("closing_stock"),
            F.coalesce(F.sum("sold"), F.lit(0)).alias("sold_28"),
        )
    )
    quantity = F.col("sold_28") - F.col("closing_stock")
    return (
        recent.where((4 * F.col("closing_stock").cast("bigint") < F.col("sold_28")) & (quantity > 0))
        .join(products.select("product_id", "product_name", "cost"), "product_id")
        .select(
            "product_id",
            "product_name",
            "date",
            "closing_stock",
            "sold_28",
            quantity.alias("order_quantity"),
            (quantity * F.col("cost")).cast("decimal(22,2)").alias("order_cost"),
        )
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views.

STOCKOUT_EPISODES_SQL = """
WITH daily AS (
  SELECT product_id, date, MIN(closing_stock) AS stock FROM inventory GROUP BY ALL
), low AS (
  SELECT * FROM daily WHERE stock < 10
), starts AS (
  SELECT l.product_id, l.date AS start_date FROM low l
  WHERE NOT EXISTS (SELECT 1 FROM low p WHERE p.product_id = l.product_id AND p.date = l.date - 1)
), ends AS (
  SELECT l.product_id, l.date AS end_date FROM low l
  WHERE NOT EXISTS (SELECT 1 FROM low n WHERE n.product_id = l.product_id AND n.date = l.date + 1)
), runs AS (
  SELECT s.product_id, s.start_date, MIN(e.end_date) AS end_date
  FROM starts s JOIN ends e ON e.product_id = s.product_id AND e.end_date >= s.start_date
  GROUP BY ALL
)
SELECT r.product_id, p.product_name, r.start_date, r.end_date,
       CAST(r.end_date - r.start_date + 1 AS INTEGER) AS days,
       (SELECT MIN(l.stock) FROM low l
        WHERE l.product_id = r.product_id AND l.date BETWEEN r.start_date AND r.end_date) AS lowest_stock
FROM runs r JOIN products p ON p.product_id = r.product_id
"""

REORDER_PLAN_SQL = """
WITH daily AS (
  SELECT product_id, date, MIN(closing_stock) AS stock, MAX(sold) AS sold FROM inventory GROUP BY ALL
), latest AS (
  SELECT product_id, MAX(date) AS date FROM daily GROUP BY ALL
), recent AS (
  SELECT l.product_id, l.date, d.stock AS closing_stock,
         (SELECT CAST(COALESCE(SUM(s.sold), 0) AS BIGINT) FROM daily s
          WHERE s.product_id = l.product_id AND s.date > l.date - 28) AS sold_28
  FROM latest l JOIN daily d ON d.product_id = l.product_id AND d.date = l.date
)
SELECT r.product_id, p.product_name, r.date, r.closing_stock, r.sold_28,
       r.sold_28 - r.closing_stock AS order_quantity,
       (r.sold_28 - r.closing_stock) * p.cost AS order_cost
FROM recent r JOIN products p ON p.product_id = r.product_id
WHERE 4 * r.closing_stock < r.sold_28 AND r.sold_28 > r.closing_stock
"""
