"""Cleaning and repricing of sales, and the monthly KPIs built on it.

The batch path reads the sales feed with ``discount_pct`` and ``gross_amount``
as doubles, keeps rows with a positive quantity and a discount from 0 to 0.9,
and reprices each row at the product's current list price. It neither
deduplicates nor imputes: an unknown product keeps its row with a NULL price.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.dates import month_start
from tillbook.functions.money import cents, cents_to_double, sum_cents
from tillbook.functions.rounding import cents_half_away, cents_half_even

CLEAN_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "customer_id",
    "store_id",
    "product_id",
    "quantity",
    "discount_pct",
    "payment_method",
    "gross_amount",
    "unit_price",
    "computed_amount",
    "amount",
]

# Upper bound of a valid discount fraction (both ends kept).
MAX_DISCOUNT = 0.9

#: A task that drops repeated order ids gets about so many sales.
SALES_PER_TASK = 1_000_000


def price_list(products: DataFrame) -> DataFrame:
    """``product_id -> unit_price`` (double); fails the query on a repeated id."""
    return products.groupBy("product_id").agg(
        F.when(
            F.count(F.lit(1)) > 1,
            F.raise_error(F.concat(F.lit("product listed twice: "), F.col("product_id").cast("string"))),
        )
        .otherwise(F.first(F.col("price").cast("double")))
        .cast("double")
        .alias("unit_price")
    )


def sales_feed(txns: DataFrame) -> DataFrame:
    """The sales fact as the batch path reads it: money columns as doubles.

    Columns other than the nine sales columns pass through unchanged.
    """
    extra = [c for c in txns.columns if c not in CLEAN_COLUMNS]
    return txns.select(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "store_id",
        "product_id",
        "quantity",
        F.col("discount_pct").cast("double").alias("discount_pct"),
        "payment_method",
        F.col("gross_amount").cast("double").alias("gross_amount"),
        *extra,
    )


def valid_sale(quantity: str = "quantity", discount: str = "discount_pct", decimal: bool = False):
    """Row validity: ``quantity > 0`` and ``0 <= discount <= 0.9``; NULL fails.

    With ``decimal=True`` the bounds are decimal literals, so the test on a
    stored ``DECIMAL`` discount is pushed down to the Parquet scan; a
    two-decimal value lies in the range exactly when its double does.
    """
    low, high = (
        (F.lit(Decimal("0.00")), F.lit(Decimal(str(MAX_DISCOUNT))))
        if decimal
        else (F.lit(0.0), F.lit(MAX_DISCOUNT))
    )
    return (F.col(quantity) > 0) & (F.col(discount) >= low) & (F.col(discount) <= high)


def valid_sales(txns: DataFrame) -> DataFrame:
    """The rows of ``txns`` that pass :func:`valid_sale`, filtered on the stored types."""
    is_decimal = isinstance(txns.schema["discount_pct"].dataType, T.DecimalType)
    return txns.filter(valid_sale(decimal=is_decimal))


def repriced_amount(unit_price: str = "unit_price") -> F.Column:
    """``unit_price * quantity * (1 - discount)`` in binary64, in that order."""
    return (F.col(unit_price) * F.col("quantity").cast("double")) * (
        F.lit(1.0) - F.col("discount_pct")
    )


def clean_transactions(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Drop invalid sales and reprice the rest at the current list price."""
    feed = sales_feed(valid_sales(txns))
    joined = feed.join(price_list(products), "product_id", "left")
    amount = cents_half_even(repriced_amount())
    return joined.select(
        *[c for c in CLEAN_COLUMNS[:9]],
        "unit_price",
        amount.alias("computed_amount"),
        amount.alias("amount"),
    )


def amount_rounding(txns: DataFrame, products: DataFrame) -> DataFrame:
    """The repricing rule on its own: the raw product, the rounded amount and
    whether rounding ties away from zero would have given another amount."""
    feed = sales_feed(valid_sales(txns))
    joined = feed.join(price_list(products), "product_id", "inner").filter(
        F.col("unit_price").isNotNull()
    )
    x = repriced_amount()
    return joined.select(
        "transaction_id",
        x.alias("x"),
        cents_half_even(x).alias("amount"),
        (cents_half_even(x) != cents_half_away(x)).alias("differs"),
    )


def money_sum(col: str) -> F.Column:
    """Exact sum of a cents-valued column, returned as double."""
    return cents_to_double(sum_cents(col))


def exact_mean(col: str) -> F.Column:
    """Mean of a two-decimal column from its exact sum in cents."""
    return cents_to_double(sum_cents(col)) / F.count(col).cast("double")


def tasks_for(sales: DataFrame) -> int:
    """Into how many tasks to deal ``sales``, so that more sales need no larger tasks."""
    least = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-sales.count() // SALES_PER_TASK))


def _kpis(sales: DataFrame, *groups: str, unique_ids: bool = False) -> DataFrame:
    """The KPIs of ``sales`` for each combination of ``groups``, none of them NULL.

    Nearly every order id is new, so ids are dealt out before repeats are dropped: a
    scan task that first gathered its own distinct ids would hold almost all it reads.
    The number of partitions is given so that they aren't merged into larger ones, and
    grows with the sales, which are counted first. With ``unique_ids`` no transaction id
    repeats, so orders are counted where they are read.
    """
    sums = sales.groupBy(*groups).agg(
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("revenue"),
        exact_mean("discount_pct").alias("avg_discount"),
        F.count("transaction_id").alias("_sales"),
    )
    ids = [F.struct(F.lit(False).alias("is_order"), F.col("customer_id").alias("id"))]
    if not unique_ids:
        ids.append(F.struct(F.lit(True).alias("is_order"), F.col("transaction_id").alias("id")))
    counts = (
        sales.select(*groups, F.inline(F.array(*ids)))
        .where("id is not null")
        .repartition(tasks_for(sales), *groups, "is_order", "id")
        .distinct()
        .groupBy(*groups)
        .agg(F.count_if("is_order").alias("orders"), F.count_if(~F.col("is_order")).alias("customers"))
    )
    none = F.lit(0).cast("bigint")
    return sums.join(counts, list(groups), "left").select(
        *groups,
        (F.col("_sales") if unique_ids else F.coalesce("orders", none)).alias("orders"),
        "revenue",
        "avg_discount",
        F.coalesce("customers", none).alias("customers"),
    )


def monthly_kpis(clean: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Orders, cleaned revenue, mean discount and distinct customers per month.

    ``unique_ids`` tells that no transaction id repeats in ``clean``.
    """
    sales = clean.filter(F.col("transaction_date").isNotNull())
    sales = sales.withColumn("month", month_start("transaction_date"))
    return _kpis(sales, "month", unique_ids=unique_ids).orderBy("month")


def monthly_kpis_by_store(clean: DataFrame) -> DataFrame:
    """:func:`monthly_kpis` per store; unknown stores are kept under their id."""
    sales = clean.filter(F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull())
    return _kpis(sales.withColumn("month", month_start("transaction_date")), "store_id", "month")


def revenue_reconciliation(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Recorded gross revenue beside cleaned, repriced revenue per month.

    One pass: every sale is priced once, and the month's gross and clean
    measures are conditional aggregates of the same grouped scan.
    """
    feed = (
        sales_feed(txns.withColumn("_gross", F.col("gross_amount")))
        .withColumn("_ok", F.coalesce(valid_sale(), F.lit(False)))
    )
    priced = feed.join(
        price_list(products), "product_id", "left"
    ).withColumn(
        "_amount",
        cents(F.when(F.col("_ok"), cents_half_even(repriced_amount()))),
    )
    g = (
        priced.filter(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            sum_cents("_gross").alias("_gross"),
            F.count(F.lit(1)).alias("gross_rows"),
            F.sum("_amount").alias("_clean"),
            F.count_if(F.col("_ok")).alias("clean_rows"),
        )
    )
    gross = cents_to_double("_gross")
    clean = F.when(F.col("clean_rows") > 0, F.coalesce(cents_to_double("_clean"), F.lit(0.0)))
    return g.select(
        "month",
        gross.alias("gross_revenue"),
        clean.alias("clean_revenue"),
        (gross - clean).alias("gap"),
        "gross_rows",
        "clean_rows",
    ).orderBy("month")


def monthly_revenue_by_product(clean: DataFrame) -> DataFrame:
    """Cleaned revenue per product and month (rows without date or product left out)."""
    return (
        clean.filter(F.col("transaction_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", month_start("transaction_date").alias("month"))
        .agg(F.coalesce(money_sum("amount"), F.lit(0.0)).alias("revenue"))
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views.

CLEAN_TRANSACTIONS_SQL = """
SELECT t.transaction_id, t.transaction_date, t.customer_id, t.store_id, t.product_id,
       t.quantity, CAST(t.discount_pct AS DOUBLE) AS discount_pct, t.payment_method,
       CAST(t.gross_amount AS DOUBLE) AS gross_amount,
       CAST(p.price AS DOUBLE) AS unit_price,
       round_even(CAST(p.price AS DOUBLE) * CAST(t.quantity AS DOUBLE)
                  * (1.0 - CAST(t.discount_pct AS DOUBLE)) * 100.0, 0) / 100.0 AS computed_amount,
       round_even(CAST(p.price AS DOUBLE) * CAST(t.quantity AS DOUBLE)
                  * (1.0 - CAST(t.discount_pct AS DOUBLE)) * 100.0, 0) / 100.0 AS amount
FROM txns t LEFT JOIN products p ON p.product_id = t.product_id
WHERE t.quantity > 0 AND CAST(t.discount_pct AS DOUBLE) >= 0.0
  AND CAST(t.discount_pct AS DOUBLE) <= 0.9
"""

AMOUNT_ROUNDING_SQL = """
WITH r AS (
  SELECT t.transaction_id,
         CAST(p.price AS DOUBLE) * CAST(t.quantity AS DOUBLE)
           * (1.0 - CAST(t.discount_pct AS DOUBLE)) AS x
  FROM txns t JOIN products p ON p.product_id = t.product_id
  WHERE t.quantity > 0 AND CAST(t.discount_pct AS DOUBLE) >= 0.0
    AND CAST(t.discount_pct AS DOUBLE) <= 0.9 AND p.price IS NOT NULL
)
SELECT transaction_id, x, round_even(x * 100.0, 0) / 100.0 AS amount,
       round_even(x * 100.0, 0) <> round(x * 100.0) AS differs
FROM r
"""

_CLEAN_CTE = "clean AS (" + CLEAN_TRANSACTIONS_SQL + ")"

_KPI_MEASURES = """
COUNT(DISTINCT transaction_id) AS orders,
CAST(COALESCE(SUM(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS revenue,
CAST(SUM(CAST(discount_pct AS DECIMAL(38,2))) AS DOUBLE) / COUNT(discount_pct) AS avg_discount,
COUNT(DISTINCT customer_id) AS customers
"""

MONTHLY_KPIS_SQL = (
    "WITH "
    + _CLEAN_CTE
    + f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_KPI_MEASURES}
FROM clean WHERE transaction_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
)

MONTHLY_KPIS_BY_STORE_SQL = (
    "WITH "
    + _CLEAN_CTE
    + f"""
SELECT store_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_KPI_MEASURES}
FROM clean WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""
)

REVENUE_RECONCILIATION_SQL = (
    "WITH "
    + _CLEAN_CTE
    + """,
g AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(SUM(gross_amount) AS DOUBLE) AS gross_revenue, COUNT(*) AS gross_rows
  FROM txns WHERE transaction_date IS NOT NULL GROUP BY 1
),
c AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(COALESCE(SUM(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS clean_revenue,
         COUNT(*) AS clean_rows
  FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1
)
SELECT COALESCE(g.month, c.month) AS month, g.gross_revenue, c.clean_revenue,
       g.gross_revenue - c.clean_revenue AS gap,
       COALESCE(g.gross_rows, 0) AS gross_rows, COALESCE(c.clean_rows, 0) AS clean_rows
FROM g FULL OUTER JOIN c ON g.month = c.month
ORDER BY 1
"""
)
