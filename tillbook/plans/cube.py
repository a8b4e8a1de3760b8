"""Sales by month, store region, product category and payment method, with all subtotals.

Distinct orders and customers don't add up over the dimensions, and counting them in each of
the 16 subsets would shuffle every sale 16 times. So each order's and each customer's cells of
the finest level are gathered once, as numbers with some bits for each dimension. Clearing the
bits of a dimension gives the cell of a subtotal, so all subsets are counted from that set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_text
from tillbook.functions.money import cents, cents_to_decimal
from tillbook.session import checkpoint_root

DIMENSIONS = ("month", "region", "category", "payment_method")
UNKNOWN = "unknown"


def _known(text: Column) -> Column:
    """Text in lower case without outer spaces; unknown if nothing is left."""
    return F.coalesce(F.nullif(F.lower(F.trim(text)), F.lit("")), F.lit(UNKNOWN))


def sales_cube(txns: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, buyers and recorded revenue for every combination and subtotal.

    A dimension that a subtotal leaves out is NULL; a missing value is ``unknown``.
    """
    cells = (
        txns.join(stores.select("store_id", "region"), "store_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
        .select(
            F.coalesce(month_text("transaction_date"), F.lit(UNKNOWN)).alias("month"),
            *[_known(F.col(c)).alias(c) for c in DIMENSIONS[1:]],
            "transaction_id",
            "customer_id",
            cents("gross_amount").alias("cents"),
        )
    )

    checkpoint_root(txns.sparkSession)
    revenue = cells.groupBy(*DIMENSIONS).agg(F.sum("cents").alias("cents")).checkpoint()
    numbered, masks = _numbered(revenue)
    sales = cells.join(numbered.drop("cents"), list(DIMENSIONS))
    subtotals = (
        numbered.select(*DIMENSIONS, "cell", "cents")
        .cube(*DIMENSIONS)
        .agg(F.grouping_id().alias("subset"), F.min("cell").alias("cell"), F.sum("cents").alias("cents"))
        # The first dimension has the highest bit of grouping_id, which is set where it is left out.
        .withColumn("cell", F.col("cell").bitwiseAND(F.array(*map(F.lit, masks))[F.col("subset").cast("int")]))
    )
    return (
        subtotals.join(_distinct(sales, "transaction_id", masks, "orders"), "cell", "left")
        .join(_distinct(sales, "customer_id", masks, "customers"), "cell", "left")
        .select(
            *DIMENSIONS,
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("customers", F.lit(0)).alias("customers"),
            cents_to_decimal("cents").alias("revenue"),
        )
    )


def _numbered(cells: DataFrame) -> tuple[DataFrame, list[int]]:
    """``cells`` with a number each, and for every ``grouping_id`` the bits that stay.

    Each dimension's values are numbered from 1, so cells of different subsets differ too.
    """
    sizes = cells.agg(*[F.count_distinct(d).alias(d) for d in DIMENSIONS]).first()
    bits = [sizes[d].bit_length() for d in DIMENSIONS]
    if sum(bits) > 63:
        raise ValueError(f"too many different values for a cube: {sizes.asDict()}")
    number, fields = F.lit(0).cast("bigint"), []
    for d, width in zip(DIMENSIONS, bits, strict=True):
        values = cells.agg(F.array_sort(F.collect_set(d)).alias("v")).select(F.posexplode("v").alias(f"{d}_no", d))
        cells = cells.join(values, d)
        below = sum(bits[len(fields) + 1 :])
        number = number + F.shiftleft((F.col(f"{d}_no") + 1).cast("bigint"), below)
        fields.append(((1 << width) - 1) << below)
    top = len(fields) - 1
    masks = [sum(f for i, f in enumerate(fields) if not subset >> (top - i) & 1) for subset in range(1 << len(fields))]
    return cells.withColumn("cell", number).drop(*[f"{d}_no" for d in DIMENSIONS]), masks


def _distinct(sales: DataFrame, id_col: str, masks: list[int], name: str) -> DataFrame:
    """How many different ids each cell of each subset has; NULL isn't counted.

    Ids with the same cells are counted together: nearly all orders have only one.
    """
    own = sales.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.collect_set("cell").alias("cells"))
    alike = own.groupBy(F.array_sort("cells").alias("cells")).agg(F.count("*").alias("n"))

    def covered(mask: int) -> Column:
        return F.array_distinct(F.transform("cells", lambda cell: cell.bitwiseAND(F.lit(mask).cast("bigint"))))

    every = F.flatten(F.array(*[covered(mask) for mask in masks]))
    return alike.select(F.explode(every).alias("cell"), "n").groupBy("cell").agg(F.sum("n").alias(name))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views.

SALES_CUBE_SQL = """
WITH cells AS (
  SELECT COALESCE(strftime(t.transaction_date, '%Y-%m'), 'unknown') AS month,
         COALESCE(NULLIF(lower(trim(s.region, ' ')), ''), 'unknown') AS region,
         COALESCE(NULLIF(lower(trim(p.category, ' ')), ''), 'unknown') AS category,
         COALESCE(NULLIF(lower(trim(t.payment_method, ' ')), ''), 'unknown') AS payment_method,
         t.transaction_id, t.customer_id, t.gross_amount
  FROM txns t LEFT JOIN stores s ON s.store_id = t.store_id
  LEFT JOIN products p ON p.product_id = t.product_id
)
SELECT month, region, category, payment_method, COUNT(DISTINCT transaction_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers, SUM(gross_amount) AS revenue
FROM cells GROUP BY CUBE (month, region, category, payment_method)
"""
