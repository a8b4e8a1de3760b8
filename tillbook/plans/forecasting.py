"""Next-month revenue forecasts over monthly series.

The rule: positions ``t = 0..n-1`` over the observed months in order (gaps are
squeezed out, not filled). With ``n >= 6`` fit ``revenue = a + b*t`` by least
squares and predict at ``t = n`` (``linear_regression``); with fewer months
take the mean of the last ``min(3, n)`` revenues (``naive_mean_last3``). The
forecast month is the month after the last observed one, as ``yyyy-MM``.

The fit is two built-in aggregates (``regr_intercept``, ``regr_slope``), so a
forecast per store or per product is one grouped aggregation: each group is a
short monthly series whatever the size of the sales fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import next_month_text
from tillbook.functions.rounding import round_cents_exact
from tillbook.plans.cleaning import CLEAN_TRANSACTIONS_SQL

LINEAR = "linear_regression"
NAIVE = "naive_mean_last3"
MIN_MONTHS_FOR_LINEAR = 6
NAIVE_WINDOW = 3


def forecast_series(
    monthly: DataFrame,
    group_cols: Sequence[str] = (),
    method: str = "auto",
    min_months: int = MIN_MONTHS_FOR_LINEAR,
    value_col: str = "revenue",
) -> DataFrame:
    """Forecast the month after each series' last month.

    ``monthly`` has ``month``, ``value_col`` and the ``group_cols``; one row
    per group and observed month. ``method`` is ``auto`` (the rule above),
    ``linear`` or ``naive``. Returns ``group_cols, forecast_month, method,
    forecast_revenue``; a group without months has no row.
    """
    if method not in ("auto", "linear", "naive"):
        raise ValueError(f"unknown forecast method {method!r}")
    g = list(group_cols)
    order = Window.partitionBy(*g).orderBy("month") if g else Window.orderBy("month")
    whole = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    pos = (
        monthly.select(*g, "month", F.col(value_col).cast("double").alias("_y"))
        .withColumn("_t", (F.row_number().over(order) - F.lit(1)).cast("double"))
        .withColumn("_last_t", F.max("_t").over(whole))
    )
    agg = pos.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("month").alias("_last_month"),
        F.regr_intercept("_y", "_t").alias("_a"),
        F.regr_slope("_y", "_t").alias("_b"),
        F.avg("_y").alias("_mean"),
        F.avg(F.when(F.col("_t") > F.col("_last_t") - F.lit(NAIVE_WINDOW), F.col("_y"))).alias(
            "_naive"
        ),
    )
    n = F.col("_n")
    # A single month has no slope: the line is flat through that month.
    linear = F.coalesce(F.col("_a"), F.col("_mean")) + F.coalesce(F.col("_b"), F.lit(0.0)) * n.cast(
        "double"
    )
    if method == "linear":
        use_linear = F.lit(True)
    elif method == "naive":
        use_linear = F.lit(False)
    else:
        use_linear = n >= F.lit(min_months)
    return agg.filter(n > 0).select(
        *g,
        next_month_text("_last_month").alias("forecast_month"),
        F.when(use_linear, F.lit(LINEAR)).otherwise(F.lit(NAIVE)).alias("method"),
        round_cents_exact(F.when(use_linear, linear).otherwise(F.col("_naive"))).alias(
            "forecast_revenue"
        ),
    )


def forecast_backtest(kpis: DataFrame, min_months: int = MIN_MONTHS_FOR_LINEAR) -> DataFrame:
    """One-step-ahead backtest of the forecast rule over the monthly history.

    For each position ``k >= 1``, forecast from rows ``0..k-1`` only and set
    the result beside the month at position ``k``. Running window frames
    compute the fit for every prefix in one pass over the (small) series.
    """
    order = Window.orderBy("month")
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    last3 = order.rowsBetween(-NAIVE_WINDOW, -1)
    s = kpis.select("month", F.col("revenue").cast("double").alias("_y")).withColumn(
        "_t", (F.row_number().over(order) - F.lit(1)).cast("double")
    )
    s = (
        s.withColumn("_k", F.count(F.lit(1)).over(prior))
        .withColumn("_a", F.regr_intercept("_y", "_t").over(prior))
        .withColumn("_b", F.regr_slope("_y", "_t").over(prior))
        .withColumn("_mean", F.avg("_y").over(prior))
        .withColumn("_naive", F.avg("_y").over(last3))
    )
    k = F.col("_k")
    use_linear = k >= F.lit(min_months)
    linear = F.coalesce(F.col("_a"), F.col("_mean")) + F.coalesce(F.col("_b"), F.lit(0.0)) * F.col(
        "_t"
    )
    fc = round_cents_exact(F.when(use_linear, linear).otherwise(F.col("_naive")))
    return (
        s.filter(k >= 1)
        .select(
            "month",
            F.when(use_linear, F.lit(LINEAR)).otherwise(F.lit(NAIVE)).alias("method"),
            fc.alias("forecast"),
            F.col("_y").alias("actual"),
        )
        .withColumn("error", F.col("forecast") - F.col("actual"))
        .orderBy("month")
    )


def revenue_trend(kpis: DataFrame, forecast: DataFrame | None = None) -> DataFrame:
    """Chart data: actual monthly revenue, the forecast point, the last-actual flag.

    Without ``forecast`` the KPI table (one row per month) is checkpointed
    once and the forecast is computed from it, so the sales are scanned once
    for all three parts of the chart.
    """
    if forecast is None:
        kpis = kpis.select("month", "revenue").checkpoint(eager=True)
        forecast = forecast_series(kpis)
    last = kpis.agg(F.max("month").alias("_last"))
    actual = kpis.crossJoin(F.broadcast(last)).select(
        "month",
        F.col("revenue").cast("double").alias("revenue"),
        F.lit("actual").alias("series"),
        F.coalesce(F.col("month") == F.col("_last"), F.lit(False)).alias("is_last_actual"),
    )
    point = forecast.select(
        F.to_date(F.concat(F.col("forecast_month"), F.lit("-01"))).alias("month"),
        F.col("forecast_revenue").alias("revenue"),
        F.lit("forecast").alias("series"),
        F.lit(False).alias("is_last_actual"),
    )
    return actual.unionByName(point).orderBy("month", "series")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered as views.

_KPIS_CTE = f"""
clean AS ({CLEAN_TRANSACTIONS_SQL}),
kpis AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(COALESCE(SUM(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS revenue
  FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1
)"""


def _forecast_ctes(keys: str, method: str) -> str:
    """CTEs ``pos``, ``lastt``, ``f`` and ``fc`` forecasting each series in ``series``."""
    part = f"PARTITION BY {keys}" if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    linear = {"auto": "n >= 6", "linear": "TRUE", "naive": "FALSE"}[method]
    return f"""
pos AS (
  SELECT {sel} month, revenue,
         row_number() OVER ({part} ORDER BY month) - 1 AS t
  FROM series
),
lastt AS (SELECT *, MAX(t) OVER ({part}) AS last_t FROM pos),
f AS (
  SELECT {sel} COUNT(*) AS n, MAX(month) AS last_month,
         regr_intercept(revenue, t) AS a, regr_slope(revenue, t) AS b, AVG(revenue) AS mean,
         AVG(revenue) FILTER (WHERE t > last_t - 3) AS naive
  FROM lastt {group}
),
fc AS (
  SELECT {sel} strftime(last_month + INTERVAL 1 MONTH, '%Y-%m') AS forecast_month,
         CASE WHEN {linear} THEN 'linear_regression' ELSE 'naive_mean_last3' END AS method,
         round_even(CASE WHEN {linear} THEN COALESCE(a, mean) + COALESCE(b, 0) * n
                    ELSE naive END, 2) AS forecast_revenue
  FROM f WHERE n > 0
)"""


def _forecast_sql(series_cte: str, keys: str, method: str) -> str:
    return f"WITH {series_cte}, {_forecast_ctes(keys, method)} SELECT * FROM fc"


_CHAIN_SERIES = _KPIS_CTE + ", series AS (SELECT month, revenue FROM kpis)"

FORECAST_NEXT_MONTH_SQL = _forecast_sql(_CHAIN_SERIES, "", "auto")
FORECAST_LINEAR_SQL = _forecast_sql(_CHAIN_SERIES, "", "linear")
FORECAST_NAIVE_SQL = _forecast_sql(_CHAIN_SERIES, "", "naive")

FORECAST_BY_STORE_SQL = _forecast_sql(
    f"""clean AS ({CLEAN_TRANSACTIONS_SQL}),
series AS (
  SELECT store_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(COALESCE(SUM(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS revenue
  FROM clean WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2
)""",
    "store_id",
    "auto",
)

FORECAST_BY_PRODUCT_SQL = _forecast_sql(
    f"""clean AS ({CLEAN_TRANSACTIONS_SQL}),
series AS (
  SELECT product_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(COALESCE(SUM(CAST(amount AS DECIMAL(38,2))), 0) AS DOUBLE) AS revenue
  FROM clean WHERE transaction_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)""",
    "product_id",
    "auto",
)

FORECAST_BACKTEST_SQL = f"""
WITH {_KPIS_CTE},
pos AS (SELECT month, revenue, row_number() OVER (ORDER BY month) - 1 AS t FROM kpis),
w AS (
  SELECT month, revenue, t,
         COUNT(*) OVER prior AS k,
         regr_intercept(revenue, t) OVER prior AS a,
         regr_slope(revenue, t) OVER prior AS b,
         AVG(revenue) OVER prior AS mean,
         AVG(revenue) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS naive
  FROM pos
  WINDOW prior AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
f AS (
  SELECT month, CASE WHEN k >= 6 THEN 'linear_regression' ELSE 'naive_mean_last3' END AS method,
         round_even(CASE WHEN k >= 6 THEN COALESCE(a, mean) + COALESCE(b, 0) * t
                    ELSE naive END, 2) AS forecast,
         revenue AS actual
  FROM w WHERE k >= 1
)
SELECT month, method, forecast, actual, forecast - actual AS error FROM f ORDER BY month
"""

REVENUE_TREND_SQL = f"""
WITH {_CHAIN_SERIES}, {_forecast_ctes("", "auto")}
SELECT month, revenue, 'actual' AS series,
       month = (SELECT MAX(month) FROM kpis) AS is_last_actual
FROM kpis
UNION ALL
SELECT CAST(strptime(forecast_month || '-01', '%Y-%m-%d') AS DATE), forecast_revenue,
       'forecast', FALSE
FROM fc
ORDER BY 1, 3
"""
