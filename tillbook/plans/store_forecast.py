"""Daily revenue forecasts per store, learned from the chain's seasons and the store's share.

The chain's revenue per day is the product of a yearly growth, a factor for the month and a
factor for the weekday, fitted together by least squares on logarithms. Each store gets its
share of that, from its last year of sales; a store with few sales is drawn towards the
average store. Only the chain's one row per day comes to the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents_to_double, sum_cents
from tillbook.session import checkpoint_root
from tillbook.sources.files import write_dataset

PERIOD_DAYS = 31
NAIVE_DAYS = 92
SHARE_DAYS = 365
#: Every store's share counts this many average sales besides its own.
PRIOR_SALES = 5
#: Weight, in days, that holds the month and weekday factors near one.
PRIOR_DAYS = 2.0

OUTPUT_SCHEMA = "store_id bigint, date date, forecast double, naive double, actual double"


def daily_store_revenue(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """``store_id, date, cents, sales`` of the known stores, kept for several passes."""
    checkpoint_root(clean.sparkSession)
    return (
        clean.where("transaction_date is not null")
        .groupBy("store_id", F.col("transaction_date").alias("date"))
        .agg(F.coalesce(sum_cents("amount"), F.lit(0)).alias("cents"), F.count("*").alias("sales"))
        .join(stores.select("store_id"), "store_id")
        .checkpoint()
    )


def _features(dates: list[dt.date], origin: dt.date) -> np.ndarray:
    """A constant, years since ``origin``, and an indicator for each month and weekday."""
    x = np.zeros((len(dates), 2 + 12 + 7))
    for row, date in zip(x, dates):
        row[:2] = 1, (date - origin).days / 365.25
        row[[1 + date.month, 14 + date.weekday()]] = 1
    return x


def fit_chain(history: list[tuple[dt.date, float]], wanted: list[dt.date]) -> np.ndarray:
    """The chain's expected revenue on the ``wanted`` days, from its past daily revenue."""
    history = [(date, revenue) for date, revenue in history if revenue > 0]
    if not history:
        return np.zeros(len(wanted))
    dates, revenue = zip(*sorted(history))
    x, y = _features(dates, dates[-1]), np.log(revenue)
    # Growth can't be told from the season within less than two years.
    known_growth = (dates[-1] - dates[0]).days >= 2 * 365
    penalty = np.diag([0.0, 0.0 if known_growth else 1e9, *[PRIOR_DAYS] * 19])
    weights = np.linalg.solve(x.T @ x + penalty + 1e-9 * np.eye(len(penalty)), x.T @ y)
    scale = np.sum(revenue) / np.sum(np.exp(x @ weights))
    return scale * np.exp(_features(wanted, dates[-1]) @ weights)


def forecast_stores(daily: DataFrame, stores: DataFrame, start: dt.date) -> DataFrame:
    """``store_id, date, forecast, naive`` for the days from ``start``, learned from those before."""
    spark = daily.sparkSession
    past = daily.where(F.col("date") < F.lit(start))
    chain = past.groupBy("date").agg(F.sum("cents").alias("cents")).collect()
    days = [start + dt.timedelta(days=i) for i in range(PERIOD_DAYS)]
    expected = fit_chain([(r["date"], r["cents"] / 100) for r in chain], days)
    plan = spark.createDataFrame(list(zip(days, map(float, expected))), "date date, chain double")

    age = F.datediff(F.lit(start), F.col("date"))
    recent = past.where(age <= SHARE_DAYS)
    sums = recent.groupBy("store_id").agg(
        F.sum("cents").alias("cents"), F.sum(F.when(age <= NAIVE_DAYS, F.col("cents"))).alias("naive_cents")
    )
    total = recent.agg(F.sum("cents").alias("cents"), F.sum("sales").alias("sales")).first()
    prior = PRIOR_SALES * (total["cents"] or 0) / (total["sales"] or 1)
    all_cents = (total["cents"] or 0) + prior * stores.count()
    share = (F.coalesce("cents", F.lit(0)) + F.lit(prior)) / F.lit(float(all_cents or 1))
    levels = stores.select("store_id").join(sums, "store_id", "left").select(
        "store_id",
        share.alias("share"),
        (F.coalesce(cents_to_double("naive_cents"), F.lit(0.0)) / NAIVE_DAYS).alias("naive"),
        F.explode(F.array(*map(F.lit, days))).alias("date"),
    )
    return levels.join(F.broadcast(plan), "date").select(
        "store_id", "date", (F.col("share") * F.col("chain")).alias("forecast"), "naive"
    )


def store_revenue_model(clean: DataFrame, stores: DataFrame, out_dir: str) -> DataFrame:
    """Forecast and actual revenue per store over the latest 31 days of sales.

    ``naive`` is the store's daily mean of the 92 days before. The forecast for the 31 days
    after the latest date, learned from all sales, is written to ``<out_dir>/next_month``.
    """
    spark = clean.sparkSession
    daily = daily_store_revenue(clean, stores)
    latest = daily.agg(F.max("date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    write_dataset(forecast_stores(daily, stores, latest + dt.timedelta(days=1)), f"{out_dir}/next_month")
    forecast = forecast_stores(daily, stores, latest - dt.timedelta(days=PERIOD_DAYS - 1))
    actual = daily.select("store_id", "date", cents_to_double("cents").alias("actual"))
    return forecast.join(actual, ["store_id", "date"], "left").select(
        "store_id", "date", "forecast", "naive", F.coalesce("actual", F.lit(0.0)).alias("actual")
    )
