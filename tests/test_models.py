"""The learned models: forecast quality on held-out days, and what they may learn from."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from tillbook.plans import cleaning, return_model, store_forecast
from tillbook.tables import Tables

LATEST = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def clean(spark):
    t = Tables(spark, data_dir("sf0.01"))
    return cleaning.clean_transactions(t.txns, t.products).cache()


def rms(a, b):
    return math.sqrt(np.mean((np.asarray(a, float) - np.asarray(b, float)) ** 2))


def test_store_forecasts_beat_the_naive_ones_and_ignore_the_period(spark, clean, scratch_dir):
    stores = Tables(spark, data_dir("sf0.01")).stores
    result = store_forecast.store_revenue_model(clean, stores, scratch_dir).toPandas()
    assert len(result) == stores.count() * 31
    assert result["forecast"].min() >= 0 and not result.isna().any().any()
    assert rms(result["forecast"], result["actual"]) <= 1.02 * rms(result["naive"], result["actual"])
    chain = result.groupby("date")[["forecast", "naive", "actual"]].sum()
    assert rms(chain["forecast"], chain["actual"]) <= 0.8 * rms(chain["naive"], chain["actual"])
    coming = spark.read.parquet(f"{scratch_dir}/next_month")
    assert coming.agg(F.min("date"), F.max("date")).first() == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))

    late = F.col("transaction_date") > F.lit(LATEST - dt.timedelta(days=31))
    doubled = clean.withColumn("amount", F.when(late, F.col("amount") * 2).otherwise(F.col("amount")))
    other = store_forecast.store_revenue_model(doubled, stores, f"{scratch_dir}/b").toPandas()
    both = result.merge(other, on=["store_id", "date"], suffixes=("", "_b"))
    assert np.allclose(both["forecast"], both["forecast_b"]) and np.allclose(both["naive"], both["naive_b"])
    assert np.allclose(2 * both["actual"], both["actual_b"])


def test_chain_forecast_finds_growth_season_and_weekday():
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(4 * 365)]

    def revenue(day):
        grown = 1.1 ** ((day - days[0]).days / 365.25)
        return 100 * grown * (2 if day.month == 12 else 1) * (1.5 if day.weekday() == 5 else 1)

    past, coming = days[: 3 * 365 + 334], days[3 * 365 + 334 :]
    forecast = store_forecast.fit_chain([(d, revenue(d)) for d in past], coming)
    assert np.allclose(forecast, [revenue(d) for d in coming], rtol=0.05)


def test_store_forecasts_without_history_are_zero(spark, clean, scratch_dir):
    stores = Tables(spark, data_dir("sf0.01")).stores
    one_day = clean.where(F.col("transaction_date") == F.lit(LATEST))
    result = store_forecast.store_revenue_model(one_day, stores, scratch_dir)
    assert result.where("forecast <> 0 or naive <> 0").isEmpty()
    assert store_forecast.store_revenue_model(clean.limit(0), stores, scratch_dir).isEmpty()


def test_return_chances_tell_customers_apart_and_ignore_the_period(spark, clean, scratch_dir):
    result = return_model.customer_return_model(clean, scratch_dir).toPandas()
    share = result["returned"].mean()
    assert len(result) >= 1000 and 0.2 <= share <= 0.8
    assert result["probability"].between(0, 1).all()
    assert ((result["probability"] - result["returned"]) ** 2).mean() <= 0.75 * share * (1 - share)

    late = F.col("transaction_date").between(F.lit(LATEST - dt.timedelta(days=30)), F.lit(LATEST - dt.timedelta(days=1)))
    other = return_model.customer_return_model(clean.where(~late), f"{scratch_dir}/b").toPandas()
    both = result.merge(other, on="customer_id", suffixes=("", "_b"))
    assert len(both) == len(result) == len(other)
    assert np.allclose(both["probability"], both["probability_b"], atol=1e-6)
    assert both["returned_b"].sum() < both["returned"].sum()


def test_return_chances_without_an_earlier_period(spark, clean, scratch_dir):
    short = clean.where(F.col("transaction_date") > F.lit(LATEST - dt.timedelta(days=40)))
    result = return_model.customer_return_model(short, scratch_dir).toPandas()
    assert len(result) and (result["probability"] == 0.5).all()
    assert return_model.customer_return_model(clean.limit(0), scratch_dir).isEmpty()
