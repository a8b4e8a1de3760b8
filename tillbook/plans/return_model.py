"""How likely each customer is to buy again in the coming month.

A logistic regression over purchase histories, fitted by Spark. Its examples are what
customers did in earlier months, given what was known before them: the latest month, and the
same month one and two years earlier, which show how much the season adds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import checkpoint_root
from tillbook.sources.files import write_dataset

PERIOD_DAYS = 31
#: Purchase days are counted over these many days back.
WINDOWS = (31, 92, 365, 1095)
YEAR = 364  # whole weeks
FEATURES = ["since_last", "since_first", *[f"days_{w}" for w in WINDOWS], *[f"any_{w}" for w in WINDOWS], "season"]

OUTPUT_SCHEMA = "customer_id bigint, probability double, returned boolean"


def purchase_days(clean: DataFrame) -> DataFrame:
    """``customer_id, date``: each day on which a customer bought, kept for several passes."""
    checkpoint_root(clean.sparkSession)
    return (
        clean.where("transaction_date is not null and customer_id is not null")
        .select("customer_id", F.col("transaction_date").alias("date"))
        .distinct()
        .checkpoint()
    )


def histories(days: DataFrame, start: dt.date, season: bool) -> DataFrame:
    """One row per customer who bought before ``start``: features from the days before it,
    and whether the customer ``returned`` in the period from it."""
    age = F.datediff(F.lit(start), F.col("date"))  # 1 on the day before the period
    before = F.when(age > 0, age)
    counts = [F.log1p(F.count_if((age > 0) & (age <= w))).alias(f"days_{w}") for w in WINDOWS]
    return (
        days.where(age > -PERIOD_DAYS)
        .groupBy("customer_id")
        .agg(
            F.log1p(F.min(before)).alias("since_last"),
            F.log1p(F.max(before)).alias("since_first"),
            *counts,
            F.coalesce(F.max(age <= 0), F.lit(False)).alias("returned"),
        )
        .where("since_last is not null")
        .withColumns({f"any_{w}": (F.col(f"days_{w}") > 0).cast("double") for w in WINDOWS})
        .withColumn("season", F.lit(float(season)))
    )


def predict_returns(days: DataFrame, first: dt.date, start: dt.date) -> DataFrame:
    """``customer_id, probability, returned`` for the period from ``start``.

    Everything is learned from days before it. Without an earlier period to learn from, or
    one in which some customers returned and some didn't, all get the share that returned,
    with one customer of each kind added.
    """
    known = days.where(F.col("date") < F.lit(start))
    examples = None
    for back, season in ((PERIOD_DAYS, False), (YEAR, True), (2 * YEAR, True)):
        begin = start - dt.timedelta(days=back)
        if begin > first:
            some = histories(known, begin, season)
            examples = some if examples is None else examples.unionByName(some)
    wanted = histories(days, start, season=True)
    returned = all_examples = 0
    if examples is not None:
        examples = examples.withColumn("label", F.col("returned").cast("double")).checkpoint()
        returned, all_examples = examples.agg(F.count_if("returned"), F.count("*")).first()
    if returned in (0, all_examples):
        share = (returned + 1) / (all_examples + 2)
        return wanted.select("customer_id", F.lit(share).alias("probability"), "returned")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors)
    # The model is a short sum, so the scores are plain expressions.
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        odds = odds + F.col(name) * F.lit(float(weight))
    return wanted.select("customer_id", (1 / (1 + F.exp(-odds))).alias("probability"), "returned")


def customer_return_model(clean: DataFrame, out_dir: str) -> DataFrame:
    """Chance of a purchase in the latest 31 days, from what was known before, and the outcome.

    The chances for the 31 days after the latest date, learned from all sales, are written to
    ``<out_dir>/next_month``.
    """
    days = purchase_days(clean)
    first, latest = days.agg(F.min("date"), F.max("date")).first()
    if latest is None:
        return clean.sparkSession.createDataFrame([], OUTPUT_SCHEMA)
    coming = predict_returns(days, first, latest + dt.timedelta(days=1))
    write_dataset(coming.drop("returned"), f"{out_dir}/next_month")
    return predict_returns(days, first, latest - dt.timedelta(days=PERIOD_DAYS - 1))
