"""Streaming results equal the batch results, across batches and restarts."""

from __future__ import annotations

import os

from helpers import data_dir
from pyspark.sql import functions as F
from tillbook.streaming import sales as S


def _land(spark, folder, parts):
    """Write each DataFrame in ``parts`` as its own arriving file."""
    for i, df in enumerate(parts):
        df.coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i}"))
        src = os.path.join(folder, f"arrival-{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.replace(os.path.join(src, f), os.path.join(folder, f"part-{i}.parquet"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _tx(spark, rows):
    from decimal import Decimal

    from tillbook.tables import TRANSACTIONS

    return spark.createDataFrame(
        [(i, d, 1, 1, 1, 1, Decimal("0.00"), "Card", Decimal(str(a))) for i, d, a in rows],
        TRANSACTIONS.schema,
    )


def test_daily_revenue_drops_rows_later_than_the_allowance(spark, scratch_dir):
    import datetime as dt

    from tillbook.tables import TRANSACTIONS

    D = dt.date
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "daily")

    def run():
        src = S.read_arrivals(spark, landing, TRANSACTIONS.schema, recursive=True)
        S.run_to_end(S.start_daily_revenue(src, out))
        return {r.day: float(r.revenue) for r in spark.read.parquet(f"{out}/daily").collect()}

    # Made-up sales: ten days, then a late row for day 2 and an on-time one for day 8.
    _tx(spark, [(i, D(2024, 1, i), 10.0 * i) for i in range(1, 11)]).coalesce(1).write.parquet(
        os.path.join(landing, "1")
    )
    # The watermark is the newest date less three days: days 1 to 6 are final.
    assert run() == {D(2024, 1, i): 10.0 * i for i in range(1, 7)}
    _tx(spark, [(100, D(2024, 1, 2), 999.0), (101, D(2024, 1, 8), 1.0)]).coalesce(1).write.parquet(
        os.path.join(landing, "2")
    )
    # After the restart the late row for day 2 is dropped; days stay final.
    assert run() == {D(2024, 1, i): 10.0 * i for i in range(1, 7)}


def test_sales_dated_ahead_do_not_end_earlier_days(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal

    landing, out = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "daily")

    def day(n, hour=12):
        return dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)

    def land_and_run(name, rows):
        rows = [(i, d and dt.date(*d), Decimal(a), at) for i, (d, a, at) in enumerate(rows)]
        spark.createDataFrame(rows, S.SALES_LOG_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")
        log = S.read_arrivals(spark, landing, S.SALES_LOG_SCHEMA, recursive=True)
        for start in (S.start_daily_revenue, S.start_misdated_sales):
            S.run_to_end(start(log, out))
        return {r.day.day: float(r.revenue) for r in spark.read.parquet(f"{out}/daily").collect()}

    # Made-up till log: one clock is 30 years ahead, one is a day ahead.
    first = [((2024, 1, 1), "1", day(1)), ((2054, 1, 1), "50", day(1)), ((2024, 1, 3), "7", day(2, 23))]
    assert land_and_run("1", first) == {}
    second = [((2024, 1, 1), "2", day(3, 0)), ((2024, 1, 6), "4", day(6)), (None, "9", day(6))]
    assert land_and_run("2", second) == {1: 3.0}
    # Day 1 is final, day 6 isn't: the first of these rows is too late.
    third = [((2024, 1, 1), "100", day(9)), ((2024, 1, 6), "5", day(9)), ((2024, 1, 20), "1", day(20))]
    assert land_and_run("3", third) == {1: 3.0, 6: 9.0}
    assert spark.read.parquet(f"{out}/misdated").count() == 2


def test_daily_revenue_is_the_same_in_every_time_zone(spark, scratch_dir):
    results = []
    source = f"{data_dir('sf0.001')}/txns.parquet"
    for i, zone in enumerate(("UTC", "America/New_York")):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            S.run_to_end(S.start_daily_revenue(S.txns_arrivals(spark, source), f"{scratch_dir}/{i}"))
            rows = spark.read.parquet(f"{scratch_dir}/{i}/daily").collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        results.append(sorted((r.day, r.revenue) for r in rows))
    assert results[0] and results[0] == results[1]
