"""The warehouse build over dirty inputs: rows set aside, published tables, dropped versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from tillbook.plans import nightly, quarantine
from tillbook.tables import INVENTORY, STORES, TRANSACTIONS, Tables


def listed(df):
    return Counter((r.table_name, r.reason, tuple(r.fields)) for r in df.collect())


def sale(key, amount="1.00", store=1, day=dt.date(2024, 1, 2)):
    return (key, day, 5, store, 7, 1, Decimal("0.10"), "Cash", None if amount is None else Decimal(amount))


def test_one_sale_of_each_id_stays(spark):
    rows = [
        sale(1, "2.00"), sale(1, "10.00"), sale(1, "10.00"), sale(1, None),
        sale(2), sale(3, store=None), sale(3, store=4), sale(4, day=None),
    ]
    txns = spark.createDataFrame(rows, TRANSACTIONS.schema)
    kept = sorted((r.transaction_id, r.gross_amount) for r in quarantine.accepted_rows(txns, TRANSACTIONS).collect())
    # Amounts are compared as numbers: 10.00 is above 2.00.
    assert kept == [(1, Decimal("10.00")), (2, Decimal("1.00")), (3, Decimal("1.00"))]

    def text(key, amount, store="1", day="2024-01-02"):
        return (str(key), day, "5", store, "7", "1", "0.10", "Cash", amount)

    assert listed(quarantine.set_aside_rows(txns, TRANSACTIONS, "txns")) == Counter(
        [
            ("txns", "conflict", text(1, "2.00")),
            ("txns", "conflict", text(1, None)),
            ("txns", "repeat", text(1, "10.00")),
            ("txns", "required", text(3, "1.00", store=None)),
            ("txns", "required", text(4, "1.00", day=None)),
        ]
    )


def test_feed_rows_are_compared_as_text_and_loaded_converted(spark):
    rows = [(" 7", "b", "", "x", "East\r"), ("7", "a", "", "x", "East"), ("NA", "c", "", "", ""), ("  ", "d", "", "", "")]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STORES.columns))
    # "7" is above " 7" as text, though both name store 7.
    assert [tuple(r) for r in quarantine.accepted_rows(feed, STORES, raw=True).collect()] == [
        (7, "a", None, "x", "East")
    ]
    assert listed(quarantine.set_aside_rows(feed, STORES, "store_feed", raw=True)) == Counter(
        [("store_feed", "conflict", rows[0]), ("store_feed", "type", rows[2]), ("store_feed", "required", rows[3])]
    )


def test_a_row_sent_very_often_is_listed_each_time(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES_AT_ONCE", 7)
    row = (1, dt.date(2024, 1, 1), 1, 2, 3, 4)
    for copies in (1, 2, 7, 8, 50):
        stock = spark.createDataFrame([row] * copies, INVENTORY.schema)
        assert quarantine.set_aside_rows(stock, INVENTORY, "inventory").count() == copies - 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_input_row_is_loaded_or_listed_in_any_order(spark, folder):
    inputs = nightly.load_inputs(Tables(spark, data_dir(folder)))
    first = listed(quarantine.load_quarantine(inputs))
    shuffled = {name: df.repartition(7, F.rand(3)) for name, df in inputs.items()}
    assert listed(quarantine.load_quarantine(shuffled)) == first
    for name, spec in quarantine.FACT_TARGETS.items():
        left_out = sum(n for (table, _, _), n in first.items() if table == name)
        loaded = quarantine.accepted_rows(inputs[name], spec)
        assert loaded.count() + left_out == inputs[name].count()
        assert loaded.groupBy(*spec.key).count().where("count > 1").isEmpty()
