"""Warehouse versions, merges, reloads, feed conversion and CSV sources."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import data_dir
from tillbook.sources.files import LoadError, read_feed_csv, read_typed_csv, stage
from tillbook.tables import CUSTOMERS, STORES, TRANSACTIONS, Tables

STORE_COLS = "store_id long, store_name string, city string, state string, region string"


def _stores(spark, rows):
    return spark.createDataFrame(rows, STORE_COLS)


def _tx_rows(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS.schema)


# ------------------------------------------------------------ feed rules


def _feed(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMERS.columns))


def test_feed_type_rules(spark):
    # Made-up feed rows, each breaking one rule.
    good = ["1", "Ann", "F", "35", "C", "S", "North", "2020-01-31", "Consumer\r"]
    rows = [good]
    for i, bad in [
        (3, "abc"), (3, "4O"), (3, "35.5"), (3, "999999999999"),
        (7, "2023-02-30"), (7, "13/05/2022"), (7, "yesterday"),
        (2, "Female"), (0, "NA"), (8, "A segment name far too long\r"),
    ]:
        r = list(good)
        r[i] = bad
        rows.append(r)
    ok_too = list(good)
    ok_too[3], ok_too[0], ok_too[1] = "-3", "  ", "   "
    rows.append(ok_too)
    accepted, rejected = stage(_feed(spark, rows), CUSTOMERS, max_errors=10)
    acc = accepted.collect()
    assert rejected.count() == 10
    assert len(acc) == 2
    assert acc[0].segment == "Consumer" and acc[0].age == 35 and acc[0].signup_date == dt.date(2020, 1, 31)
    assert acc[1].customer_id is None and acc[1].customer_name is None and acc[1].age == -3
    with pytest.raises(LoadError):
        stage(_feed(spark, rows + [rows[1]]), CUSTOMERS, max_errors=10)


def test_stage_feed_at_small_scale_and_limit(spark):
    t3 = Tables(spark, data_dir("sf0.001"))
    accepted, rejected = stage(t3.customer_feed, CUSTOMERS)
    assert accepted.count() + rejected.count() == t3.customer_feed.count()
    with pytest.raises(LoadError, match="exceed the limit"):
        stage(Tables(spark, data_dir("sf0.01")).customer_feed, CUSTOMERS)


# ------------------------------------------------------------------ CSV


def test_csv_readers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "feed.csv")
    # Made-up file: CRLF endings, a quoted comma, an empty field and NA.
    with open(path, "w", newline="") as f:
        f.write("a,b,c,d,e\r\n1,\"Shop, North\",,NA,Online\r\n2,Plain,City,ST,East\r\n")
    accepted, _ = read_typed_csv(spark, path, STORES)
    got = sorted(tuple(r) for r in accepted.collect())
    assert got == [(1, "Shop, North", None, "NA", "Online"), (2, "Plain", "City", "ST", "East")]

    from pyspark.sql import types as T

    schema = T.StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": n, "type": ty, "nullable": True, "metadata": {}}
            for n, ty in [("e", "string"), ("a", "long"), ("d", "string"), ("c", "string")]
        ]}
    )
    fed = sorted(tuple(r) for r in read_feed_csv(spark, path, schema).collect())
    assert fed == [("East", 2, "ST", "City"), ("Online", 1, None, None)]


def test_batch_job_from_csv_matches_parquet(spark, scratch_dir):
    from tillbook.plans import jobs

    t = Tables(spark, data_dir("sf0.001"))
    csv_dir = os.path.join(scratch_dir, "csv")
    for name, df in (("transactions.csv", t.txns), ("products.csv", t.products)):
        (
            df.coalesce(1).write.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(csv_dir, name))
        )
    from_csv = jobs.etl_forecast_job_from_csv(spark, csv_dir, os.path.join(scratch_dir, "a"))
    from_parquet = jobs.etl_forecast_job(t.txns, t.products, os.path.join(scratch_dir, "b"))
    assert sorted(tuple(r) for r in from_csv.collect()) == sorted(tuple(r) for r in from_parquet.collect())
    a = spark.read.csv(os.path.join(scratch_dir, "a", "rfm_scores"), header=True)
    b = spark.read.csv(os.path.join(scratch_dir, "b", "rfm_scores"), header=True)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_roundtrips_replace_earlier_output(spark, scratch_dir):
    from tillbook.plans import cleaning, jobs

    t = Tables(spark, data_dir("sf0.001"))
    path = os.path.join(scratch_dir, "clean")
    once = sorted(tuple(r) for r in jobs.parquet_roundtrip(t.txns, t.products, path).collect())
    twice = sorted(tuple(r) for r in jobs.parquet_roundtrip(t.txns, t.products, path).collect())
    expected = sorted(tuple(r) for r in cleaning.clean_transactions(t.txns, t.products).collect())
    assert once == twice == expected
    assert spark.read.parquet(path).columns == cleaning.CLEAN_COLUMNS

    out = os.path.join(scratch_dir, "csv")
    first = sorted(tuple(r) for r in jobs.csv_roundtrip(t.txns, t.products, out).collect())
    second = sorted(tuple(r) for r in jobs.csv_roundtrip(t.txns, t.products, out).collect())
    assert first == second and len(first) > 0


def test_feed_files_with_another_column_order_are_refused(spark, scratch_dir):
    from tillbook.sources.files import read_feed_csv

    for i, text in enumerate(("id,city\n1,Oslo\n", "city,id\nRome,2\n")):
        with open(os.path.join(scratch_dir, f"{i}.csv"), "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="header"):
        read_feed_csv(spark, scratch_dir, spark.createDataFrame([], "id long, city string").schema).collect()


def test_rejected_rows_can_be_read_after_success_and_refusal(spark, scratch_dir):
    # Made-up feed with two ages that aren't numbers.
    rows = [(str(i), "x", "F", age, "", "", "", "", "") for i, age in enumerate(["30", "old", "4O"])]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMERS.columns))
    for limit in (2, 1):
        path = os.path.join(scratch_dir, f"rejects-{limit}")
        if limit == 2:
            accepted, rejected = stage(feed, CUSTOMERS, limit, rejects_path=path)
            assert (accepted.count(), rejected.count()) == (1, 2)
        else:
            with pytest.raises(LoadError, match=path):
                stage(feed, CUSTOMERS, limit, rejects_path=path)
        assert sorted(r.age for r in spark.read.parquet(path).collect()) == ["4O", "old"]
