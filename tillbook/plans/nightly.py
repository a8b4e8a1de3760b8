"""The night's work: build the warehouse from inputs as received, then report on it.

Unlike :func:`tillbook.plans.warehouse.load_warehouse`, which refuses dirty inputs, the
build sets aside the rows that can't load (:mod:`tillbook.plans.quarantine`) and loads all
others. Everything after that reads the published tables, not the inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans import cleaning, forecasting, jobs, rfm
from tillbook.plans.quarantine import FACT_TARGETS, accepted_rows, all_repeated_keys, load_quarantine
from tillbook.plans.warehouse import (
    FEED_ORDER,
    TABLE_ORDER,
    Warehouse,
    merge_rows,
    orphan_report,
    publish_report,
    seed_dimensions,
)
from tillbook.sources.files import write_dataset
from tillbook.tables import FEED_TARGETS, Tables

# The measure that sums up each table and result; dimensions have none.
TABLE_TOTALS = {"transactions": "gross_amount", "inventory": "closing_stock"}
REPORT_TOTALS = {
    "revenue_by_month": "revenue",
    "top_products": "revenue",
    "customer_spend_tiers": "total_spend",
    "low_stock": "closing_stock",
    "store_performance": "revenue",
}
BATCH_TOTALS = {
    "clean_transactions": "amount",
    "monthly_kpis": "revenue",
    "forecast_next_month": "forecast_revenue",
    "rfm_scores": "monetary",
}


def load_inputs(t: Tables) -> dict[str, DataFrame]:
    """All tables that a warehouse build reads, by name."""
    return {name: getattr(t, name) for name in ("customers", "products", "stores", *FEED_TARGETS, *FACT_TARGETS)}


def _summary(name: str, df: DataFrame, measure: str | None) -> tuple:
    """``(dataset, row_count, total)`` of a written dataset; money is summed exactly."""
    total = F.lit(None) if measure is None else F.sum(F.col(measure).cast("decimal(28,2)"))
    row = df.agg(F.count(F.lit(1)).alias("n"), total.cast("decimal(38,2)").alias("total")).first()
    return name, row["n"], row["total"]


def build_warehouse(wh: Warehouse, inputs: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Publish the five tables and write the five reports below ``out_dir``.

    ``inputs`` holds the current dimensions (used only where the warehouse has none yet),
    the three raw feeds and both facts. Rows set aside, and orphan foreign keys, which load,
    are published as reports of the warehouse. Returns ``dataset, row_count, total``.

    Each table is published only when complete. A stop leaves some tables new and others
    old; running the build again gives the result of one uninterrupted run.
    """
    spark = wh.spark
    repeated = all_repeated_keys(inputs)
    publish_report(wh, "set_aside", load_quarantine(inputs, repeated))
    seed_dimensions(wh, inputs["customers"], inputs["products"], inputs["stores"])
    for feed, table in FEED_ORDER:
        spec = FEED_TARGETS[feed]
        accepted = accepted_rows(inputs[feed], spec, raw=True, repeated=repeated[feed])
        wh.publish(table, merge_rows(wh.table(table), accepted, spec))
    for name, spec in FACT_TARGETS.items():
        wh.publish(spec.name, accepted_rows(inputs[name], spec, repeated=repeated[name]))
    publish_report(wh, "orphan_keys", orphan_report(wh))

    tables = {name: wh.table(name) for name in TABLE_ORDER}
    jobs.sales_reports_job(
        tables["transactions"],
        *(tables[t] for t in ("products", "customers", "stores", "inventory")),
        out_dir,
        unique_ids=True,  # accepted_rows keeps one row of each
    )
    rows = [_summary(name, df, TABLE_TOTALS.get(name)) for name, df in tables.items()]
    for name, measure in REPORT_TOTALS.items():
        rows.append(_summary(name, spark.read.parquet(f"{out_dir}/{name}"), measure))
    return spark.createDataFrame(rows, "dataset string, row_count bigint, total decimal(38,2)")


def write_batch_results(
    txns: DataFrame, products: DataFrame, out_dir: str, unique_ids: bool = False
) -> DataFrame:
    """The cleaned fact and the KPIs, forecast and RFM scores made from it, as Parquet.

    ``unique_ids`` tells that no transaction id repeats in ``txns``. Returns
    ``dataset, row_count, total``. A failed step leaves the earlier results.
    """
    spark = txns.sparkSession

    def written(name: str, df: DataFrame) -> DataFrame:
        write_dataset(df, f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    clean = written("clean_transactions", cleaning.clean_transactions(txns, products))
    kpis = written("monthly_kpis", cleaning.monthly_kpis(clean, unique_ids))
    results = {
        "clean_transactions": clean,
        "monthly_kpis": kpis,
        "forecast_next_month": written("forecast_next_month", forecasting.forecast_series(kpis)),
        "rfm_scores": written("rfm_scores", rfm.rfm_scores(rfm.rfm_metrics(clean, unique_ids))),
    }
    rows = [_summary(name, df, BATCH_TOTALS[name]) for name, df in results.items()]
    return spark.createDataFrame(rows, "dataset string, row_count bigint, total decimal(38,2)")


def nightly_run(wh: Warehouse, inputs: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Build the warehouse and its reports, then the batch results from its tables.

    Reports go to ``<out_dir>/reports``, batch results to ``<out_dir>/batch``. Returns
    ``dataset, row_count, total``. A failing step raises; what was published before stays.
    """
    built = build_warehouse(wh, inputs, f"{out_dir}/reports")
    sales, products = wh.table("transactions"), wh.table("products")
    batch = write_batch_results(sales, products, f"{out_dir}/batch", unique_ids=True)
    return built.unionByName(batch).withColumn("total", F.col("total").cast("double"))
