"""Runnable queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as Parquet
(``customers``, ``products``, ``stores``, ``txns``, ``inventory`` and the raw
feeds ``customer_feed``, ``product_feed``, ``store_feed``). Queries that write
outputs put them in a fresh folder below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import ranking
from tillbook.plans import (
    approx,
    checks,
    cleaning,
    cube,
    forecasting,
    jobs,
    margins,
    nightly,
    quarantine,
    retention,
    return_model,
    rfm,
    stock,
    store_forecast,
)
from tillbook.session import checkpoint_root, scratch_dir
from tillbook.sources.files import LoadError, stage
from tillbook.streaming import feeds
from tillbook.streaming import sales as streaming
from tillbook.tables import CUSTOMERS, Tables


# ---------------------------------------------------------------- reports


# ------------------------------------------------------- cleaning and KPIs


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cleaning.clean_transactions(t.txns, t.products)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales repriced at the current list price."""
    return _clean(spark, data_dir)


def amount_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cents rounding of each repriced sale, and where ties matter."""
    t = Tables(spark, data_dir)
    return cleaning.amount_rounding(t.txns, t.products)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, cleaned revenue, mean discount and distinct customers."""
    return cleaning.monthly_kpis(_clean(spark, data_dir))


def monthly_kpis_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per store."""
    return cleaning.monthly_kpis_by_store(_clean(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded against cleaned revenue per month."""
    t = Tables(spark, data_dir)
    return cleaning.revenue_reconciliation(t.txns, t.products)


# -------------------------------------------------------------- forecasts


def _kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.monthly_kpis(_clean(spark, data_dir))


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's cleaned revenue by the chain-wide forecast rule."""
    return forecasting.forecast_series(_kpis(spark, data_dir))


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's revenue on the least-squares line, whatever the history."""
    return forecasting.forecast_series(_kpis(spark, data_dir), method="linear")


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's revenue as the mean of the last three months."""
    return forecasting.forecast_series(_kpis(spark, data_dir), method="naive")


def forecast_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's cleaned revenue for every store."""
    per_store = cleaning.monthly_kpis_by_store(_clean(spark, data_dir))
    return forecasting.forecast_series(per_store, ["store_id"])


def forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's cleaned revenue for every product."""
    per_product = cleaning.monthly_revenue_by_product(_clean(spark, data_dir))
    return forecasting.forecast_series(per_product, ["product_id"])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead backtest of the forecast rule over the history."""
    return forecasting.forecast_backtest(_kpis(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue chart data: actual months, the forecast and the last-actual flag."""
    checkpoint_root(spark)
    return forecasting.revenue_trend(_kpis(spark, data_dir))


# -------------------------------------------------------------------- RFM


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(_clean(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and cleaned spend per customer."""
    return _metrics(spark, data_dir)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quintile scores per customer."""
    return rfm.rfm_scores(_metrics(spark, data_dir))


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked 1..n by frequency, then id."""
    return rfm.global_rank(_metrics(spark, data_dir))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed quintile bin of each customer's cleaned spend."""
    return rfm.quantile_bins(_metrics(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the highest cleaned spend."""
    return rfm.top_customers(_metrics(spark, data_dir))


def rfm_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scatter-chart data."""
    return rfm.rfm_scatter(rfm.rfm_scores(_metrics(spark, data_dir)))


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and cleaned spend per RFM score."""
    return rfm.rfm_segment_counts(rfm.rfm_scores(_metrics(spark, data_dir)))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    return retention.customer_retention(_clean(spark, data_dir))


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to buy in the latest 31 days, beside what happened."""
    return return_model.customer_return_model(_clean(spark, data_dir), scratch_dir(spark, "customer-returns"))


def store_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast, naive and actual revenue per store over the latest 31 days."""
    stores = Tables(spark, data_dir).stores
    return store_forecast.store_revenue_model(_clean(spark, data_dir), stores, scratch_dir(spark, "store-forecast"))


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per product, ranked by revenue with the running revenue share."""
    return margins.product_margins(_clean(spark, data_dir), Tables(spark, data_dir).products)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers and revenue by four dimensions, with every subtotal."""
    t = Tables(spark, data_dir)
    return cube.sales_cube(t.txns, t.stores, t.products)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of days on which a product was nearly out of stock."""
    t = Tables(spark, data_dir)
    return stock.stockout_episodes(t.inventory, t.products)


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose stock lasts less than a week, with the quantity to order."""
    t = Tables(spark, data_dir)
    return stock.reorder_plan(t.inventory, t.products)


# ------------------------------------------------------------ load checks


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values repeated in the sales and inventory facts."""
    return checks.duplicate_keys(Tables(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the declared NOT NULL columns."""
    return checks.null_violations(Tables(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose foreign key matches no dimension row."""
    return checks.orphan_keys(Tables(spark, data_dir))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dimension text longer than its column width."""
    return checks.length_violations(Tables(spark, data_dir))


def type_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed fields that do not convert to their warehouse type."""
    return checks.type_rejects(Tables(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary of all load checks."""
    return checks.data_quality_report(Tables(spark, data_dir))


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of merging the customer feed: insert, update or unchanged per key."""
    return checks.upsert_changes(Tables(spark, data_dir))


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the feeds and facts that a load leaves out, with the reason."""
    return quarantine.load_quarantine(nightly.load_inputs(Tables(spark, data_dir)))


# ------------------------------------------------------- staging and files


def stage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feed converted to warehouse types; fails on too many rejects.

    The rejected rows are kept in a ``rejected-rows`` folder below the checkpoint folder.
    """
    rejects = scratch_dir(spark, "rejected-rows")
    accepted, _ = stage(Tables(spark, data_dir).customer_feed, CUSTOMERS, rejects_path=rejects)
    return accepted


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned fact written as Parquet and read back."""
    t = Tables(spark, data_dir)
    path = scratch_dir(spark, "clean_transactions")
    return jobs.parquet_roundtrip(t.txns, t.products, path)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs, forecast and RFM scores written as CSV; the scores read back."""
    t = Tables(spark, data_dir)
    return jobs.csv_roundtrip(t.txns, t.products, scratch_dir(spark, "csv_outputs"))


def etl_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: clean fact, KPIs, forecast and RFM scores written out."""
    t = Tables(spark, data_dir)
    return jobs.etl_forecast_job(t.txns, t.products, scratch_dir(spark, "etl_forecast"))


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four batch results exported as one bundle of datasets."""
    t = Tables(spark, data_dir)
    return jobs.report_bundle(t.txns, t.products, scratch_dir(spark, "report_bundle"))


def sales_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five warehouse reports written as datasets."""
    t = Tables(spark, data_dir)
    return jobs.sales_reports_job(
        t.txns, t.products, t.customers, t.stores, t.inventory, scratch_dir(spark, "reports")
    )


# ------------------------------------------------------------ approximate


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and orders per month of cleaned sales."""
    return approx.approx_customers_by_month(_clean(spark, data_dir))


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per store."""
    t = Tables(spark, data_dir)
    return approx.approx_store_customers(t.txns, t.stores)


def approx_rfm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quintile edges of recency and monetary value."""
    return approx.approx_rfm_edges(_metrics(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by recorded revenue, in one pass."""
    t = Tables(spark, data_dir)
    return approx.approx_top_products(t.txns, t.products)


# -------------------------------------------------------------- streaming


def _stream_dir(spark: SparkSession, name: str) -> str:
    return scratch_dir(spark, f"stream-{name}")


def txns_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales ingested as a stream: one row per id, required columns present."""
    out = _stream_dir(spark, "ingest")
    for query in streaming.start_ingest(streaming.txns_arrivals(spark, f"{data_dir}/txns.parquet"), out):
        streaming.run_to_end(query)
    return spark.read.parquet(f"{out}/fact")


def clean_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales cleaned and repriced as they arrive."""
    out = _stream_dir(spark, "clean")
    t = Tables(spark, data_dir)
    streaming.run_to_end(
        streaming.start_clean(streaming.txns_arrivals(spark, f"{data_dir}/txns.parquet"), t.products, out)
    )
    return spark.read.parquet(f"{out}/clean")


def revenue_by_month_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded revenue per month kept current as sales arrive."""
    out = _stream_dir(spark, "revenue")
    streaming.run_to_end(
        streaming.start_revenue_by_month(streaming.txns_arrivals(spark, f"{data_dir}/txns.parquet"), out)
    )
    return streaming.revenue_by_month_result(spark, out)


def monthly_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of cleaned sales kept current as sales arrive."""
    out = _stream_dir(spark, "kpis")
    t = Tables(spark, data_dir)
    streaming.run_to_end(
        streaming.start_monthly_kpis(
            streaming.txns_arrivals(spark, f"{data_dir}/txns.parquet"), t.products, out
        )
    )
    return streaming.monthly_kpis_result(spark, out)


def store_performance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store performance kept current as sales arrive."""
    out = _stream_dir(spark, "stores")
    t = Tables(spark, data_dir)
    streaming.run_to_end(
        streaming.start_store_performance(streaming.txns_arrivals(spark, f"{data_dir}/txns.parquet"), out)
    )
    return streaming.store_performance_result(spark, out, t.stores)


def rfm_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer recency, frequency and spend kept current as sales arrive."""
    out = _stream_dir(spark, "rfm")
    t = Tables(spark, data_dir)
    streaming.run_to_end(
        streaming.start_rfm_metrics(
            streaming.txns_arrivals(spark, f"{data_dir}/txns.parquet"), t.products, out
        )
    )
    return streaming.rfm_metrics_result(spark, out)


def low_stock_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert per arriving inventory snapshot with closing stock below ten."""
    out = _stream_dir(spark, "alerts")
    t = Tables(spark, data_dir)
    streaming.run_to_end(
        streaming.start_low_stock_alerts(
            streaming.inventory_arrivals(spark, f"{data_dir}/inventory.parquet"), t.products, out
        )
    )
    return spark.read.parquet(f"{out}/alerts")


def daily_revenue_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of the till log's files, each day final three days after it.

    Sales that arrive later, or carry a date after their arrival, don't count.
    """
    out = _stream_dir(spark, "daily")
    log = streaming.sales_log_arrivals(spark, f"{data_dir}/sales_arrivals.parquet")
    streaming.run_to_end(streaming.start_daily_revenue(log, out))
    return spark.read.parquet(f"{out}/daily").orderBy("day")


def inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory snapshots whose stock measures do not balance."""
    return checks.inventory_balance(Tables(spark, data_dir))


# -------------------------------------------------------------- warehouse
