"""Batch jobs that write their results as datasets.

The cleaned fact feeds every downstream result, so each job writes it first
and reads the written folder back for the KPIs, forecast and RFM scores: the
expensive clean-and-reprice step runs once, and the downstream lineage starts
from a durable table instead of the raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillbook.functions.dates import month_start
from tillbook.plans import cleaning, forecasting, reports, rfm
from tillbook.sources.files import read_csv_dataset, write_dataset

RFM_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("R", T.IntegerType()),
        T.StructField("F", T.IntegerType()),
        T.StructField("M", T.IntegerType()),
        T.StructField("RFM_Score", T.IntegerType()),
    ]
)


def _counts(spark: SparkSession, counts: dict[str, int], label: str) -> DataFrame:
    rows = list(counts.items())
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def write_clean(txns: DataFrame, products: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the cleaned fact as Parquet and return it read back, with its row count."""
    clean = cleaning.clean_transactions(txns, products)
    n = write_dataset(clean, path, "parquet")
    spark = txns.sparkSession
    return spark.read.parquet(path), n


def etl_forecast_job(txns: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Clean sales, then write the clean fact (Parquet) and the KPIs, forecast and
    RFM scores (headed CSV). Returns ``dataset, row_count`` as written.

    If RFM scoring fails (coinciding edges) the job fails after the earlier
    outputs are written.
    """
    spark = txns.sparkSession
    out = out_dir.rstrip("/")
    counts: dict[str, int] = {}
    clean, counts["clean_transactions"] = write_clean(txns, products, f"{out}/clean_transactions")
    kpis = cleaning.monthly_kpis(clean)
    counts["kpis_monthly"] = write_dataset(kpis, f"{out}/kpis_monthly", "csv")
    kpis_back = spark.read.option("header", True).schema(
        "month date, orders bigint, revenue double, avg_discount double, customers bigint"
    ).csv(f"{out}/kpis_monthly")
    fc = forecasting.forecast_series(kpis_back)
    counts["forecast_next_month"] = write_dataset(fc, f"{out}/forecast_next_month", "csv")
    scores = rfm.rfm_scores(rfm.rfm_metrics(clean))
    counts["rfm_scores"] = write_dataset(scores, f"{out}/rfm_scores", "csv")
    return _counts(spark, counts, "dataset")


SALES_FEED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("gross_amount", T.DoubleType()),
    ]
)

PRODUCT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
    ]
)


def etl_forecast_job_from_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """:func:`etl_forecast_job` over ``transactions.csv`` and ``products.csv``.

    Both files are read by header name with missing-value tokens as NULL
    (customers and stores are not needed by the job).
    """
    base = csv_dir.rstrip("/")
    txns = read_csv_dataset(spark, f"{base}/transactions.csv", SALES_FEED_SCHEMA)
    products = read_csv_dataset(spark, f"{base}/products.csv", PRODUCT_FEED_SCHEMA)
    return etl_forecast_job(txns, products, out_dir)


def report_bundle(txns: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """The four batch results as one named bundle of Parquet datasets."""
    spark = txns.sparkSession
    out = out_dir.rstrip("/")
    counts: dict[str, int] = {}
    with_month = cleaning.clean_transactions(txns, products).withColumn(
        "month", month_start("transaction_date")
    )
    counts["Clean_Transactions"] = write_dataset(with_month, f"{out}/Clean_Transactions")
    clean = spark.read.parquet(f"{out}/Clean_Transactions").drop("month")
    kpis = cleaning.monthly_kpis(clean)
    counts["KPIs_Monthly"] = write_dataset(kpis, f"{out}/KPIs_Monthly")
    kpis_back = spark.read.parquet(f"{out}/KPIs_Monthly")
    counts["Forecast"] = write_dataset(forecasting.forecast_series(kpis_back), f"{out}/Forecast")
    scores = rfm.rfm_scores(rfm.rfm_metrics(clean))
    counts["RFM_Scores"] = write_dataset(scores, f"{out}/RFM_Scores")
    return _counts(spark, counts, "dataset")


def sales_reports_job(
    txns: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    inventory: DataFrame,
    out_dir: str,
    unique_ids: bool = False,
) -> DataFrame:
    """Run the five warehouse reports and write each as a Parquet dataset.

    Each dataset is written in its report's order (the sort is the last
    operator before the write). ``unique_ids`` tells that no transaction id repeats in
    ``txns``. Returns ``report_name, row_count``.
    """
    spark = txns.sparkSession
    out = out_dir.rstrip("/")
    frames = {
        "revenue_by_month": reports.revenue_by_month(txns),
        "top_products": reports.top_products(txns, products),
        "customer_spend_tiers": reports.customer_spend_tiers(txns, customers),
        "low_stock": reports.low_stock(inventory, products),
        "store_performance": reports.store_performance(txns, stores, unique_ids),
    }
    counts = {name: write_dataset(df, f"{out}/{name}") for name, df in frames.items()}
    return _counts(spark, counts, "report_name")


def parquet_roundtrip(txns: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Write the cleaned fact to ``path`` (replacing it) and read it back."""
    clean, _ = write_clean(txns, products, path)
    return clean


def csv_roundtrip(txns: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Write KPIs, forecast and RFM scores as headed CSV; read the scores back."""
    spark = txns.sparkSession
    out = out_dir.rstrip("/")
    clean = cleaning.clean_transactions(txns, products)
    kpis = cleaning.monthly_kpis(clean)
    write_dataset(kpis, f"{out}/kpis_monthly", "csv")
    write_dataset(forecasting.forecast_series(kpis), f"{out}/forecast_next_month", "csv")
    write_dataset(rfm.rfm_scores(rfm.rfm_metrics(clean)), f"{out}/rfm_scores", "csv")
    return read_csv_dataset(spark, f"{out}/rfm_scores", RFM_SCORES_SCHEMA)


__all__ = [
    "csv_roundtrip",
    "etl_forecast_job",
    "etl_forecast_job_from_csv",
    "parquet_roundtrip",
    "report_bundle",
    "sales_reports_job",
]


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): what each job writes, as row counts.

PARQUET_ROUNDTRIP_SQL = cleaning.CLEAN_TRANSACTIONS_SQL

CSV_ROUNDTRIP_SQL = rfm.RFM_SCORES_SQL


def _counts_sql(label: str, parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, COUNT(*) AS row_count FROM ({sql}) AS q{i}"
        for i, (name, sql) in enumerate(parts.items())
    )


ETL_FORECAST_JOB_SQL = _counts_sql(
    "dataset",
    {
        "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
        "kpis_monthly": cleaning.MONTHLY_KPIS_SQL,
        "forecast_next_month": forecasting.FORECAST_NEXT_MONTH_SQL,
        "rfm_scores": rfm.RFM_SCORES_SQL,
    },
)

REPORT_BUNDLE_SQL = _counts_sql(
    "dataset",
    {
        "Clean_Transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
        "KPIs_Monthly": cleaning.MONTHLY_KPIS_SQL,
        "Forecast": forecasting.FORECAST_NEXT_MONTH_SQL,
        "RFM_Scores": rfm.RFM_SCORES_SQL,
    },
)
