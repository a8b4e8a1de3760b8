"""Structured Streaming versions of the sales jobs.

Every query reads arriving Parquet files, keeps its progress in a checkpoint
folder and can be stopped and restarted at any point:

* Row-level outputs (ingest, cleaning, low-stock alerts) go to the Parquet
  file sink, whose commit log makes every micro-batch appear exactly once,
  even when a batch is replayed after a failure.
* Exact aggregates with distinct counts cannot use a streaming aggregation
  (Spark has no streaming ``count_distinct``). Each micro-batch instead
  writes its partial sums and its de-duplicated key pairs into tables
  partitioned by batch id with dynamic overwrite, so a replayed batch replaces
  its own partition. The current result is a re-aggregation of those tables:
  sums of partial sums, and distinct counts over the key pairs, which are
  spread over many tasks by key.
* Rescoring (RFM) publishes each complete scoring as a new immutable version;
  readers take the newest complete version, so a result is never a mix of two
  scorings, and a failed scoring leaves the previous one published.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import month_start
from tillbook.functions.money import cents_to_decimal, cents_to_double, mean_half_up, sum_cents
from tillbook.plans import cleaning, reports, rfm
from tillbook.tables import INVENTORY, TRANSACTIONS

PARTIALS = "partials"


SALES_LOG_SCHEMA = (
    "transaction_id bigint, transaction_date date, gross_amount decimal(12,2), arrived_at timestamp"
)


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (and its
    sub-folders when ``recursive``), oldest first. ``folder`` can also be a table
    that is one file. Each run takes all new files as one batch, unless
    ``max_files_per_trigger`` cuts it."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        r = r.option("recursiveFileLookup", True)
    # As a pattern that only this path matches, a single file is accepted too.
    return r.parquet(f"{folder[:-1]}[{folder[-1]}]")


def txns_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_arrivals(spark, folder, TRANSACTIONS.schema)


def inventory_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_arrivals(spark, folder, INVENTORY.schema)


def sales_log_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The till log as it arrived, one file at a time, so that the watermark follows it."""
    return read_arrivals(spark, folder, SALES_LOG_SCHEMA, max_files_per_trigger=1)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (``availableNow`` triggers)."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def unique_name(name: str) -> str:
    """A query name that cannot clash with another active query's."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def _file_sink(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(unique_name(name))
        .trigger(availableNow=True)
        .outputMode("append")
        .start()
    )


# ------------------------------------------------------------- row streams


def required_present() -> F.Column:
    ok = F.lit(True)
    for c in TRANSACTIONS.not_null:
        ok = ok & F.col(c).isNotNull()
    return ok


def start_ingest(stream: DataFrame, out_dir: str) -> list[StreamingQuery]:
    """Quarantine rows missing a required column; keep one row per id in the fact.

    The fact de-duplicates on ``transaction_id`` with the state store, so an id
    arriving again in any later batch is dropped. That state holds every id
    ever seen; :func:`tillbook.session.build_session` selects the RocksDB
    state store so it lives on disk. Returns the two queries (``fact`` and
    ``quarantine``), each with its own checkpoint.
    """
    good = stream.filter(required_present()).dropDuplicates(["transaction_id"])
    bad = stream.filter(~required_present())
    return [
        _file_sink(good, f"{out_dir}/fact", f"{out_dir}/_checkpoints/fact", "ingest_fact"),
        _file_sink(
            bad, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine", "ingest_quarantine"
        ),
    ]


def start_clean(stream: DataFrame, products: DataFrame, out_dir: str) -> StreamingQuery:
    """Clean and reprice arriving sales into the clean fact (append, exactly once)."""
    return _file_sink(
        cleaning.clean_transactions(stream, products),
        f"{out_dir}/clean",
        f"{out_dir}/_checkpoints/clean",
        "clean_stream",
    )


def start_low_stock_alerts(stream: DataFrame, products: DataFrame, out_dir: str) -> StreamingQuery:
    """One alert per arriving snapshot with closing stock below ten."""
    alerts = (
        stream.filter(F.col("closing_stock") < F.lit(reports.LOW_STOCK_THRESHOLD))
        .join(products.select("product_id", "product_name"), "product_id", "inner")
        .select("date", "product_id", "product_name", "closing_stock")
    )
    return _file_sink(alerts, f"{out_dir}/alerts", f"{out_dir}/_checkpoints/alerts", "low_stock_alerts")


# ------------------------------------------------ batch partials and results


def _partials_sink(
    stream: DataFrame,
    out_dir: str,
    name: str,
    parts: Callable[[DataFrame], dict[str, DataFrame]],
    after: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """``foreachBatch`` writing each named partial table under ``batch_id``."""
    base = f"{out_dir}/{PARTIALS}"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Several partial tables read the same micro-batch; keep it once.
        batch.persist()
        try:
            for table, df in parts(batch).items():
                (
                    df.withColumn("batch_id", F.lit(batch_id))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(f"{base}/{table}")
                )
        finally:
            batch.unpersist()
        if after is not None:
            after(batch_id)

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        .queryName(unique_name(name))
        .trigger(availableNow=True)
        .start()
    )


def read_partials(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """All batches of one partial table (empty with ``schema`` before any)."""
    path = f"{out_dir}/{PARTIALS}/{table}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


# -- recorded revenue per month (no distinct counts: plain partial sums)


def revenue_parts(batch: DataFrame) -> dict[str, DataFrame]:
    return {
        "revenue": batch.groupBy(month_start("transaction_date").alias("month")).agg(
            sum_cents("gross_amount").alias("cents")
        )
    }


def start_revenue_by_month(stream: DataFrame, out_dir: str) -> StreamingQuery:
    return _partials_sink(stream, out_dir, "revenue_by_month", revenue_parts)


def revenue_by_month_result(spark: SparkSession, out_dir: str) -> DataFrame:
    p = read_partials(spark, out_dir, "revenue", "month date, cents long")
    return (
        p.groupBy("month")
        .agg(cents_to_decimal(F.sum("cents")).alias("revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


# -- monthly KPIs of cleaned sales


def kpi_parts(products: DataFrame) -> Callable[[DataFrame], dict[str, DataFrame]]:
    def parts(batch: DataFrame) -> dict[str, DataFrame]:
        clean = cleaning.clean_transactions(batch, products).filter(
            F.col("transaction_date").isNotNull()
        ).withColumn("month", month_start("transaction_date"))
        return {
            "sums": clean.groupBy("month").agg(
                sum_cents("amount").alias("amount_cents"),
                sum_cents("discount_pct").alias("disc_cents"),
                F.count("discount_pct").alias("disc_n"),
            ),
            "orders": clean.select("month", "transaction_id").distinct(),
            "customers": clean.filter(F.col("customer_id").isNotNull())
            .select("month", "customer_id")
            .distinct(),
        }

    return parts


def start_monthly_kpis(stream: DataFrame, products: DataFrame, out_dir: str) -> StreamingQuery:
    return _partials_sink(stream, out_dir, "monthly_kpis", kpi_parts(products))


def monthly_kpis_result(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = read_partials(
        spark, out_dir, "sums", "month date, amount_cents long, disc_cents long, disc_n long"
    ).groupBy("month").agg(
        F.sum("amount_cents").alias("a"), F.sum("disc_cents").alias("d"), F.sum("disc_n").alias("n")
    )
    orders = read_partials(spark, out_dir, "orders", "month date, transaction_id long").groupBy(
        "month"
    ).agg(F.count_distinct("transaction_id").alias("orders"))
    customers = read_partials(spark, out_dir, "customers", "month date, customer_id long").groupBy(
        "month"
    ).agg(F.count_distinct("customer_id").alias("customers"))
    return (
        sums.join(orders, "month").join(customers, "month", "left")
        .select(
            "month",
            "orders",
            F.coalesce(cents_to_double("a"), F.lit(0.0)).alias("revenue"),
            (cents_to_double("d") / F.col("n").cast("double")).alias("avg_discount"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        )
        .orderBy("month")
    )


# -- store performance over recorded sales


def store_parts(batch: DataFrame) -> dict[str, DataFrame]:
    return {
        "sums": batch.groupBy("store_id").agg(
            sum_cents("gross_amount").alias("rev"),
            sum_cents("discount_pct").alias("disc"),
            F.count("discount_pct").alias("ndisc"),
            F.count(F.lit(1)).alias("rows"),
        ),
        "orders": batch.select("store_id", "transaction_id").distinct(),
    }


def start_store_performance(stream: DataFrame, out_dir: str) -> StreamingQuery:
    return _partials_sink(stream, out_dir, "store_performance", store_parts)


def store_performance_result(spark: SparkSession, out_dir: str, stores: DataFrame) -> DataFrame:
    sums = read_partials(
        spark, out_dir, "sums", "store_id long, rev long, disc long, ndisc long, rows long"
    ).groupBy("store_id").agg(
        F.sum("rev").alias("_rev"), F.sum("disc").alias("_disc"), F.sum("ndisc").alias("_ndisc")
    )
    orders = read_partials(spark, out_dir, "orders", "store_id long, transaction_id long").groupBy(
        "store_id"
    ).agg(F.count_distinct("transaction_id").alias("orders"))
    per = sums.join(orders, "store_id").select(
        "store_id",
        "orders",
        cents_to_decimal("_rev").alias("revenue"),
        mean_half_up("_disc", "_ndisc").alias("avg_discount"),
    )
    return (
        per.join(stores.select("store_id", "store_name", "city", "region"), "store_id")
        .select("store_id", "store_name", "city", "region", "orders", "revenue", "avg_discount")
    )


# -- RFM metrics and scores


def rfm_parts(products: DataFrame) -> Callable[[DataFrame], dict[str, DataFrame]]:
    def parts(batch: DataFrame) -> dict[str, DataFrame]:
        clean = cleaning.clean_transactions(batch, products)
        return {
            "customers": clean.groupBy("customer_id").agg(
                F.max("transaction_date").alias("last"),
                sum_cents("amount").alias("cents"),
            ),
            "orders": clean.filter(F.col("customer_id").isNotNull())
            .select("customer_id", "transaction_id")
            .distinct(),
        }

    return parts


def start_rfm_metrics(stream: DataFrame, products: DataFrame, out_dir: str) -> StreamingQuery:
    return _partials_sink(stream, out_dir, "rfm_metrics", rfm_parts(products))


def rfm_metrics_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Metrics of all input read so far; the anchor is the latest clean date."""
    per = read_partials(
        spark, out_dir, "customers", "customer_id long, last date, cents long"
    ).groupBy("customer_id").agg(F.max("last").alias("_last"), F.sum("cents").alias("_cents"))
    anchor = per.agg(F.max("_last").alias("_anchor"))
    freq = read_partials(spark, out_dir, "orders", "customer_id long, transaction_id long").groupBy(
        "customer_id"
    ).agg(F.count_distinct("transaction_id").alias("frequency"))
    return (
        per.filter(F.col("customer_id").isNotNull())
        .join(freq, "customer_id", "left")
        .crossJoin(F.broadcast(anchor))
        .select(
            "customer_id",
            F.datediff("_anchor", "_last").cast("int").alias("recency"),
            F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
            F.coalesce(cents_to_double("_cents"), F.lit(0.0)).alias("monetary"),
        )
    )


def start_rfm_scores(
    stream: DataFrame, products: DataFrame, out_dir: str, publish: Callable[[DataFrame], None]
) -> StreamingQuery:
    """Update the per-customer partials, then rescore every customer and
    ``publish`` the complete scoring. A failed scoring publishes nothing."""
    spark = stream.sparkSession

    def rescore(_batch_id: int) -> None:
        try:
            scores = rfm.rfm_scores(rfm_metrics_result(spark, out_dir))
            publish(scores)
        except Exception as err:  # a failed scoring keeps the previous version
            if "coincide" not in str(err):
                raise

    return _partials_sink(stream, out_dir, "rfm_scores", rfm_parts(products), after=rescore)


# -- daily revenue with a lateness allowance


def dated_ahead() -> F.Column:
    """Whether a sale carries a date after the day (UTC) on which it arrived."""
    arrival_day = F.floor(F.unix_seconds("arrived_at") / 86400)
    return F.unix_date("transaction_date") > arrival_day


def start_misdated_sales(stream: DataFrame, out_dir: str) -> StreamingQuery:
    """Sales dated after their arrival, for correction."""
    return _file_sink(
        stream.filter(dated_ahead()), f"{out_dir}/misdated", f"{out_dir}/_checkpoints/misdated", "misdated_sales"
    )


def start_daily_revenue(stream: DataFrame, out_dir: str, lateness: str = "3 days") -> StreamingQuery:
    """Recorded revenue per event day, final once the watermark passes the day.

    Rows later than ``lateness`` behind the newest event date seen are
    dropped; each day is emitted once, in append mode, to the file sink. Where rows tell
    when they arrived (``arrived_at``), those dated after their arrival are left out: a till
    with a wrong clock would otherwise end all days up to its date. They can be had from
    :func:`start_misdated_sales`.
    """
    dated = stream.filter(F.col("transaction_date").isNotNull())
    if "arrived_at" in stream.columns:
        dated = dated.filter(~dated_ahead())
    daily = (
        dated
        # Midnight UTC of the event day, whatever the session's time zone, since
        # daily windows begin there.
        .withColumn("event_time", F.timestamp_seconds(F.unix_date("transaction_date") * 86400))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"))
        .agg(sum_cents("gross_amount").alias("cents"), F.count(F.lit(1)).alias("rows"))
        .select(
            F.date_from_unix_date((F.unix_seconds("day.start") / 86400).cast("int")).alias("day"),
            cents_to_decimal("cents").alias("revenue"),
            "rows",
        )
    )
    return _file_sink(daily, f"{out_dir}/daily", f"{out_dir}/_checkpoints/daily", "daily_revenue")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): once every file has arrived, each stream's
# result equals its batch query over the whole table.

CLEAN_TRANSACTIONS_STREAM_SQL = cleaning.CLEAN_TRANSACTIONS_SQL
REVENUE_BY_MONTH_STREAM_SQL = reports.REVENUE_BY_MONTH_SQL
MONTHLY_KPIS_STREAM_SQL = cleaning.MONTHLY_KPIS_SQL
STORE_PERFORMANCE_STREAM_SQL = reports.STORE_PERFORMANCE_SQL
RFM_METRICS_STREAM_SQL = rfm.RFM_METRICS_SQL
RFM_SCORES_STREAM_SQL = rfm.RFM_SCORES_SQL
LOW_STOCK_ALERTS_STREAM_SQL = reports.LOW_STOCK_SQL
