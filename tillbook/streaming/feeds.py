"""Arriving customer feed files merged into the customer dimension.

Each file is merged or refused as a whole, by the rules of a single merge: at most ten
rejected rows, no empty id and no id twice. A refused file is recorded and passed over, so
one bad file never holds up the next. Where several files name a customer, the latest wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.quality import convert_feed, row_ok
from tillbook.plans import warehouse as W
from tillbook.sources.files import DEFAULT_MAX_ERRORS
from tillbook.streaming.sales import read_arrivals, unique_name
from tillbook.tables import CUSTOMERS

FEED_SCHEMA = ", ".join(f"{c} string" for c in CUSTOMERS.columns)
FILES_SCHEMA = f"file_no bigint, {FEED_SCHEMA}"
FILE_REPORT = "customer_feed_files"


def customer_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of feed files, each with the number of its file."""
    return read_arrivals(spark, folder, FILES_SCHEMA)


def judge_files(rows: DataFrame, max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    """One row per ``file_no``: its ``rows``, what is wrong with them, and ``refused``.

    Rows are counted per file and id first, so a large file is spread over many tasks.
    """
    key = CUSTOMERS.key[0]
    judged = convert_feed(rows, CUSTOMERS, keep=["file_no"]).select("file_no", key, row_ok(CUSTOMERS).alias("ok"))
    per_id = judged.groupBy("file_no", key).agg(F.count("*").alias("n"), F.count_if("ok").alias("accepted"))
    return (
        per_id.groupBy("file_no")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.col("n") - F.col("accepted")).alias("rejected_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("accepted"))), F.lit(0)).alias("empty_ids"),
            F.count_if(F.col(key).isNotNull() & (F.col("accepted") > 1)).alias("repeated_ids"),
        )
        .withColumn(
            "refused", (F.col("rejected_rows") > max_errors) | (F.col("empty_ids") > 0) | (F.col("repeated_ids") > 0)
        )
    )


def latest_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Converted rows of the ``files`` not refused, the latest one for each customer."""
    accepted = convert_feed(rows, CUSTOMERS, keep=["file_no"]).where(row_ok(CUSTOMERS))
    merged = accepted.join(files.where("not refused").select("file_no"), "file_no", "left_semi")
    row = F.struct(*CUSTOMERS.columns)
    return merged.groupBy(CUSTOMERS.key[0]).agg(F.max_by(row, "file_no").alias("row")).select("row.*")


def start_customer_upserts(
    stream: DataFrame, wh: W.Warehouse, checkpoint: str, max_errors: int = DEFAULT_MAX_ERRORS
) -> StreamingQuery:
    """Merge arriving feed files into ``customers``; a stream without ``file_no`` brings
    one file with each batch.

    All files of a batch are merged at once: the table is written once, with the result of
    merging them one after the other. What became of each file is kept in the warehouse's
    ``customer_feed_files`` report (:func:`file_report`). Replaying a batch after a restart
    writes the same rows again.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch if "file_no" in batch.columns else batch.withColumn("file_no", F.lit(batch_id).cast("bigint"))
        report = f"{_report_path(wh)}/batch_id={batch_id}"
        judge_files(rows, max_errors).write.mode("overwrite").parquet(report)
        files = wh.spark.read.parquet(report)
        if not files.where("not refused").isEmpty():
            wh.publish("customers", W.merge_rows(wh.table("customers"), latest_rows(rows, files), CUSTOMERS))

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .queryName(unique_name("customer_feed_upserts"))
        .trigger(availableNow=True)
        .start()
    )


def _report_path(wh: W.Warehouse) -> str:
    return f"{wh.root}/_reports/{FILE_REPORT}"


def file_report(wh: W.Warehouse) -> DataFrame:
    """What became of every feed file so far, with the batch that brought it."""
    return wh.spark.read.parquet(_report_path(wh))
