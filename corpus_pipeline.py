"""Prepare the ``documents`` table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; its result
is written as Parquet and read back as the next stage's input. So each stage begins by
freeing the working tables of the one before. All stages but the last return the columns
of ``documents``.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.line_templates import drop_recurring_lines
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality_rules import judge_documents
from tillbook.llm.storage import drop_stored, stored
from tillbook.llm.weighted_minhash import near_duplicates

ROW = "__row"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _alone(stage: Stage) -> Stage:
    """Free what earlier stages kept on disk, except for ``docs``, before this one."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        drop_stored(docs)
        return stage(spark, docs, data_dir)

    return run_stage


def _numbered(docs: DataFrame) -> DataFrame:
    """Tell rows apart by their place in the stored table, whatever their keys."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row number isn't among ``rejected``."""
    return _numbered(docs).join(rejected.select(ROW), ROW, "left_anti").select(docs.columns)


@_alone
def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, on hosts that pass them."""
    judged = judge_documents(_numbered(docs), key_col=ROW)
    return _without(docs, judged.where("not kept"))


@_alone
def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that recur across the corpus."""
    cleaned = drop_recurring_lines(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


@_alone
def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact or near copies, the one with the first key."""
    classes = stored(near_duplicates(docs), "near-duplicate-classes")
    order = F.struct("doc_id", "row_id")
    first = classes.groupBy("root").agg(F.min(order)["row_id"].alias("first"))
    copies = classes.join(first, "root").where("row_id <> first")
    return _without(docs, copies.select(F.col("row_id").alias(ROW)))


@_alone
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_contamination(_numbered(docs), benchmark, key_col=ROW)
    return _without(docs, found)


@_alone
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near dedup", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
