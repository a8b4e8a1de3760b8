"""Corpus jobs over a folder with ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.collocations import mine_phrases
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.language_model import score_texts
from tillbook.llm.line_templates import drop_recurring_lines
from tillbook.llm.packing import pack_documents
from tillbook.llm.paragraph_dedup import repeated_passages as find_repeated_passages
from tillbook.llm.personal_data import find_personal_data, span_list
from tillbook.llm.quality_rules import judge_documents
from tillbook.llm.sharding import shuffle_into_shards
from tillbook.llm.spelling import spelling_variants as find_spelling_variants
from tillbook.llm.suffix_dedup import remove_repeated_strings
from tillbook.llm.toxicity import score_documents, train_from_tables
from tillbook.llm.weighted_minhash import near_duplicates

TOXIC_FROM = 0.7
#: One in so many pairs of document and word gets a planted misspelling.
TYPO_EVERY = 97
PATTERN_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the smallest ``doc_id`` among its exact and near copies."""
    return near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in each document."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    count = {
        f"n_{kind}": F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)")
        for kind in PATTERN_KINDS
    }
    return found.withColumns(count).select(
        "doc_id",
        *count,
        F.sha2(span_list("spans", PATTERN_KINDS).cast("binary"), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
    )


def recurring_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines of templates that recur across documents."""
    return drop_recurring_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_dropped"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a uniform shuffle, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a third of the labels is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_from_tables(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "spans",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item that is covered."""
    return find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in 2048-token training sequences."""
    return pack_documents(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether it passes the quality rules."""
    return judge_documents(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat an earlier one exactly or nearly, with their places."""
    return find_repeated_passages(_table(spark, data_dir, "documents"))


def repeated_substrings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 100 bytes that occurred earlier go."""
    return remove_repeated_strings(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document; a seventh of them is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(_table(spark, data_dir, "documents"), learn=~held_out).select(
        F.col("key").alias("doc_id"),
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to five words of each language."""
    return mine_phrases(_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with their more frequent spelling, among them misspellings planted by checksum."""
    return find_spelling_variants(_table(spark, data_dir, "documents"), typo_every=TYPO_EVERY)
