"""Rule-based quality filter with a verdict per host.

Every document is measured by native column expressions. Failures of the
document rules are then counted per host, each host's failure rate is shrunk
towards the corpus rate by a beta prior fitted to all hosts, and documents of
hosts that mostly fail are rejected too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import stored

SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.8


def document_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts to every document.

    Words are runs of characters other than space, tab and line breaks.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts words inside a three-word window that occurs
    twice or more in the document, its first occurrence included. A null or
    empty text has zero in every column.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    return (
        docs.withColumn("__words", F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != ""))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn(
            "word_chars", F.aggregate("__words", F.lit(0).cast("long"), lambda n, w: n + F.length(w))
        )
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .transform(_with_repeat_words)
        .withColumn("__lines", lines)
        .withColumn(
            "n_dup_lines",
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        )
        .drop("__lines")
    )


def _with_repeat_words(docs: DataFrame) -> DataFrame:
    """Count the words covered by three-word windows that occur more than once.

    Every window gives one long: the high bits of its hash, and its position in
    the low bits. Sorting these plain longs brings equal windows side by side.
    Neighbours with equal high bits are compared on the full hash, and the
    positions found are sorted to count each covered word once.
    """
    return (
        docs.withColumn(
            "__hashes",
            F.expr(
                "transform(slice(__words, 1, greatest(size(__words) - 2, 0)), "
                "(w, i) -> xxhash64(w, get(__words, i + 1), get(__words, i + 2)))"
            ),
        )
        .drop("__words")
        .withColumn("__bits", F.expr("cast(ceil(log2(size(__hashes) + 1)) as int)"))
        .withColumn("__mask", F.expr("shiftleft(1L, __bits) - 1"))
        .withColumn(
            "__keys",
            F.expr(
                "sort_array(transform(__hashes, "
                "(h, i) -> shiftleft(h, __bits) | cast(i as bigint)))"
            ),
        )
        .withColumn(
            "__pairs",
            F.expr(
                "transform(filter(if(size(__keys) > 1, sequence(1, size(__keys) - 1), array()), "
                "i -> shiftright(get(__keys, i), __bits) = shiftright(get(__keys, i - 1), __bits)),"
                " i -> array(cast(get(__keys, i - 1) & __mask as int), "
                "cast(get(__keys, i) & __mask as int)))"
            ),
        )
        .withColumn(
            "__at",
            F.expr(
                "array_sort(array_distinct(flatten(filter(__pairs, "
                "p -> get(__hashes, p[0]) = get(__hashes, p[1])))))"
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(
                "aggregate(transform(__at, "
                "(p, i) -> least(3, coalesce(get(__at, i + 1) - p, 3))), 0L, (n, x) -> n + x)"
            ),
        )
        .drop("__hashes", "__bits", "__mask", "__keys", "__pairs", "__at")
    )


def host_verdicts(
    measured: DataFrame, host_col: str, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Shrunken failure rate and verdict per host.

    The beta prior is fitted by moments to the failure rates of all hosts, so a
    host with few documents stays near the corpus rate. Documents without a
    host form one host of their own.
    """
    hosts = measured.groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("n_docs"),
        F.sum(F.col("base_failed").cast("long")).alias("n_failed"),
    )
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.coalesce(F.var_pop(F.col("n_failed") / F.col("n_docs")), F.lit(0.0)).alias("variance"),
    ).select(
        "mean",
        # alpha + beta of the fitted prior; at least two, so that a handful of
        # failures never condemns a small host, and at most a thousand.
        F.least(
            F.greatest(
                F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("variance")) - 1,
                F.lit(2.0),
            ),
            F.lit(1000.0),
        ).alias("fitted"),
    )
    rate = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (
        F.col("n_docs") + F.col("strength")
    )
    return (
        hosts.crossJoin(F.broadcast(prior))
        .withColumn("strength", F.coalesce("fitted", F.lit(1000.0)))
        .withColumn("failure_rate", rate)
        .select(
            "host",
            "n_docs",
            "n_failed",
            "failure_rate",
            (F.col("failure_rate") > max_failure_rate).alias("host_failed"),
        )
    )


def judge_documents(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """One row per document with its measures, rule result and final verdict.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent of its words in repeated windows.
    ``kept`` is false for these and for all documents of a failed host. Null
    and empty texts have no words and fail. Repeated rows are judged one by
    one. Other columns of ``docs``, whatever their names, are left out.
    """
    measured = document_measures(
        docs.select(
            F.col(f"`{key_col}`").alias("key"),
            F.col(f"`{host_col}`").alias("host"),
            F.col(f"`{text_col}`").alias("text"),
        )
    ).select(
        "key",
        "host",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (
            (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
        ).alias("base_failed"),
    )
    measured = stored(measured, "quality-measures")
    failed = (
        host_verdicts(measured, "host", max_failure_rate)
        .where("host_failed")
        .select(F.col("host").alias("failed_host"), "host_failed")
    )
    return (
        measured.join(failed, F.col("host").eqNullSafe(F.col("failed_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("host_failed").isNull())
        .drop("host", "failed_host", "host_failed")
        .withColumnRenamed("key", key_col)
    )
