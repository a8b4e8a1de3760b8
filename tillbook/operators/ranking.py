"""Global ranks, exact percentiles and quantile bins that scale past one task.

An unpartitioned window (``Window.orderBy(...)``) sends every row to a single
task, and a window partitioned by the ranked value collapses a hot value into
one task. :func:`rank_within` instead range-partitions on the full, unique
ordering key, so even a value shared by a third of the rows is split across
tasks, numbers rows inside each sorted partition, and adds the row counts of
the preceding partitions. The per-partition counts are a table with one row
per partition, so broadcasting it has a fixed bound.

Exact percentiles are order statistics: rank the values once, then fetch the
(at most two) rows around each position ``p * (n - 1)`` and interpolate.
Nothing is approximated. Only bounded summaries reach the driver: one row per
partition for the offsets, and two values per percentile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import checkpoint_root

QUINTILE_POINTS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
# Rows that one task adds up in a running total.
RANKS_PER_BLOCK = 100_000


def rank_within(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    group_col: str | None = None,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n within each group, ascending by ``order_cols``.

    ``order_cols`` (names or sort expressions) should be unique within a
    group (end with an id) so that the ranks are deterministic. ``group_col``
    holds few distinct values, such as a metric name.

    Like ``RDD.zipWithIndex``: the rows are range-partitioned and sorted,
    numbered inside each partition, and checkpointed to the shared folder
    (which fixes the numbering and cuts the lineage); then one job counts the
    rows of each partition and group, and the running offsets, a table with
    at most ``partitions x groups`` rows, are joined back by broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = ([group_col] if group_col else []) + list(order_cols)
    pid = F.spark_partition_id()
    # Without a fixed count, adaptive execution sizes the range partitions by
    # data volume; the offsets below follow whatever partitions result.
    ranged = (
        df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    )
    numbered = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_pid", pid)
        .withColumn(
            "_idx", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
        )
        .checkpoint(eager=True)
    )
    gkey = [group_col] if group_col else []
    stats = (
        numbered.groupBy("_pid", *gkey)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
        .collect()
    )
    running: dict = {}
    offsets = []
    for row in sorted(stats, key=lambda r: r["_pid"]):
        g = row[group_col] if group_col else None
        before = running.get(g, 0)
        offsets.append((row["_pid"], g, before - row["_first"] + 1))
        running[g] = before + row["_n"]
    gtype = df.schema[group_col].dataType.simpleString() if group_col else "string"
    table = spark.createDataFrame(offsets, f"_pid int, _g {gtype}, _offset long")
    cond = numbered["_pid"] == table["_pid"]
    if group_col:
        cond = cond & numbered[group_col].eqNullSafe(table["_g"])
    ranked = numbered.join(F.broadcast(table), cond, "inner").select(
        numbered["*"], (table["_offset"] + numbered["_idx"]).alias(rank_col)
    )
    return ranked.drop("_pid", "_idx")


def running_total(ranked: DataFrame, rank_col: str, value_col: str) -> DataFrame:
    """Add ``<value_col>_so_far``, the sum up to each rank, and ``<value_col>_total``.

    Ranks run from 1 to n without gaps, so blocks of equal numbers of ranks fit in one task
    each whatever the values. Only one sum per block reaches the driver, and its offset goes
    back by broadcast. Integer values give exact sums.
    """
    block = F.floor((F.col(rank_col) - 1) / RANKS_PER_BLOCK).cast("bigint")
    blocks = ranked.withColumn("_block", block)
    sums = blocks.groupBy("_block").agg(F.coalesce(F.sum(value_col), F.lit(0)).alias("s")).collect()
    before, offsets = 0, []
    for row in sorted(sums, key=lambda r: r["_block"]):
        offsets.append((row["_block"], before))
        before += row["s"]
    kind = "double" if isinstance(before, float) else "bigint"
    table = ranked.sparkSession.createDataFrame(offsets, f"_block bigint, _before {kind}")
    inside = F.coalesce(F.sum(value_col).over(Window.partitionBy("_block").orderBy(rank_col)), F.lit(0))
    return (
        blocks.join(F.broadcast(table), "_block")
        .withColumn(f"{value_col}_so_far", F.col("_before") + inside)
        .withColumn(f"{value_col}_total", F.lit(before).cast(kind))
        .drop("_block", "_before")
    )


def percentile_values(
    ranked: DataFrame,
    value_col: str,
    rank_col: str,
    ps: Sequence[float],
    group_col: str | None = None,
) -> dict:
    """Interpolated percentiles from rows already ranked 1..n (per group).

    For each ``p``: ``h = p * (n - 1)``, ``value = v[floor h] + (h - floor h) *
    (v[floor h + 1] - v[floor h])`` over the ``n`` non-NULL values, which
    must hold ranks ``1..n`` (sort NULLs last). Two small jobs: the count per
    group, then the at most ``2 * len(ps)`` rows per group around the
    positions. Returns ``{(group, p): (value, n)}`` (group ``None`` when
    ungrouped); a group without values has no entries.
    """
    gkey = [group_col] if group_col else []
    counts = {
        (r[group_col] if group_col else None): r["n"]
        for r in ranked.groupBy(*gkey).agg(F.count(value_col).alias("n")).collect()
        if r["n"] > 0
    }
    wanted: dict = {}
    for g, n in counts.items():
        for p in ps:
            h = float(p) * float(n - 1)
            lo = math.floor(h) + 1
            wanted.setdefault(g, set()).update({lo, min(lo + 1, n)})
    if not wanted:
        return {}
    cond = None
    for g, ks in wanted.items():
        c = F.col(rank_col).isin(sorted(ks))
        if group_col:
            c = c & F.col(group_col).eqNullSafe(F.lit(g))
        cond = c if cond is None else cond | c
    picked = {
        ((r[group_col] if group_col else None), r[rank_col]): r["_v"]
        for r in ranked.filter(cond)
        .select(*gkey, rank_col, F.col(value_col).cast("double").alias("_v"))
        .collect()
    }
    out = {}
    for g, n in counts.items():
        for p in ps:
            h = float(p) * float(n - 1)
            lo = math.floor(h) + 1
            vlo, vhi = picked[(g, lo)], picked[(g, min(lo + 1, n))]
            out[(g, float(p))] = (vlo + (h - math.floor(h)) * (vhi - vlo), n)
    return out


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    ps: Sequence[float],
    tiebreak_cols: Sequence[str],
    group_col: str | None = None,
) -> DataFrame:
    """Continuous percentiles of the non-NULL ``value_col`` (as double).

    ``tiebreak_cols`` make the ordering unique (an id column), which lets a
    heavily repeated value spread over many tasks. Returns ``(group_col?, p,
    value, n)``; a group with no values has no rows.
    """
    gkey = [group_col] if group_col else []
    vals = df.select(*gkey, F.col(value_col).cast("double").alias("_v"), *tiebreak_cols).filter(
        F.col("_v").isNotNull()
    )
    ranked = rank_within(vals, ["_v", *tiebreak_cols], group_col=group_col, rank_col="_k")
    values = percentile_values(ranked, "_v", "_k", ps, group_col)
    spark = df.sparkSession
    if group_col:
        gtype = df.schema[group_col].dataType.simpleString()
        ordered = sorted(values.items(), key=lambda kv: (str(kv[0][0]), kv[0][1]))
        rows = [(g, p, v, n) for (g, p), (v, n) in ordered]
        return spark.createDataFrame(rows, f"{group_col} {gtype}, p double, value double, n long")
    rows = [(p, v, n) for (_, p), (v, n) in sorted(values.items(), key=lambda kv: kv[0][1])]
    return spark.createDataFrame(rows, "p double, value double, n long")


def check_distinct_edges(edges: Sequence[float], label: str) -> None:
    """Fail when any two quantile edges coincide (bins would be ambiguous)."""
    if len(set(edges)) < len(edges):
        raise ValueError(f"{label}: quantile bin edges coincide: {list(edges)}")


def bin_by_edges(value: Column, inner_edges: Sequence[Column | float]) -> Column:
    """``1 + the number of inner edges strictly below value``: right-closed bins."""
    total = F.lit(1)
    for e in inner_edges:
        edge = e if isinstance(e, Column) else F.lit(float(e))
        total = total + F.when(edge < value, F.lit(1)).otherwise(F.lit(0))
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans the ``row_number() <= k`` filter as a partial group limit
    before the shuffle, so a huge group sends at most ``k`` rows per input
    partition to its final task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(k))
