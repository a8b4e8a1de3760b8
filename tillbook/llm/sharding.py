"""Uniform shuffle of a corpus into training shards, larger than memory.

First every record is scattered by a seeded hash into buckets that fit in
memory; then each bucket is put in random order (Fisher-Yates) and written.
The buckets laid end to end are one random order of all records, which is
dealt out to the shards in turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.storage import stored

BUCKET_BYTES = 64 << 20


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int = 16,
    seed: int = 7,
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards - 1``) and ``slot`` (0, 1, ...).

    Shard sizes differ by at most one row, and slots are gapless within each
    shard. Records are told apart by their place in the input, so repeated rows,
    repeated keys and nulls spread as evenly as any others; ``docs`` should read
    a stored table, whose rows keep their places when a task is run again.
    An empty table gives an empty result. Input columns keep their names; those
    called ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0
    buckets = max(
        -(-total // bucket_bytes), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    scattered = docs.withColumn(
        "__bucket",
        F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)),
    )
    schema = T.StructType(
        [*scattered.schema.fields, T.StructField("__place", T.LongType(), False)]
    )

    def fisher_yates(bucket: pa.Table) -> pa.Table:
        number = bucket.column("__bucket")[0].as_py()
        order = np.random.default_rng([seed, number]).permutation(bucket.num_rows)
        place = pa.array(np.arange(bucket.num_rows))
        return bucket.take(pa.array(order)).append_column("__place", place)

    written = stored(
        scattered.groupBy("__bucket").applyInArrow(fisher_yates, schema), "shuffled-buckets"
    )
    counts = written.groupBy("__bucket").agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket of 64 MB: a few megabytes even for 100 TB.
    begins = counts.select(
        "__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__begin")
    )
    position = F.col("__begin") + F.col("__place")
    return written.join(F.broadcast(begins), "__bucket").select(
        *[F.col(f"`{c}`") for c in kept],
        F.pmod(position, F.lit(n_shards)).cast("int").alias("shard"),
        F.floor(position / n_shards).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each with its rows in slot order."""
    n_shards = sharded.agg(F.max("shard")).first()[0]
    if n_shards is None:
        sharded.write.mode("errorifexists").parquet(path)
        return
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
