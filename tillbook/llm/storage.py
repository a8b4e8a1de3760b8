"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import scratch_dir

_kept: dict[str, SparkSession] = {}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than its running tasks. The folder is new for each
    call and is removed by :func:`drop_stored`, or when the Python process ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    _kept[path] = spark
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_stored(needed: DataFrame | None = None) -> None:
    """Remove all tables that :func:`stored` wrote, but for those that ``needed`` reads.

    Only for a caller that has written out every other result made from them.
    """
    files = needed.inputFiles() if needed is not None else []
    read = {file.split("/")[-2] for file in files}
    for path in list(_kept):
        if path.rsplit("/", 1)[1] not in read:
            _remove(_kept.pop(path), path)


def _remove(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is None:  # the session has already ended
        return
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


atexit.register(drop_stored)
