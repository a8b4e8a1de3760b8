"""Session construction and the shared working folder.

Jobs that cut lineage or write outputs use the folder the cluster names in
``spark.checkpoint.dir``: a shared file system path every executor can reach.
It is read from the session; only a local-mode session without one gets a
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "tillbook",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 100-200 MB at the target scale; AQE coalesces small ones.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A join side is sent to every executor only below this size in bytes.
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        # Rankings checkpoint their sorted rows; let Spark remove those files
        # once the checkpointed data is no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming de-duplication keeps every key ever seen; RocksDB keeps
        # that state on local disk with incremental checkpoints instead of
        # in executor memory.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster, raises when the session names none: a machine-local folder
    is not visible to other executors. Only a ``local[...]`` session, where
    every task runs on one machine, gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        # A local-mode session runs on one machine, so its own temporary
        # folder is visible to every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store "
        "or a mount every executor sees) in the session configuration"
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
