"""Session settings and shared storage locations.

Month labels, ISO weeks and day boundaries are defined in UTC, so every job
pins the session time zone. Jobs that persist state (streams, snapshots,
exports) keep it under the cluster's checkpoint folder, which lives on
shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all calendar labels are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode without it, a
    fresh folder is made and registered as the checkpoint folder, as test
    sessions need.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    root = tempfile.mkdtemp(prefix="tallyspark-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`run_folder` made, once nothing reads it any more."""
    if not path.startswith(f"{checkpoint_root(spark)}/"):
        raise ValueError(f"not a run folder: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


_STAGED = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query as soon as it ends.

    Otherwise they stay until the driver collects garbage. Results to be read
    again must be checkpointed or written; frames for the caller are made outside.
    Joins hash their smaller side instead of sorting both, where each part of it is small.
    """
    before = {key: spark.conf.get(key, None) for key in _STAGED}
    for key, value in _STAGED.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Keep streaming state in RocksDB, off the JVM heap and spilled to local disk.

    Streaming aggregations here keep one entry per (month, customer) or per
    type for as long as the stream runs, which outgrows a heap-backed store
    on a large table. Set before a query first starts: a checkpoint keeps
    the provider it was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return spark
