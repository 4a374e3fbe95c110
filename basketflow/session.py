"""Session settings for running the analyses, and the shared scratch folder.

On a cluster the session normally comes from the platform; ``build_session``
is for command-line runs and tests. ``scratch_dir`` reads the cluster's
shared checkpoint folder from the session and never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (seen event ids, per-key counts) lives in RocksDB on local
    # disk, not on the JVM heap, so it can grow with the stream.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "basketflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution, UTC session time, no web UI and RocksDB streaming state."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None when there is none.

    ``spark.checkpoint.dir`` wins; otherwise the SparkContext's checkpoint
    folder. When only the session setting names it, the SparkContext is
    pointed at the same folder so that ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(named)
        return named
    return sc.getCheckpointDir() or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Looks at ``spark.checkpoint.dir`` in the session and then at the
    SparkContext's checkpoint folder. Raises when neither is set, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = shared_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder all executors can reach."
        )
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate results, wherever it is stored. Only for folders that the caller wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
