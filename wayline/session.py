"""Session helpers: the shared checkpoint folder and per-run scratch folders.

Streaming jobs and iterative jobs need a folder that every executor can
reach.  The cluster names it in ``spark.checkpoint.dir`` (or through
``SparkContext.setCheckpointDir``); the library only reads that setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    Raises ``RuntimeError`` when none is set on a cluster, since a
    machine-local fallback would break there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
                "folder shared by all executors"
            )
        # A local-mode session runs on one machine, so a fresh folder of its
        # own is shared by every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wayline-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/wayline/{name}/{uuid.uuid4().hex}"


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the Hadoop glob ``pattern``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


# Session settings the jobs are designed for.  UTC keeps window bounds on
# whole seconds of the epoch; the RocksDB state store keeps streaming state
# off the JVM heap, so large windowed states do not slow the collector.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
