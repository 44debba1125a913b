"""Session helpers: the shared work folder and making the package usable on workers."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, sink outputs and lineage cuts all live under it, so they
    survive the loss of an executor. On a local master with the setting unset, a
    private temporary folder is configured instead; on a cluster the setting is
    required, because a machine-local folder would not be shared.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="streamlens-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/streamlens/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the same file system can use the path."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def ship_package_by_value() -> None:
    """Pickle this package's functions by value when they are sent to Python workers.

    Executors then need no installed copy of the package. Installing the package on
    the cluster works as well; this only removes the need for it.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["streamlens"])
