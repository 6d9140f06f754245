"""Session-level helpers: where a job may write its intermediate folders."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Folders made since the innermost :func:`scratch_folders` began.
_SCRATCH: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


@functools.cache
def _private_root(application: str) -> str:
    """One temporary folder for each local application."""
    return tempfile.mkdtemp(prefix="tagloom-")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor sees
    (HDFS, S3, ...).  Only a local session without the setting gets a fresh
    private folder, so unit tests run without configuration.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    return _private_root(spark.sparkContext.applicationId)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` and MLlib lineage cuts write under the shared root."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of one job."""
    folder = f"{shared_root(spark)}/tagloom/{name}-{uuid.uuid4().hex[:12]}"
    if (made := _SCRATCH.get()) is not None:
        made.append(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`fresh_folder` named in this run; a folder that was never written does no harm."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_folders(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that :func:`fresh_folder` names inside the block when it ends.

    Whatever is still needed must be written to a folder named outside the block.
    """
    made: list[str] = []
    before = _SCRATCH.set(made)
    try:
        yield
    finally:
        _SCRATCH.reset(before)
        for folder in made:
            remove_folder(spark, folder)


def fresh_name(prefix: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
