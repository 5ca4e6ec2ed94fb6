"""Shared scratch storage for checkpoints and working copies."""

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="spotbook-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and make it the checkpoint directory if unset.

    Uses ``spark.checkpoint.dir``, then the current checkpoint directory. Only a local session may
    leave both unset, in which case it falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_local_temp_folder().name
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
