"""Shared scratch directory for intermediate results that must survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tallyglass-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory for temporary output."""
    return posixpath.join(get_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
