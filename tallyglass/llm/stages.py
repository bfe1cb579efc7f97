"""Resumable execution of corpus pipeline stages.

Each stage attempt writes to its own directory, isolating it from tasks of earlier attempts. An
attempt is complete once Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyglass.llm import corpus

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StoredStage:
    """A materialized stage's output path, row count, and whether it was reused from a prior run."""

    name: str
    path: str
    rows: int
    reused: bool


def materialize_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> Iterator[StoredStage]:
    """Apply the stages in order to the ``documents`` table, yielding each once it is materialized.

    Completed stages under ``output_dir`` are read instead of recomputed, so use a new directory
    whenever the input tables or stages change. Only one job should write to it at a time.
    """
    docs = corpus.read(spark, data_dir, "documents")
    for name, apply_stage in stages:
        path, is_complete = _resolve_attempt_path(
            spark, posixpath.join(output_dir, name)
        )
        if not is_complete:
            apply_stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield StoredStage(name, path, docs.count(), is_complete)


def _resolve_attempt_path(spark: SparkSession, stage_dir: str) -> tuple[str, bool]:
    """Return the first attempt path that is complete or unused, and whether it is complete."""
    for attempt in count(1):
        path = posixpath.join(stage_dir, f"attempt-{attempt}")
        is_complete = _path_exists(spark, posixpath.join(path, "_SUCCESS"))
        if is_complete or not _path_exists(spark, path):
            return path, is_complete


def _path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )
