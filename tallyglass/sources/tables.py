"""Read and write the named Parquet tables that jobs use as inputs and outputs."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyglass.concurrency import run_concurrently
from tallyglass.sources.schemas import SCHEMAS

logger = logging.getLogger(__name__)


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return posixpath.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding file reads for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables and return them in the order given."""
    return [read_table(spark, base_dir, name) for name in names]


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Overwrite the named table and return a DataFrame backed by the written files.

    Other tables in the directory are not affected.
    """
    path = table_path(base_dir, name)
    df.write.mode("overwrite").parquet(path)
    logger.info("stored %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, base_dir: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, and return the written tables by name."""
    return run_concurrently(
        spark, lambda name: write_table(builders[name](), base_dir, name), builders
    )
