"""Materialize intermediate results and measure their size before choosing how to process them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyglass.functions.columns import as_column
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.sources.scratch import new_scratch_path, get_scratch_dir
from tallyglass.sources.tables import write_table

# Session config key for the maximum table size to broadcast or coalesce into one partition.
SMALL_TABLE_BYTES = "spark.tallyglass.smallTableBytes"

_DEFAULT_SMALL_TABLE_BYTES = 10 * 2**20
_BYTES_PER_FIELD = 8
_MAX_SIZE_ESTIMATE = 10**100


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint to the shared scratch directory so the result survives executor loss."""
    spark = df.sparkSession
    get_scratch_dir(spark)
    checkpointed_df = df.checkpoint()
    if _estimated_bytes(checkpointed_df) < _MAX_SIZE_ESTIMATE:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and a join multiplies its inputs' estimates.
    # Each aggregate joined back to its source doubles the number of digits until planning stalls,
    # so rebuild the DataFrame from its RDD to reset the estimate.
    reset_jdf = spark._jsparkSession.createDataFrame(
        checkpointed_df._jdf.rdd(), checkpointed_df._jdf.schema()
    )
    return DataFrame(reset_jdf, spark)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet so that later scans read only the data they need."""
    return write_table(df, new_scratch_path(df.sparkSession, "materialized"), "rows")


@dataclass(frozen=True)
class StagedTable:
    """A checkpointed DataFrame and whether its measured size is within ``SMALL_TABLE_BYTES``."""

    rows: DataFrame
    is_small: bool
    is_empty: bool

    def gathered(self) -> DataFrame:
        """The rows, in one partition if they are small: aggregates then need no shuffle."""
        return self.rows.coalesce(1) if self.is_small else self.rows

    def for_lookup(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, or unchanged for a shuffle join."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def stage(df: DataFrame) -> StagedTable:
    """Checkpoint a DataFrame and measure its uncompressed size in the same pass."""
    observed_df = df.observe("staged_bytes", sum_or_zero(_row_bytes(df)))
    checkpointed_df = checkpoint(observed_df)
    # Read the metric from the executed plan. An ``Observation`` would wait for a listener event,
    # which a busy cluster may drop, and prevents the session from sending fitted MLlib models to
    # executors.
    size_bytes = (
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply("staged_bytes")
        .getLong(0)
    )
    return StagedTable(
        checkpointed_df, size_bytes <= _get_small_table_threshold(df), size_bytes == 0
    )


def stage_with_count(df: DataFrame) -> tuple[StagedTable, int]:
    """Like ``stage``, but also return the row count, computed in the same pass."""
    observed_df = df.observe("staged_size", sum_or_zero(_row_bytes(df)), F.count("*"))
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("staged_size")
    size_bytes = metrics.getLong(0)
    row_count = metrics.getLong(1)
    return (
        StagedTable(
            checkpointed_df,
            size_bytes <= _get_small_table_threshold(df),
            row_count == 0,
        ),
        row_count,
    )


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is small. Use only to skip tuning."""
    return _estimated_bytes(df) <= _get_small_table_threshold(df)


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_small_table_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_TABLE_BYTES, str(_DEFAULT_SMALL_TABLE_BYTES))
    )


def _row_bytes(df: DataFrame) -> Column:
    size_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += F.zeroifnull(F.octet_length(as_column(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size_bytes += F.zeroifnull(
                F.octet_length(as_column(field.name).cast("string"))
            )
    return size_bytes
