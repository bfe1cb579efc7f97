"""Top-N rows, row numbers and running totals without sorting a whole group in one task.

A window function processes each window partition in a single task. These operators instead
range-partition the data by the sort key, compute within each partition, and add the total of the
preceding partitions as an offset. Only the per-partition totals are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column
from tallyglass.operators.joins import attach
from tallyglass.operators.staging import StagedTable, checkpoint, stage

_SLICE_COLUMNS = (
    "_slice",
    "_sequence",
    "_first_sequence",
    "_slice_weight",
    "_weight_before",
)


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, position: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, numbered from 1.

    Each task emits only its local top rows, and the window processes at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(position), "*"
    )


def top_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 within the group.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so even a
    heavily skewed group shuffles at most ``n`` rows per input task. That optimization applies only
    up to a threshold; larger limits fall back to range-partitioned row numbering.
    """
    keys = _as_columns(group_cols)
    order_by = _as_columns(order_by)
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n > int(threshold):
        ranked_df = with_row_number(df, order_by, group_cols, position)
    else:
        # A leading hash resolves most sort comparisons without comparing long keys.
        row_number = F.row_number().over(
            Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
        )
        ranked_df = df.select(row_number.alias(position), "*")
    return ranked_df.filter(F.col(position) <= n)


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``n`` rows (or all, if fewer) using a seeded hash of a unique key.

    Unlike ``DataFrame.sample``, the result does not depend on partitioning or on task retries.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(n)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_cols: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Prepend a 1-based bigint row number within each group. Scales to groups of any size."""
    partitioned_df = _sorted_slices(df, order_by, group_cols)
    joined_df = attach(
        partitioned_df,
        _slice_offsets(partitioned_df, F.lit(1), group_cols),
        [*group_cols, "_slice"],
        "inner",
    )
    row_number = (
        F.col("_weight_before") + F.col("_sequence") - F.col("_first_sequence") + 1
    )
    return joined_df.select(row_number.alias(position), "*").drop(
        "total_weight", *_SLICE_COLUMNS
    )


def rank_report(
    report_df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Prepend an int ``position``. A variant of ``with_row_number`` for likely small aggregates."""
    ranked_df = with_running_weight(stage(report_df), order_by, F.lit(1), group_cols)
    return ranked_df.select(
        F.col("running_weight").cast("int").alias("position"), *report_df.columns
    )


def with_running_weight(
    staged: StagedTable,
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_weight`` and the group's ``total_weight``.

    Skips range partitioning if the staged table's measured size is small.
    """
    if staged.is_small:
        return _with_window_sums(staged.gathered(), order_by, weight, group_cols)
    partitioned_df = _sorted_slices(staged.rows, order_by, group_cols)
    joined_df = attach(
        partitioned_df,
        _slice_offsets(partitioned_df, weight, group_cols),
        [*group_cols, "_slice"],
        "inner",
    )
    partition_window = Window.partitionBy(*_as_columns(group_cols), "_slice").orderBy(
        "_sequence"
    )
    running_weight = F.col("_weight_before") + F.sum(weight).over(partition_window)
    return joined_df.withColumn("running_weight", running_weight).drop(*_SLICE_COLUMNS)


def _as_columns(columns: Sequence[ColumnOrName]) -> list[Column]:
    return list(map(as_column, columns))


def _sorted_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName], group_cols: Sequence[str]
) -> DataFrame:
    sort_key = _as_columns([*group_cols, *order_by])
    sorted_df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_sequence": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so checkpoint to keep them stable for all downstream steps.
    return checkpoint(sorted_df.withColumns(id_cols))


def _slice_offsets(
    partitioned_df: DataFrame, weight: ColumnOrName, group_cols: Sequence[str]
) -> DataFrame:
    totals_df = partitioned_df.groupBy(*_as_columns(group_cols), "_slice").agg(
        F.sum(weight).alias("_slice_weight"),
        F.min("_sequence").alias("_first_sequence"),
    )
    cumulative_df = _with_window_sums(
        totals_df, ["_slice"], "_slice_weight", group_cols
    )
    offset = F.col("running_weight") - F.col("_slice_weight")
    return cumulative_df.withColumn("_weight_before", offset).drop("running_weight")


def _with_window_sums(
    small_df: DataFrame,
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    group_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*_as_columns(group_cols)).orderBy(
        *_as_columns(order_by)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return small_df.withColumns(
        {
            "running_weight": F.sum(weight).over(running_window),
            "total_weight": F.sum(weight).over(full_window),
        }
    )
