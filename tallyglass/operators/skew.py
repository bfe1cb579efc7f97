"""Detect skewed join keys and distribute their rows across tasks.

Only hot keys are salted, so other rows are not replicated. Milder skew is left to adaptive query
execution.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import all_not_null, as_column
from tallyglass.functions.grids import grid_indexes
from tallyglass.functions.numbers import integer_divide
from tallyglass.operators.staging import checkpoint, stage

_NUM_QUANTILES = 200
_QUANTILE_PROBABILITIES = [(i + 0.5) / _NUM_QUANTILES for i in range(_NUM_QUANTILES)]
# Split each skewed key into tiles: several per task, subject to a minimum match count per tile.
_TILES_PER_TASK = 16
_MIN_MATCHES_PER_TILE = 100
_COPIES_PER_STEP = 4096


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], other_df: DataFrame | None = None
) -> list[int]:
    """Return the hashes of up to 100 keys that each account for about 1% or more of the rows.

    Computes evenly spaced approximate quantiles of the key hash in one scan, without shuffling
    rows. Only a hot key is frequent enough to span two quantiles. Pass the other side of the join
    as ``other_df`` if its key types may differ.
    """
    key_hash = _key_hash(keys, df, df if other_df is None else other_df)
    quantiles = df.select(key_hash.alias("hash")).approxQuantile(
        "hash", _QUANTILE_PROBABILITIES, 0.1 / _NUM_QUANTILES
    )
    return [int(key) for key, count in Counter(quantiles).items() if count > 1]


def detect_hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> list[int]:
    """Return the hashes of the top 1000 keys whose row count exceeds the average per task.

    Uses precomputed counts, so unlike ``detect_hot_keys`` it finds hot keys that account for far
    less than 1% of the rows.
    """
    rows_per_task = counts_df.agg(
        F.sum(count_col) / _get_shuffle_partitions(counts_df)
    ).scalar()
    hot_keys_df = (
        counts_df.filter(F.col(count_col) > rows_per_task)
        .orderBy(F.desc(count_col))
        .limit(1000)
    )
    return [
        key
        for (key,) in hot_keys_df.select(
            _key_hash(keys, counts_df, counts_df)
        ).collect()
    ]


def salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    salt_col: str,
    salt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` as an extra key to both sides of a lookup join, preserving its matches.

    A hot key's rows in ``skewed_df`` are salted by a hash of ``salt_by``, and its single row in
    ``lookup_df`` is replicated for every salt value. Without ``salt_by``, the input partition ID is
    used: no task then receives more rows for the key than a scan task had, but downstream filters
    can no longer be pushed down to the scan. Use ``tiled_join`` for joins that fan out.
    """
    is_hot = _key_hash(keys, skewed_df, lookup_df).isin(list(hot_key_hashes))
    num_salts = F.when(is_hot, _get_shuffle_partitions(skewed_df)).otherwise(1)
    salt_source = (
        F.hash(*map(as_column, salt_by)) if salt_by else F.spark_partition_id()
    )
    return (
        skewed_df.withColumn(salt_col, F.pmod(salt_source, num_salts)),
        lookup_df.withColumn(salt_col, grid_indexes(num_salts)),
    )


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key in either table with its row counts, ``_left`` and ``_right``."""
    key_cols = list(map(as_column, keys))
    is_left = F.col("_is_left")
    combined_df = left.select(*key_cols, F.lit(True).alias("_is_left")).union(
        right.select(*key_cols, F.lit(False))
    )
    return combined_df.groupBy(*key_cols).agg(
        F.count_if(is_left).alias("_left"), F.count_if(~is_left).alias("_right")
    )


def plan_tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return grid dimensions (``_across`` by ``_down``) for each key that needs multiple tiles.

    A key's cost is its left row count times its right row count. Each tile is a fixed fraction of
    the total cost, so there are at most 16 such keys per shuffle partition and the result carries
    a broadcast hint. Returns None if no key needs tiling.
    """
    left_count = F.col("_left")
    right_count = F.col("_right")
    matches = left_count.cast("double") * right_count
    counts_df = count_rows_per_key(left, right, keys)
    candidates = stage(
        counts_df.filter(all_not_null(keys) & (matches > _MIN_MATCHES_PER_TILE))
    )
    if candidates.is_empty:
        return None
    total_matches, max_matches = candidates.rows.agg(
        F.sum(matches), F.max(matches)
    ).first()
    tile_size = max(
        total_matches / (_TILES_PER_TASK * _get_shuffle_partitions(left)),
        _MIN_MATCHES_PER_TILE,
    )
    if max_matches <= tile_size:
        return None
    # Square tiles minimize row replication.
    num_tiles = F.ceil(matches / tile_size)
    width = F.least(
        F.ceil(F.sqrt(num_tiles * (left_count / right_count))), num_tiles, left_count
    )
    height = F.least(F.ceil(num_tiles / width), right_count)
    grids_df = candidates.rows.filter(matches > tile_size).select(
        *map(as_column, keys),
        width.cast("int").alias("_across"),
        height.cast("int").alias("_down"),
    )
    return F.broadcast(checkpoint(grids_df))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], grids_df: DataFrame
) -> DataFrame:
    """Inner join on the keys from ``plan_tile_grids``, processing each tile in a single task.

    Each left row is assigned to one column of its key's grid and each right row to one grid row,
    so every pair matches exactly once. Assignment depends only on row content, which preserves
    predicate pushdown.
    """
    tile_keys = [*keys, "_x", "_y"]
    left_bucketed = _distribute_round_robin(
        left, grids_df, keys, "_across", "_x", "_left_copies"
    )
    right_bucketed = _distribute_round_robin(
        right, grids_df, keys, "_down", "_y", "_right_copies"
    )
    # Tile inputs are small, so set the partition count to stop Spark from coalescing them.
    left_tiled, right_tiled = (
        df.drop("_across", "_down").repartition(
            _get_shuffle_partitions(left), *map(as_column, tile_keys)
        )
        for df in (
            left_bucketed.withColumn("_y", grid_indexes(F.col("_down"))),
            right_bucketed.withColumn("_x", grid_indexes(F.col("_across"))),
        )
    )
    joined_df = left_tiled.join(right_tiled, tile_keys).drop("_x", "_y")
    return _replicate_rows(_replicate_rows(joined_df, "_left_copies"), "_right_copies")


def _distribute_round_robin(
    df: DataFrame,
    grids_df: DataFrame,
    keys: Sequence[str],
    num_buckets_col: str,
    bucket_col: str,
    copies_col: str,
) -> DataFrame:
    """Assign duplicates to buckets round-robin, returning a count per distinct row and bucket."""
    joined_df = df.join(grids_df, list(keys))
    counts_df = joined_df.groupBy(*map(as_column, joined_df.columns)).agg(
        F.count("*").alias(copies_col)
    )
    row_hash = F.hash(*(as_column(name).cast("string") for name in df.columns)).cast(
        "bigint"
    )
    offset = F.col("_turn")
    count = F.col(copies_col)
    num_buckets = F.col(num_buckets_col)
    bucket_copies = integer_divide(count - offset + num_buckets - 1, num_buckets)
    exploded_df = counts_df.withColumn(
        "_turn", grid_indexes(F.least(count, num_buckets))
    )
    return exploded_df.withColumns(
        {bucket_col: F.pmod(row_hash + offset, num_buckets), copies_col: bucket_copies}
    ).drop("_turn")


def _replicate_rows(df: DataFrame, copies_col: str) -> DataFrame:
    """Repeat each row by the count in ``copies_col``, exploding in two steps to limit array size."""
    remaining = F.explode(
        F.sequence(F.col(copies_col), F.lit(1), F.lit(-_COPIES_PER_STEP))
    )
    copy_index = grid_indexes(F.least("_remaining", F.lit(_COPIES_PER_STEP)))
    replicated_df = df.withColumn("_remaining", remaining).withColumn(
        "_copy", copy_index
    )
    return replicated_df.drop(copies_col, "_remaining", "_copy")


def _key_hash(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    """Hash the join keys after casting them to the common types of both tables."""
    key_cols = list(map(as_column, keys))
    common_schema = left.select(*key_cols).union(right.select(*key_cols)).schema
    return F.hash(
        *(column.cast(field.dataType) for column, field in zip(key_cols, common_schema))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
