"""Skew-tolerant joins and pre-join checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.columns import all_not_null, as_column, unique_column_name
from tallyglass.functions.numbers import integer_divide, sum_or_zero
from tallyglass.operators import skew
from tallyglass.operators.staging import StagedTable, checkpoint, stage

_BLOOM_FILTER_WORDS = 2**21
_HASHES_PER_KEY = 3
_KEYS_PER_WORD = 4
_WORDS_PER_ROW = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = True,
    hot: Sequence[int] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per join key.

    Without keys, ``lookup_df`` is a single row sent to every task as a scalar subquery. ``hot``
    takes the result of ``detect_hot_keys`` on ``df``, or on an upstream source that is cheaper to
    scan. Set ``spread_by`` to columns that distinguish the rows of a hot key, if there are any.

    Keys are always compared null-safely. This makes Spark reshuffle an aggregated ``lookup_df``
    instead of reusing the aggregation's partitioning. Adaptive query execution splits a skewed
    partition of ``df`` only when the plan has that shuffle.
    """
    if not keys:
        lookup_row = lookup_df.select(F.struct("*")).scalar()
        return (
            df.withColumn("_lookup", lookup_row)
            .select("*", "_lookup.*")
            .drop("_lookup")
        )
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(keys))
    if hot:
        salt_col = unique_column_name(df, "salt")
        df, lookup_df = skew.salt_hot_keys(
            df, lookup_df, keys, hot, salt_col, spread_by
        )
        return lookup_join(df, lookup_df, [*keys, salt_col], how).drop(salt_col)
    key_aliases = {
        key: unique_column_name(df, f"lookup_{index}") for index, key in enumerate(keys)
    }
    join_conditions = [
        F.equal_null(as_column(key), alias) for key, alias in key_aliases.items()
    ]
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.drop(*key_aliases.values())


def attach(
    df: DataFrame,
    group_stats: DataFrame | StagedTable,
    by: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Join per-group results with ``lookup_join``, staging them first if needed to get their size.

    Spark cannot tell that an aggregate is small until it has run, and would shuffle ``df`` in the
    meantime. Small results are broadcast to avoid that shuffle. Otherwise ``df`` is scanned for
    hot keys, which are then salted.
    """
    if not by:
        return lookup_join(
            df,
            group_stats.rows if isinstance(group_stats, StagedTable) else group_stats,
            by,
        )
    staged = group_stats if isinstance(group_stats, StagedTable) else stage(group_stats)
    hot = [] if staged.is_small else skew.detect_hot_keys(df, by, staged.rows)
    return lookup_join(
        df, staged.for_lookup(), by, how, nulls_match=nulls_match, hot=hot
    )


def build_bloom_filter(
    keys_df: DataFrame, key: str, num_keys: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a Bloom filter that keeps rows whose key is in ``keys_df``, plus some false positives.

    The filter is sized for about ``num_keys`` keys and prunes rows before the shuffle of an exact
    join. Its bitset is broadcast and capped at 16 MiB, so the false positive rate rises beyond
    8 million keys. If the key type differs from that in ``keys_df``, the hashes would not match,
    so the input is returned unfiltered.
    """
    num_words = min(_BLOOM_FILTER_WORDS, num_keys // _KEYS_PER_WORD + 1)
    word_index = F.pmod(F.xxhash64(as_column(key)), num_words)
    mask = F.lit(0).cast("bigint")
    for seed in range(_HASHES_PER_KEY):
        bit_index = F.pmod(F.hash(as_column(key), F.lit(seed)), 64)
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    row_index = integer_divide(word_index, _WORDS_PER_ROW)
    offset = (word_index % _WORDS_PER_ROW).cast("int")
    dense_words = F.transform(
        F.sequence(F.lit(0), F.lit(_WORDS_PER_ROW - 1)),
        lambda index: F.zeroifnull(F.try_element_at("_words", index)),
    )
    bitset_df = checkpoint(
        keys_df.groupBy(row_index.alias("_row"), offset.alias("_column"))
        .agg(F.bit_or(mask).alias("_bits"))
        .groupBy("_row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_column", "_bits"))).alias(
                "_words"
            )
        )
        .withColumn("_words", dense_words)
    )
    might_contain = (F.col("_row") == row_index) & (
        F.get("_words", offset).bitwiseAND(mask) == mask
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        if df.select(as_column(key)).dtypes != keys_df.select(as_column(key)).dtypes:
            return df
        return df.join(F.broadcast(bitset_df), might_contain, "left_semi")

    return apply_filter


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables whose join keys may be duplicated or skewed on either side.

    Rows are counted per key first. Keys with too many matches for one task use a tiled join.
    """
    join_keys = list(keys)
    tile_grids = skew.plan_tile_grids(left, right, keys)
    if tile_grids is None:
        return left.join(right, join_keys)
    non_skewed_df = left.join(tile_grids, join_keys, "left_anti").join(
        right.join(tile_grids, join_keys, "left_anti"), join_keys
    )
    return non_skewed_df.union(skew.tiled_join(left, right, keys, tile_grids))


def with_totals(
    counts: DataFrame, column: str, **groupings: Sequence[str]
) -> DataFrame:
    """For each named grouping, add the sum of a column over the row's group.

    A window processes each group in a single task, so it is used only when the staged input is
    small. Otherwise the totals are aggregated and joined back.
    """
    staged, total = stage(counts), F.sum(column)
    if staged.is_small:
        sums = {
            name: total.over(Window.partitionBy(*by)) for name, by in groupings.items()
        }
        return staged.gathered().withColumns(sums)
    result = staged.rows
    for name, by in groupings.items():
        result = attach(result, staged.rows.groupBy(*by).agg(total.alias(name)), by)
    return result


def profile_join_coverage(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with match statistics for two tables and the row count of their left join.

    Uses row counts per key, so it stays cheap even when the join itself would explode.
    """
    key_counts = skew.count_rows_per_key(left, right, keys)
    left_count = F.col("_left")
    right_count = F.col("_right")
    is_matched = all_not_null(keys) & (left_count > 0) & (right_count > 0)
    return key_counts.agg(
        sum_or_zero(left_count).alias("left_rows"),
        sum_or_zero(right_count).alias("right_rows"),
        sum_or_zero(F.when(is_matched, left_count)).alias("left_matched"),
        sum_or_zero(F.when(~is_matched, left_count)).alias("left_unmatched"),
        sum_or_zero(F.when(~is_matched, right_count)).alias("right_unmatched"),
        sum_or_zero(left_count * F.when(is_matched, right_count).otherwise(1)).alias(
            "left_join_rows"
        ),
    ).withColumn("matched_share", F.try_divide("left_matched", "left_rows"))
