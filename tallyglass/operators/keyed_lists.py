"""Per-key aggregations over integer array columns, where a key may have many rows.

Rows with a null key are skipped. Statistics ignore null arrays and null elements, and never
collect a key's values into one array: elements are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyglass.functions.numbers import finite_or_null, integer_divide, sum_or_zero

_POSITIONS_PER_RUN = 2**18


def sum_and_product(df: DataFrame, key: str, array_col: str) -> DataFrame:
    """Compute each key's element count ``n``, ``total`` and ``product``; all 0 if it has no values.

    The product is a double. It is null on overflow, unless a factor is 0.
    """
    element = F.col("_element")
    n = F.count(element)
    is_zero = (n == 0) | F.bool_or(element == 0)
    return (
        _explode_values(df, key, array_col)
        .groupBy(key)
        .agg(
            n.alias("n"),
            sum_or_zero(element).alias("total"),
            F.when(is_zero, 0.0)
            .otherwise(finite_or_null(F.product(element)))
            .alias("product"),
        )
    )


def keyed_average(
    df: DataFrame, key: str, array_col: str, keys_df: DataFrame
) -> DataFrame:
    """Return a ``known`` flag and ``average`` (default 0) for each distinct key in ``keys_df``."""
    averages = (
        _explode_values(df, key, array_col)
        .groupBy(key)
        .agg(F.avg("_element").alias("average"))
    )
    known_df = averages.withColumn("known", F.lit(True))
    joined = keys_df.select(key).distinct().join(known_df, key, "left")
    return joined.select(key, "known", "average").fillna(
        {"known": False, "average": 0.0}
    )


def best_key_by_average(
    df: DataFrame, key: str, array_col: str, position_col: str
) -> DataFrame:
    """Return the key with the highest positive ``average``.

    Ties go to the lowest ``first_<position_col>``.
    """
    first_position_col = f"first_{position_col}"
    totals = (
        _explode_values(df, key, array_col)
        .groupBy(key)
        .agg(
            F.sum("_element").alias("total"),
            F.count("_element").alias("n"),
            F.min(position_col).alias(first_position_col),
        )
    )
    total, n = F.col("total"), F.col("n")
    # Use 19 decimal places to distinguish averages that would be equal as doubles.
    precise_average = total.cast("decimal(19,0)") / n.cast("decimal(18,0)")
    top_key_df = (
        totals.filter(total > 0)
        .orderBy(precise_average.desc(), first_position_col)
        .limit(1)
    )
    return top_key_df.select(key, (total / n).alias("average"), first_position_col)


def concatenate_lists(
    df: DataFrame, key: str, array_col: str, position_col: str
) -> DataFrame:
    """Return each key's minimum position and its arrays concatenated in position order.

    Null arrays are treated as empty, and null elements are preserved. The result has the same
    layout as the input, so it can be concatenated again with later rows. Ranges of adjacent
    positions are concatenated in parallel first, so a hot key's final task only has to merge the
    partial results into one row.
    """
    if not isinstance(df.schema[position_col].dataType, IntegralType):
        raise TypeError(
            f"{position_col} must be an integer; with_position numbers rows in any order"
        )
    chunks = F.collect_list(
        F.when(F.size(array_col) > 0, F.struct(position_col, array_col))
    )
    agg_exprs = F.min(position_col).alias(position_col), F.flatten(
        F.sort_array(chunks)[array_col]
    ).alias(array_col)
    keyed_df = df.filter(F.isnotnull(key))
    partial_df = keyed_df.groupBy(
        key, integer_divide(position_col, _POSITIONS_PER_RUN)
    ).agg(*agg_exprs)
    return partial_df.groupBy(key).agg(*agg_exprs)


def _explode_values(df: DataFrame, key: str, array_col: str) -> DataFrame:
    return df.filter(F.isnotnull(key)).withColumn(
        "_element", F.explode_outer(array_col)
    )
