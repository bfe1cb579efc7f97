"""Duplicate detection, auditing and deduplication by key. Key comparison is null-safe.

Groups are reduced before the shuffle, so heavily skewed keys are supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, all_not_null, as_column
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.frequencies import value_counts
from tallyglass.operators.joins import attach
from tallyglass.operators.ranking import top_rows_per_group
from tallyglass.operators.reshape import union_with_labels


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``, which should end in a unique column."""
    return top_rows_per_group(df, keys, order_by, 1, "_place").drop("_place")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the first row in file order."""
    return deduplicate_by_order(df, keys, [F.asc(order_col)])


def keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the last row in file order."""
    return deduplicate_by_order(df, keys, [F.desc(order_col)])


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``surplus_rows`` (beyond one per key), ``repeated_groups`` and ``is_unique``."""
    group_size = F.col("_size")
    duplicate_count = sum_or_zero(group_size - 1)
    return value_counts(df, keys, "_size").agg(
        duplicate_count.alias("surplus_rows"),
        F.count_if(group_size > 1).alias("repeated_groups"),
        (duplicate_count == 0).alias("is_unique"),
    )


def count_row_and_key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run ``count_duplicates`` on full rows and on keys, labelled 'row' and 'key' in ``basis``.

    If the counts differ, some rows share a key but have conflicting values.
    """
    counts = {
        "row": count_duplicates(df, df.columns),
        "key": count_duplicates(df, keys),
    }
    return union_with_labels(counts, "basis")


def list_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row whose key occurs more than once, with its ``group_size``."""
    duplicate_keys = value_counts(df, keys, "group_size").filter(
        F.col("group_size") > 1
    )
    return attach(df, duplicate_keys, keys, "inner")


def audit_duplicates(
    df: DataFrame, keys: Sequence[str], score_col: str, row_id_col: str = "row_id"
) -> DataFrame:
    """Return the ``list_duplicates`` rows with their group's ``kept_row_id`` and a ``kept`` flag.

    The row with the highest score is kept, with nulls ranked lowest. Ties go to the lowest row ID.
    """
    priority = F.struct(score_col, F.bitwise_not(row_id_col))
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("group_size"),
        F.max_by(row_id_col, priority).alias("kept_row_id"),
    )
    duplicates = attach(df, groups.filter(F.col("group_size") > 1), keys, "inner")
    return duplicates.withColumn("kept", as_column(row_id_col) == F.col("kept_row_id"))


def find_conflicting_attributes(
    df: DataFrame, keys: Sequence[str], attribute_col: str
) -> DataFrame:
    """Find non-null keys with more than one distinct non-null value of an attribute.

    Returns the sorted ``values``, their ``value_count``, and the key's row count ``n``.
    """
    columns = [*keys, attribute_col]
    counts = value_counts(df.filter(all_not_null(columns)), columns)
    per_key = counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(attribute_col)).alias("values"),
        F.count("*").cast("int").alias("value_count"),
        F.sum("n").alias("n"),
    )
    return per_key.filter(F.col("value_count") > 1)
