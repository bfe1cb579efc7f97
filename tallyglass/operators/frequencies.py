"""Counts, shares and rates by category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import (
    ColumnOrName,
    alias_columns,
    all_not_null,
    as_column,
)
from tallyglass.functions.numbers import percent
from tallyglass.operators.joins import with_totals
from tallyglass.operators.quantiles import FREQUENCY, VALUE, FrequencyTable
from tallyglass.operators.ranking import top_rows
from tallyglass.operators.reshape import stack
from tallyglass.operators.staging import checkpoint


def value_counts(df: DataFrame, columns: Sequence[str], count: str = "n") -> DataFrame:
    """Count rows per distinct combination of values, including nulls."""
    return df.groupBy(*map(as_column, columns)).agg(F.count("*").alias(count))


def with_share(counts: DataFrame, count: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the group ``total`` of a count column and each row's ``share`` of that total."""
    return with_totals(counts, count, total=by).withColumn(
        "share", F.try_divide(count, "total")
    )


def value_shares(
    df: DataFrame, column: str, by: Sequence[str] = (), count: str = "n"
) -> DataFrame:
    """Return the count and ``share`` of each non-null value per group, with the group ``total``."""
    counts = value_counts(df.filter(all_not_null([column])), [*by, column], count)
    return with_share(counts, count, by)


def top_values(
    df: DataFrame, columns: Sequence[str], limit: int, count: str = "n"
) -> DataFrame:
    """Return the most frequent non-null values and their ``position``; ties go to the lowest value."""
    counts = value_counts(df.filter(all_not_null(columns)), columns, count)
    return top_rows(counts, [F.desc(count), *columns], limit)


def group_mode(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``mode`` of each group's non-null values (lowest on ties, null if there are none)."""
    values_df = df.select(*by, as_column(column).alias(VALUE))
    counts = value_counts(values_df, values_df.columns, FREQUENCY)
    return counts.groupBy(*by).agg(FrequencyTable.mode().alias("mode"))


def band_counts(
    df: DataFrame, bands: Mapping[str, Column], by: Sequence[str] = (), places: int = 2
) -> DataFrame:
    """Return each group's row count ``n``, plus a count and ``_pct`` column per named condition.

    Conditions are evaluated independently, so bands may overlap.
    """
    count_exprs = {name: F.count_if(condition) for name, condition in bands.items()}
    counts = df.groupBy(*by).agg(F.count("*").alias("n"), *alias_columns(count_exprs))
    return counts.withColumns(
        {f"{name}_pct": percent(name, "n", places) for name in bands}
    )


def pivot_counts(
    df: DataFrame,
    key: str,
    pivot_col: ColumnOrName,
    pivot_values: Mapping[str, int | str],
) -> DataFrame:
    """Build a crosstab with one row per non-null key and a named count column per pivot value.

    Rows with other values are excluded. Listing the values avoids an extra scan to discover them.
    """
    values_df = df.select(key, as_column(pivot_col).alias("_value"))
    filtered_df = values_df.filter(
        F.isnotnull(key) & F.col("_value").isin(*pivot_values.values())
    )
    count_exprs = {
        name: F.count_if(F.col("_value") == value)
        for name, value in pivot_values.items()
    }
    return filtered_df.groupBy(key).agg(*alias_columns(count_exprs))


def crosstab_row_share(
    df: DataFrame,
    key: str,
    pivot_col: ColumnOrName,
    pivot_values: Mapping[str, int | str],
) -> DataFrame:
    """Return ``pivot_counts`` normalized by row, with each row's total as ``n``."""
    counts = pivot_counts(df, key, pivot_col, pivot_values).withColumn(
        "n", sum(map(F.col, pivot_values))
    )
    return counts.select(
        key,
        "n",
        *alias_columns({name: F.try_divide(name, "n") for name in pivot_values}),
    )


def segment_vs_overall(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return row count ``n``, target mean and overall mean per ``feature`` and non-null ``value``.

    The overall mean covers all rows, including those where the feature is null.
    """
    long_df = stack(df, features, "feature", cast="string", keep=[target])
    segments = checkpoint(
        long_df.groupBy("feature", "value").agg(
            F.count("*").alias("n"),
            F.sum(F.col(target).cast("double")).alias("_sum"),
            F.count(target).alias("_known"),
        )
    )
    # Any single feature's segments, including its null segment, cover the entire table.
    first_feature_segments = segments.filter(F.col("feature") == features[0])
    overall_mean = first_feature_segments.agg(
        F.try_divide(F.sum("_sum"), F.sum("_known"))
    ).scalar()
    return segments.filter(F.isnotnull("value")).select(
        "feature",
        "value",
        "n",
        F.try_divide("_sum", "_known").alias("segment_mean"),
        overall_mean.alias("overall_mean"),
    )
