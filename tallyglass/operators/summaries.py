"""Summary statistics and outlier detection for numeric columns. Non-finite values are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName
from tallyglass.functions.numbers import finite_or_null
from tallyglass.operators.joins import attach
from tallyglass.operators.quantiles import (
    FREQUENCY,
    QUARTILES,
    VALUE,
    FrequencyTable,
    exact_quantiles,
)

# Outlier fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# Values this close to a fence are not outliers, to allow for floating-point error in the fences.
_FENCE_TOLERANCE = 1e-9


def iqr_fences(
    df: DataFrame,
    value_col: ColumnOrName,
    group_cols: Sequence[str] = (),
    iqr_multiplier: float = IQR_MULTIPLIER,
    *,
    clamp: bool = False,
) -> DataFrame:
    """Compute ``n``, mean, min, max, exact quartiles, ``iqr`` and both outlier fences per group.

    If ``clamp`` is set, the fences are clamped to the observed min and max.
    """
    summary_df = _summarize_with_fences(
        FrequencyTable.of(df, value_col, group_cols), iqr_multiplier
    )
    if not clamp:
        return summary_df
    return summary_df.withColumns(
        {
            "lower_fence": F.greatest("lower_fence", "min_value"),
            "upper_fence": F.least("upper_fence", "max_value"),
        }
    )


def describe_numeric(
    df: DataFrame,
    value_col: ColumnOrName,
    group_cols: Sequence[str] = (),
    iqr_multiplier: float = IQR_MULTIPLIER,
    *,
    weight: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Compute the ``iqr_fences`` statistics plus the sample ``std`` and box plot statistics.

    ``lower_whisker`` and ``upper_whisker`` are the outermost observed values within the fences,
    and ``outliers`` counts the values beyond them. ``weight`` and ``continuous`` are passed to
    ``FrequencyTable.of``.
    """
    freq_table = FrequencyTable.of(
        df, value_col, group_cols, weight, continuous=continuous
    )
    summary_df = _summarize_with_fences(freq_table, iqr_multiplier)
    value = F.col(VALUE).cast("double")
    is_outlier = _outlier_side(value).isNotNull()
    sum_of_squares = F.sum(F.pow(value - F.col("mean"), 2) * F.col(FREQUENCY))
    return (
        freq_table.beside(summary_df)
        .groupBy(*summary_df.columns)
        .agg(
            F.when(
                F.col("n") > 1, F.sqrt(F.try_divide(sum_of_squares, F.col("n") - 1))
            ).alias("std"),
            F.min(F.when(~is_outlier, value)).alias("lower_whisker"),
            F.max(F.when(~is_outlier, value)).alias("upper_whisker"),
            FrequencyTable.count(is_outlier).alias("outliers"),
        )
    )


def outlier_rows(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return rows outside their group's fences, with both fences and ``side`` ('low' or 'high')."""
    quartiles_df = exact_quantiles(df, value_col, QUARTILES, group_cols)
    fences_df = _with_fences(quartiles_df, iqr_multiplier).select(
        *group_cols, "lower_fence", "upper_fence"
    )
    flagged_df = attach(df, fences_df, group_cols).withColumn(
        "side", _outlier_side(finite_or_null(value_col))
    )
    return flagged_df.filter(F.isnotnull("side"))


def skew_kurtosis(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and the bias-corrected sample ``skewness`` and excess ``kurtosis`` per group.

    Skewness requires at least three values and kurtosis four. Both are 0 when all values are equal.
    """
    value = finite_or_null(value_col)
    moments_df = df.groupBy(*group_cols).agg(
        F.count(value).alias("n"),
        (F.min(value) == F.max(value)).alias("_constant"),
        F.skewness(value).alias("skewness"),
        F.kurtosis(value).alias("kurtosis"),
    )
    n = F.col("n").cast("double")
    is_constant = F.col("_constant")
    skewness = F.col("skewness") * F.sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * F.col("kurtosis") + 6) * (n - 1) / ((n - 2) * (n - 3))
    return moments_df.select(
        *group_cols,
        "n",
        F.when(n < 3, None)
        .when(is_constant, 0.0)
        .otherwise(skewness)
        .alias("skewness"),
        F.when(n < 4, None)
        .when(is_constant, 0.0)
        .otherwise(kurtosis)
        .alias("kurtosis"),
    )


def _summarize_with_fences(
    freq_table: FrequencyTable, iqr_multiplier: float
) -> DataFrame:
    summary_df = freq_table.summarize(
        QUARTILES,
        n=FrequencyTable.count(),
        mean=FrequencyTable.mean(),
        min_value=F.min(VALUE).cast("double"),
        max_value=F.max(VALUE).cast("double"),
    )
    return _with_fences(summary_df, iqr_multiplier)


def _with_fences(quartiles_df: DataFrame, iqr_multiplier: float) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    iqr = q3 - q1
    margin = iqr_multiplier * iqr
    fence_cols = {"iqr": iqr, "lower_fence": q1 - margin, "upper_fence": q3 + margin}
    return quartiles_df.withColumns(fence_cols)


def _outlier_side(value: Column) -> Column:
    is_below = value < F.col("lower_fence") - _FENCE_TOLERANCE
    is_above = value > F.col("upper_fence") + _FENCE_TOLERANCE
    return F.when(is_below, "low").when(is_above, "high")
