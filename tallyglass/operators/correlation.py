"""Pearson correlation and linear trends for column pairs, using rows where both are finite."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import all_not_null, as_column
from tallyglass.functions.grids import grid_indexes, grid_point
from tallyglass.functions.numbers import finite_or_null
from tallyglass.operators.reshape import inline_table, stack_pairs


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the ``correlation`` and complete-row count ``n`` per ``col_a``, ``col_b`` pair.

    The correlation is null if either column is constant on those rows. All pairs are computed in
    one scan, and a pair listed in both orders is computed only once.
    """
    unique_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    numeric_cols = {
        name: as_column(name).cast("double") for pair in unique_pairs for name in pair
    }
    fits = _fit_least_squares(
        stack_pairs(df, numeric_cols, unique_pairs), "a", "b", ["pair"]
    )
    pair_lookup = inline_table(
        df.sparkSession,
        [(unique_pairs.index(tuple(sorted(pair))), *pair) for pair in pairs],
        "pair int, col_a string, col_b string",
    )
    return pair_lookup.join(fits, "pair", "left").select(
        "col_a", "col_b", F.zeroifnull("n").alias("n"), "correlation"
    )


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pearson_pairs`` for all ordered column pairs, including the diagonal."""
    return pearson_pairs(df, list(product(columns, repeat=2)))


def linear_trend(
    df: DataFrame, x_col: str, y_col: str, num_points: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each group's least-squares line at evenly spaced points over the ``x_col`` range.

    Returns ``point``, ``x``, ``fitted``, ``slope``, ``intercept``, ``correlation`` and ``n``.
    Groups with fewer than two distinct ``x_col`` values are omitted.
    """
    min_x, max_x = F.col("min_x"), F.col("max_x")
    fits = _fit_least_squares(df, x_col, y_col, by).filter(min_x < max_x)
    grid_x = grid_point(F.col("point"), min_x, max_x, num_points - 1)
    return fits.withColumn("point", grid_indexes(num_points)).select(
        *by,
        "point",
        grid_x.alias("x"),
        (F.col("intercept") + F.col("slope") * grid_x).alias("fitted"),
        "slope",
        "intercept",
        "correlation",
        "n",
    )


def _fit_least_squares(
    df: DataFrame, x_col: str, y_col: str, by: Sequence[str]
) -> DataFrame:
    points = df.select(
        *by,
        finite_or_null(x_col).cast("double").alias("_x"),
        finite_or_null(y_col).cast("double").alias("_y"),
    ).filter(all_not_null(["_x", "_y"]))
    covariance = F.covar_pop("_x", "_y")
    slope = F.try_divide(covariance, F.var_pop("_x"))
    correlation = F.try_divide(covariance, F.stddev_pop("_x") * F.stddev_pop("_y"))
    return points.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min("_x").alias("min_x"),
        F.max("_x").alias("max_x"),
        slope.alias("slope"),
        (F.avg("_y") - slope * F.avg("_x")).alias("intercept"),
        F.when(_is_non_constant("_x") & _is_non_constant("_y"), correlation).alias(
            "correlation"
        ),
    )


def _is_non_constant(column: str) -> Column:
    # Compare min and max, since floating-point error can give a constant column nonzero variance.
    return F.min(column) < F.max(column)
